"""Readers of the input tables, keyed table storage and output writers."""

from venuelens.sources.storage import KeyedTable, write_lines, write_parquet
from venuelens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["KeyedTable", "SCHEMAS", "read_table", "table_path", "write_lines", "write_parquet"]
