"""Writers, readers and keyed Parquet tables that grow by their changes.

A keyed table is a Parquet folder partitioned by delivery: ``<root>/<name>/delivery=N``
holds the rows that delivery N added, replaced or deleted. Per key the row of the
latest delivery counts, so a small change to a large table writes few rows. A run that
stops half way leaves some rows of its delivery; running it again appends them once
more, which changes no winner. A table has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DELIVERY, _DELETED = "delivery", "_deleted"

# Deliveries written by this process: the only folders that compaction may remove.
_written: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile())


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> str:
    """Save a derived table; by default it fails when ``path`` exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_lines(df: DataFrame, column: str, path: str, order_by: list[str] | None = None,
                single_file: bool = False, mode: str = "errorifexists") -> str:
    """Save one text line per row.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the lines in order. ``single_file`` then
    concatenates the sorted partitions into one file; use it only for results
    of bounded size such as reports and top-n lists.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out = out.select(F.col(column).cast("string").alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)
    return path


class KeyedTable:
    """A Parquet table partitioned by delivery, of which readers see one row per ``key``."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: list[str]):
        self.spark, self.name, self.key = spark, name, list(key)
        self.path = f"{root.rstrip('/')}/{name}"

    def _deliveries(self) -> list[int]:
        return sorted(int(d.partition("=")[2]) for d in list_dirs(self.spark, self.path)
                      if d.startswith(f"{_DELIVERY}="))

    def _folder(self, delivery: int) -> str:
        return f"{self.path}/{_DELIVERY}={delivery}"

    def exists(self) -> bool:
        """Whether a delivery was ever written to its end."""
        return any(path_exists(self.spark, f"{self._folder(n)}/_SUCCESS") for n in self._deliveries())

    def _latest(self) -> DataFrame:
        """The last row of every key, deleted ones included."""
        rows = self.spark.read.parquet(self.path)
        if len(self._deliveries()) > 1:
            values = [c for c in rows.columns if c not in (*self.key, _DELIVERY)]
            rows = (rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), _DELIVERY).alias("_row"))
                    .select(*self.key, "_row.*").select(*[c for c in rows.columns if c != _DELIVERY]))
        return rows.drop(_DELIVERY)

    def read(self) -> DataFrame | None:
        return self._latest().where(~F.col(_DELETED)).drop(_DELETED) if self.exists() else None

    def count(self) -> int:
        """How many rows readers see, found without shuffling their values."""
        if not self.exists():
            return 0
        last = self.spark.read.parquet(self.path).groupBy(*self.key).agg(F.max_by(_DELETED, _DELIVERY).alias(_DELETED))
        return last.where(~F.col(_DELETED)).count()

    def _append(self, rows: DataFrame) -> None:
        folder = self._folder(max(self._deliveries(), default=0) + 1)
        rows.write.parquet(folder)
        _written.add(folder)

    def upsert(self, incoming: DataFrame, deleted: DataFrame | None = None) -> None:
        """Replace stored rows whose key arrives in ``incoming``; add new keys.

        ``incoming`` holds one row per key, and ``deleted`` the keys to remove, which
        ``incoming`` must not hold. Only these rows are written.
        """
        stored = self.read()
        if stored is not None:
            incoming = incoming.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema])
        rows = incoming.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            rows = rows.unionByName(deleted.select(*self.key, F.lit(True).alias(_DELETED)),
                                    allowMissingColumns=True)
        self._append(rows)

    def compact(self) -> list[str]:
        """Append the last row of every key as one delivery and drop those before it.

        Readers are right at every step, as repeated rows change no winner; a stopped
        compaction is finished by the next. Only deliveries written by this process are
        removed. Those of earlier runs are returned, for whoever looks after the storage
        to remove in any order. DataFrames read before must not be used after.
        """
        if not self.exists() or len(self._deliveries()) == 1:
            return []
        self._append(self._latest())
        replaced = [self._folder(n) for n in self._deliveries()[:-1]]
        for folder in _written.intersection(replaced):
            fs, jpath = _fs(self.spark, folder)
            fs.delete(jpath, True)
            _written.discard(folder)
        return [folder for folder in replaced if path_exists(self.spark, folder)]


def merge_max(table: KeyedTable, incoming: DataFrame, order: Column) -> None:
    """Keep, per key, the row that is greatest by ``order`` among stored and incoming.

    Only stored rows whose key arrives take part, and only rows that beat the stored one
    are written, so a batch applied again changes nothing.
    """
    key = table.key
    stored = table.read()
    rows = incoming.withColumn("_stored", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(stored.join(incoming.select(*key).distinct(), key, "left_semi")
                                .withColumn("_stored", F.lit(True)))
    values = F.struct(*[c for c in rows.columns if c not in key])
    best = rows.groupBy(*key).agg(F.max_by(values, F.struct(order, F.col("_stored"))).alias("v"))
    better = best.select(*key, "v.*").where(~F.col("_stored")).drop("_stored").checkpoint()
    if stored is None or better.take(1):
        table.upsert(better)


def replace_groups(table: KeyedTable, group_key: list[str], touched: DataFrame,
                   fresh: DataFrame) -> None:
    """Replace every stored row of the touched groups by the fresh rows."""
    stored = table.read()
    if stored is None:
        table.upsert(fresh)
        return
    fresh = fresh.checkpoint()
    gone = (stored.join(touched, group_key, "left_semi").select(*table.key)
            .join(fresh.select(*table.key), table.key, "left_anti"))
    table.upsert(fresh, gone)
