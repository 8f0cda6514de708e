"""Distributed numbering: global row numbers and dense integer ids.

A window without ``partitionBy`` funnels every row through one task. Here the
rows are instead range-partitioned and sorted on the ordering (a distributed
sort), cut from their lineage with a reliable checkpoint so the sampled range
bounds and the row order are fixed, and numbered inside each partition.
Partition sizes - one row per partition - are turned into offsets on a tiny
frame whose size is bounded by the partition count, which is then broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.session import ensure_context_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` from ``start`` in ``order`` (a total order)."""
    spark = df.sparkSession
    ensure_context_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = ordered.checkpoint(eager=True)
    tagged = fixed.select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _POSITION_BITS)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.lit(start) + F.col("_off") + position)
            .drop("_pid", "_mid", "_off"))


def dense_index(keys: DataFrame, key: str, start: int = 1, name: str = "index") -> DataFrame:
    """Distinct ``key`` values numbered ``start..`` in ascending (code point) order."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = global_row_number(distinct, [F.col(key).asc()], name, start)
    return numbered.withColumn(name, F.col(name).cast("int"))
