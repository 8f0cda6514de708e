"""Exact deduplication that stays balanced when one text is very common.

Copies are combined in three steps, each grouping by the digest *and* the whole
text: first inside every map task, then among the tasks that share a salt, then
among the salts. However many copies a text has, the last step receives at most
``salts`` rows of it.

Texts are equal when identical after lower-casing A-Z; null counts as empty.
Of equal texts the row with the largest id stays, a null id being the smallest.
Rows equal in id and text are one document to the filter, which keeps one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.words import ascii_lower


def _normalised(text: Column) -> Column:
    return ascii_lower(F.coalesce(text.cast("string"), F.lit("")))


def _winners(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct text of ``rows(id, digest, text)``."""
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    local = salted.groupBy("digest", "salt", "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    return local.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size")).drop("text")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = 16) -> DataFrame:
    """The group of every row of ``docs``.

    Returns (``id_col``, keep_id, group_size, kept, text_sha256), one row per
    input row. An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), _normalised(docs[text_col]).alias("text"))
    rows = rows.select("id", F.sha2("text", 256).alias("digest"), "text")
    # A common text has many rows here and one winner, so adaptive execution can
    # split its side of this join of ids and digests.
    return rows.drop("text").join(_winners(rows, salts), "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = 16) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    id_, text = docs[id_col], _normalised(docs[text_col])
    rows = docs.select(id_.alias("id"), text.alias("text"))
    rows = rows.select("id", F.sha2("text", 256).alias("digest"), "text")

    def pick(id_: Column, digest: Column) -> Column:
        return F.concat_ws(":", digest, id_.cast("string"))

    kept = _winners(rows, salts).select(pick(F.col("keep_id"), F.col("digest")).alias("pick"))
    wide = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       pick(id_, F.sha2(text, 256)).alias("pick"))
    # Repeated rows meet in the partition that this join has already made.
    return (wide.join(kept, "pick", "left_semi").dropDuplicates(["pick"])
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))
