"""Token counts by a two-tier lookup, without shuffling pre-tokens.

A table of the commonest pieces of text and their token counts is sent to every
executor. Pieces that it lacks are encoded by the tokenizer and remembered by
the worker. The table only saves time: the counts are exact whatever it holds.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.encoding import LONGEST_CACHED, read_tokenizer, texts_of, worker_encoder


def frequent_pieces(texts: DataFrame, spec, entries: int) -> dict:
    """Token counts of the commonest pieces in ``texts(text)``, at most ``entries``."""

    def top(batches):
        encoder, seen = worker_encoder(spec.value, True), Counter()
        for batch in batches:
            for text in texts_of(batch.column(0)):
                seen.update(encoder.pieces(text)[1])
        common = [p for p, n in seen.most_common(entries) if n > 1 and len(p) <= LONGEST_CACHED]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p.encode() if isinstance(p, str) else p for p in common], pa.binary()),
             pa.array(encoder.values(common), pa.int64())], ["piece", "n"])

    rows = texts.repartition(1).mapInArrow(top, "piece binary, n long").collect()
    return {bytes(r.piece): r.n for r in rows}


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = 4000, entries: int = 50_000) -> DataFrame:
    """(``id_col``, n_bytes, n_tokens) of every row of ``docs``.

    Null counts as empty, an empty text has no tokens, and repeated rows are
    counted one by one. Other columns are ignored.

    The table of common pieces is learned from about ``sample_rows`` rows drawn
    over the whole input and holds at most ``entries`` pieces of at most
    ``LONGEST_CACHED`` characters, a few MB.
    """
    context = docs.sparkSession.sparkContext
    spec = context.broadcast(read_tokenizer(tokenizer_path))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    total = docs.count()
    drawn = rows.select("text").sample(min(1.0, sample_rows / max(total, 1)), seed=7)
    table = context.broadcast(frequent_pieces(drawn, spec, entries))

    def count(batches):
        encoder = worker_encoder(spec.value, True)
        encoder.start_from(table.value)
        for batch in batches:
            numbers = [encoder.count(text) for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(numbers, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    sized = rows.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    kind = rows.schema["id"].dataType.simpleString()
    return sized.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
