"""Benchmark decontamination as a prefix-filtered join, in DataFrame functions only.

A benchmark item is read as windows of consecutive words. A document contains a
window only if it contains the window's rarest word, so that word alone is the
window's necessary prefix. Documents are joined with the windows on it; the
position of the match fixes where the window would lie, windows that would stick
out at either end are dropped, and the words of the rest are compared one by one.

Windows are handled in blocks of bounded number, so what is broadcast does not
grow with the benchmark; each block is held against all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.words import ascii_lower

#: Digits, letters and every character beyond ASCII. What separates words is listed
#: one by one: single characters are looked up in a table, but ranges are tried in
#: turn for every character of a text, which takes several times as long.
_WORD = "[^" + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()) + "]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), F.lit(0))


def _windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(item, window) with the words of every window; a short item is one window."""
    items = benchmark.select(benchmark[id_col].cast("string").alias("item"),
                             _words(F.coalesce(benchmark[text_col].cast("string"), F.lit(""))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (items.where(F.size("words") > 0).withColumn("start", F.explode(starts))
            .select("item", F.slice("words", F.col("start"), F.lit(size)).alias("window")).distinct())


def _prefixes(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """(window, word, offset): the word of each window that is rarest in ``texts(words)``."""
    parts = windows.select("window", F.posexplode("window").alias("offset", "word"))
    asked = parts.select("word").distinct()
    seen = (texts.select(F.explode_outer("words").alias("word")).join(F.broadcast(asked), "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rank = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")
    return (parts.join(seen, "word", "left").groupBy("window").agg(F.min(rank).alias("least"))
            .select("window", F.col("least.word").alias("word"), F.col("least.offset").alias("offset")))


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """(id, digest, start, end, window) wherever a window occurs in ``texts``."""
    start = F.col("at") - F.col("offset")
    end = start + F.size("window")
    return (texts.select("id", "digest", "words", F.posexplode_outer("words").alias("at", "word"))
            .join(F.broadcast(_prefixes(windows, texts)), "word")
            .where((start >= 0) & (end <= F.size("words")))
            .where(F.slice("words", start + 1, F.size("window")) == F.col("window"))
            .select("id", "digest", start.alias("start"), end.alias("end"), "window"))


def _keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Documents by id and digest of the text, so that rows sharing an id stay apart."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"), *more)


def _hits(texts: DataFrame, benchmark: DataFrame, item_id: str, item_text: str, size: int,
          block: int) -> DataFrame:
    """(id, digest, n_hit, item_ids) of the documents in which any window occurs."""
    windows = _windows(benchmark, item_id, item_text, size)
    distinct = windows.select("window").distinct()
    blocks = max(1, -(-distinct.count() // block))
    found = reduce(DataFrame.unionByName, [
        _occurrences(texts, distinct.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k)) for k in range(blocks)])
    earlier = Window.partitionBy("id", "digest").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    # A repeated occurrence covers nothing new, so repeated rows add nothing here.
    counted = found.withColumn("fresh", F.greatest(F.col("end") - covered, F.lit(0))).groupBy("id", "digest", "window").agg(F.sum("fresh").alias("fresh"))
    return (counted.join(windows, "window").groupBy("id", "digest", "window", "fresh")
            .agg(F.collect_set("item").alias("items")).groupBy("id", "digest")
            .agg(F.sum("fresh").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids")))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5,
                  id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", block: int = 100_000) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns (``id_col``, n_words, n_hit, item_ids, contaminated), one row per row
    of ``docs``. A word is hit when it lies inside an occurrence of a window of
    ``size`` words; item_ids lists, sorted as text, the items with a window in the
    document. A document is contaminated when at least ``percent`` per cent of its
    words are hit, and at least one.

    Null texts have no words. Repeated rows are judged alike. An item without an
    id counts for hits and is not listed. Without items nothing is contaminated.
    """
    keyed = _keyed(docs, id_col, text_col)
    texts = keyed.select("id", "digest", _words(F.col("text")).alias("words"))
    hits = _hits(texts, benchmark, item_id, item_text, size, block).withColumnRenamed("id", "hit_id")
    sized = keyed.select("id", "digest", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (sized.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (sized["digest"] == hits["digest"]), "left")
            .select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5,
                      id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text", block: int = 100_000) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    texts = _keyed(docs, id_col, text_col)
    texts = texts.select("id", "digest", _words(F.col("text")).alias("words"))
    hits = _hits(texts, benchmark, item_id, item_text, size, block).select(
        F.col("id").alias("hit_id"), F.col("digest").alias("hit_digest"), "n_hit")
    rows = _keyed(docs, id_col, text_col, F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    much = 100 * F.col("n_hit") >= percent * F.regexp_count("text", F.lit(_WORD))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest"))
    return rows.join(hits, same & much, "left_anti").select("row.*")
