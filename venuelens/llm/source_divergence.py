"""How far the sources of a language differ in the words they use.

Counting moves no text: each task sums a term's occurrences per source, and only the
term's 64-bit digest and the numbers are shuffled. For the digests that are frequent
enough to be kept, the smallest and the largest term are looked up then. Where the two
differ, several terms share the digest, and just these are counted anew by their text.
Comparing and ranking use digests too; only the terms listed in the end get their text.

Probabilities and divergences are whole numbers, so results do not depend on the order of
summing.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.encoding import texts_of
from venuelens.llm.words import stored

#: For UTF-8 bytes: A-Z lower-cased, and a space for ASCII other than letters.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Probabilities are counted in parts of ``_STEP ** 3``, a billion.
_STEP = 1000
#: Terms that a task holds before passing them on, and numbers compared at once.
_MOST, _CELLS = 500_000, 2_000_000
#: One row per term of a language: its occurrences in each source that has it.
_COUNTS = "lang int, digest bigint, own string, documents bigint, sources array<int>, n array<bigint>"

#: The sources of each language, languages and sources being numbered in this order.
Groups = list[tuple[str, list[str]]]


def _digests(terms: list[bytes], bits: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t) & (1 << bits) - 1 for t in terms], np.uint64).view(np.int64)


def _rows(lang, digest, own, documents, key: np.ndarray, source: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Counts as a table, where ``n`` occurrences in ``source`` belong to row ``key``; equal ones are added up."""
    order = np.lexsort((source, key))
    key, source, n = key[order], source[order], n[order]
    first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (source[1:] != source[:-1])))
    offsets = pa.array(np.searchsorted(key[first], np.arange(len(digest) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(lang, pa.int32()), pa.array(digest, pa.int64()), pa.array(own, pa.string()), pa.array(documents, pa.int64()),
         pa.ListArray.from_arrays(offsets, pa.array(source[first], pa.int32())),
         pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(n, first), pa.int64()))],
        ["lang", "digest", "own", "documents", "sources", "n"])


def _count(docs: DataFrame, groups: Groups, bits: int, with_text: bool) -> DataFrame:
    """Counts summed within each task, with the terms' own text if asked for."""
    numbers = docs.sparkSession.sparkContext.broadcast(
        {(lang, source): (i, j) for i, (lang, sources) in enumerate(groups) for j, source in enumerate(sources)})

    def summed(found: dict, documents: dict):
        for lang, occurrences in found.items():
            rows: dict[bytes, int] = {}
            key = [rows.setdefault(term, len(rows)) for counts in occurrences.values() for term in counts]
            if key:
                yield _rows(np.full(len(rows), lang), _digests(list(rows), bits),
                            [t.decode() if with_text else None for t in rows], [documents[lang][t] for t in rows], np.array(key),
                            np.repeat(list(occurrences), [len(counts) for counts in occurrences.values()]),
                            np.array([n for counts in occurrences.values() for n in counts.values()]))

    def count(batches):
        found, documents, held = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter), 0
        for batch in batches:
            for *group, text in zip(*(texts_of(batch.column(c)) for c in ("lang", "source", "text"))):
                lang, source = numbers.value[tuple(group)]
                terms, counts = text.encode().translate(_FOLD).split(), found[lang][source]
                held -= len(counts)
                counts.update(terms)
                documents[lang].update(set(terms))
                held += len(counts)
                if held > _MOST:
                    yield from summed(found, documents)
                    found.clear()
                    documents.clear()
                    held = 0
        yield from summed(found, documents)

    return docs.mapInArrow(count, _COUNTS)


def _merged(counts: pa.RecordBatch) -> pa.RecordBatch:
    """Sorted counts with one row per term."""
    lang, digest, documents = (counts.column(c).to_numpy() for c in ("lang", "digest", "documents"))
    own = np.array(counts.column("own").to_pylist(), object)
    new = np.append(True, (lang[1:] != lang[:-1]) | (digest[1:] != digest[:-1]) | (own[1:] != own[:-1]))
    first, row = np.flatnonzero(new), np.cumsum(new) - 1
    sources, n = counts.column("sources"), counts.column("n")
    return _rows(lang[first], digest[first], own[first], np.add.reduceat(documents, first),
                 np.repeat(row, pc.list_value_length(sources).to_numpy()), sources.flatten().to_numpy(), n.flatten().to_numpy())


def _merge(counts: DataFrame, least: int) -> DataFrame:
    """Add up the counts of all tasks and keep terms in at least ``least`` documents."""
    def merge(batches):
        last = None  # the term that may go on in the next batch
        for batch in batches:
            rows = _merged(batch if last is None else pa.concat_batches([last.cast(batch.schema), batch]))
            last = rows.slice(len(rows) - 1)
            yield rows.slice(0, len(rows) - 1)
        if last is not None:
            yield last

    return (counts.repartition("lang", "digest").sortWithinPartitions("lang", "digest", "own")
            .mapInArrow(merge, _COUNTS).where(F.col("documents") >= least))


def _shares(n: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * n / totals)``, three digits at a time to stay within 64 bits."""
    found = np.zeros_like(n)
    for _ in range(3):
        n = n * _STEP
        found, n = found * _STEP + n // totals, n % totals
    return found + 1


def _by_source(batches, groups: Groups):
    """The terms' rows, some of one language at a time, with their occurrences in each of its sources."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            rows, width = batch.filter(pc.equal(batch.column("lang"), lang)), len(groups[lang][1])
            step = max(1, _CELLS // width)
            for part in (rows.slice(at, step) for at in range(0, len(rows), step)):
                n = np.zeros((len(part), width), np.int64)
                n[np.repeat(np.arange(len(part)), pc.list_value_length(part.column("sources")).to_numpy()),
                  part.column("sources").flatten().to_numpy()] = part.column("n").flatten().to_numpy()
                yield lang, part, n


def _compare_sources(terms: DataFrame, groups: Groups, totals: dict[int, np.ndarray]) -> DataFrame:
    """The divergence of every two sources of a language, summed within each task."""
    shared = terms.sparkSession.sparkContext.broadcast((groups, totals))

    def compare(batches):
        groups, totals = shared.value
        sums: dict[int, np.ndarray] = {}
        for lang, _, n in _by_source(batches, groups):
            p = _shares(n + 1, totals[lang])
            found = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
            for i in range(len(found)):
                found[i] += ((p[:, i, None] - p) ** 2 // p).sum(axis=0)
        for lang, found in sums.items():
            name, sources = groups[lang]
            for source, values in zip(sources, found):
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(sources)), pa.repeat(source, len(sources)),
                                                  pa.array(sources, pa.string()), pa.array(values)], ["lang", "source", "item", "value"])

    return terms.mapInArrow(compare, "lang string, source string, item string, value bigint")


def _used_more(terms: DataFrame, groups: Groups, totals: dict[int, np.ndarray]) -> DataFrame:
    """The terms that a source uses more than its language does, with their divergence."""
    shared = terms.sparkSession.sparkContext.broadcast((groups, totals))

    def compare(batches):
        groups, totals = shared.value
        for lang, rows, n in _by_source(batches, groups):
            whole = n.sum(axis=1)
            p, q = _shares(n + 1, totals[lang]), _shares(whole + 1, totals[lang, "all"])[:, None]
            row, source = np.nonzero((n > 0) & (p > q))
            name, sources = groups[lang]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(name, len(row)), pa.array(sources, pa.string()).take(pa.array(source)), rows.column("digest").take(pa.array(row)),
                 rows.column("own").take(pa.array(row)), pa.array(((p - q) ** 2 // q)[row, source])],
                ["lang", "source", "digest", "own", "value"])

    return terms.mapInArrow(compare, "lang string, source string, digest bigint, own string, value bigint")


def _texts(docs: DataFrame, bits: int) -> DataFrame:
    """(digest, term) for the terms of ``docs``, each at least once per task."""
    def find(batches):
        found: set[bytes] = set()

        def rows():
            terms = list(found)
            return pa.RecordBatch.from_arrays([pa.array(_digests(terms, bits)), pa.array([t.decode() for t in terms], pa.string())],
                                              ["digest", "term"])

        for batch in batches:
            for text in texts_of(batch.column("text")):
                found.update(text.encode().translate(_FOLD).split())
                if len(found) > _MOST:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(find, "digest bigint, term string")


def source_divergence(docs: DataFrame, least: int = 3, most: int = 200, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source", digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    A term is a run of letters, A-Z lower-cased, where every character beyond ASCII counts
    as a letter. A language keeps the terms in at least ``least`` of its documents. With one
    occurrence added to each, a term has probability p in a source and q in what it is
    compared with; the term's divergence is (p - q)^2 / q, both in billionths.

    Returns (lang, source, part, item, value, rank). Part ``pair`` ranks the other sources of
    the language by summed divergence. Part ``term`` lists up to ``most`` terms that the
    source uses more than its language does. Ties go to the smaller item.

    Null text, language and source count as empty strings; repeated rows are documents of
    their own. A source without terms is compared like any other, and a language without
    kept terms gives zeros. An empty table gives an empty result. Other columns are ignored.
    The names and sizes of the sources pass through the driver; the result has a row for
    every two of them.
    """
    docs = docs.select(*[F.coalesce(docs[name].cast("string"), F.lit("")).alias(alias)
                         for name, alias in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    found = defaultdict(list)
    for lang, source in docs.select("lang", "source").distinct().orderBy("lang", "source").toLocalIterator():
        found[lang].append(source)
    groups = list(found.items())

    terms = stored(_merge(_count(docs, groups, digest_bits, with_text=False), least), "kept-terms")
    texts = stored(_texts(docs, digest_bits).join(terms.select("digest").distinct(), "digest", "left_semi")
                   .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-texts")
    mixed = texts.where(F.col("term") != F.col("last")).select("digest")
    if not mixed.isEmpty():
        split = _count(docs, groups, digest_bits, with_text=True).join(mixed, "digest", "left_semi")
        terms = terms.join(mixed, "digest", "left_anti").unionByName(stored(_merge(split.select(*terms.columns), least), "split-terms"))

    kept = dict(terms.groupBy("lang").count().collect())
    totals: dict = {lang: np.full(len(groups[lang][1]), n, np.int64) for lang, n in kept.items()}
    for lang, source, n in (terms.select("lang", F.explode(F.arrays_zip("sources", "n")).alias("of")).groupBy("lang", "of.sources")
                            .agg(F.sum("of.n")).toLocalIterator()):
        totals[lang][source] += n
    totals.update({(lang, "all"): totals[lang].sum() - n * (len(totals[lang]) - 1) for lang, n in kept.items()})

    names = docs.sparkSession.createDataFrame([(lang, source) for lang, sources in groups for source in sources],
                                              "lang string, source string")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("bigint"))
             .unionByName(_compare_sources(terms, groups, totals)).where(F.col("source") != F.col("item"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    in_source = Window.partitionBy("lang", "source")
    used_more = (_used_more(terms, groups, totals)
                 .withColumn("place", F.rank().over(in_source.orderBy(F.desc("value")))).where(F.col("place") <= most)
                 .join(texts, "digest").select("lang", "source", F.coalesce("own", "term").alias("item"), "value"))

    order = F.row_number().over(in_source.orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", order).select(*columns)
            .unionByName(used_more.withColumn("part", F.lit("term")).withColumn("rank", order)
                         .where(F.col("rank") <= most).select(*columns)))
