"""Removal of long passages that occur more than once, by recompression.

Text is rewritten in rounds that replace pairs of neighbouring symbols by one. Which
pairs, and what they are called, follows from the symbols alone, so every task gives
equal passages the same names without a shared dictionary: they differ at most in
the symbols at their ends. After ``rounds`` rounds any two equal windows still have a
whole symbol in common near their middle. Runs of one symbol hold no pair and stay.

1. Symbols that occur once anywhere rule out all windows around them.
2. The remaining windows are named by all of their words, and those names compared.

Both steps ask which of many 64-bit names occur twice. Names travel in sorted slices,
one per block of documents and range of names, and the answer is one bit for each; a
name that is common within a block is sent once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.encoding import texts_of
from venuelens.llm.words import stored

#: Bytes of text in a block, unless one document has more.
_BLOCK = 8_000_000
#: Names that one task compares at a time, on average.
_NAMES_AT_ONCE = 4_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def rounds_for(window: int) -> int:
    """Rounds after which equal windows still share a symbol: each end loses less than 2^rounds words."""
    rounds = 0
    while 2 * ((1 << rounds + 1) - 1) < window:
        rounds += 1
    return rounds


class Words:
    """The words of a block of texts, one after the other."""

    def __init__(self, texts: list[str]):
        self.split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
        self.sizes = np.array([len(w) for w in self.split], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.names = np.concatenate([np.fromiter(map(xxhash.xxh3_64_intdigest, w), np.uint64, len(w))
                                     for w in self.split] or [np.zeros(0, np.uint64)])
        self.text = np.repeat(np.arange(len(texts)), self.sizes)

    def starts(self, window: int) -> np.ndarray:
        """Words at which a window begins that lies within one text."""
        return np.flatnonzero(np.repeat(self.ends, self.sizes) - np.arange(len(self.names)) >= window)

    def symbols(self, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Names and lengths of the symbols left after ``rounds`` rounds."""
        names, lengths, text = self.names, np.ones(len(self.names), np.int64), self.text
        for k in range(rounds):
            left = _mixed(names + np.uint64(k)) & np.uint64(1) == 0
            pair = np.zeros(len(names), bool)
            pair[:-1] = left[:-1] & ~left[1:] & (text[:-1] == text[1:])
            first = np.flatnonzero(pair)
            names, lengths = names.copy(), lengths.copy()
            names[first] = _mixed(names[first] * _ODD + names[first + 1] + np.uint64(k + 1))
            lengths[first] += lengths[first + 1]
            stay = np.ones(len(names), bool)
            stay[first + 1] = False
            names, lengths, text = names[stay], lengths[stay], text[stay]
        return names, lengths

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window starts, the symbol that stands for each, the symbols' names).

        It is the longest of those that reach into the words no end can affect.
        """
        rounds, starts = rounds_for(window), self.starts(window)
        names, lengths = self.symbols(rounds)
        symbol = np.repeat(np.arange(len(names)), lengths)
        margin = (1 << rounds) - 1
        best = symbol[starts + margin]
        for at in range(margin + 1, window - margin):
            other = symbol[starts + at]
            best = np.where(lengths[other] > lengths[best], other, best)
        return starts, best, names

    def windows(self, starts: np.ndarray, window: int) -> np.ndarray:
        """A name for all words of each window."""
        total = np.zeros(len(starts), np.uint64)
        for at in range(window):
            total = total * _ODD + self.names[starts + at]
        return _mixed(total)


def _twice(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct names in order, whether each occurs twice here, the place of each given name)."""
    distinct, place, n = np.unique(names, return_inverse=True, return_counts=True)
    return distinct, n > 1, place


def _repeated(sent: DataFrame, parts: int) -> DataFrame:
    """(block, answers): for every name of a block whether another has it too.

    ``sent(part, block, names, known)`` holds sorted distinct names; known has a bit
    for those that the block itself repeats.
    """

    def compare(table: pa.Table) -> pa.Table:
        slices = [np.frombuffer(n.as_py(), np.uint64) for n in table.column("names")]
        distinct, twice, place = _twice(np.concatenate(slices))
        answers = np.split(twice[place], np.cumsum([len(s) for s in slices])[:-1])
        return pa.table({"part": table.column("part"), "block": table.column("block"),
                         "answers": pa.array([np.packbits(a).tobytes() for a in answers], pa.binary())})

    compared = sent.repartition(parts, "part").groupBy("part").applyInArrow(compare, "part int, block long, answers binary")
    return compared.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "answers"))).alias("answers"))


def _slices(names: np.ndarray, block: int, parts: int) -> pa.RecordBatch:
    """Sorted distinct names of a block, cut into ``parts`` equal ranges of values."""
    edges = np.searchsorted(names, _edges(parts))
    cut = [s.tobytes() for s in np.split(names, edges)]
    full = [k for k, s in enumerate(cut) if s]
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([block] * len(full), pa.int64()),
         pa.array([cut[k] for k in full], pa.binary())], ["part", "block", "names"])


def _edges(parts: int) -> np.ndarray:
    return np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)


def _answered(names: np.ndarray, answers: list | None, parts: int) -> np.ndarray:
    """The answers to a block's sorted distinct names, put together again."""
    sizes = np.diff(np.concatenate([[0], np.searchsorted(names, _edges(parts)), [len(names)]]))
    bits = [np.unpackbits(np.frombuffer(a["answers"], np.uint8), count=sizes[a["part"]]) for a in answers or []]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def _packed(ids: list, texts: list[str], id_type: pa.DataType) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(texts, pa.string())], ["id", "text"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def _blocks(docs: DataFrame) -> DataFrame:
    """(block, docs, windows): the documents in compressed blocks, as Spark would move them often."""

    def gather(batches):
        number, ids, texts, size, id_type = TaskContext.get().partitionId() << 32, [], [], 0, None

        def block():
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([_packed(ids, texts, id_type)], pa.binary()),
                 pa.array([size], pa.int64())], ["block", "docs", "size"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for id_, text in zip(batch.column("id").to_pylist(), texts_of(batch.column("text"))):
                ids.append(id_)
                texts.append(text)
                size += len(text)
                if size >= _BLOCK:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block()

    return docs.mapInArrow(gather, "block long, docs binary, size long")


def drop_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of any window that begins in more than one place.

    Returns (``id_col``, n_words, n_removed, text), one row per row of ``docs``; the
    kept words are joined by single spaces. Words are what lies between ASCII white
    space, compared as they are; windows lie within one text and are judged on the
    input. Nothing stays of a passage that is repeated, its first occurrence
    included. Null texts have no words; repeated rows repeat each other's text; an
    empty table gives an empty result. Other columns are ignored.

    ``window`` must be at least 3. Windows are told apart by 64-bit names.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    blocks = stored(_blocks(rows), "repeats")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-size // (6 * _NAMES_AT_ONCE)), min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // 1_000_000))
    asked = "part int, block long, names binary"

    def symbols(batches):
        for batch in batches:
            for number, packed in zip(batch.column("block").to_pylist(), batch.column("docs")):
                _, anchor, names = Words(_unpacked(packed.as_py())["text"].to_pylist()).anchors(window)
                yield _slices(_twice(names[np.unique(anchor)])[0], number, parts)

    def candidates(words: Words, answers: list | None) -> np.ndarray:
        """Starts of the windows whose symbol occurs again."""
        starts, anchor, names = words.anchors(window)
        used, place = np.unique(anchor, return_inverse=True)
        distinct, twice, name = _twice(names[used])
        return starts[(twice | _answered(distinct, answers, parts))[name][place]]

    def windows(batches):
        for batch in batches:
            for r in batch.to_pylist():
                words = Words(_unpacked(r["docs"])["text"].to_pylist())
                yield _slices(_twice(words.windows(candidates(words, r["symbols"]), window))[0], r["block"], parts)

    def cleaned(batches):
        for batch in batches:
            for r in batch.to_pylist():
                table = _unpacked(r["docs"])
                words = Words(table["text"].to_pylist())
                starts = candidates(words, r["symbols"])
                distinct, twice, place = _twice(words.windows(starts, window))
                hit = starts[(twice | _answered(distinct, r["windows"], parts))[place]]
                change = np.zeros(len(words.names) + 1, np.int64)
                change[hit] += 1
                np.subtract.at(change, hit + window, 1)
                keep = np.cumsum(change[:-1]) == 0
                kept = [b" ".join([w for w, k in zip(part, stay) if k] if not stay.all() else part).decode("utf-8", "surrogatepass")
                        for part, stay in zip(words.split, np.split(keep, words.ends[:-1]))]
                removed = words.sizes - np.array([s.sum() for s in np.split(keep, words.ends[:-1])], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [table["id"].combine_chunks(), pa.array(words.sizes), pa.array(removed), pa.array(kept, pa.string())],
                    ["id", "n_words", "n_removed", "text"])

    shared = stored(_repeated(blocks.mapInArrow(symbols, asked), parts), "repeats").withColumnRenamed("answers", "symbols")
    narrowed = blocks.select("block", "docs").join(shared, "block", "left")
    again = _repeated(narrowed.mapInArrow(windows, asked), parts).withColumnRenamed("answers", "windows")
    return (narrowed.join(again, "block", "left").select("block", "docs", "symbols", "windows")
            .mapInArrow(cleaned, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col))
