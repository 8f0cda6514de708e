"""Text probabilities from a hashed maximum-entropy model with word classes.

The probability of a word is that of its class after the words before it, times its
share of the class after the same words. Classes hash a word's ending; two more stand
for the end of a text and for a word said again. The class model is a softmax over
hashed features: the word before, the word before that, and the classes of both. The
share within the class comes from counts of every pair of words that stand side by
side or one apart in the training texts, smoothed by the counts of single words.

1. Word counts over all training texts, combined inside each task.
2. Each task trains the class model on its own texts by gradient steps; the results
   are averaged, each feature by how often a task has seen it.
3. Texts are put into blocks. Each block names the distinct pairs and rare words in it
   by 64 bits and sends the names, dealt out by value, to where all blocks' counts of
   them are added up. Pairs with the same context and class have names side by side, so
   their total is known there too. The sums go back to the blocks, which then score
   their texts.
   Counts of frequent words, a table of bounded size, are at hand in every task.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.encoding import texts_of
from venuelens.llm.words import stored

CLASSES = 64
_END, _AGAIN = 0, 1
_CONTEXTS = 4096
#: Rows of the weight matrix: the word before, the one before it, both classes, and one for all tokens.
_ROWS = 3 * _CONTEXTS + 1
_BLOCK_ROWS = 1024
#: Frequent words whose counts every task has at hand.
FREQUENT = 200_000
_REMEMBERED = 700_000
_TOKENS_AT_ONCE = 8192
#: Tokens whose pairs are named together: the more, the fewer names are sent twice.
_BLOCK_TOKENS = 2_500_000
#: Bytes of text for each range of names that one task adds up at a time.
_RANGE_BYTES = 16 << 20
#: Low bits of a pair's name that tell words of one class after one context apart; the rest names both.
_WORD_BITS = np.uint64(24)
#: How many sightings of a context the estimate without it weighs as much as.
SMOOTHING = 200.0


def word_class(word: bytes) -> int:
    return 2 + crc32(word[-2:]) % (CLASSES - 2)


class WordCodes(dict):
    """Class of a word in the low 6 bits of its code, its rank among frequent words above.

    Codes of other words are negative and hold 57 bits of the word's hash instead.
    """

    def __init__(self, frequent: list[bytes]):
        super().__init__((w, word_class(w) | k << 6) for k, w in enumerate(frequent, 1))

    def __missing__(self, word: bytes) -> int:
        code = word_class(word) - (1 + (int.from_bytes(blake2b(word, digest_size=8).digest()) >> 7) << 6)
        if len(self) < FREQUENT + _REMEMBERED:
            self[word] = code
        return code


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


class Batch:
    """Consecutive texts as arrays with one entry per token, each text followed by its end."""

    def __init__(self, texts: list[list[bytes]], codes: WordCodes):
        sizes = np.array([len(t) + 1 for t in texts])
        self.last = np.cumsum(sizes) - 1
        self.first = self.last - sizes + 1
        code = np.zeros(sizes.sum(), np.int64)
        word = np.ones(len(code), bool)
        word[self.last] = False
        code[word] = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts)), np.int64, len(code) - len(texts))
        self.code = code
        self.rank = np.where(code > 0, code >> 6, 0)
        own = code & 63
        again = np.fromiter(chain.from_iterable(map(eq, t, chain((None,), t)) for t in texts), bool, len(code) - len(texts))
        self.klass = own.copy()
        self.klass[np.flatnonzero(word)[again]] = _AGAIN
        self.word = word
        # Frequent words are contexts of their own, others are known by their class.
        context = np.where((self.rank > 0) & (self.rank < _CONTEXTS - CLASSES), self.rank + CLASSES, own)
        before, earlier = self._moved(context, 1), self._moved(context, 2)
        pair = self._moved(self.klass, 1) * CLASSES + self._moved(self.klass, 2)
        self.features = np.stack([before, earlier + _CONTEXTS, pair + 2 * _CONTEXTS])

    def _moved(self, values: np.ndarray, by: int) -> np.ndarray:
        """What stands ``by`` tokens earlier in the same text, or the mark of an end."""
        out = np.zeros_like(values)
        out[by:] = values[:-by]
        for k in range(by):
            at = self.first + k
            out[at[at < len(out)]] = 0
        return out


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """For each token and class the sum of the features' weights, bounded so that its exponential is finite."""
    z = weights.take(features[0], axis=0)
    for row in features[1:]:
        z += weights.take(row, axis=0)
    z += weights[-1]
    return np.minimum(z, 60, out=z)


def log_probability(weights: np.ndarray, features: np.ndarray, klass: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each token's class."""
    z = _scores(weights, features)
    own = z[np.arange(len(klass)), klass]
    return own - np.log(np.einsum("ij->i", np.exp(z, out=z)))


def _sums(values: np.ndarray, order: np.ndarray, start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over runs of ``n`` places in ``order``, the longest run first.

    Runs are added up side by side, the few longest one by one.
    """
    out, less = values.take(order[start], axis=0), -n
    for k in range(1, n[0]):
        longer = np.searchsorted(less, -k)
        if longer <= 32:
            for i in range(longer):
                out[i] += np.add.reduce(values.take(order[start[i] + k:start[i] + n[i]], axis=0), axis=0)
            break
        out[:longer] += values.take(order[start[:longer] + k], axis=0)
    return out


def gradient_step(weights: np.ndarray, seen: np.ndarray, steps: np.ndarray, features: np.ndarray, klass: np.ndarray) -> None:
    """Move the weights of the features that occur towards the classes that followed them."""
    error = _scores(weights, features)
    np.exp(error, out=error)
    error /= -np.einsum("ij->i", error)[:, None]
    error[np.arange(len(klass)), klass] += 1
    for row in features:
        # Numbers of 16 bits are sorted in linear time.
        order = np.argsort(row.astype(np.uint16), kind="stable")
        start = np.flatnonzero(np.diff(row[order], prepend=-1))
        n = np.diff(start, append=len(order))
        longest = np.argsort(-n, kind="stable")
        start, n = start[longest], n[longest]
        rows = row[order[start]]
        steps[rows] += 1
        rate = 2.0 / (np.sqrt(steps[rows]) * (n + 4))
        weights[rows] += _sums(error, order, start, n) * rate[:, None].astype(np.float32)
        seen[rows] += n
    steps[-1] += 1
    weights[-1] += error.mean(axis=0) * 2.0 / np.sqrt(steps[-1])
    seen[-1] += len(klass)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers spread evenly, different ones staying different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def counted_names(code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places of words not said again, places of rare words, names of what is counted for them).

    ``code`` holds whole texts, each followed by 0. The names are, for all words not
    said again, those of the pair with the word before, then those of the pair with the
    word before that; then those of the rare words.
    """
    before, earlier = np.zeros_like(code), np.zeros_like(code)
    before[1:], earlier[2:] = code[:-1], code[:-2]
    earlier[before == 0] = 0
    fresh, rare = np.flatnonzero((code != 0) & (code != before)), np.flatnonzero(code < 0)
    own = code[fresh].view(np.uint64)
    word = _mixed(own) >> (np.uint64(64) - _WORD_BITS)
    names = []
    for salt, context in ((0x9E3779B97F4A7C15, before), (0x3C6EF372FE94F82A, earlier)):
        context = _mixed(_mixed(context[fresh].view(np.uint64) + np.uint64(salt)) + (own & np.uint64(63)))
        names.append(context >> _WORD_BITS << _WORD_BITS | word)
    return fresh, rare, np.concatenate([*names, _mixed(code[rare].view(np.uint64))])


def _contexts(names: np.ndarray) -> np.ndarray:
    """Where each context and class begins in sorted names."""
    return np.flatnonzero(np.diff(names >> _WORD_BITS, prepend=~np.uint64(0)))


def _places(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names in order, and the place of each name among them.

    Like numpy's ``unique`` with less memory at its peak.
    """
    order = np.argsort(names)
    names = names[order]
    first = np.ones(len(names), bool)
    first[1:] = names[1:] != names[:-1]
    place = np.empty(len(names), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - 1
    return names[first], place


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their first bytes together, then their second and so on."""
    return len(values).to_bytes(8) + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(raw: bytes, kind=np.int64) -> np.ndarray:
    n = int.from_bytes(raw[:8])
    plain = pa.decompress(raw[8:], 8 * n, "zstd")
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, n).T).view(kind).ravel()


def packed_codes(code: np.ndarray, ranked: np.ndarray) -> tuple[bytes, bytes]:
    """(words, rare): codes as small numbers, and the distinct codes of rare words.

    A frequent word's number is its rank, as ``ranked`` holds its code there. Rare words
    are numbered after those, so that each of their long codes is sent once.
    """
    rare = code < 0
    kinds, place = np.unique(code[rare], return_inverse=True)
    number = code >> 6
    number[rare] = len(ranked) + place
    return _packed(number), _packed(np.diff(kinds, prepend=np.int64(0)))


def unpacked_codes(words: bytes, rare: bytes, ranked: np.ndarray) -> np.ndarray:
    return np.concatenate([ranked, np.cumsum(_unpacked(rare))])[_unpacked(words)]


def _add_up(table: pa.Table) -> pa.Table:
    """Replace each block's own counts of a range of names by those of all blocks, and add the totals of their contexts."""
    asks = [k for k, names in enumerate(table.column("names")) if names.is_valid]
    names = [np.cumsum(_unpacked(table.column("names")[k].as_py(), np.uint64), dtype=np.uint64) for k in asks]
    counts, totals = table.column("counts").to_pylist(), [None] * len(table)
    if asks:
        own = np.concatenate([_unpacked(counts[k]) if counts[k] is not None else np.zeros(len(n), np.int64) for k, n in zip(asks, names)])
        kinds, place = _places(np.concatenate(names))
        found = np.bincount(place, own, len(kinds)).astype(np.int64)
        start = _contexts(kinds)
        total = np.repeat(np.add.reduceat(found, start), np.diff(start, append=len(kinds))) if len(kinds) else found
        for k, part, at in zip(asks, names, np.split(place, np.cumsum([len(n) for n in names])[:-1])):
            counts[k], totals[k] = _packed(found[at]), _packed(total[at[_contexts(part)]])
    for name, values in (("names", [None] * len(table)), ("counts", counts), ("totals", totals)):
        at = table.schema.get_field_index(name)
        table = table.set_column(at, table.schema.field(at), pa.array(values, table.schema.field(at).type))
    return table


def _grouped(texts, most: int):
    """Lists of whole texts with about ``most`` tokens together."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text[-1]) + 1
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


def _count(texts: DataFrame) -> DataFrame:
    """(word, class, n) over ``texts``; the end of a text is the word null."""

    def partial(found: Counter, ends: int):
        words = [*found, None]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([*found.values(), ends], pa.int64())], ["word", "n"])

    def count(batches):
        found, ends = Counter(), 0
        for batch in batches:
            for text in texts_of(batch.column("text")):
                found.update(tokens(text))
                ends += 1
                if len(found) > _REMEMBERED:
                    yield partial(found, ends)
                    found, ends = Counter(), 0
        if ends:
            yield partial(found, ends)

    # The class follows from the word, so it is not shuffled with it.
    ending = F.crc32(F.substring("word", -2, 2)) % (CLASSES - 2) + 2
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).select(
        "word", F.coalesce(ending, F.lit(_END)).cast("int").alias("class"), "n")


def _frequent(counts: DataFrame) -> list:
    """The rows of the commonest words, most frequent first and at most ``FREQUENT``.

    Counts are put into classes of nearly equal numbers, a few hundred in all, and as
    many classes taken from the top as fit.
    """
    words = counts.where("word is not null").withColumn("size", F.floor(16 * F.log2("n")))
    cut, total = None, 0
    for r in words.groupBy("size").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("size")).collect():
        total += r.words
        if total > FREQUENT:
            break
        cut = r["size"]
    found = words.where(F.col("size") >= cut).collect() if cut is not None else []
    return sorted(found, key=lambda r: (-r.n, bytes(r.word)))


def _train(texts: DataFrame, frequent) -> np.ndarray:
    """The class model's weights, averaged over tasks."""

    def learn(batches):
        codes = WordCodes(frequent.value)
        weights, seen, steps = np.zeros((_ROWS, CLASSES), np.float32), np.zeros(_ROWS, np.float32), np.zeros(_ROWS)
        for some in _grouped(((tokens(t),) for b in batches for t in texts_of(b.column("text"))), _TOKENS_AT_ONCE):
            batch = Batch([t for t, in some], codes)
            for at in range(0, len(batch.klass), _TOKENS_AT_ONCE):
                gradient_step(weights, seen, steps, batch.features[:, at:at + _TOKENS_AT_ONCE], batch.klass[at:at + _TOKENS_AT_ONCE])
        if seen[-1]:
            total = np.hstack([weights * seen[:, None], seen[:, None]])
            for block, k in enumerate(range(0, _ROWS, _BLOCK_ROWS)):
                yield part(block, TaskContext.get().partitionId() % 16, total[k:k + _BLOCK_ROWS])

    def part(block: int, salt: int, total: np.ndarray) -> pa.RecordBatch:
        """A block of sums without the rows of features that never occurred."""
        rows = np.flatnonzero(total[:, -1]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([salt], pa.int32()), pa.array([rows.tobytes()], pa.binary()),
             pa.array([total[rows].tobytes()], pa.binary())], ["block", "salt", "rows", "total"])

    def put(out: np.ndarray, rows: bytes, total: bytes) -> None:
        out[np.frombuffer(rows, np.int32)] += np.frombuffer(total, np.float32).reshape(-1, CLASSES + 1)

    def add(table: pa.Table) -> pa.Table:
        out = np.zeros((_BLOCK_ROWS, CLASSES + 1), np.float32)
        for rows, total in zip(table.column("rows"), table.column("total")):
            put(out, rows.as_py(), total.as_py())
        return pa.Table.from_batches([part(table.column("block")[0].as_py(), table.column("salt")[0].as_py(), out)])

    schema = "block int, salt int, rows binary, total binary"
    summed = texts.mapInArrow(learn, schema).groupBy("block", "salt").applyInArrow(add, schema)
    total = np.zeros((_ROWS, CLASSES + 1), np.float32)
    for r in summed.groupBy("block").applyInArrow(add, schema).collect():
        put(total[r.block * _BLOCK_ROWS:], r.rows, r.total)
    return total[:, :-1] / np.maximum(total[:, -1:], 1)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text of ``docs``, learned from those not ``held_out``.

    Returns (``id_col``, held_out, n_tokens, n_known, train_tokens, base_score, score):
    n_known counts tokens that occur in training texts, train_tokens all tokens of
    those, and base_score is the text's log10 probability by smoothed word counts alone.

    Tokens are words and one end per text, so a null or empty text has one token. A
    null ``held_out`` counts as false. Repeated rows count and score one by one.
    Without training texts every probability of a word is even. An empty table gives
    an empty result. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = stored(_count(training), "language_model")
    sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect()
    n_all, kinds = sum(r.n for r in sums), sum(r.kinds for r in sums)
    ends = next((r.n for r in sums if r["class"] == _END), 0)
    share = np.full(CLASSES, np.log10(0.5))
    for r in sums:
        share[r["class"]] = np.log10(r.n + 0.5 * (r.kinds + 1))
    share[[_END, _AGAIN]] = 0.0
    even = float(np.log10(n_all + 0.5 * (kinds + 1)))
    end_value = float(np.log10(ends + 0.5))
    common = _frequent(counts)
    frequent = context.broadcast([bytes(r.word) for r in common])
    known = context.broadcast(np.array([0.5, *(r.n + 0.5 for r in common)]))
    ranked = context.broadcast(np.array([0, *(r["class"] | k << 6 for k, r in enumerate(common, 1))], np.int64))
    weights = context.broadcast(_train(training, frequent))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    bits = max(4, (size // _RANGE_BYTES).bit_length())
    limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    kind = rows.schema["id"].dataType.simpleString()

    def block(number: int, held: bool, some: list, id_type: pa.DataType) -> pa.RecordBatch:
        """The texts of a block in one row, and a row for each range of names in it."""
        ids, sizes, fit, code = zip(*some)
        code = np.concatenate(code)
        names, found = np.unique(counted_names(code)[2], return_counts=True)
        cuts = np.searchsorted(names, limits)
        words, rare = packed_codes(code, ranked.value)
        none = [None] * (len(cuts) + 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([number] * (len(none) + 1), pa.int64()), pa.array([*range(len(none)), (number + (number >> 33)) % len(none)], pa.int32()),
             pa.array([*(_packed(np.diff(n, prepend=np.uint64(0))) for n in np.split(names, cuts)), None], pa.binary()),
             pa.array([*(none if held else map(_packed, np.split(found, cuts))), None], pa.binary()),
             pa.array([*none, None], pa.binary()),
             pa.array([*none, held], pa.bool_()), pa.array([*none, list(chain.from_iterable(ids))], pa.list_(id_type)),
             pa.array([*none, np.concatenate(sizes).tobytes()], pa.binary()), pa.array([*none, np.concatenate(fit).tobytes()], pa.binary()),
             pa.array([*none, words], pa.binary()), pa.array([*none, rare], pa.binary())],
            ["block", "range", "names", "counts", "totals", "held_out", "ids", "sizes", "fit", "words", "rare"])

    def read(batches):
        codes, number = WordCodes(frequent.value), TaskContext.get().partitionId() << 33
        waiting, id_type = {False: [], True: []}, None
        for arrow in batches:
            id_type = arrow.schema.field("id").type
            table = zip(arrow.column("id").to_pylist(), arrow.column("held_out").to_pylist(), map(tokens, texts_of(arrow.column("text"))))
            for some in _grouped(table, 8 * _TOKENS_AT_ONCE):
                batch = Batch([t for _, _, t in some], codes)
                fit = np.concatenate([
                    log_probability(weights.value, batch.features[:, at:at + _TOKENS_AT_ONCE], batch.klass[at:at + _TOKENS_AT_ONCE])
                    for at in range(0, len(batch.klass), _TOKENS_AT_ONCE)]).astype(np.float64) / np.log(10)
                sizes, fit, out = batch.last - batch.first + 1, np.add.reduceat(fit, batch.first), np.array([h for _, h, _ in some])
                for held, wait in waiting.items():
                    if (these := out == held).any():
                        wait.append(([i for i, h, _ in some if h == held], sizes[these], fit[these], batch.code[np.repeat(these, sizes)]))
                    if sum(len(w[-1]) for w in wait) >= _BLOCK_TOKENS:
                        yield block(number, held, wait, id_type)
                        number += 1
                        wait.clear()
        for held, wait in waiting.items():
            if wait:
                yield block(number, held, wait, id_type)
                number += 1

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("range")
        texts = next(k for k, words in enumerate(table.column("words")) if words.is_valid)
        ids, held, sizes, fit, words, rare = (table.column(c)[texts] for c in ("ids", "held_out", "sizes", "fit", "words", "rare"))
        sizes, fit = np.frombuffer(sizes.as_py(), np.int64), np.frombuffer(fit.as_py())
        code = unpacked_codes(words.as_py(), rare.as_py(), ranked.value)
        fresh, rare, names = counted_names(code)
        names, place = _places(names)
        found, total = (np.concatenate([_unpacked(c.as_py()) for c in table.column(sums) if c.is_valid]) for sums in ("counts", "totals"))
        total = np.repeat(total, np.diff(_contexts(names), append=len(names)))
        count = known.value[np.where(code > 0, code >> 6, 0)]
        count[rare] += found[place[2 * len(fresh):]]
        within = count[fresh] / 10 ** share[code[fresh] & 63]
        beside, apart = place[:2 * len(fresh)].reshape(2, -1)
        for pair in (apart, beside):
            within = (found[pair] + SMOOTHING * within) / (total[pair] + SMOOTHING)
        value = np.zeros(len(code))
        value[fresh] = np.log10(within)
        word, start = code != 0, np.cumsum(sizes) - sizes
        return pa.table({
            id_col: ids.values, "held_out": pa.array([held.as_py()] * len(sizes), pa.bool_()), "n_tokens": sizes,
            "n_known": np.add.reduceat((word & (count > 0.5)).astype(np.int64), start) + int(ends > 0),
            "train_tokens": np.full(len(sizes), n_all, np.int64),
            "base_score": np.add.reduceat(np.where(word, np.log10(count), end_value), start) - sizes * even,
            "score": fit + np.add.reduceat(value, start)})

    blocks = rows.mapInArrow(read, schema := f"block long, range int, names binary, counts binary, totals binary, held_out boolean, ids array<{kind}>, "
                                             "sizes binary, fit binary, words binary, rare binary")
    return blocks.groupBy("range").applyInArrow(_add_up, schema).groupBy("block").applyInArrow(
        score, f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
