"""Near-duplicate groups by SimHash fingerprints and bit-sliced comparison.

A fingerprint has 64 bits, each the majority vote of a document's shingle hashes.
Two fingerprints link when at most ``radius`` bits differ, and linked documents
form groups.

Equal fingerprints are joined first, so copies are compared once. Fingerprints
are then cut into ``radius + 2`` blocks of bits. Linked ones agree in at least
two whole blocks, so only those that share two blocks meet. A crowded meeting
place is dealt out as pairs of tiles, which bounds the work of any one task.

Where they meet, fingerprints are stored as 64 bit planes. One pass over the
planes compares each fingerprint with the one ``shift`` places behind it, 64
pairs to a machine word, and carry-save counters keep the distances. Words whose
pairs all exceed the radius are dropped on the way. Only links that connect two
groups for the first time are kept, never all pairs of a group.
"""

from __future__ import annotations

from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.components import components
from venuelens.llm.encoding import texts_of
from venuelens.llm.words import stored

_SHINGLES_AT_ONCE = 100_000
_ROWS_AT_ONCE = 200_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of ``text``: lower-cased A-Z, words between ASCII white space.

    A text of fewer words than a shingle is one shingle; one of no words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle, len(words))
    starts = [0, *ends[:len(words) - size]]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        some = starts[at:at + _SHINGLES_AT_ONCE]
        parts = [line[a:b - 1] for a, b in zip(some, ends[at + size - 1:])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), "<u8", len(parts))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, bits) of every row; a null text counts as empty."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def hashed(batches):
        for batch in batches:
            values = [fingerprint(text, shingle) for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "bits"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit b of every value, packed 64 to a word, as row b; one spare word ends each row."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, (len(values) // 64 + 2) * 64), np.uint8)
    padded[:, :len(values)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _shifted(planes: np.ndarray, shift: int) -> np.ndarray:
    """Every lane replaced by the one ``shift`` lanes behind it."""
    words, bits = divmod(shift, 64)
    out = np.zeros_like(planes)
    width = planes.shape[1] - words
    if width > 0:
        out[:, :width] = planes[:, words:] >> np.uint64(bits)
        if bits:
            out[:, :width - 1] |= planes[:, words + 1:] << np.uint64(64 - bits)
    return out


def _close(planes: np.ndarray, behind: np.ndarray, same: np.ndarray, radius: int) -> np.ndarray:
    """Lanes of ``same`` at which the two differ in at most ``radius`` bits, as positions."""
    at = np.flatnonzero(same)
    alive = same[at]
    counters = [np.zeros_like(alive) for _ in range(radius.bit_length())]
    start = counters  # the distance so far, least significant bit first
    over = np.zeros_like(alive)
    for low in range(0, 64, 16):
        for b in range(low, low + 16):
            carry = planes[b, at] ^ behind[b, at]
            for k, counter in enumerate(start):
                start[k], carry = counter ^ carry, counter & carry
            over |= carry
        exceeded = over | _greater(start, radius)
        if low < 48:
            keep = np.flatnonzero(alive & ~exceeded)
            at, alive, over, start = at[keep], alive[keep], over[keep], [c[keep] for c in start]
        else:
            alive = alive & ~exceeded
    lanes = np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, lane = np.nonzero(lanes)
    return at[word] * 64 + lane


def _greater(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count exceeds ``radius``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above, equal = above | equal & counters[k], equal & ~counters[k]
    return above


def linking_pairs(values: np.ndarray, runs: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``values`` at most ``radius`` bits apart within each run.

    Equal numbers in ``runs`` lie together. The links form a forest with the same
    connected groups as all close pairs would.
    """
    parent = np.arange(len(values))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    found_a, found_b = [], []
    live, label, shift, planes, rebuilt = np.arange(len(values)), parent.copy(), 0, None, 0
    while True:
        shift += 1
        if planes is None or shift >= 1.25 * rebuilt:
            _, start, size = np.unique(runs[live], return_index=True, return_counts=True)
            joined = np.maximum.reduceat(label[live], start) == np.minimum.reduceat(label[live], start) if len(live) else []
            live = live[np.repeat((size > shift) & ~np.asarray(joined, bool), size)]
            if not len(live):
                break
            planes, rebuilt = _planes(values[live]), shift
            own = runs[live]
        same = np.zeros(planes.shape[1] * 64, np.uint8)
        if shift >= len(own):
            planes = None
            continue
        same[:len(own) - shift] = own[:-shift] == own[shift:]
        near = _close(planes, _shifted(planes, shift), np.packbits(same, bitorder="little").view("<u8"), radius)
        a, b = live[near], live[near + shift]
        new = label[a] != label[b]
        for x, y in zip(a[new].tolist(), b[new].tolist()):
            p, q = root(x), root(y)
            if p != q:
                parent[max(p, q)] = min(p, q)
                found_a.append(x)
                found_b.append(y)
        if new.any():
            label = parent.copy()
            while (label != (label := label[label])).any():
                pass
    return values[np.array(found_a, np.int64)], values[np.array(found_b, np.int64)]


def _block_masks(radius: int) -> list[int]:
    """Masks of every two of ``radius + 2`` blocks that divide 64 bits."""
    cuts = [64 * k // (radius + 2) for k in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(blocks, 2))]
    return signed


def links(distinct: DataFrame, radius: int, tile: int = 4096) -> DataFrame:
    """Links (a, b) connecting all of ``distinct(bits)`` that lie within ``radius`` bits."""
    places = F.array(*[F.struct(F.lit(k).alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
                       for k, m in enumerate(_block_masks(radius))])
    met = distinct.select("bits", F.explode(places).alias("place")).select("bits", "place.pair", "place.shared")
    crowded = (met.groupBy("pair", "shared").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile)
               .select("pair", "shared", F.ceil(F.col("n") / tile).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int")
    dealt = (met.join(crowded, ["pair", "shared"], "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("pair", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "bits"))
    place = ["pair", "shared", "low", "high"]

    def compare(batches):
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= _ROWS_AT_ONCE:
                table = pa.Table.from_batches(held).combine_chunks()
                runs = _runs(table, place)
                last = int(np.searchsorted(runs, runs[-1]))
                yield from _compared(table.slice(0, last), runs[:last], radius)
                held, rows = table.slice(last).to_batches(), len(runs) - last
        if rows:
            table = pa.Table.from_batches(held).combine_chunks()
            yield from _compared(table, _runs(table, place), radius)

    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "a long, b long")


def _runs(table: pa.Table, place: list[str]) -> np.ndarray:
    """A number for each row that rises where any of the columns ``place`` changes."""
    changed = np.zeros(table.num_rows, bool)
    for name in place:
        column = table.column(name).to_numpy()
        changed[1:] |= column[1:] != column[:-1]
    return np.cumsum(changed)


def _compared(table: pa.Table, runs: np.ndarray, radius: int):
    if table.num_rows:
        values = table.column("bits").to_numpy().view(np.uint64)
        a, b = linking_pairs(values, runs, radius)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(id, bits) of the documents, and (bits, root, component_id) of the fingerprints."""
    hashed = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    distinct = hashed.groupBy("bits").agg(F.min("id").alias("first_id"))
    joined = components(links(distinct.select("bits"), radius))
    rooted = distinct.join(joined, distinct["bits"] == joined["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed, rooted.join(least, "root").select("bits", "root", "component_id")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, radius: int = 3) -> DataFrame:
    """(``id_col``, fingerprint, component_id) of every row of ``docs``.

    The fingerprint is written as 16 hexadecimal digits. component_id is the
    smallest id that can be reached over links, the row's own included; null ids
    are passed over. Texts without words, null ones among them, have fingerprint
    zero and link like any other. An empty table gives an empty result.
    """
    hashed, groups = _grouped(docs, id_col, text_col, shingle, radius)
    return hashed.join(groups, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: the one with the smallest id.

    A row without an id stays only where its whole group has none. Of several rows
    with the id that stays, one is kept in each group.
    """
    hashed, groups = _grouped(docs, id_col, text_col, shingle, radius)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row, docs[id_col].alias("id"), docs[text_col].alias("text"))
    stay = (rows.where("id is not null").select("row", "id")
            .join(groups.select(F.col("component_id").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"]).select("row"))
    # An id names its group unless it is null or unlike texts share it; then the text must.
    unclear = (hashed.groupBy("id").agg(F.min("bits").alias("least"), F.max("bits").alias("most"))
               .where("id is null or least <> most").select(F.col("id").alias("unclear")))
    if unclear.isEmpty():
        return stay.select("row.*")
    named = F.col("row").getField(id_col)
    unnamed = fingerprints(rows.join(unclear, F.col("id").eqNullSafe(F.col("unclear")), "left_semi").select(
        F.col("row").alias("id"), "text"), "id", "text", shingle).withColumnRenamed("id", "row")
    rest = unnamed.join(groups, "bits").where(named.eqNullSafe(F.col("component_id"))).dropDuplicates(["root"]).select("row")
    return stay.join(unclear, named == F.col("unclear"), "left_anti").unionByName(rest).select("row.*")
