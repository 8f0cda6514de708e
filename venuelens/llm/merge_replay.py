"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

The words of a block of texts are laid out as one row of byte tokens. An inverted index
leads from each merge to the positions where its two parts stand side by side. The merges
are then applied in the order of their ranks, each at all its positions, and only the
neighbours of a merged pair are looked up anew. A merge that makes an earlier one possible
again, as some vocabularies have it, is followed by that one before its word goes on.

The ids equal those of encoding every match of the split pattern by itself. Workers
remember the ids of pieces of text up to a fixed number; forgetting them costs only time.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from venuelens.llm.encoding import texts_of

#: How texts are split before merging: contractions, letters, digits, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose new words are merged together.
_BLOCK = 4_000_000
#: Remembered pieces and words of each worker, and the longest that are kept, in characters.
_MOST, _LONGEST = 250_000, 64


def read_ranks(path: str) -> bytes:
    """A rank file as it is: one base64 token and its rank in each line, a few MB at most."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


def decode(ids: bytes, ranks: bytes) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(_tokens(ranks).__getitem__, np.frombuffer(ids, "<u4").tolist()))


class MergeReplay:
    """A vocabulary, and the replay of its merges."""

    def __init__(self, ranks: bytes):
        rank_of = {token: rank for rank, token in _tokens(ranks).items()}
        self.none = max(rank_of.values()) + 1  # stands between words and where a token was merged away
        pairs = np.array(sorted(
            (rank_of[token[:i]] * (self.none + 1) + rank_of[token[i:]], rank)
            for token, rank in rank_of.items() for i in range(1, len(token))
            if token[:i] in rank_of and token[i:] in rank_of), np.int64).reshape(-1, 2)
        self.pairs, self.merged = np.append(pairs[:, 0], (self.none + 1) ** 2), np.append(pairs[:, 1], self.none)
        parts = np.concatenate([pairs[:, 0] // (self.none + 1), pairs[:, 0] % (self.none + 1)])
        #: Tokens that can make an earlier merge possible again.
        self.reviving = set(parts[parts > np.tile(pairs[:, 1], 2)].tolist())
        self.bytes = np.array([rank_of[bytes([b])] for b in range(256)], np.int64)

    def _merges(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """What each two tokens merge to."""
        keys = first * (self.none + 1) + second
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], self.none)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit numbers."""
        if not words:
            return []
        tokens = self.bytes[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        tokens[ends] = self.none
        self._replay(tokens)
        left = tokens != self.none
        flat, counts = tokens[left].astype("<u4").tobytes(), np.cumsum(left)[ends] * 4
        return [flat[a:b] for a, b in zip([0, *counts[:-1].tolist()], counts.tolist())]

    def _replay(self, tokens: np.ndarray) -> None:
        """Apply all merges to ``tokens``, leaving each merged token at its first place."""
        after, before = np.arange(1, len(tokens) + 1, dtype=np.int32), np.arange(-1, len(tokens) - 1, dtype=np.int32)
        ends = np.flatnonzero(tokens == self.none)
        index: dict[int, list[np.ndarray]] = {}
        todo: list[int] = []

        def note(merges: np.ndarray, places: np.ndarray) -> None:
            some = np.flatnonzero(merges != self.none)
            if len(some) > 1:
                some = some[np.argsort(merges[some], kind="stable")]
            merges, places = merges[some], places[some]
            starts = [0, *(np.flatnonzero(merges[1:] != merges[:-1]) + 1).tolist(), len(merges)]
            for merge, a, b in zip(merges[starts[:-1]].tolist() if len(merges) else (), starts, starts[1:]):
                if merge in index:
                    index[merge].append(places[a:b])
                else:
                    index[merge] = [places[a:b]]
                    heapq.heappush(todo, merge)

        note(self._merges(tokens[:-1], tokens[1:]), np.arange(len(tokens) - 1, dtype=np.int32))
        while todo:
            rank = heapq.heappop(todo)
            found = np.unique(np.concatenate(index.pop(rank)))
            found = found[self._merges(tokens[found], tokens[after[found]]) == rank]
            # Where each pair overlaps the next, as in a row of equal letters, every second one is merged.
            number, overlap = np.arange(len(found)), np.append(False, found[1:] == after[found[:-1]])[:len(found)]
            places = found[(number - np.maximum.accumulate(np.where(overlap, 0, number))) % 2 == 0]
            if rank in self.reviving and len(found) > 1:
                go = self._uninterrupted(rank, places, tokens, after, before, ends)
                if not go.all():
                    places = places[go]
                    rest = np.setdiff1d(found, places, assume_unique=True)
                    note(np.full(len(rest), rank), rest)
            gone = after[places]
            right = after[gone]
            tokens[places], tokens[gone], after[places], before[right] = rank, self.none, right, places
            left = before[places]
            note(np.concatenate([self._merges(tokens[places], tokens[right]), self._merges(tokens[left], tokens[places])]),
                 np.concatenate([places, left]))

    def _uninterrupted(self, rank: int, places: np.ndarray, tokens: np.ndarray, after: np.ndarray,
                       before: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which places come before any in their word where merging makes an earlier merge possible."""
        gone, left = after[places], before[places]
        merged_before = np.append(False, left[1:] == gone[:-1])
        revives = np.minimum(self._merges(np.where(merged_before, rank, tokens[left]), rank),
                             self._merges(rank, tokens[after[gone]])) < rank
        so_far, word = np.cumsum(revives) - revives, np.searchsorted(ends, places)
        return so_far == so_far[np.searchsorted(word, word)]


class Encoder:
    """Encodes texts by the ids of their pieces; one per worker and vocabulary.

    A text is cut at each space that a visible character follows, where a match of the
    split pattern always begins.
    """

    def __init__(self, ranks: bytes):
        self.vocabulary = MergeReplay(ranks)
        self.pattern = regex.compile(SPLIT)
        self.cut, self.loose_space = regex.compile(r" (?=\S)"), regex.compile(r" (?=\s|\Z)")
        self.pieces: dict[str | tuple[str], bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        cut = [self.cut.split(text) if self.loose_space.search(text) else text.split(" ") for text in texts]
        for pieces in cut:
            pieces[0] = (pieces[0],)  # what comes before the first cut has no space in front
        if len(self.pieces) > _MOST:
            self.pieces = {}
        if len(self.words) > _MOST:
            self.words = {}
        new = {piece: self.pattern.findall(" " + piece if isinstance(piece, str) else piece[0])
               for piece in set().union(*cut).difference(self.pieces)}
        words = list({word for found in new.values() for word in found}.difference(self.words))
        self.words.update(zip(words, self.vocabulary.encode([word.encode() for word in words])))
        for piece, found in new.items():
            self.pieces[piece] = self.words[found[0]] if len(found) == 1 else b"".join([self.words[w] for w in found])
        ids = [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]
        for word in [word for word in words if len(word) > _LONGEST]:
            del self.words[word]
        for piece in [piece for piece in new if len(piece) > _LONGEST or isinstance(piece, tuple)]:
            del self.pieces[piece]
        return ids


@functools.lru_cache(maxsize=2)
def _worker_encoder(ranks: bytes) -> Encoder:
    """The encoder of this worker process, kept between its tasks."""
    return Encoder(ranks)


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= _BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 decode_back: bool = False) -> DataFrame:
    """Encode every text of ``docs`` with the rank file at ``ranks_path``.

    Returns (``id_col``, n_tokens, token_ids), one row for each input row; token_ids
    holds little-endian unsigned 32-bit ids. With ``decode_back`` there is also ``decoded``,
    what the ids decode to, made by the worker that has them at hand. Strings that name special tokens are
    ordinary text. A null text counts as empty and has no ids; repeated rows and null ids
    stay as they are; an empty table gives an empty result. Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def encode(batches):
        encoder = _worker_encoder(ranks.value)
        for batch in batches:
            done = 0
            for block in _blocks(texts_of(batch.column("text"))):
                ids = pa.array(encoder.encode(block), pa.binary())
                columns = [batch.column("id").slice(done, len(block)), ids]
                if decode_back:
                    columns.append(pa.array([decode(i.as_py(), ranks.value) for i in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(block)

    kind, names = rows.schema["id"].dataType.simpleString(), ["id", "token_ids", *["decoded"] * decode_back]
    encoded = rows.mapInArrow(encode, f"id {kind}" + "".join(f", {name} binary" for name in names[1:]))
    return encoded.selectExpr(f"id as `{id_col}`", "cast(octet_length(token_ids) div 4 as bigint) as n_tokens", *names[1:])


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids_col`` stand for, to all other columns.

    Null and no ids both give no bytes. Bytes need not be whole characters where ids were cut.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])

    def decoded(batches):
        for batch in batches:
            texts = [decode(ids.as_py() or b"", ranks.value) for ids in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, schema)
