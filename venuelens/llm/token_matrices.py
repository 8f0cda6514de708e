"""Training-ready token matrices, packed best-fit-decreasing.

Each task gathers documents up to a bounded number of tokens, cuts whole rows off
the long ones and packs what remains, longest first, each piece into the fullest
row that still has room. A segment tree over the free capacities finds that row
in time logarithmic in the row's width.
"""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from venuelens.llm.encoding import read_tokenizer, texts_of, worker_encoder


class Capacities:
    """How many rows have each free capacity, as sums over a binary tree."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)

    def change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1

    def least(self, size: int) -> int | None:
        """The smallest capacity of at least ``size`` that some row has."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        return node - self.leaves


def best_fit_decreasing(sizes: list[int], width: int) -> list[list[int]]:
    """Rows of positions in ``sizes``, each row's sizes summing to ``width`` at most."""
    tree, rows, free = Capacities(width), [], defaultdict(list)
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        room = tree.least(sizes[piece])
        if room is None:
            room = width
            rows.append([])
            row = len(rows) - 1
        else:
            row = free[room].pop()
            tree.change(room, -1)
        rows[row].append(piece)
        if room > sizes[piece]:
            free[room - sizes[piece]].append(row)
            tree.change(room - sizes[piece], 1)
    return rows


def token_matrices(docs: DataFrame, tokenizer_path: str, end_id: int, width: int = 2048, height: int = 64,
                   pad_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                   tokens_at_once: int = 4_000_000) -> DataFrame:
    """Matrices of ``height`` x ``width`` token ids holding every document of ``docs``.

    Each row of the result is one matrix:

    - matrix_id: unique; n_rows: its rows, fewer than ``height`` in a task's last one
    - token_ids: the ids row by row, little-endian; id_bytes: 2 or 4 bytes each
    - position_ids: for each token its place in its segment, 32 bits each
    - segment_ends: for each row the cumulative lengths of its segments
    - segment_docs, segment_starts: the document of each segment, and where in the
      document's ids it begins

    A document is its ids followed by ``end_id``; one longer than a row is cut into
    segments that together hold all its ids. What no segment covers is ``pad_id``.
    Null texts count as empty and give the end token alone, repeated rows are
    packed one by one, and an empty table gives no matrices.
    """
    source = read_tokenizer(tokenizer_path)
    spec = docs.sparkSession.sparkContext.broadcast(source)
    tokenizer = json.loads(source)
    ids = [*tokenizer["model"]["vocab"].values(), *(t["id"] for t in tokenizer["added_tokens"]), end_id, pad_id]
    id_bytes = 2 if max(ids) < 1 << 16 else 4
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = int(end_id).to_bytes(4, "little")

    def pack(batches):
        encoder = worker_encoder(spec.value, False)
        next_id, held, tokens, id_type = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for id_, text in zip(batch.column("id").to_pylist(), texts_of(batch.column("text"))):
                held.append((id_, np.frombuffer(encoder.ids(text) + end, "<u4")))
                tokens += len(held[-1][1])
                if tokens >= tokens_at_once:
                    yield from _matrices(held, width, height, pad_id, id_bytes, next_id, id_type)
                    next_id, held, tokens = next_id + tokens, [], 0
        if held:
            yield from _matrices(held, width, height, pad_id, id_bytes, next_id, id_type)

    return rows.mapInArrow(pack, (
        "matrix_id long, n_rows int, id_bytes int, token_ids binary, position_ids binary, "
        f"segment_ends array<array<int>>, segment_docs array<array<{kind}>>, segment_starts array<array<long>>"))


def _matrices(held: list, width: int, height: int, pad_id: int, id_bytes: int, first_id: int, id_type: pa.DataType):
    """One batch per matrix of the packed documents ``held``, (id, token ids) each."""
    pieces = [(doc, start, min(width, len(ids) - start))
              for doc, (_, ids) in enumerate(held) for start in range(0, len(ids), width)]
    packed = best_fit_decreasing([length for _, _, length in pieces], width)
    for at in range(0, len(packed), height):
        some = packed[at:at + height]
        tokens = np.full((len(some), width), pad_id, f"<u{id_bytes}")
        places = np.zeros((len(some), width), "<u4")
        ends, docs, starts = [], [], []
        for row, members in enumerate(some):
            used, row_ends = 0, []
            for doc, start, length in (pieces[k] for k in members):
                tokens[row, used:used + length] = held[doc][1][start:start + length]
                places[row, used:used + length] = np.arange(length)
                used += length
                row_ends.append(used)
            ends.append(row_ends)
            docs.append([held[pieces[k][0]][0] for k in members])
            starts.append([pieces[k][1] for k in members])
        yield pa.RecordBatch.from_arrays(
            [pa.array([first_id + at // height], pa.int64()), pa.array([len(some)], pa.int32()),
             pa.array([id_bytes], pa.int32()), pa.array([tokens.tobytes()]), pa.array([places.tobytes()]),
             pa.array([ends], pa.list_(pa.list_(pa.int32()))), pa.array([docs], pa.list_(pa.list_(id_type))),
             pa.array([starts], pa.list_(pa.list_(pa.int64())))],
            ["matrix_id", "n_rows", "id_bytes", "token_ids", "position_ids", "segment_ends", "segment_docs", "segment_starts"])
