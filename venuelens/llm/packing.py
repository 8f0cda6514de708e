"""Packing of documents into token sequences with few open windows.

Each task keeps a fixed number of partly filled windows. A document's last piece
goes to the window it fits best; where none fits, the fullest window is closed
and a new one opened. Whole windows' worth of a long document are cut off first.
What is still open at the end of each task, and the rare window closed with much
room, is laid end to end in a second step over all tasks.

Memory per task is ``slots`` windows, however large the table is.
"""

from __future__ import annotations

import bisect

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.encoding import read_tokenizer, texts_of, worker_encoder
from venuelens.llm.words import stored

_FIELDS = [("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
           ("sequence_id", pa.int64()), ("offset", pa.int64()), ("token_ids", pa.binary())]
_DDL = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
#: Sequence ids: the task in the upper bits, a counter below; merged ones follow all others.
_TASK_BITS, _MERGED = 32, 1 << 61
#: Pieces in one output batch.
_BATCH = 2000


class OpenWindows:
    """Best-fit placement into at most ``slots`` open windows of ``width`` tokens."""

    def __init__(self, width: int, slots: int, first_id: int):
        self.width, self.slots, self.next_id = width, slots, first_id
        self.room: list[tuple[int, int]] = []  # (free tokens, window), ascending
        self.held: dict[int, list] = {}

    def new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, size: int, piece: tuple) -> tuple[int, list] | None:
        """Put a piece of ``size`` tokens away; gives (free tokens, pieces) of a window closed by it."""
        closed = None
        at = bisect.bisect_left(self.room, (size, -1))
        if at == len(self.room):
            if len(self.room) == self.slots:
                free, window = self.room.pop(0)
                closed = free, self.held.pop(window)
            free, window = self.width, self.new()
            self.held[window] = []
        else:
            free, window = self.room.pop(at)
        self.held[window].append((*piece, size, window, self.width - free))
        if free > size:
            bisect.insort(self.room, (free - size, window))
            return closed
        full = 0, self.held.pop(window)
        return full if closed is None else (closed[0], closed[1] + full[1])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, width: int = 2048, slots: int = 64,
                   id_col: str = "doc_id", text_col: str = "text", merge_tokens: int = 8_000_000) -> DataFrame:
    """Pack every document of ``docs``, followed by ``end_id``, into sequences.

    Returns one row per piece: (``id_col``, start, length, doc_tokens,
    sequence_id, offset, token_ids), where token_ids holds little-endian unsigned
    32-bit ids. Every token of a document lies in exactly one piece. A null text
    counts as empty and gives the end token alone; repeated rows are packed one
    by one; an empty table gives no pieces. Other columns are ignored.

    Sequences have ``width`` tokens but for a little room at the end of some; the
    remainder of each merging task is cut into lengths that are powers of two,
    which need no padding either.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = int(end_id).to_bytes(4, "little")

    def pack(batches):
        encoder = worker_encoder(spec.value, False)
        windows = OpenWindows(width, slots, TaskContext.get().partitionId() << _TASK_BITS)
        out: list[tuple] = []
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for id_, text in zip(batch.column("id").to_pylist(), texts_of(batch.column("text"))):
                ids = encoder.ids(text) + end
                total = len(ids) // 4
                whole = total - total % width
                for start in range(0, whole, width):
                    out.append((id_, total, ids[4 * start:4 * (start + width)], start, width, windows.new(), 0, True))
                if whole < total:
                    closed = windows.place(total - whole, (id_, total, ids[4 * whole:], whole))
                    if closed:
                        settled = closed[0] * 64 <= width
                        out += [(*piece, settled) for piece in closed[1]]
                if len(out) >= _BATCH:
                    yield _batch(out, id_type)
                    out = []
        out += [(*piece, False) for held in windows.held.values() for piece in held]
        if out:
            yield _batch(out, id_type)

    pieces = stored(rows.mapInArrow(pack, f"id {kind}, {_DDL}, settled boolean"), "packing")
    open_ = pieces.where(~F.col("settled"))
    tokens = open_.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]

    def merge(batches):
        """Lay the pieces end to end and cut them wherever a sequence is full."""
        sequence, used = _MERGED + (TaskContext.get().partitionId() << _TASK_BITS), 0
        last: list[tuple] = []
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            out: list[tuple] = []
            for r in batch.to_pylist():
                done = 0
                while done < r["length"]:
                    take = min(r["length"] - done, width - used)
                    last.append((r["id"], r["doc_tokens"], r["token_ids"][4 * done:4 * (done + take)],
                                 r["start"] + done, take, sequence, used, True))
                    done, used = done + take, used + take
                    if used == width:
                        out, last, sequence, used = out + last, [], sequence + 1, 0
            if out:
                yield _batch(out, id_type)
        if last:
            yield _batch(list(_powers_of_two(last, used, sequence)), id_type)

    merged = (open_.repartition(max(1, -(-tokens // merge_tokens)), "sequence_id")
              .sortWithinPartitions("sequence_id", "offset")
              .mapInArrow(merge, f"id {kind}, {_DDL}, settled boolean"))
    return (pieces.where("settled").unionByName(merged).drop("settled").withColumnRenamed("id", id_col))


def _powers_of_two(pieces: list[tuple], used: int, sequence: int):
    """The pieces of one short sequence, cut into sequences of 2^k tokens each."""
    left, offset = 1 << (used.bit_length() - 1), 0
    size = left
    for id_, total, ids, start, length, _, _, settled in pieces:
        done = 0
        while done < length:
            take = min(length - done, left)
            yield id_, total, ids[4 * done:4 * (done + take)], start + done, take, sequence, offset, settled
            done, left, offset = done + take, left - take, offset + take
            if not left:
                used, sequence, offset = used - size, sequence + 1, 0
                left = size = 1 << (used.bit_length() - 1) if used else 0


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    id_, total, ids, start, length, sequence, offset, settled = zip(*rows)
    arrays = [pa.array(id_, id_type)] + [
        pa.array(values, kind) for (_, kind), values in zip(_FIELDS, (start, length, total, sequence, offset, ids))]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(settled, pa.bool_())],
                                      ["id", *(name for name, _ in _FIELDS), "settled"])
