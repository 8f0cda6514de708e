"""Cheapest repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns may be kept (K), given the other role (R), deleted (D) or inserted
(I). Every way to repair a conversation is a path through a graph of turns and roles, and
each edit adds one whole number to its path: the cost in the high digits, and below it the
edit's letter at its place in the sequence of edits, with zeros after the last. The smallest
number therefore is the cheapest repair, and of equally cheap ones the first by letters.

The search reads one character per turn, so only these are brought together for a whole
conversation. Its texts stay in blocks of a few hundred turns, however long it is.
"""

from __future__ import annotations

import functools
import hashlib
import os.path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.encoding import texts_of
from venuelens.llm.words import stored

_WHITE = " \t\n\x0b\x0c\r"
#: Each turn is a hexadecimal digit: four times its role, plus its fault.
_ROLES, _FAULTS = "sua?", ["none", "blank", "duplicate", "truncated"]
_KEEP_COST, _RELABEL_COST, _DELETE_COST, _INSERT_COST, _TRUNCATED_COST = 0, 3, 4, 3, 3
#: Edits as digits, in the order of their letters.
_DIGIT = {letter: digit for digit, letter in enumerate("DIKR", 1)}
#: The last role so far, and the roles that may follow it.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Turns in a block of texts, and turns after which settled edits are put aside.
_BLOCK_BITS, _STRETCH = 8, 64


class Repaired(NamedTuple):
    """``conversations`` has a row per conversation, ``turns`` one per turn that it has now."""

    conversations: DataFrame
    turns: DataFrame


def _choices(kind: str) -> list[tuple[str, str | None, int]]:
    """What may be done with a turn: the edit, the role it gives (none: deleted) and the cost."""
    role, fault = _ROLES[int(kind, 16) // 4], _FAULTS[int(kind, 16) % 4]
    delete = ("D", None, _DELETE_COST)
    if fault in ("blank", "duplicate"):
        return [delete]
    more = _TRUNCATED_COST * (fault == "truncated")
    return [delete, ("K", role, _KEEP_COST + more), *(("R", other, _RELABEL_COST + more) for other in "ua")]


def _search(kinds: str) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair."""
    choices = {kind: _choices(kind) for kind in set(kinds)}
    settled, spent = [], 0
    open_ = {"": (0, "")}  # last role: cost and edits since the settled ones
    for start in range(0, max(1, len(kinds)), _STRETCH):
        stretch = kinds[start:start + _STRETCH]
        places = max(len(edits) for _, edits in open_.values()) + 3 * len(stretch) + 2

        def weight(letter: str, cost: int, place: int) -> int:
            return (cost << 3 * places) + (_DIGIT[letter] << 3 * (places - place - 1))

        def least(paths: list[tuple[str, int, int]]) -> dict[str, tuple[int, int]]:
            best: dict[str, tuple[int, int]] = {}
            for role, number, length in paths:
                if role not in best or number < best[role][0]:
                    best[role] = number, length
            return best

        def with_inserts(best: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
            """Two insertions reach every role; more would only go round."""
            paths = latest = [(role, *path) for role, path in best.items()]
            for _ in range(2):
                latest = [(new, number + weight("I", _INSERT_COST, length), length + 1)
                          for role, number, length in latest for new in _NEXT[role] if new != "s"]
                paths = paths + latest
            return least(paths)

        best = {role: ((cost << 3 * places) + int(edits.ljust(places, "0"), 8), len(edits))
                for role, (cost, edits) in open_.items()}
        for kind in stretch:
            best = least([(role if new is None else new, number + weight(letter, cost, length), length + 1)
                          for role, (number, length) in with_inserts(best).items()
                          for letter, new, cost in choices[kind] if new is None or new in _NEXT[role]])
        if start + _STRETCH >= len(kinds):
            best = with_inserts(best)
            best = {"": min(best[role] for role in ("", "a") if role in best)}
        open_ = {role: (number >> 3 * places, f"{number & (1 << 3 * places) - 1:0{places}o}"[:length])
                 for role, (number, length) in best.items()}
        common, cheapest = os.path.commonprefix([edits for _, edits in open_.values()]), min(open_.values())[0]
        settled.append(common)
        spent += cheapest
        open_ = {role: (cost - cheapest, edits[len(common):]) for role, (cost, edits) in open_.items()}
    return spent, "".join(settled).translate({ord(str(digit)): letter for letter, digit in _DIGIT.items()})


_search_again = functools.lru_cache(maxsize=50_000)(_search)


def repair_plan(kinds: str) -> tuple[int, str, str]:
    """Cost and edits for turns of these kinds, and the edits as steps.

    A step is K or D for a turn kept or deleted, u or a for the role that a turn is given,
    and U or A for the role of an inserted turn.
    """
    cost, edits = (_search_again if len(kinds) <= _STRETCH else _search)(kinds)
    steps, role, turns = [], "", iter(kinds)
    for edit in edits:
        kind = None if edit == "I" else next(turns)
        if edit == "K":
            role = _ROLES[int(kind, 16) // 4]
        elif edit != "D":
            role = "a" if role == "u" else "u"
        steps.append(edit if edit in "KD" else role.upper() if edit == "I" else role)
    return cost, edits, "".join(steps)


def _plan(conv, blocks: list[tuple[int, str]]) -> dict:
    """The row of one conversation, from the turn kinds in each of its blocks."""
    kinds = "".join(kinds for _, kinds in blocks)
    cost, edits, steps = repair_plan(kinds)
    parts, end = [], 0
    for block, turns in blocks:
        start, left = end, len(turns)
        while left:
            left -= steps[end] not in "UA"
            end += 1
        parts.append({"block": block, "steps": steps[start:end]})
    parts[-1]["steps"] += steps[end:]
    roles, faults = [_ROLES[int(kind, 16) // 4] for kind in kinds], [_FAULTS[int(kind, 16) % 4] for kind in kinds]
    return {"conv": conv, **{fault: faults.count(fault) for fault in _FAULTS[1:]},
            "illegal": sum(second not in _NEXT.get(first, "") for first, second in zip(roles, roles[1:])),
            "cost": cost, "audit": edits, "parts": parts}


def _plans(batches):
    """One row per conversation; its blocks follow each other."""
    schema, current, blocks = None, None, []
    for batch in batches:
        schema = schema or pa.schema([
            batch.schema.field("conv"), *((name, pa.int64()) for name in (*_FAULTS[1:], "illegal", "cost")),
            ("audit", pa.string()), ("parts", pa.list_(pa.struct([("block", pa.int64()), ("steps", pa.string())])))])
        rows = []
        for conv, block, kinds in zip(*(batch.column(name).to_pylist() for name in ("conv", "block", "kinds"))):
            if blocks and conv != current:
                rows.append(_plan(current, blocks))
                blocks = []
            current = conv
            blocks.append((block, kinds))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
    if blocks:
        yield pa.RecordBatch.from_pylist([_plan(current, blocks)], schema)


def _kind(role: Column, text: Column, repeated: Column) -> Column:
    """The turn as a hexadecimal digit."""
    visible = F.rtrim(text, F.lit(_WHITE))
    fault = (F.when(visible == "", 1).when(repeated, 2).when(~F.substring(visible, -1, 1).isin(".", "!", "?"), 3).otherwise(0))
    first = F.instr(F.lit(_ROLES[:3]), F.substring(role, 1, 1))
    return F.lower(F.hex(4 * F.when((role == "") | (first == 0), 3).otherwise(first - 1) + fault))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> Repaired:
    """Find faults in conversations, and the cheapest way to make them sound.

    Turns are taken by ``turn_col``, null first, then by role and text. The first fault of a
    turn counts: ``blank``, ``duplicate`` of an earlier turn, or ``truncated``, when it ends
    without a full stop, exclamation or question mark. Keeping a turn is free, another role
    costs 3, deleting 4, inserting an empty turn 3. Blank and duplicate turns must go; a
    truncated turn that stays costs 3 more.

    ``conversations`` has (``conv_col``, gaps, blank, duplicate, truncated, illegal, cost,
    audit): missing turn numbers, faults, neighbours in a wrong order, and the edits' letters.
    ``turns`` has (``conv_col``, place, role, text), where place grows along a conversation
    and kept roles stay as they were written.

    Null roles and texts count as one space, and a null conversation id is one conversation.
    Repeated rows are duplicate turns. An empty table gives two empty tables. Other columns
    are ignored.
    """
    def value(name: str) -> Column:
        return F.coalesce(turns[name].cast("string"), F.lit(" "))

    # A struct keeps null ids together in joins, too.
    rows = turns.select(F.struct(turns[conv_col].alias("id")).alias("conv"), turns[turn_col].cast("bigint").alias("turn"),
                        value(role_col).alias("role"), value(text_col).alias("text"))
    order = [F.col("conv"), F.asc_nulls_first("turn"), F.col("role")]
    rows = stored(rows.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
                  .withColumn("at", F.monotonically_increasing_id())
                  .withColumn("content", F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)), "turns")

    first = rows.groupBy("conv", "content").agg(F.min("at").alias("first"))
    kind = _kind(F.col("role"), F.col("text"), F.col("at") > F.col("first"))
    blocks = stored(rows.join(first, ["conv", "content"])
                    .groupBy("conv", F.shiftright("at", _BLOCK_BITS).alias("block"))
                    .agg(F.array_sort(F.collect_list(F.struct("at", kind.alias("kind"), "role", "text"))).alias("turns"))
                    .withColumn("kinds", F.array_join("turns.kind", "")), "turn-blocks")
    id_type = rows.schema["conv"].dataType.simpleString()
    plans = stored(blocks.select("conv", "block", "kinds").repartition("conv").sortWithinPartitions("conv", "block").mapInArrow(
        _plans, f"conv {id_type}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                "audit string, parts array<struct<block: bigint, steps: string>>"), "repair-plans")

    numbers = (rows.groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv")
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    conversations = plans.join(numbers, "conv").select(
        F.col("conv.id").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def turn(number: Column) -> Column:
        """The turn that a block's step leads to."""
        step = F.substring("steps", number, F.lit(1))
        source = F.get("turns", F.char_length(F.translate(F.substring("steps", F.lit(1), number), "UA", "")) - 1)
        role = F.when(step == "K", source["role"]).when(F.lower(step) == "u", "user").when(F.lower(step) == "a", "assistant")
        return F.struct(number.alias("step"), role.alias("role"),
                        F.when(step.isin("U", "A"), "").otherwise(source["text"]).alias("text"))

    steps = plans.select("conv", F.inline("parts"))
    left = F.filter(F.transform(F.sequence(F.lit(1), F.char_length("steps")), turn), lambda t: t["role"].isNotNull())
    repaired = blocks.join(steps, ["conv", "block"]).select("conv", "block", F.inline(left)).select(
        F.col("conv.id").alias(conv_col), (F.shiftleft("block", _BLOCK_BITS + 2) + F.col("step")).alias("place"), "role", "text")
    return Repaired(conversations, repaired)


def hash_lines(lines: DataFrame, group_col: str, order_col: str, line_col: str) -> DataFrame:
    """The SHA-256 (``group_col``, sha256) of each group's lines in order, joined by line feeds.

    Lines are hashed one after another as they are read, so a group of any size fits.
    Null lines count as empty, and null is a group too.
    """
    rows = lines.select(lines[group_col].alias("group"), lines[order_col].alias("place"), lines[line_col].alias("line"))

    def hashed(batches):
        schema, current, found = None, None, None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("group"), ("sha256", pa.string())])
            rows = []
            for group, line in zip(batch.column("group").to_pylist(), texts_of(batch.column("line"))):
                if found is None or group != current:
                    if found is not None:
                        rows.append({"group": current, "sha256": found.hexdigest()})
                    current, found = group, hashlib.sha256(line.encode())
                else:
                    found.update(b"\n" + line.encode())
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if found is not None:
            yield pa.RecordBatch.from_pylist([{"group": current, "sha256": found.hexdigest()}], schema)

    kind = rows.schema["group"].dataType.simpleString()
    return (rows.repartition("group").sortWithinPartitions("group", "place")
            .mapInArrow(hashed, f"group {kind}, sha256 string").withColumnRenamed("group", group_col))
