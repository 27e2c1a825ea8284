"""Repair the structure of conversations at the least cost.

A sound conversation is a system turn, if any, and then pairs of a user's and an assistant's turn, or
it is empty.  Each turn may be kept, given the role of user or assistant, or deleted, and an empty turn of
either may be inserted anywhere.  Of the cheapest repairs the one whose letters come first wins:
``D`` delete, ``I`` insert, ``K`` keep, ``R`` change the role.

What the rest of a conversation costs depends only on what came before: nothing, a system, a user's or an
assistant's turn.  These four costs are computed from the last turn backwards, but stored only at every
``sqrt(n)``-th turn.  A walk forward then computes them again, one stretch at a time, and takes the first
letter that stays on a cheapest way.

Turns are ordered by ``turn``, missing ones first, then by role and text.  They are sorted across all
tasks, so texts of one long conversation are never gathered to be repaired: only its letters are, one or
two for each turn.  Missing roles and texts are empty, repeated rows are repeated turns, rows without
a ``conv_id`` form one conversation, and an empty table gives no rows.
"""

from __future__ import annotations

from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import look_up, saved

KEEP, CHANGE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
BLANK, REPEATED, TRUNCATED, SOUND = "bdt."
SPACE = " \t\n\x0b\x0c\r"

# What came before: nothing, a system, a user's or an assistant's turn; and which turn a role may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
INITIAL = " sua"
SOUND_PAIRS = {"su", "ua", "au"}


def _with_inserts(costs: list[float]) -> list[float]:
    """``costs`` of going on from each state, where empty turns may come first."""
    user = min(costs[USER], costs[ASSISTANT] + INSERT)
    assistant = min(costs[ASSISTANT], costs[USER] + INSERT)
    return [min(costs[START], user + INSERT), min(costs[SYSTEM], user + INSERT), user, assistant]


def _before(role: str, fault: str, after: list[float]) -> list[float]:
    """The costs before a turn from those ``after`` it."""
    costs = [cost + DELETE for cost in after]
    if fault not in (BLANK, REPEATED):
        extra = UNFINISHED * (fault == TRUNCATED)
        kept = FOLLOWS.get(role, (None,) * 4)
        for state in range(4):
            costs[state] = min(costs[state], after[NEXT[state]] + CHANGE + extra)
            if kept[state] is not None:
                costs[state] = min(costs[state], after[kept[state]] + KEEP + extra)
    return _with_inserts(costs)


def cheapest_edits(roles: str, faults: str) -> tuple[int, str, str]:
    """``(cost, edits, made)`` for a conversation given by the initial and the fault of each turn.  ``made``
    has the initial of the turn that each edit leaves, and a space for a deleted one."""
    n = len(roles)
    stretch = isqrt(n) + 1
    costs = _with_inserts([0, inf, inf, 0])
    stored = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = _before(roles[i], faults[i], costs)
        if i % stretch == 0:
            stored[i] = costs
    total, state, edits, made = costs[START], START, [], []

    def add(edit, to):
        edits.append(edit)
        made.append(INITIAL[to] if edit != "D" else " ")

    for first in range(0, n, stretch):
        last = min(first + stretch, n)
        ahead = [stored[last]]
        for i in range(last - 1, first - 1, -1):
            ahead.append(_before(roles[i], faults[i], ahead[-1]))
        for i in range(first, last):
            now, after = ahead.pop(), ahead[-1]
            while now[state] != after[state] + DELETE and now[state] == now[NEXT[state]] + INSERT:
                state = NEXT[state]
                add("I", state)
            extra = UNFINISHED * (faults[i] == TRUNCATED)
            kept = FOLLOWS.get(roles[i], (None,) * 4)[state]
            if now[state] == after[state] + DELETE:
                add("D", state)
            elif kept is not None and now[state] == after[kept] + KEEP + extra:
                state = kept
                add("K", state)
            else:
                state = NEXT[state]
                add("R", state)
    while state not in (START, ASSISTANT):
        state = NEXT[state]
        add("I", state)
    return int(total), "".join(edits), "".join(made)


def _stretches(batches):
    """Turns in order as one row for each conversation in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id")
        starts = [0]
        if len(conv) > 1:
            same = pa.compute.equal(conv.slice(1), conv.slice(0, len(conv) - 1))
            both = pa.compute.and_(pa.compute.is_null(conv.slice(1)), pa.compute.is_null(conv.slice(0, len(conv) - 1)))
            starts += (np.flatnonzero(~pa.compute.coalesce(same, both).to_numpy(zero_copy_only=False)) + 1).tolist()
        turns = pa.StructArray.from_arrays([batch.column(c) for c in ("role", "text", "fault")], ["role", "text", "fault"])
        turns = pa.ListArray.from_arrays(pa.array([*starts, len(conv)], pa.int32()), turns)
        first = pa.array(starts)
        yield pa.RecordBatch.from_arrays([conv.take(first), batch.column("at").take(first), turns], ["conv_id", "at", "turns"])


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, at, turns``: stretches of each conversation's turns in order, with ``at`` rising from turn
    to turn, and for each turn ``role, text, fault``; repeated turns are not marked yet."""
    said = rows.select(rows["conv_id"].cast("long").alias("conv_id"), rows["turn"].cast("long").alias("turn"),
                       F.coalesce(rows["role"], F.lit("")).alias("role"), F.coalesce(rows["text"], F.lit("")).alias("text"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(*".!?"), SOUND).otherwise(TRUNCATED)
    order = ["conv_id", "turn", "role", "text"]
    rows = said.withColumn("fault", fault).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    turn = "struct<role: string, text: string, fault: string>"
    return saved(rows.mapInArrow(_stretches, f"conv_id long, at long, turns array<{turn}>"), "ordered_turns")


def repeated_turns(ordered: DataFrame) -> DataFrame:
    """``at, repeats``: which turns of a stretch repeat the role and text of an earlier turn, by their place."""
    said = ordered.select("conv_id", F.col("at").alias("stretch"), F.posexplode("turns").alias("place", "said")).where(F.col("said.fault") != BLANK)
    what = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("said.role"), "said.role", "said.text"), 256)
    said = said.select("stretch", "place", (F.col("stretch") + F.col("place")).alias("at"), what.alias("what"))
    known = said.groupBy("what").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    known = saved(known, "repeated_turns")
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    later = look_up(said, known, "what", "n", total, "at").where(F.col("at") > F.col("first"))
    return later.groupBy(F.col("stretch").alias("at")).agg(F.collect_list("place").alias("repeats"))


def _repair(batches):
    for batch in batches:
        out = []
        for stretches in batch.column("stretches").to_pylist():
            faults = []
            for s in stretches:
                marks = list(s["faults"])
                for place in s["repeats"] or ():
                    marks[place] = REPEATED
                faults += marks
            roles, faults = "".join(s["roles"] for s in stretches), "".join(faults)
            cost, edits, made = cheapest_edits(roles, faults)
            ends = np.flatnonzero(np.frombuffer(edits.encode(), np.uint8) != ord("I")) + 1
            cuts = [0, *ends[np.cumsum([len(s["roles"]) for s in stretches])[:-1] - 1].tolist(), len(edits)]
            parts = [{"at": s["at"], "edits": edits[a:b], "made": made[a:b]} for s, a, b in zip(stretches, cuts, cuts[1:])]
            illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:]))
            out.append((*(faults.count(f) for f in (BLANK, REPEATED, TRUNCATED)), illegal, cost, edits, parts))
        columns = list(zip(*out)) or [[]] * 7
        types = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.struct([("at", pa.int64()), ("edits", pa.string()), ("made", pa.string())]))]
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns, types)], ["conv_id", *names])


def _apply(batches):
    """The turns that the edits leave."""
    for batch in batches:
        out = []
        for turns, edits, made in zip(*(batch.column(c).to_pylist() for c in ("turns", "edits", "made"))):
            left, turns = [], iter(turns)
            for edit, role in zip(edits, made):
                turn = {"role": "", "text": ""} if edit == "I" else next(turns)
                if edit != "D":
                    left.append({"role": turn["role"] if edit == "K" else {"u": "user", "a": "assistant"}[role], "text": turn["text"]})
            out.append(left)
        turns = pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("at"), turns], ["conv_id", "at", "turns"])


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations of ``rows``.  The first table has one row for each: the faults found, the
    number of neighbours whose roles don't fit, the ``cost`` and the letters of its edits (``audit``).  The second has
    the repaired turns ``(role, text)`` in stretches: ``conv_id, at, turns``, in the order of ``at``."""
    ordered = ordered_turns(rows)
    initial = lambda t: F.when(F.left(t.role, F.lit(1)).isin("s", "u", "a"), F.left(t.role, F.lit(1))).otherwise("-")
    letters = ordered.select("conv_id", "at", F.array_join(F.transform("turns", initial), "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))
    letters = letters.join(repeated_turns(ordered), "at", "left")
    letters = letters.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "roles", "faults", "repeats"))).alias("stretches"))
    counts = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    repairs = saved(letters.mapInArrow(_repair, f"conv_id long, {counts}, parts array<struct<at: long, edits: string, made: string>>"), "repairs")
    edits = repairs.select(F.inline("parts"))
    repaired = ordered.join(edits, "at").select("conv_id", "at", "turns", "edits", "made")
    repaired = repaired.mapInArrow(_apply, "conv_id long, at long, turns array<struct<role: string, text: string>>")
    return repairs.drop("parts"), repaired


def turn_gaps(rows: DataFrame) -> DataFrame:
    """``conv_id, gaps``: how many numbers are missing between the first and the last ``turn``."""
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))


def repair_report(rows: DataFrame) -> DataFrame:
    """The first table of ``repair_conversations`` with ``gaps`` and a digest of each repaired conversation,
    whose turns are written as ``role:text`` on lines of their own."""
    repairs, repaired = repair_conversations(rows)
    line = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    lines = repaired.where(F.size("turns") > 0).select("conv_id", F.struct("at", line.alias("lines")).alias("part"))
    lines = lines.groupBy(F.col("conv_id").alias("_conv")).agg(F.array_join(F.array_sort(F.collect_list("part"))["lines"], "\n").alias("lines"))
    gaps = turn_gaps(rows).withColumnRenamed("conv_id", "_gaps_of")
    out = repairs.join(gaps, F.col("conv_id").eqNullSafe(F.col("_gaps_of"))).join(lines, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return out.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                      F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"))
