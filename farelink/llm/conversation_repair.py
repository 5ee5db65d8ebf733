"""Conversations with lost, doubled or mislabelled turns, brought back into order by the cheapest edits.

A conversation is in order if its roles are an optional system turn followed by pairs of a user and an assistant turn,
or nothing. Turns can be kept, given another role, or deleted, and empty turns can be inserted.

The repair grammar is in Chomsky normal form. Its symbols ``(p, q)`` stand for turns that lead from role ``p`` to role
``q`` in an ordered conversation; every rule is ``(p, r) -> (p, q) (q, r)``. A cell of the chart holds for a span
of turns and each symbol the least cost, and among equal costs the first audit in alphabetical order. A turn's
own cell takes in the closure of insertions before it. Spans are then combined bottom-up, by length. The rules chain
any two symbols that meet in a role, so every way to split a span gives the same cell, and one split is enough.
That also lets Spark parse slices of a long conversation in different tasks: slices are combined like any other spans.

Turns travel without their texts until the edits are known.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.plans.physical import stage

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a truncated turn that stays.
TRUNCATED = 3
#: Turns that are parsed as one slice.
SLICE = 256
ROLES = {"u": "user", "a": "assistant"}

#: What may follow the start of a conversation (0), a system turn (1), a user turn (2) and an assistant turn (3).
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)

#: A chart cell: for each symbol (p, q) the cost and the edits, each edit as its initial and the role's initial.
Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (p, q), (cost, edits) in left.items():
        for (middle, r), (more, rest) in right.items():
            if q == middle:
                found = (cost + more, edits + rest)
                if (p, r) not in out or found < out[p, r]:
                    out[p, r] = found
    return out


def _insertions() -> Cell:
    """The closure of insertions: the cheapest inserted turns between any two roles, or none."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    one = cell | {(p, q): (COSTS[INSERT], INSERT + role) for p in range(4) for role, q in FOLLOWS[p].items() if role in ROLES}
    for _ in range(3):
        cell = combine(cell, one)
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=1000)
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn with the initial ``role``; ``fault``: blank or duplicate (b, d), truncated (t), or none (-)."""
    cell: Cell = {(p, p): (COSTS[DELETE], DELETE + "-") for p in range(4)}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for p in range(4):
            options = [(COSTS[REROLE] + extra, REROLE + r, q) for r, q in FOLLOWS[p].items() if r in ROLES]
            options += [(COSTS[KEEP] + extra, KEEP + r, q) for r, q in FOLLOWS[p].items() if r == role]
            for cost, edit, q in options:
                if (p, q) not in cell or (cost, edit) < cell[p, q]:
                    cell[p, q] = (cost, edit)
    return combine(INSERTIONS, cell)


@lru_cache(maxsize=20_000)
def parse_span(roles: str, faults: str) -> Cell:
    """The cell of neighbouring turns: spans of one turn, then of two, of four and so on."""
    spans = [turn_cell(r, f) for r, f in zip(roles, faults)]
    while len(spans) > 1:
        odd = spans[len(spans) // 2 * 2 :]
        spans = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])] + odd
    return spans[0]


def choose_edits(cells: list[Cell]) -> tuple[int, list[str]]:
    """The least cost of a whole conversation, and the edits of each slice.

    No slice's edits begin with all of another choice's, because both end with an edit of the same last turn. So it is
    enough to remember the alphabetical rank of what was chosen before.
    """
    best: dict[int, tuple[int, int, tuple | None]] = {0: (0, 0, None)}  # by last role: cost, rank, chain of edits
    for cell in cells:
        reached: dict[int, tuple[int, int, str, int]] = {}
        for (p, q), (cost, edits) in cell.items():
            if p in best:
                found = (best[p][0] + cost, best[p][1], edits, p)
                if q not in reached or found < reached[q]:
                    reached[q] = found
        ranks = {x: i for i, x in enumerate(sorted({r[1:3] for r in reached.values()}))}
        best = {q: (r[0], ranks[r[1:3]], (best[r[3]][2], r[2])) for q, r in reached.items()}
    ends = [(best[p][0] + cost, best[p][1], edits, p) for (p, q), (cost, edits) in INSERTIONS.items() if p in best and q in COMPLETE]
    cost, _, last, p = min(ends)
    chosen, chain = [], best[p][2]
    while chain:
        chain, edits = chain
        chosen.append(edits)
    chosen.reverse()
    if chosen:
        chosen[-1] += last
    return cost, chosen


def by_turn(edits: str) -> list[str]:
    """The edits of a slice, divided among its turns: each turn's insertions come before its own edit."""
    out, start = [], 0
    for i in range(0, len(edits), 2):
        if edits[i] != INSERT:
            out.append(edits[start : i + 2])
            start = i + 2
    out[-1] += edits[start:]
    return out


def _is_blank(text: Column) -> Column:
    return ~text.rlike(r"[^\x20\x09-\x0D]")


def number_turns(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with ``row``, their order in the table. Null roles and texts become a space."""
    texts = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts, F.monotonically_increasing_id().alias("row"))


def find_faults(turns: DataFrame) -> DataFrame:
    """Every numbered turn without its text, with the first of its faults.

    Only texts that a conversation repeats are joined back, by conversation and text.
    """
    blank = _is_blank(F.col("text"))
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    narrow = turns.select(
        "conv_id", "turn", "row", F.substring("role", 1, 1).alias("initial"), F.xxhash64("role", "text").alias("said"),
        F.when(blank, "b").when(cut, "t").otherwise("-").alias("fault"),
    )
    first = narrow.groupBy("conv_id", "said").agg(F.min(F.struct("turn", "row"))["row"].alias("first"), F.count("*").alias("times"))
    joined = narrow.join(first.where("times > 1").drop("times"), ["conv_id", "said"], "left")
    again = (F.col("fault") != "b") & (F.col("first") != F.col("row"))
    return joined.select("conv_id", "turn", "row", "initial", F.when(again, "d").otherwise(F.col("fault")).alias("fault"))


def parse_slices(faults: DataFrame, slice_turns: int) -> DataFrame:
    """Slices of consecutive turns of one conversation, each with its parsed ``cell``. No task gets a whole long conversation."""

    def emit(slices: list[tuple]) -> pa.RecordBatch:
        conv, number, rows, roles, faulty = zip(*slices)
        cells = [json.dumps([[*k, *v] for k, v in parse_span(r, f).items()]) for r, f in zip(roles, faulty)]
        columns = conv, number, pa.array(rows, pa.list_(pa.int64())), roles, faulty, cells
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        current, rows, roles, faulty, done = None, [], [], [], []
        for batch in batches:
            for conv, row, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "row", "initial", "fault"))):
                if rows and (conv != current or len(rows) == slice_turns):
                    done.append((current, number, rows, "".join(roles), "".join(faulty)))
                    number, rows, roles, faulty = number + 1, [], [], []
                    if len(done) == 2_000:
                        yield emit(done)
                        done = []
                current = conv
                rows.append(row)
                roles.append(initial or "-")
                faulty.append(fault)
        if rows:
            done.append((current, number, rows, "".join(roles), "".join(faulty)))
        if done:
            yield emit(done)

    names = ["conv_id", "number", "rows", "roles", "faults", "cell"]
    ordered = faults.repartitionByRange("conv_id", "turn", "row").sortWithinPartitions("conv_id", "turn", "row")
    return ordered.mapInArrow(run, "conv_id long, number long, rows array<long>, roles string, faults string, cell string")


def plan_repairs(rows: DataFrame, slice_turns: int = SLICE) -> DataFrame:
    """The cheapest edits of every conversation, one row for each slice of its turns.

    ``conv_id``, ``number`` (order of the slices), ``rows`` (the turns' place in the table), ``edits`` (for each turn, pairs
    of an edit's initial and the initial of the role it gives), ``blank``, ``duplicate``, ``truncated`` and ``illegal``
    (counts), and the whole conversation's ``cost``, which the first slice carries; it is 0 in the others.
    """

    def settle(conv: int, slices: list[tuple]) -> list[tuple]:
        cost, edits = choose_edits([{(p, q): (c, e) for p, q, c, e in json.loads(s[4])} for s in slices])
        out, before = [], ""
        for (number, rows, roles, faults, _), chosen in zip(slices, edits):
            pairs = zip(before + roles, (before + roles)[1:])
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairs)
            out.append((conv, number, rows, by_turn(chosen), *(faults.count(f) for f in "bdt"), illegal, cost))
            before, cost = roles[-1], 0
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, slices, done = None, [], []
        for batch in batches:
            for conv, *one in zip(*(c.to_pylist() for c in batch.columns)):
                if slices and conv != current:
                    done += settle(current, slices)
                    slices = []
                    if len(done) > 2_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*done), planned)], schema=planned)
                        done = []
                current = conv
                slices.append(one)
        if slices:
            done += settle(current, slices)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*done), planned)], schema=planned)

    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    planned = pa.schema([("conv_id", pa.int64()), ("number", pa.int64()), ("rows", pa.list_(pa.int64())), ("edits", pa.list_(pa.string())), *((c, pa.int64()) for c in counts)])
    parsed = parse_slices(find_faults(number_turns(rows)), slice_turns)
    placed = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "number")
    return stage(placed.mapInArrow(run, "conv_id long, number long, rows array<long>, edits array<string>, " + ", ".join(f"{c} long" for c in counts)))


def apply_repairs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (their order), ``edit``, ``role`` and ``text`` (empty if inserted)."""
    edits = plan.select("conv_id", "number", F.posexplode(F.arrays_zip("rows", "edits")).alias("at", "turn"))
    edits = edits.select("number", "at", F.col("turn.rows").alias("row"), F.col("turn.edits").alias("edits"))
    joined = number_turns(rows).join(edits, "row")
    pairs = F.transform(F.sequence(F.lit(1), F.length("edits") - 1, F.lit(2)), lambda i: F.substr("edits", i, F.lit(2)))
    each = joined.select("conv_id", "number", "at", "role", "text", F.posexplode(pairs).alias("step", "pair"))
    edit, given = F.substring("pair", 1, 1), F.when(F.substring("pair", 2, 1) == "u", ROLES["u"]).otherwise(ROLES["a"])
    return each.where(edit != DELETE).select(
        "conv_id", F.struct("number", "at", "step").alias("place"), edit.alias("edit"),
        F.when(edit == KEEP, F.col("role")).otherwise(given).alias("role"), F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text"),
    )


def summarise(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """One row for each conversation: ``gaps`` (missing turn numbers), the counts of faults, ``cost`` and ``audit`` (the initials
    of all edits in order)."""
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0))
    turns = rows.groupBy("conv_id").agg(gaps.alias("gaps"))
    initials = F.regexp_replace(F.array_join("edits", ""), "(.).", "$1")
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    parts = F.array_sort(F.collect_list(F.struct("number", initials.alias("part"))))
    audits = plan.groupBy("conv_id").agg(*counts, F.array_join(F.transform(parts, lambda x: x["part"]), "").alias("audit"))
    return turns.join(audits, "conv_id")


def repair_conversations(rows: DataFrame, slice_turns: int = SLICE) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations: the repaired turns, and a summary of each conversation.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number, those without one first; equal
    numbers keep the order of the table. A turn is at fault if it is blank, repeats an earlier role and text, or does
    not end like a sentence; the first of these counts. Blank and repeated turns are deleted.

    A null role or text counts as a space. A role that is neither system, user nor assistant is replaced or deleted.
    Rows that occur twice are repeated turns. Conversations without rows are not returned, and an empty table gives
    no rows. The table is read more than once, so it should be stored, not the result of a random step. Other
    columns play no part.
    """
    plan = plan_repairs(rows, slice_turns)
    return apply_repairs(rows, plan), summarise(rows, plan)
