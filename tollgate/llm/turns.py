"""Repairing the turns of conversations with the fewest, cheapest edits.

A conversation should be an optional system turn and then user and assistant turns in pairs. A
Viterbi search finds the cheapest edits that make it one, over what the repaired turns may end
with: nothing, a system, a user or an assistant turn. Of equally cheap edits it takes those whose
initials come first in ASCII order.

The best edits up to each of those ends are paths in a tree of steps that point back. A step counts
the steps and the ends that lead to it. Once only one step leads on from the tree's root, all ends
share it: it is settled, and its turn is handed on and forgotten. So a conversation of any length
streams through in the memory of its unsettled turns.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a turn that stays although it breaks off

# What the repaired turns end with, and what may follow: the role's initial and the next end.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
# What it costs at most to go on from the first end as one could from the second: an insertion
# before or after a user turn, the deletion of a system turn, or both.
DETOURS = {
    (START, SYSTEM): 0, (START, USER): 5, (START, ASSISTANT): 0, (SYSTEM, USER): 5, (USER, START): 7, (USER, SYSTEM): 5,
    (USER, ASSISTANT): 5, (ASSISTANT, START): 2, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 5,
}
LOOK_BACK = 64  # turns after which settled steps are looked for, at least
BATCH_ROWS, BATCH_CHARS = 10_000, 4_000_000

SPACE = " \t\n\v\f\r"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Step:
    """An edit on a path, the step before it, and how many steps and ends lead to it."""

    __slots__ = ("before", "depth", "edit", "leads", "role", "turn")

    def __init__(self, before: Step | None, edit: str, turn: Turn | None = None, role: str | None = None):
        self.before, self.edit, self.turn, self.role = before, edit, turn, role
        self.leads, self.depth = 0, before.depth + 1 if before else 0


def _comes_first(x: Step, y: Step) -> bool:
    """Whether the edits up to ``x`` come before those up to ``y``, compared since they parted."""
    own, other = [], []
    while x is not y:
        if x.depth >= y.depth:
            own.append(x.edit)
            x = x.before
        else:
            other.append(y.edit)
            y = y.before
    return own[::-1] < other[::-1]


class Repair:
    """The search over one conversation: ``add`` turns, then ``finish``; both give settled steps."""

    def __init__(self) -> None:
        self.root = Step(None, "")
        self.ends: dict[int, tuple[int, Step]] = {START: (0, self.root)}
        self.root.leads = 1
        self.looked = 0  # unsettled steps at the last look
        self._insert()

    def _offer(self, ends: dict[int, tuple[int, Step]], end: int, cost: int, step: Step) -> bool:
        if end in ends and (ends[end][0] < cost or ends[end][0] == cost and not _comes_first(step, ends[end][1])):
            return False
        ends[end] = (cost, step)
        return True

    def _move(self, ends: dict[int, tuple[int, Step]]) -> None:
        """Take over new ends, without those that another one beats, and count anew what leads where."""
        kept = {
            q: (cost, step) for q, (cost, step) in ends.items()
            if not any(other + DETOURS[p, q] < cost for p, (other, _) in ends.items() if (p, q) in DETOURS)
        }
        for _, step in kept.values():
            self._hold(step)
        for _, step in self.ends.values():
            self._release(step)
        self.ends = kept

    def _hold(self, step: Step) -> None:
        step.leads += 1
        while step.leads == 1 and step is not self.root:
            step = step.before
            step.leads += 1

    def _release(self, step: Step) -> None:
        step.leads -= 1
        while step.leads == 0 and step is not self.root:
            step = step.before
            step.leads -= 1

    def _insert(self) -> None:
        """Consider turns put in here: a user turn, an assistant turn, or one after the other."""
        ends = dict(self.ends)
        for _ in range(2):
            for end, (cost, step) in list(ends.items()):
                role, after = ("assistant", ASSISTANT) if end == USER else ("user", USER)
                self._offer(ends, after, cost + COSTS[INSERT], Step(step, INSERT, None, role))
        self._move(ends)

    def add(self, turn: Turn) -> Iterator[Step]:
        ends: dict[int, tuple[int, Step]] = {}
        kept = TRUNCATED_COST if turn.fault == "truncated" else 0
        for end, (cost, step) in self.ends.items():
            self._offer(ends, end, cost + COSTS[DELETE], Step(step, DELETE, turn))
            if turn.fault in ("blank", "duplicate"):
                continue
            after = FOLLOWS[end].get(turn.role[:1])
            if after is not None:
                self._offer(ends, after, cost + kept, Step(step, KEEP, turn, turn.role))
            role, after = ("assistant", ASSISTANT) if end == USER else ("user", USER)
            self._offer(ends, after, cost + COSTS[REROLE] + kept, Step(step, REROLE, turn, role))
        self._move(ends)
        self._insert()
        if next(iter(self.ends.values()))[1].depth - self.root.depth >= max(LOOK_BACK, 2 * self.looked):
            yield from self._settled()

    def _settled(self) -> Iterator[Step]:
        path, step = [], next(iter(self.ends.values()))[1]
        while step is not self.root:
            path.append(step)
            step = step.before
        while path and self.root.leads == 1:
            self.root = path.pop()
            self.root.before = None
            yield self.root
        self.looked = len(path)

    def finish(self) -> Iterator[Step]:
        best: dict[int, tuple[int, Step]] = {}
        for end in COMPLETE:
            if end in self.ends:
                self._offer(best, START, *self.ends[end])
        self._move(best)
        yield from self._settled()


REPAIRED = "conv_id long, turn long, was string, fault string, edit string, role string, text string"
FAULTS = ("blank", "duplicate", "truncated")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _fault(text: str, seen: bool) -> str | None:
    visible = text.rstrip(SPACE)
    if not visible:
        return "blank"
    return "duplicate" if seen else None if visible[-1] in ".!?" else "truncated"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]
    names = ["conv_id", "turn", "was", "fault", "edit", "role", "text"]
    out, chars = [], 0

    def steps(conversation: Iterator[tuple]) -> Iterator[Step]:
        repair, before = Repair(), None
        for _, turn, role, text, seen in conversation:
            same = before == (turn, role, text)
            before = (turn, role, text)
            yield from repair.add(Turn(turn, role, text, _fault(text, seen or same)))
        yield from repair.finish()

    for conv_id, conversation in groupby(_rows(batches), lambda r: r[0]):
        for step in steps(conversation):
            turn = step.turn or Turn(None, None, "", None)
            text = None if step.edit == DELETE else turn.text
            out.append((conv_id, turn.turn, turn.role, turn.fault, step.edit, step.role, text))
            chars += len(text or "")
            if len(out) >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)
                out, chars = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)


def repair(turns: DataFrame) -> DataFrame:
    """Every turn with the edit it needs, and the turns to put in, in the order of each conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken in order of ``turn``, nulls first, and turns with the same number by role, then text.
    A null role or text counts as empty, and all turns with a null ``conv_id`` are one conversation.
    A turn is blank without a visible character, a duplicate if an earlier turn has its role and
    text, and truncated if it does not end in ``.``, ``!`` or ``?``; its first fault counts. Blank
    turns and duplicates are deleted.

    Columns: ``conv_id``, ``turn``, ``was`` (the role before, null for a turn put in), ``fault``,
    ``edit`` (``K``eep, ``R``erole, ``D``elete or ``I``nsert), ``role`` and ``text`` as repaired,
    null when deleted. Rows stay in the order of the conversation within their partition.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    )
    # The first turn with a text is a minimum, so a text said a million times is no task of its own.
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    first = first.select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    marked = rows.join(first, same).select("conv_id", "turn", "role", "text", (~F.col("turn").eqNullSafe(F.col("first.turn"))).alias("seen"))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repaired, REPAIRED)


OUTLINE = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def outline(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        faults, digest, edits = dict.fromkeys(FAULTS, 0), sha256(), []
        low = high = before = None
        distinct, illegal, cost, separator = 0, 0, 0, ""
        for _, turn, was, fault, edit, role, text in rows:
            edits.append(edit)
            cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if edit != DELETE:
                digest.update((separator + f"{role}:{text}").encode())
                separator = "\n"
            if edit == INSERT:
                continue
            if fault:
                faults[fault] += 1
            if before is not None:
                illegal += before + was[:1] not in ("su", "ua", "au")
            before = was[:1]
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
        gaps = high - low + 1 - distinct if distinct else 0
        return conv_id, gaps, *faults.values(), illegal, cost, "".join(edits), digest.hexdigest()

    kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]
    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    out = []
    for conv_id, rows in groupby(_rows(batches), lambda r: r[0]):
        out.append(outline(conv_id, rows))
        if len(out) >= BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)


def outline(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` gave back, whose rows it reads as they come.

    ``gaps`` counts the numbers missing between the first turn and the last, ``illegal`` the pairs
    of neighbours that should not follow each other, ``cost`` what the edits in ``audit`` cost, and
    ``repaired_sha256`` is the digest of the repaired turns, as ``role:text`` lines.
    """
    return repaired.mapInArrow(_outlines, OUTLINE)
