"""Repair of conversations whose turns are damaged, at the least cost.

A whole conversation consists of an optional system turn and then of pairs of a user and an
assistant turn.  The edits that get there are found by dynamic programming over four places in
this pattern.  Up to a constant, the costs of what is still to come from each place take only few
values, so their changes over every block of ``BLOCK`` turns are tabulated beforehand (the method
of the Four Russians).  Going from the last turn to the first takes one look-up per block; the
blocks are then expanded all at once.  Going from the first turn to the last, each edit is the
first in the alphabet that keeps the total least, so that ties have one order.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadastra.llm.lines import WHITE_SPACE

#: Costs of changing a role, deleting a turn, inserting an empty one, and leaving a cut-off text.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Places in the pattern (start, after the system, the user and the assistant turn), and where a role's initial leads.
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
WHOLE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: A turn's kind is 0 if it must go, else one more than twice its initial's number here, plus one if its text is cut off.
INITIALS = "sua?"
KINDS = 1 + 2 * len(INITIALS)
BLOCK = 4

FAULTS = ["blank", "duplicate", "truncated"]
EDITS = ("conversation bigint, turn bigint, role string, text string, edit string, cost bigint, fault string, old_role string")
SUMMARY = ("conversation bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


def edits(place: int, kind: int, after: tuple[float, ...]) -> Iterator[tuple[str, int, str | None, int]]:
    """What can be done with a turn: letter, cost with all that follows, new role, next place."""
    yield "D", DELETE + after[place], None, place
    if kind:
        initial, extra = INITIALS[(kind - 1) // 2], CUT_OFF * ((kind - 1) % 2)
        for own, to in FOLLOWS[place].items():
            if own == initial:
                yield "K", extra + after[to], None, to
            if own in ROLES:
                yield "R", REROLE + extra + after[to], ROLES[own], to


def with_insertions(costs: list[float]) -> tuple[float, ...]:
    """The least costs from all places if any turns may be inserted first."""
    for _ in FOLLOWS:
        costs = [min([own, *(INSERT + costs[to] for c, to in FOLLOWS[place].items() if c in ROLES)])
                 for place, own in enumerate(costs)]
    return tuple(costs)


@dataclass
class Tables:
    """Cost vectors, less their least value, by number; 0 is that of the end."""

    blocks: np.ndarray  #: the vector before a block, by the one after it and the block's number
    steps: np.ndarray  #: the same for single turns
    choices: list  #: inserted roles, edit, new role and next place, by vector after a turn, its kind and place
    endings: list[list[str]]  #: the roles to insert at the end, by place


@functools.cache
def tables() -> Tables:
    vectors = [with_insertions([0 if place in WHOLE else np.inf for place in range(len(FOLLOWS))])]
    steps, choices = [], []
    for after in vectors:  # grows until no new vector appears
        steps.append([])
        choices.append([])
        for kind in range(KINDS):
            costs = with_insertions([min(cost for _, cost, _, _ in edits(p, kind, after)) for p in range(len(FOLLOWS))])
            before = tuple(c - min(costs) for c in costs)
            if before not in vectors:
                vectors.append(before)
            steps[-1].append(vectors.index(before))
            choices[-1].append([_choose(place, kind, after, costs) for place in range(len(FOLLOWS))])
    steps = np.array(steps)
    blocks = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):
        blocks = steps[blocks].reshape(len(vectors), -1)
    endings = [[], ["user", "assistant"], ["assistant"], []]
    return Tables(blocks, steps, choices, endings)


def _choose(place: int, kind: int, after: tuple, costs: tuple) -> tuple[list[str], str, str | None, int]:
    inserted = []
    while True:
        options = [(letter, role, to) for letter, cost, role, to in edits(place, kind, after) if cost == costs[place]]
        options += [("I", ROLES[c], to) for c, to in FOLLOWS[place].items() if c in ROLES and INSERT + costs[to] == costs[place]]
        letter, role, to = min(options, key=lambda option: option[0])
        if letter != "I":
            return inserted, letter, role, to
        inserted.append(role)
        place = to


def vectors_after(kinds: np.ndarray, last: int) -> tuple[np.ndarray, int]:
    """The numbers of the cost vectors after each turn, and before all of them.  The turns come
    last first, and ``last`` is the vector after the last one."""
    own = tables()
    whole = len(kinds) - len(kinds) % BLOCK
    numbers = kinds[:whole].reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK - 1, -1, -1)
    heads = [last]
    for number in numbers.tolist():
        heads.append(int(own.blocks[heads[-1], number]))
    out, now = np.empty(len(kinds), np.int64), np.array(heads[:-1], np.int64)
    for k in range(BLOCK):
        out[k:whole:BLOCK] = now
        now = own.steps[now, kinds[k:whole:BLOCK]]
    last = heads[-1]
    for k in range(whole, len(kinds)):
        out[k], last = last, int(own.steps[last, kinds[k]])
    return out, last


def _look_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``after``, the cost vector after each turn, to turns that come last first."""
    latest, vector = None, 0
    for batch in batches:
        ids, kinds = batch["conversation"].to_numpy(), batch["kind"].to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else []
        after = np.empty(len(ids), np.int64)
        for a, b in zip(starts, [*starts[1:], len(ids)]):
            after[a:b], vector = vectors_after(kinds[a:b], vector if ids[a] == latest else 0)
            latest = ids[a]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(after.astype(np.int32))], [*batch.schema.names, "after"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of turns in order, inserted turns included."""
    own, latest, place = tables(), None, 0
    empty = pa.RecordBatch.from_pylist([], pa.schema([("role", pa.string()), ("text", pa.string()), ("turn", pa.int64())]))
    for batch in batches:
        rows = []  # conversation, row or None, edit, new role, cost
        for row, (conversation, kind, after) in enumerate(zip(*(batch[c].to_pylist() for c in ("conversation", "kind", "after")))):
            if conversation != latest:
                rows += [(latest, None, "I", role, INSERT) for role in own.endings[place]]
                latest, place = conversation, 0
            inserted, letter, role, place = own.choices[after][kind][place]
            rows += [(conversation, None, "I", new, INSERT) for new in inserted]
            extra = CUT_OFF if kind and not kind % 2 and letter != "D" else 0
            rows.append((conversation, row, letter, role, extra + {"D": DELETE, "R": REROLE, "K": 0}[letter]))
        yield _edited(batch, rows)
    yield _edited(empty, [(latest, None, "I", role, INSERT) for role in own.endings[place]])


def _edited(turns: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    ids, at, letters, roles, costs = zip(*rows) if rows else ((),) * 5
    at = pa.array(at, pa.int64())
    old, text, turn = (turns[c].take(at) for c in ("role", "text", "turn"))
    fault = turns["fault"].take(at) if "fault" in turns.schema.names else pa.nulls(len(at), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), turn, pc.coalesce(pa.array(roles, pa.string()), old), pc.fill_null(text, ""),
         pa.array(letters, pa.string()), pa.array(costs, pa.int64()), fault, old],
        ["conversation", "turn", "role", "text", "edit", "cost", "fault", "old_role"])


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make each conversation whole: one row per turn or insertion, in order.

    ``edit`` is K for a kept turn, R for one with a new ``role``, D for a deleted and I for an
    inserted one; without the deleted rows the result is the repaired conversation.  ``fault`` is
    the turn's first of: ``blank``, ``duplicate`` (role and text occurred before), ``truncated``
    (doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate turns are always deleted.

    Turns are ordered by number, nulls first, then role and text; null roles and texts are
    empty.  Rows without a conversation are left out, and other columns are ignored.  Conversation
    and turn numbers are whole numbers.  The rows of a conversation pass through one task in
    order, but are never held together.
    """
    own = turns.select(F.col(conversation).cast("bigint").alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                       *(F.coalesce(c, F.lit("")).alias(c2) for c, c2 in ((role, "role"), (text, "text")))
                       ).where("conversation is not null").repartition("conversation")
    seen = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    number = F.lit(len(INITIALS) - 1)
    for k, initial in enumerate(INITIALS[:-1]):
        number = F.when(F.col("role").startswith(initial), k).otherwise(number)
    judged = own.withColumn("copy", F.row_number().over(seen)).withColumn("fault", fault).withColumn(
        "kind", F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(1 + 2 * number + F.col("fault").isNotNull().cast("int")))
    order = ["conversation", "turn", "role", "text", "copy"]
    ahead = judged.sortWithinPartitions(*map(F.desc, order)).mapInArrow(
        _look_ahead, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in judged.schema) + ", after int")
    return ahead.sortWithinPartitions(*order).mapInArrow(_edit, EDITS)


class Summary:
    """What was wrong with a conversation, and what was done, from its edits in order."""

    def __init__(self, conversation: int):
        self.conversation, self.cost, self.gaps, self.illegal = conversation, 0, 0, 0
        self.faults, self.audit = dict.fromkeys(FAULTS, 0), []
        self.turn = self.role = None
        self.digest, self.between = hashlib.sha256(), ""

    def add(self, turn: int | None, role: str, text: str, edit: str, cost: int, fault: str | None, old_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "D":
            self.digest.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"
        if edit == "I":
            return
        if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = old_role
        if turn is not None:
            if self.turn is not None:
                self.gaps += max(0, turn - self.turn - 1)
            self.turn = turn

    def row(self) -> tuple:
        return (self.conversation, self.gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SUMMARY.split(", ")]
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])
    own = None
    for batch in batches:
        done = []
        for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if own is None or conversation != own.conversation:
                done += [own.row()] if own else []
                own = Summary(conversation)
            own.add(*edit)
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
    if own:
        yield pa.RecordBatch.from_pylist([dict(zip(names, own.row()))], schema)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repair_conversations``: missing turn numbers,
    faults by kind, neighbouring roles that may not follow each other, cost and letters of the
    edits, and a digest of the repaired conversation."""
    return edits.mapInArrow(_summarize, SUMMARY)
