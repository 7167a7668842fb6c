"""Repaired conversations against a search over all sequences of edits."""

import hashlib
import heapq
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from cadastra.llm import turn_repair
from cadastra.llm.turn_repair import BLOCK, KINDS, repair_conversations, summarize_repairs, tables, vectors_after

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # the initials that may follow
NAMES = {"u": "user", "a": "assistant"}


def judge(turns):
    """Role, text and fault of each turn."""
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip("\x20\t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def search(turns):
    """The cheapest edits, of equal ones the first in the alphabet, and the repaired turns."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(5, "I", at, new, f"{NAMES[new]}:") for new in NEXT[last] if new in NAMES]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((2, "D", at + 1, last, None))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                steps += [(extra, "K", at + 1, new, f"{role}:{text}") for new in NEXT[last] if role[:1] == new]
                steps += [(extra + 1, "R", at + 1, new, f"{NAMES[new]}:{text}") for new in NEXT[last] if new in NAMES]
        for price, letter, to, new, line in steps:
            heapq.heappush(waiting, (cost + price, audit + letter, to, new, kept if line is None else (*kept, line)))


def test_equals_a_search_over_all_edits(spark):
    # Made-up turns, some of them faulty.
    rng = random.Random(6)
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rng.choice(["Yes.", "No!", "Why?\n", "Well", "", " ", None, f"Number {rng.random()}."]), "x")
            for c in range(400) for _ in range(rng.randint(1, 11))]
    table = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x")], "conv_id int, turn int, role string, text string, edit string")
    found = {r["conversation"]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(table)).collect()}
    own = defaultdict(list)
    for c, turn, role, text, _ in rows:
        own[c].append((-1 if turn is None else turn, role or "", text or ""))
    assert found.keys() == own.keys()
    for c, turns in own.items():
        turns.sort()
        judged = judge([t[1:] for t in turns])
        cost, audit, kept = search(judged)
        numbers = {t for t, _, _ in turns if t >= 0}
        assert found[c] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == fault for _, _, f in judged) for fault in turn_repair.FAULTS),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert repair_conversations(table.where("false")).count() == 0


def test_edits_keep_their_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "tool", "Good day.")],
                                  "conv_id int, turn int, role string, text string")  # invented turns
    assert [tuple(r)[1:] for r in repair_conversations(table).collect()] == [
        (0, "user", "Hello.", "K", 0, None, "user"), (1, "user", "Hello.", "D", 2, "duplicate", "user"),
        (2, "assistant", "Good day.", "R", 1, None, "tool")]


def test_blocks_equal_single_turns():
    own, rng = tables(), np.random.default_rng(7)
    assert own.blocks.shape == (len(own.steps), KINDS ** BLOCK)
    for size in [0, 1, 3, 4, 5, 8, 103]:
        kinds = rng.integers(0, KINDS, size)
        vector, expected = 3, []
        for kind in kinds:
            expected.append(vector)
            vector = own.steps[vector, kind]
        after, before = vectors_after(kinds, 3)
        assert after.tolist() == expected and before == vector


def test_conversations_go_on_from_batch_to_batch():
    rng = np.random.default_rng(8)
    ids, kinds = np.sort(rng.integers(0, 9, 500))[::-1].copy(), rng.integers(0, KINDS, 500)
    whole = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(kinds)], ["conversation", "kind"])
    parts = [whole.slice(a, b - a) for a, b in zip([0, 3, 200, 201], [3, 200, 201, 500])]
    expected = next(turn_repair._look_ahead(iter([whole])))["after"].to_pylist()
    assert [x for b in turn_repair._look_ahead(iter(parts)) for x in b["after"].to_pylist()] == expected
