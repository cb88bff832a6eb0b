"""Repairs of conversations against a plain shortest-path search.  All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from parcelwise.llm.conversations import apply_repairs, cheapest_edits, plan_repairs, repair_summary

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, list]:
    """``turns`` are (role, has to go, truncated).  Returns cost, edits and the result as (role, turn or None)."""
    heap, seen = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, kept = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in kept)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, edits, list(kept)
        # Only the last role and whether there is any matter for what may follow.
        if (at, initials[-1:]) in seen:
            continue
        seen.add((at, initials[-1:]))
        steps = [("I", 3, at, (role, None)) for role in ("user", "assistant")]
        if at < len(turns):
            role, gone, cut = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, kept))
            if not gone:
                steps += [("K", 3 * cut, at + 1, (role, at)), *(("R", 3 + 3 * cut, at + 1, (r, at)) for r in ("user", "assistant"))]
        for edit, price, after, turn in steps:
            if re.fullmatch(r"s?(ua)*u?", initials + turn[0][:1]) and turn[0]:
                heapq.heappush(heap, (cost + price, edits + edit, after, (*kept, turn)))


def test_edits_equal_a_shortest_path():
    rng = random.Random(4)
    for n in [*range(9)] * 60 + [60, 130, 300]:
        turns = [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
                  rng.random() < 0.15, rng.random() < 0.2) for _ in range(n)]
        kinds = [r[:1] if r[:1] in ("s", "u", "a") and r else "x" for r, _, _ in turns]
        written = "".join("-" if gone else k.upper() if cut else k for k, (_, gone, cut) in zip(kinds, turns))
        assert cheapest_edits(written) == plain_repair(turns)[:2], written


def test_long_conversations_take_linear_time():
    cost, edits = cheapest_edits("uaaUu-a" * 40_000)
    assert len(edits) >= 280_000 and cost > 0


def plain_summary(rows: list[tuple]) -> tuple:
    """Figures, edits and digest of one conversation given in order."""
    faults, seen, turns = [0, 0, 0], set(), []
    for _, _, role, text in rows:
        blank, cut = not text.strip(" \t\n\x0b\f\r"), text.rstrip(" \t\n\x0b\f\r")[-1:] not in tuple(".!?")
        fault = 0 if blank else 1 if (role, text) in seen else 2 if cut else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        turns.append((role, fault in (0, 1), fault == 2))
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    cost, edits, kept = plain_repair(turns)
    joined = "\n".join(f"{role}:{'' if at is None else rows[at][3]}" for role, at in kept)
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, edits,
            hashlib.sha256(joined.encode()).hexdigest())


def test_summary_of_whole_conversations(spark):
    rng = random.Random(5)
    rows = []
    for conversation in [*range(40), None]:
        size = 400 if conversation == 7 else rng.randrange(1, 9)
        for turn in sorted(rng.sample(range(-2, 2 * size), size)):
            row = (conversation, turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                   rng.choice(["", " \n\t", "Cut", "One.", "Two?\n", "Say so. Or", "é!", f"{turn}."]))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(3, None, "system", "No number.")]
    given = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1])):
        given[row[0]].append(row)
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(i,) for i in [*given, 99]], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_summary(ids, table.repartition(5)).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {key: plain_summary(turns) for key, turns in given.items()}


def test_repaired_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "user", "Hi there."), (1, 2, None, None), (1, 3, "assistant", "Yes.")],
                                 "conv_id long, turn long, role string, text string")
    plans = plan_repairs(rows)
    assert plans.first()["audit"] == "KIKDK"
    got = apply_repairs(rows, plans).orderBy("position").collect()
    assert [(r["role"], r["text"], r["edit"]) for r in got] == [
        ("user", "Hello.", "K"), ("assistant", "", "I"), ("user", "Hi there.", "K"), ("assistant", "Yes.", "K")]
    assert plan_repairs(rows.where("false")).collect() == apply_repairs(rows.where("false"), plans.where("false")).collect() == []
