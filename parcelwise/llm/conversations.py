"""Repair of the turn structure of conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Others are repaired by the cheapest edits: keep a
turn, delete it, give it another role, or insert an empty one.  Blank and repeated
turns must go, and a truncated turn that stays has its price.

The edits are found by iterative-deepening A*: a depth-first search that tries edits
in the order of their initials and gives up a path as soon as its cost and the least
cost still ahead exceed a bound, which then rises by what was missing.  States that
failed are remembered with the cost they need at least, so no bound searches them
twice in vain.  The first path accepted is the cheapest, and the first in ASCII order
among equals.  Long conversations are searched in blocks from the last to the first,
each with the exact cost of what follows, so the work grows with their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.storage import stored

DELETE, ADD, REROLE, TRUNCATED = 4, 3, 3, 3
BLANKS = " \t\n\x0b\f\r"
# Turns searched at a time.
BLOCK = 48
# What a conversation can be at: nothing yet, after a system, a user's or an assistant's turn.  For
# each the kinds of turn that may follow (s, u, a) with the state they lead to, and the role to add.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEEDED = ("u", "u", "a", "u")
# Empty turns that complete a conversation in each state.
MISSING = (0, 2, 1, 0)
ROLES = {"u": "user", "a": "assistant"}


@lru_cache(1 << 14)
def _search(turns: str, after: tuple[int, ...], start: int) -> tuple[int, str, int]:
    """Cost, edits and last state of the cheapest way through a block of turns.

    A turn is its role's initial: in lower case, in upper case if truncated, ``-`` if it
    has to go.  ``after`` is the exact cost of what follows the block from each state.
    """
    ahead = [min(after)]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + (DELETE if turn == "-" else TRUNCATED if turn.isupper() else 0))
    ahead.reverse()
    needs: dict[tuple[int, int], int] = {}  # failed states: the least cost from there on

    def visit(at: int, state: int, budget: int) -> tuple[str, int] | int:
        """Edits and last state within the budget, or else what is missing at least."""
        least = after[state] if at == len(turns) else needs.get((at, state), ahead[at])
        if least > budget:
            return least - budget
        if at == len(turns):
            return "", state
        turn, role = turns[at], NEEDED[state]
        edits = [("D", DELETE, at + 1, state), ("I", ADD, at, FOLLOWS[state][role])]
        if turn != "-":
            price = TRUNCATED if turn.isupper() else 0
            if turn.lower() in FOLLOWS[state]:
                edits.append(("K", price, at + 1, FOLLOWS[state][turn.lower()]))
            edits.append(("R", price + REROLE, at + 1, FOLLOWS[state][role]))
        missing = []
        for edit, cost, place, following in edits:
            found = visit(place, following, budget - cost)
            if isinstance(found, tuple):
                return edit + found[0], found[1]
            missing.append(found)
        needs[at, state] = budget + min(missing)
        return min(missing)

    bound = ahead[0]
    while isinstance(found := visit(0, start, bound), int):
        bound += found
    return bound, *found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation; see ``_search`` for how turns are written."""
    blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)]
    follows = [tuple(ADD * n for n in MISSING)]
    for block in reversed(blocks[1:]):
        costs = [_search(block, _relative(follows[-1]), state)[0] + min(follows[-1]) for state in range(4)]
        follows.append(tuple(costs))
    total, state, edits = None, 0, []
    for block in blocks:
        after = follows.pop()
        cost, found, state = _search(block, _relative(after), state)
        total = cost + min(after) if total is None else total
        edits.append(found)
    return total or 0, "".join(edits) + "I" * MISSING[state]


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs above the least of them, so that alike blocks are searched once."""
    return tuple(c - min(costs) for c in costs)


def _turns(rows: DataFrame) -> DataFrame:
    """Turns with ``place``, their turn number (null first), and ``mark``, a digest of role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return rows.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.coalesce(F.col("turn").cast("bigint"), F.lit(-2**63)).alias("place"),
        role.alias("role"), text.alias("text"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("mark"))


def _grouped(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition and in order, to be read as a stream."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "place", "mark")


FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures and edits per conversation; holds one character per turn of the one being read."""
    names = ["conv_id", *FIGURES, "audit"]
    kinds = [pa.int64()] * 7 + [pa.string()]
    done: list[tuple] = []

    def finished() -> None:
        cost, audit = cheapest_edits("".join(turns))
        present = high is not None
        done.append((conversation, high - low + 1 - numbers if present else 0, *faults, illegal, cost, audit))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    turns: list[str] = []
    conversation = None
    for batch in batches:
        for key, place, mark, initial, state, first in zip(*(c.to_pylist() for c in batch.columns)):
            if not turns or key != conversation:
                if turns:
                    finished()
                conversation, turns, faults, illegal = key, [], [0, 0, 0], 0
                low = high = before = None
                numbers = 0
            if place != -2**63 and place != high:
                low, high, numbers = place if low is None else low, place, numbers + 1
            fault = 0 if state == "blank" else 1 if first < place or before == (place, mark) else 2 if state == "cut" else None
            if fault is not None:
                faults[fault] += 1
            if turns and role + initial not in ("su", "ua", "au"):
                illegal += 1
            role, before = initial, (place, mark)
            # Roles of no known kind are written as "x": they can be changed but not kept.
            kind = initial if initial in ("s", "u", "a") else "x"
            turns.append("-" if fault in (0, 1) else kind.upper() if fault == 2 else kind)
        if len(done) > 10_000:
            yield batch_of(done)
            done = []
    if turns:
        finished()
    if done:
        yield batch_of(done)


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults of each conversation in ``rows(conv_id, turn, role, text)`` and the edits that repair it.

    Turns are taken by number, null first, equal numbers by a digest of their content.  A
    null role or text counts as a space.  Rows with a null id are one conversation; other
    columns are ignored.  Returns per ``conv_id``: ``gaps`` (numbers missing between the
    first and the last), ``blank``, ``duplicate`` (role and text as in an earlier turn),
    ``truncated`` (no full stop, exclamation or question mark at the end), each turn
    counted for its first fault; ``illegal`` (neighbours whose roles do not follow each
    other), ``cost`` and ``audit``, the initials of the edits in order.
    """
    turns = _turns(rows)
    written = F.rtrim("text", F.lit(BLANKS))
    state = F.when(written == "", "blank").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "cut")
    shapes = turns.select("conv_id", "place", "mark", F.substring("role", 1, 1).alias("initial"), state.alias("state"))
    firsts = turns.groupBy(F.col("conv_id").alias("c"), F.col("mark").alias("m")).agg(F.min("place").alias("first"))
    known = shapes.join(firsts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("mark") == F.col("m"))).drop("c", "m")
    return _grouped(known).mapInArrow(_plan, f"conv_id bigint, {', '.join(f'{f} bigint' for f in FIGURES)}, audit string")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation starts with its audit, and after the last turn come edits without one."""
    names = ["conv_id", "position", "role", "text", "edit", "digest"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4]
    for batch in batches:
        done: list[tuple] = []

        def put(role: str, text: str, edit: str) -> None:
            nonlocal count, state
            digest.update((f"{role}:{text}" if count == 0 else f"\n{role}:{text}").encode())
            state = FOLLOWS[state][role[0]]
            done.append((key, count, role, text, edit, digest.hexdigest()))
            count += 1

        for key, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                edits, at, count, state, digest = audit, 0, 0, 0, hashlib.sha256()
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    put(ROLES[NEEDED[state]] if edit == "R" else role, text, edit)
            while at < len(edits) and edits[at] == "I":
                put(ROLES[NEEDED[state]], "", "I")
                at += 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns of ``rows`` by the ``audit`` of each conversation in ``plans``.

    Returns ``conv_id``, ``position`` (from 0), ``role``, ``text``, ``edit`` and ``digest``: the
    SHA-256 of all turns up to this one, written ``role:text`` and joined by line breaks.
    The turns of a conversation pass through one task as a stream, since each digest needs
    the one before; texts are not held.
    """
    turns = _turns(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), "role", "text", "place", "mark")
    heads = plans.select("conv_id", "audit", *(F.lit(None).cast("string").alias(c) for c in ("role", "text")),
                         F.lit(None).cast("bigint").alias("place"), F.lit(None).cast("string").alias("mark"))
    return (_grouped(turns.union(heads)).select("conv_id", "audit", "role", "text")
            .mapInArrow(_repair, "conv_id bigint, position bigint, role string, text string, edit string, digest string"))


def repair_summary(ids: DataFrame, rows: DataFrame) -> DataFrame:
    """For each ``conv_id`` in ``ids`` the figures and edits of ``plan_repairs`` and ``repaired_sha256``, the digest of all
    its repaired turns.  A conversation without rows, or without turns after its repair, has that of an empty text."""
    plans = stored(plan_repairs(rows), "repair-plans")
    digests = (apply_repairs(rows, plans).groupBy(F.col("conv_id").alias("d"))
               .agg(F.max_by("digest", "position").alias("repaired_sha256")))
    same = lambda column: F.col("conv_id").eqNullSafe(F.col(column))
    found = ids.join(plans.withColumnRenamed("conv_id", "p"), same("p"), "left").join(digests, same("d"), "left")
    return found.select("conv_id", *(F.coalesce(f, F.lit(0)).cast("bigint").alias(f) for f in FIGURES),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
