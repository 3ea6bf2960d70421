"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or has turns of user and assistant in
alternation, from a user's to an assistant's, after at most one system turn.
Damaged ones are edited turn by turn: delete (cost 2), insert an empty turn
(5), keep (0), or give a turn another role (1). Blank turns and repeats must go,
and a turn that breaks off costs 5 more if it stays.

The cheapest edits are found by iterative-deepening A*: a depth-first search
that tries edits in the order of their initials and gives up where the cost so
far and the least cost of what remains exceed a bound. A table keeps, for each
place in the conversation, the least remaining cost that failed searches have
proven, so no search fails there twice for the same reason. The bound rises to
the least cost that exceeded it until a search succeeds; its first success is
the cheapest repair, and of several the one whose edits come first in order.
Long conversations are searched in stretches from the last to the first, so that
the time grows with their length only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a turn that breaks off costs unless it is deleted.
BROKEN_OFF = 5
#: Turns in a stretch.
STRETCH = 64
#: Which role may follow each state of a conversation, by its initial, and the
#: state it leads to. "" is the start; "" and "a" may end.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("", "a")
#: The role that an edit gives a turn in each state.
GIVEN = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def edits(place: tuple[int, str], roles: Sequence[str], faults: Sequence[str]) -> Iterator[tuple[int, str, tuple[int, str]]]:
    """Cost, initial and next place of every edit at ``place``: the number of
    turns behind it and the state, in the order of the initials."""
    i, state = place
    given = GIVEN[state][0]
    if i < len(roles):
        yield COSTS[DELETE], DELETE, (i + 1, state)
    yield COSTS[INSERT], INSERT, (i, given)
    if i < len(roles) and faults[i] not in ("blank", "duplicate"):
        more = BROKEN_OFF if faults[i] == "truncated" else 0
        if roles[i][:1] in NEXT[state]:
            yield COSTS[KEEP] + more, KEEP, (i + 1, NEXT[state][roles[i][:1]])
        yield COSTS[REROLE] + more, REROLE, (i + 1, given)


def cheapest_edits(roles: Sequence[str], faults: Sequence[str]) -> tuple[int, str]:
    """Least cost of a repair, and its edits' initials. ``faults`` has each
    turn's fault: blank, duplicate, truncated or none."""
    end = len(roles)
    least = [0] * (end + 1)
    proven: dict[tuple[int, str], int] = {}

    def search(start: tuple[int, str], stop: int) -> tuple[int, str]:
        """Least cost from ``start`` on, and the edits up to ``stop``, from
        where on the table is exact."""
        bound = proven.get(start, least[start[0]])
        while True:
            # Open places: the place, its cost so far, its untried edits, and the least cost through those tried.
            path = [[start, 0, edits(start, roles, faults), None]]
            audit: list[str] = []
            while path:
                place, cost, untried, _ = top = path[-1]
                if place[0] == stop and (stop < end or place[1] in ENDS):
                    return cost + proven.get(place, 0), "".join(audit)
                for price, initial, after in untried:
                    remaining = price + proven.get(after, least[after[0]])
                    if cost + remaining <= bound:
                        audit.append(initial)
                        path.append([after, cost + price, edits(after, roles, faults), None])
                        break
                    top[3] = remaining if top[3] is None else min(top[3], remaining)
                else:
                    path.pop()
                    proven[place] = max(top[3], proven.get(place, 0))
                    if path:
                        audit.pop()
                        before = path[-1]
                        remaining = cost - before[1] + proven[place]
                        before[3] = remaining if before[3] is None else min(before[3], remaining)
            bound = proven[start]

    # Stretches from the last to the first: each search ends where the next stretch has its exact costs.
    for first in reversed(range(0, end, STRETCH)):
        stop = min(first + STRETCH, end)
        for i in reversed(range(first, stop)):
            least[i] = least[i + 1] + (COSTS[DELETE] if faults[i] else 0)
        exact = {(first, state): search((first, state), stop)[0] for state in NEXT}
        proven |= exact
        least[first] = min(exact.values())
    return search((0, ""), end)


def first_faults(roles: Sequence[str], texts: Sequence[str]) -> list[str]:
    """The first fault of each turn: blank, duplicate of an earlier one,
    truncated, which is ending without ``.``, ``!`` or ``?``, or none."""
    found, seen = [], set()
    for role, text in zip(roles, texts):
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def apply_edits(audit: str, roles: Sequence[str], texts: Sequence[str]) -> list[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    repaired, state, i = [], "", 0
    for edit in audit:
        if edit == INSERT:
            repaired.append((GIVEN[state], ""))
        elif edit != DELETE:
            repaired.append((GIVEN[state] if edit == REROLE else roles[i], texts[i]))
        if edit != DELETE:
            state = repaired[-1][0][:1]
        i += edit != INSERT
    return repaired


TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
REPAIR = {"faults": pa.list_(pa.string()), "cost": pa.int64(), "audit": pa.string(), "repaired": pa.list_(TURN)}


def repair_turns(turns: Column) -> Column:
    """Column expression: ``faults`` (one per turn), ``cost``, ``audit`` and
    the ``repaired`` turns of an array of ``role`` and ``text``. Nulls in it
    count as empty; an empty or null array needs no edits."""

    @F.arrow_udf("faults array<string>, cost long, audit string, repaired array<struct<role: string, text: string>>")
    def repaired(column: pa.Array) -> pa.Array:
        made = []
        for conversation in column:
            rows = conversation.as_py() or []
            roles, texts = [r["role"] or "" for r in rows], [r["text"] or "" for r in rows]
            faults = first_faults(roles, texts)
            cost, audit = cheapest_edits(roles, faults)
            made.append((faults, cost, audit, [{"role": r, "text": t} for r, t in apply_edits(audit, roles, texts)]))
        columns = zip(*made) if made else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, REPAIR.values())], list(REPAIR))

    return repaired(turns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns(conv_id, turn, role, text)``, null
    included: its ``turns`` in order, their ``faults``, and the ``cost``,
    ``audit`` and ``repaired`` turns of the cheapest repair.

    Turns without a number come first; turns of one number are ordered by role
    and text. Other columns are left out.
    """
    rows = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(rows)).alias("turns"))
    made = whole.withColumn("made", repair_turns(F.transform("turns", lambda t: F.struct(t["role"], t["text"]))))
    return made.select("conv_id", "turns", "made.*")
