"""Conversation repair against a plain search. All turns are made up, and
damaged on purpose."""

import heapq
import random
import re

import pytest

from scourkit.llm import repair
from scourkit.llm.queries import conversation_repairs


def plain_edits(roles, faults):
    """Cheapest edits by trying all of them in order of cost and initials."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, i, made = heapq.heappop(waiting)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        tried = [(5, "I", i, role) for role in "ua"]
        if i < len(roles):
            tried.append((2, "D", i + 1, ""))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                tried += [(more, "K", i + 1, roles[i][:1] or "-"), *((1 + more, "R", i + 1, role) for role in "ua")]
        for price, edit, after, role in tried:
            if re.fullmatch("(s?(ua)*u?)?", made + role):
                heapq.heappush(waiting, (cost + price, audit + edit, after, made + role))


@pytest.mark.parametrize("stretch", [1, 2, 64])
def test_edits_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    chance = random.Random(stretch)
    for _ in range(200):
        size = chance.randrange(7)
        roles = [chance.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]) for _ in range(size)]
        faults = [chance.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(size)]
        assert repair.cheapest_edits(roles, faults) == plain_edits(roles, faults)


def test_long_conversations_are_searched_in_stretches():
    roles, faults = ["user", "user", "assistant", "user", "system"] * 4000, ["", "", "truncated", "blank", ""] * 4000
    cost, audit = repair.cheapest_edits(roles, faults)
    made = "".join(role[:1] for role, _ in repair.apply_edits(audit, roles, roles))
    assert re.fullmatch("(s?(ua)+)?", made) and 0 < cost <= 2 * len(roles)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "assistant", "Right"), (1, 5, "user", " \t"),
        (2, None, "user", "Well!"), (2, None, None, None), (None, 3, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair.repair_conversations(turns.selectExpr("*", "1 as cost")).collect()}
    assert found[1].faults == ["", "", "duplicate", "truncated", "blank"] and (found[1].cost, found[1].audit) == (6, "KKDDD")
    assert [tuple(t) for t in found[1].repaired] == [("user", "Hi."), ("assistant", "Yes?")]
    assert found[None].audit == "D" and found[None].repaired == []
    digests = {r.conv_id: r for r in conversation_repairs(turns, spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")).collect()}
    assert tuple(digests[1])[:8] == (1, 2, 1, 1, 1, 2, 6, "KKDDD")
    assert (digests[2].gaps, digests[2].blank) == (0, 1)
    assert tuple(digests[3])[1:] == (0, 0, 0, 0, 0, 0, "", "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855")
    assert len(digests) == 4 and repair.repair_conversations(turns.limit(0)).collect() == []
