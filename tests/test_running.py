"""Running aggregates, as-of joins, periods and typing errors against plain
versions of them."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from scourkit.operators.running import asof_join, running
from scourkit.operators.typos import typo_groups
from scourkit.plans.sightings import most_at_once

T0 = dt.datetime(2024, 3, 31)


def test_running_sum_of_a_group_over_many_ranges(spark):
    chance = random.Random(2)
    # Nine tenths of the rows are one group's.
    rows = [(chance.choice("abbbbbbbbb"), i, chance.choice([None, 1, 2, 5])) for i in range(3000)]
    table = spark.createDataFrame(rows, "g string, at int, n int")
    found = running(table, ["g"], ["at"], "n", F.sum, lambda a, b: a + b)
    assert found.columns == ["g", "at", "n"]
    sums, expected = {}, {}
    for g, at, n in rows:
        if n is not None:
            sums[g] = sums.get(g, 0) + n
        expected[g, at] = sums.get(g)
    assert {(r.g, r["at"]): r.n for r in found.collect()} == expected


def test_asof_join_takes_the_latest_earlier_row(spark):
    chance = random.Random(3)
    moment = lambda: T0 + dt.timedelta(hours=chance.randrange(60))
    left = [(i, chance.choice([1, 1, 1, 1, 2, None]), moment()) for i in range(300)] + [(300, 1, None), (301, 3, T0)]
    right = [(chance.choice([1, 1, 1, 2, None]), chance.choice([moment(), None]), i, chance.choice("xyz")) for i in range(400)]
    found = asof_join(
        spark.createDataFrame(left, "id int, k int, t timestamp_ntz"), spark.createDataFrame(right, "k int, t timestamp_ntz, n int, name string"),
        on="k", at="t", first=[F.col("name"), F.bitwise_not("n")],
    ).collect()
    expected = {}
    for i, k, t in left:
        if k is not None and t is not None:
            earlier = [r for r in right if r[0] == k and r[1] is not None and r[1] < t]
            expected[i] = min(earlier, key=lambda r: (T0 - r[1], r[3], -r[2])) if earlier else None
    assert {r.id: tuple(r.match) if r.match else None for r in found} == expected


def test_most_periods_at_once(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [("a", day(0), day(3)), ("a", day(3), day(5)), ("a", day(4), day(5)), ("a", day(5), day(5)), ("b", day(1), day(1)), ("b", day(2), day(9))]
    found = most_at_once(spark.createDataFrame(rows, "g string, s timestamp_ntz, e timestamp_ntz"), "g", "s", "e").collect()
    assert sorted(map(tuple, found)) == [("a", 4, 3, day(5)), ("b", 2, 1, day(1))]


def one_error(a: str, b: str) -> bool:
    """Whether one typing error turns ``a`` into ``b``, by trying them all."""
    letters = set(b)
    left_out = {a[:i] + a[i + 1 :] for i in range(len(a))}
    added = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    replaced = {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    swapped = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in left_out | added | replaced | swapped


def test_typing_errors_connect_names(spark):
    chance = random.Random(4)
    names = {"", "x", "hello", "helo", "ehllo", "héllo", "漢字社", "漢社字", "long " * 30, "lnog " + "long " * 29, "alone here"}
    names |= {"".join(chance.choice("abcdefg\n") for _ in range(chance.randrange(3, 6))) for _ in range(250)}
    root = {n: n for n in names}
    pairs = [(a, b) for a in names for b in names if one_error(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    expected = {n: root[n] for n in {a for a, _ in pairs}}
    found = typo_groups(spark.createDataFrame([(n,) for n in names] + [(None,)], "name string"), "name")
    assert {r.name: r.root for r in found.collect()} == expected
    assert len(set(expected.values())) > 5
