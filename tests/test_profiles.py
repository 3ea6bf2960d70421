"""JSON profiles and unusual days on small rows with known answers."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from scourkit.functions.json import json_type, strict_json
from scourkit.plans.events import json_profile
from scourkit.plans.sightings import monthly_trends, unusual_days

# Texts that are made up to be almost JSON.
MALFORMED = ["", "  ", '{"a":1} x', '{"a":1}],[', '{"a":1}},{', "1,2", '1,"v":2', '1],"v":[1', '{"a":1,}', "{a:1}", '{"a":01}', '{"a":NaN}', '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', '{"a":"x\ny"}']
VALUES = {"object": ['{"a":1}', ' {"a": 7}\n', "{}"], "array": ["[1]"], "string": ['"s"'], "null": ["null"], "number": ["1", "-2.5e3"], "boolean": ["true"]}


def test_strict_json_takes_exactly_one_value(spark):
    rows = [(t, None) for t in [*MALFORMED, None]] + [(t, kind) for kind, those in VALUES.items() for t in those]
    df = spark.createDataFrame(rows, "text string, kind string")
    wrong = df.where(~json_type(strict_json(F.col("text"))).eqNullSafe(F.col("kind")))
    assert wrong.collect() == []


def test_json_profile_counts_names_types_and_faults(spark):
    rows = ['{"a":1,"A":"x"}', '{"a":-2.5,"b":null}', '{"a":"1"}', "{}", "[1]", "{", "", None, None]
    got = json_profile(spark.createDataFrame([(t,) for t in rows], "t string"), "t").collect()
    assert {tuple(r) for r in got} == {
        ("a", "number", 2, -2.5, 1.0), ("a", "string", 1, None, None), ("A", "string", 1, None, None), ("b", "null", 1, None, None),
        (None, "no object", 1, None, None), (None, "malformed", 2, None, None), (None, "missing", 2, None, None),
    }


def test_json_profile_of_an_empty_table(spark):
    assert json_profile(spark.createDataFrame([], "t string"), "t").count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_unusual_days_equal_a_plain_search(spark, seed):
    rng, start, length = random.Random(seed), dt.date(2024, 2, 1), 60
    counts = {g: [rng.choice([0, 0, 1, 2, 2, 3, 40 if g == "b" else 2]) for _ in range(length)] for g in "abc"}
    counts["d"] = [5] * length  # without spread, any other count is unusual
    counts["d"][40] = 0
    counts["e"] = [3_000_000_000] * 50 + [3_000_000_001] + [0] * 9
    rows = [(g, start + dt.timedelta(i), n) for g, days in counts.items() for i, n in enumerate(days) if n]
    daily = spark.createDataFrame(rows, "g string, day date, n long")
    got = unusual_days(daily, "g", F.lit(start), F.lit(start + dt.timedelta(length - 1))).collect()
    want = {}
    for g, days in counts.items():
        for i in range(28, length):
            before = days[i - 28 : i]
            if (days[i] * 28 - sum(before)) ** 2 > 9 * (28 * sum(n * n for n in before) - sum(before) ** 2):
                want[g, start + dt.timedelta(i)] = (days[i], statistics.fmean(before), statistics.pstdev(before))
    assert {(r.g, r.day) for r in got} == set(want)
    for r in got:
        assert (r.n, r.expected, r.spread) == pytest.approx(want[r.g, r.day])


def test_monthly_trends_fill_months_and_add_up(spark):
    day = dt.date
    periods = [("x", day(2024, 1, 5), day(2024, 3, 1)), ("x", day(2024, 3, 31), day(2024, 3, 31)), ("y", day(2024, 4, 2), day(2024, 5, 9))]
    got = monthly_trends(spark.createDataFrame(periods, "g string, a date, b date"), "g", "a", "b").orderBy("g", "month")
    assert [(r.g, r.month.month, r.opened, r.held, r.change) for r in got.collect()] == [
        ("x", 1, 1, 1, None), ("x", 2, 0, 1, -1), ("x", 3, 1, 2, 1), ("x", 4, 0, 0, -1), ("x", 5, 0, 0, 0), ("y", 4, 1, 1, None), ("y", 5, 0, 1, -1),
    ]
