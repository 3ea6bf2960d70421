"""Table operators against brute-force versions on small built rows."""

from __future__ import annotations

import pathlib
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from scourkit.operators.merge import merge_batch
from scourkit.operators.nulls import fill_remaining_strings, null_profile
from scourkit.operators.ranking import rank_within_groups, top_k, top_k_per_group
from scourkit.operators.relational import (
    conform_schema,
    extremes_by_group,
    leader_key,
)
from scourkit.operators.diff import changed_ranges, table_diff
from scourkit.operators.sampling import stratified_sample
from scourkit.plans.events import read_reach, write_daily_users


def test_rank_within_groups_matches_window(spark):
    rnd = random.Random(7)
    # A skewed group: "hot" holds most rows; None is a group of its own.
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), f"w{i}", rnd.randint(1, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, word string, n long").repartition(6)
    got = rank_within_groups(df, ["g"], "n", "word").select("g", "word", "id")
    w = Window.partitionBy("g").orderBy(F.col("n").desc(), "word")
    want = df.select("g", "word", (F.row_number().over(w) - 1).cast("int").alias("id"))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_top_k_ties_to_smaller_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "word string, count long")
    assert [tuple(r) for r in top_k(df, "count", "word", 3).collect()] == [("c", 7, 0), ("a", 5, 1), ("b", 5, 2)]
    per = top_k_per_group(df.withColumn("g", F.lit(1)), ["g"], "count", "word", 2)
    assert sorted(r["word"] for r in per.collect()) == ["a", "c"]


def test_extremes_and_leader(spark):
    df = spark.createDataFrame(
        [("x", "p", 5), ("x", "q", 5), ("x", "r", 1), ("x", "s", None), ("y", "p", None)],
        "k string, l string, t long",
    )
    ext = {r["k"]: r for r in extremes_by_group(df, "k", "l", "t").collect()}
    assert set(ext) == {"x"}
    assert (ext["x"]["max_label"], ext["x"]["max_total"], ext["x"]["min_label"], ext["x"]["labels"]) == ("p", 5, "r", 3)
    assert ext["x"]["all_labels"] == 11
    assert leader_key(df.where("t is null"), "k", "t").count() == 0


def test_conform_schema(spark):
    record = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    df = spark.createDataFrame([(1, "a", 2.0)], "ID int, Name string, extra double")
    out = conform_schema(df, record)
    assert out.schema == record
    with pytest.raises(ValueError, match="name"):
        conform_schema(df.drop("Name"), record)
    with pytest.raises(TypeError, match="id"):
        conform_schema(spark.createDataFrame([("1", "a")], "id string, name string"), record)
    with pytest.raises(TypeError, match="id"):
        conform_schema(spark.createDataFrame([(1.0, "a")], "id double, name string"), record)


def test_fill_remaining_strings_only_touches_text(spark):
    df = spark.createDataFrame([(None, None, float("nan"))], "s string, i int, d double")
    assert tuple(fill_remaining_strings(df).first())[:2] == ("n/a", None)


def test_null_profile(spark):
    df = spark.createDataFrame([(" ", 1), (None, None), ("x", 2), ("", 3)], "s string, i int")
    got = {r["column_name"]: tuple(r)[1:] for r in null_profile(df).collect()}
    assert got == {"s": (4, 1, 2), "i": (4, 1, None)}


def test_stratified_sample_sizes(spark):
    rows = [(i, "hot" if i % 3 else ("cold" if i % 2 else None)) for i in range(20000)]
    df = spark.createDataFrame(rows, "posting_id long, Location string")
    sample = stratified_sample(df, "Location", 0.01, seed=3, tie_key="posting_id")
    sizes = {r[0]: r[1] for r in sample.groupBy("Location").count().collect()}
    n = {r[0]: r[1] for r in df.groupBy("Location").count().collect()}
    for key, total in n.items():
        assert abs(sizes.get(key, 0) - 0.01 * total) <= 3 * (0.01 * total) ** 0.5 + 1
    again = stratified_sample(df, "Location", 0.01, seed=3, tie_key="posting_id")
    assert sorted(sample.collect()) == sorted(again.collect())
    assert sample.distinct().count() == sample.count()


def test_small_strata_get_their_share(spark):
    df = spark.range(30_000).select("id", (F.col("id") % 300).alias("stratum"))
    sizes = stratified_sample(df, "stratum", 0.01).groupBy("stratum").count().collect()
    assert len(sizes) == 300 and {r["count"] for r in sizes} == {1}


def test_only_candidates_of_a_sample_are_ranked(spark, monkeypatch):
    from scourkit.operators import sampling

    ranked = []
    rank = sampling.rank_within_groups
    monkeypatch.setattr(sampling, "rank_within_groups", lambda df, *a, **k: ranked.append(df.count()) or rank(df, *a, **k))
    # The last stratum has one row many times over, so all its keys are equal.
    df = spark.range(50_000).select((F.col("id") % 40_000).alias("a"), (F.col("id") % 3).alias("s")).union(spark.range(5000).select(F.lit(1), F.lit(9)))
    sizes = {r.s: r["count"] for r in stratified_sample(df, "s", 0.01).groupBy("s").count().collect()}
    assert sizes == {r.s: round(r["count"] / 100) for r in df.groupBy("s").count().collect()}
    assert ranked[0] < 0.02 * 50_000 + 5000


def test_differences_between_deliveries(spark):
    old = [(1, "a", None), (2, "b", 1.0), (2, "b", 1.0), (3, None, 2.0), (4, "d", 0.5), (900_000, "z", 1.0)]
    new = [(2, "b", 1.0), (3, "x", 2.0), (4, None, float("nan")), (5, "e", None), (900_000, "z", 1.0)]
    tables = [spark.createDataFrame(rows, "id long, name string, size double") for rows in (old, new)]
    found = lambda a, b: sorted(map(tuple, table_diff(a, b, "id").collect()))
    assert found(*tables) == [(1, "removed", None), (3, "changed", "name"), (4, "changed", "name,size"), (5, "added", None)]
    assert [r[1] for r in found(*reversed(tables))] == ["added", "changed", "changed", "removed"]
    assert found(tables[0], tables[0].distinct()) == [] == found(tables[0].limit(0), tables[0].limit(0))
    # Only the ranges of keys that differ are compared row by row.
    parts = [t.withColumn("part", F.expr("id div 100")) for t in tables]
    assert [r.part for r in changed_ranges(*parts, "part").collect()] == [0]


def test_reach_adds_up_deliveries(spark, scratch):
    rows = [(f"2024-03-{d:02} 10:00:00", user) for d in (1, 2, 9) for user in range(d * 400, d * 400 + 800)] + [(None, 1), ("2024-03-20 00:00:00", None)]
    table = spark.createDataFrame(rows, "ts string, user_id long").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    for delivery in (table.where("user_id % 2 = 0"), table.where("user_id % 3 < 2"), table):
        write_daily_users(delivery, f"{scratch}/users")
    found = {(r.day.day, r.days): r.users for r in read_reach(spark, f"{scratch}/users").collect()}
    assert len(found) == 9 * 3 and found[5, 1] == 0
    for (day, days), users in found.items():
        exact = len({user for ts, user in rows if ts and user and day - days < int(ts[8:10]) <= day})
        assert abs(users - exact) <= 0.05 * exact


def test_merge_batch_is_idempotent_and_order_free(spark, scratch):
    facts = spark.createDataFrame([(i, i % 3) for i in range(30)], "k long, g long")

    def summarise(df):
        return df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))

    def reaggregate(df):
        return df.groupBy("g").agg(F.sum("n").alias("n"))

    a, b = facts.where("k < 20"), facts.where("k >= 10")
    # Each merge writes a new version, so results are collected at once.
    merge_batch(spark, a, f"{scratch}/one", ["k"], summarise, reaggregate)
    first = sorted(tuple(r) for r in merge_batch(spark, b, f"{scratch}/one", ["k"], summarise, reaggregate).collect())
    again = sorted(tuple(r) for r in merge_batch(spark, b, f"{scratch}/one", ["k"], summarise, reaggregate).collect())
    merge_batch(spark, b, f"{scratch}/two", ["k"], summarise, reaggregate)
    other = sorted(tuple(r) for r in merge_batch(spark, a, f"{scratch}/two", ["k"], summarise, reaggregate).collect())
    want = sorted(tuple(r) for r in summarise(facts).collect())
    assert first == again == other == want


def test_merge_by_part_reads_only_the_parts_of_the_batch(spark, scratch):
    facts = spark.createDataFrame([(i, i // 10 if i < 30 else None) for i in range(40)], "k long, g long")

    def summarise(df):
        return df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))

    def reaggregate(df):
        return df.groupBy("g").agg(F.sum("n").alias("n"))

    for batch in ("k < 15", "k >= 5", "k >= 25", "k < 0"):
        got = merge_batch(spark, facts.where(batch), scratch, ["k"], summarise, reaggregate, part=F.col("g"))
    assert {tuple(r) for r in got.collect()} == {(0, 10), (1, 10), (2, 10), (None, 10)}
    stored = spark.read.parquet(f"{scratch}/facts")
    assert stored.count() == 40 and {r["_part"] for r in stored.select("_part").collect()} == {"0", "1", "2", "none"}


def test_merge_opens_no_older_files_than_it_needs(spark, scratch):
    facts = spark.createDataFrame([(i, i // 10) for i in range(30)], "k long, g long")
    merge = lambda batch: merge_batch(
        spark, facts.where(batch), scratch, ["k"], lambda df: df.groupBy("g").agg(F.count("*").alias("n")),
        lambda df: df.groupBy("g").agg(F.sum("n").alias("n")), part=F.col("g"))
    merge("k < 10")
    merge("k between 10 and 14")
    for folder in ("facts/_merge=0", "versions/v=0"):
        for file in pathlib.Path(scratch, folder).rglob("part-*.parquet"):
            file.write_bytes(b"unreadable, made up for the test")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert {tuple(r) for r in merge("k >= 12").collect()} == {(0, 10), (1, 10), (2, 10)}


def test_merge_recovers_pending_facts(spark, scratch):
    """Facts appended by a merge that stopped before logging its version are
    folded in by the next merge."""
    facts = spark.createDataFrame([(i, i % 2) for i in range(10)], "k long, g long")

    def summarise(df):
        return df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))

    def reaggregate(df):
        return df.groupBy("g").agg(F.sum("n").alias("n"))

    target = f"{scratch}/t"
    merge_batch(spark, facts.where("k < 4"), target, ["k"], summarise, reaggregate)
    # A merge that got as far as appending its facts, then stopped.
    facts.where("k >= 4 and k < 7").withColumns({"_merge": F.lit(1), "_part": F.lit("all")}).write.mode("append").partitionBy("_merge", "_part").parquet(f"{target}/facts")
    got = merge_batch(spark, facts.where("k >= 7"), target, ["k"], summarise, reaggregate)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in summarise(facts).collect())


def test_subtitle_deliveries_in_any_order(spark, data_root, scratch):
    from scourkit.plans import subtitles

    lines = spark.read.parquet(f"{data_root}/sf0.01/subtitle_lines.parquet")
    want = sorted(tuple(r) for r in subtitles.word_counts_with_lines(lines).select("season", "word", "count", "lines").collect())
    by_episode = [lines.where(F.col("episode") == e) for e in (3, 1, 2)] + [lines.where(~F.col("episode").isin(1, 2, 3))]
    got = subtitles.merge_deliveries(spark, by_episode, f"{scratch}/a")
    assert sorted(tuple(r) for r in got.select("season", "word", "count", "lines").collect()) == want
    # Redelivering a whole season afterwards changes nothing.
    again = subtitles.merge_deliveries(spark, [lines.where("season = 2")], f"{scratch}/a")
    assert sorted(tuple(r) for r in again.select("season", "word", "count", "lines").collect()) == want


def _priced(spark):
    """Vehicles of which no two have the same mileage."""
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), i * 7.3, rnd.randint(0, 9), 500 + rnd.randint(0, 900) + 9 * (3000 - i)) for i in range(3000)]
    return spark.createDataFrame(rows, "brand string, mileage double, years int, price int")
