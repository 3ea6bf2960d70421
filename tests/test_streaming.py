"""Streams fed file by file, stopped and restarted from their checkpoints,
must end equal to the batch result over all rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scourkit.plans.catalog import apply_null_policy
from scourkit.plans.postings import latest_per_link
from scourkit.streaming import common
from scourkit.streaming import events as se
from scourkit.streaming import postings as sp
from scourkit.streaming import tables as st
from scourkit.streaming.common import read_latest, run_to_end, stream_table
from scourkit.sources.tables import SCHEMAS

from row_checks import rows_of

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def drop_file(folder: str, name: str, part: int, rows: list[dict], schema) -> None:
    """Deliver one file of rows into a stream's source folder."""
    arrow = pa.schema(
        [
            (f.name, {"LongType": pa.int64(), "IntegerType": pa.int32(), "DoubleType": pa.float64(),
                      "StringType": pa.string(), "TimestampNTZType": pa.timestamp("us")}[type(f.dataType).__name__])
            for f in schema.fields
        ]
    )
    table = pa.Table.from_pylist(rows, schema=arrow)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}_{part:03d}.parquet"))


def posting(pid, company, reviews, link, at, title="Data Lead", loc="Orbri, Wa"):
    return {"posting_id": pid, "JobTitle": title, "Company": company, "Location": loc,
            "CompanyReviews": reviews, "Link": link, "scraped_at": at}


# Made-up scrape records: redelivered copies, a late record, an older
# rescrape of a link, NULL company and link.
BATCH_1 = [
    posting(1, "\n Acme ", "1,200 reviews", "job/1?src=a", T0),
    posting(2, "acme", "no reviews", "job/2", T0 + dt.timedelta(hours=5)),
    posting(3, None, "5 reviews", None, T0 + dt.timedelta(days=3)),
]
BATCH_2 = [
    posting(1, "\n Acme ", "1,200 reviews", "job/1?src=a", T0),  # redelivered copy
    posting(4, "Beta Co", "30 reviews", "job/1?src=b", T0 + dt.timedelta(days=4)),
    # Late by nine days against the newest record so far, and older than job/2.
    posting(5, "Beta Co", "7 reviews", "job/2?x", T0 - dt.timedelta(days=6)),
]
BATCH_3 = [
    posting(6, "ACME", "3000000000 reviews", "job/3", T0 + dt.timedelta(days=2)),
    posting(5, "Beta Co", "7 reviews", "job/2?x", T0 - dt.timedelta(days=6)),  # copy again
]
ALL = BATCH_1 + BATCH_2 + BATCH_3


def run_in_steps(spark, folder, start, batches, name, schema, out, ckpt):
    """Deliver batches one at a time, restarting the query after each."""
    for i, rows in enumerate(batches):
        drop_file(folder, name, i, rows, schema)
        run_to_end(start(stream_table(spark, folder, name), out, ckpt))


def test_dedup_stream_across_restarts(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    run_in_steps(spark, src, sp.start_dedup, [BATCH_1, BATCH_2, BATCH_3], "postings", SCHEMAS["postings"], out, ckpt)
    got = spark.read.parquet(out)
    want = spark.createDataFrame(ALL, SCHEMAS["postings"]).distinct()
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_daily_counts_include_late_rows(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    run_in_steps(spark, src, sp.start_daily_counts, [BATCH_1, BATCH_2, BATCH_3], "postings", SCHEMAS["postings"], out, ckpt)
    got = spark.read.parquet(out).unionByName(sp.open_daily_counts(spark, ckpt))
    df = spark.createDataFrame(ALL, SCHEMAS["postings"]).dropDuplicates(["posting_id"])
    want = df.groupBy(F.to_date("scraped_at").cast("timestamp_ntz").alias("d")).count()
    assert sorted((r[0], r[2]) for r in got.collect()) == sorted((r[0], r[1]) for r in want.collect())


def test_link_upsert_keeps_newest_and_counts_once(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    run_in_steps(spark, src, sp.start_link_upsert, [BATCH_1, BATCH_2, BATCH_3], "postings", SCHEMAS["postings"], out, ckpt)
    got = read_latest(spark, out, ["link_key"])
    want = latest_per_link(spark.createDataFrame(ALL, SCHEMAS["postings"]).dropDuplicates(["posting_id"]))
    assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())
    job2 = {r["link_key"]: r for r in got.collect()}["job/2"]
    assert job2["posting_id"] == 2 and job2["scrapes"] == 2


def test_company_totals_stream(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    run_in_steps(spark, src, sp.start_company_totals, [BATCH_1, BATCH_2, BATCH_3], "postings", SCHEMAS["postings"], out, ckpt)
    got = {r["Company"]: (r["postings"], r["reviews_sum"]) for r in read_latest(spark, out, ["Company"]).collect()}
    assert got == {"Acme": (3, 1200), "Beta Co": (2, 37)}


def shoe(i, category="Running Shoes", name="Glide", rating=None, gender=None):
    return {"listing_id": i, "item_category": category, "item_name": name, "item_after_discount": None,
            "item_price": "189.90SAR", "percentage_solds": None, "item_rating": rating,
            "item_shipping": None, "buyer_gender": gender}


def test_catalog_stream(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    batches = [[shoe(1), shoe(2, category=None)], [shoe(3, name=None, rating=80, gender="men"), shoe(4, category="")]]
    run_in_steps(spark, src, st.start_catalog_policy, batches, "shoe_listings", SCHEMAS["shoe_listings"], out, ckpt)
    cleaned = spark.read.parquet(f"{out}/cleaned").drop("batch")
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("batch")
    want = apply_null_policy(spark.createDataFrame(batches[0] + batches[1], SCHEMAS["shoe_listings"]))
    assert rows_of(cleaned.select(*want.columns).collect()) == rows_of(want.collect())
    assert sorted((r["listing_id"], r["missing"]) for r in quarantined.collect()) == [(2, "item_category"), (3, "item_name")]


def vehicle(i, mileage):
    return {"id": i, "price": 100, "brand": "zenor", "category": "suv", "mileage": mileage,
            "color": "red", "date_of_purchase": "2020-01-01"}


def test_fleet_mean_stream_counts_ids_once(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    batches = [[vehicle(1, 100.0), vehicle(2, None)], [vehicle(1, 100.0), vehicle(3, 50.0)]]
    run_in_steps(spark, src, st.start_fleet_mean, batches, "vehicles", SCHEMAS["vehicles"], out, ckpt)
    row = st._latest_batch(spark, out).first()
    assert (row["vehicles"], row["null_mileage"], row["mean_null_as_zero"]) == (3, 1, 50.0)


def test_season_top_words_stream(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"

    def line(i, text, season=1):
        return {"line_id": i, "season": season, "episode": 1, "line_no": i, "start_ms": i, "text": text}

    batches = [[line(1, "b a a"), line(2, "c")], [line(1, "b a a"), line(3, "b c 007", season=2)]]
    run_in_steps(spark, src, st.start_season_top_words, batches, "subtitle_lines", SCHEMAS["subtitle_lines"], out, ckpt)
    got = sorted(tuple(r) for r in st._latest_batch(spark, out).collect())
    assert got == [(1, 0, "a", 2), (1, 1, "b", 1), (1, 2, "c", 1), (2, 0, "b", 1), (2, 1, "c", 1)]


def test_keyed_output_snapshots(spark, scratch, monkeypatch):
    """With a snapshot every two batches, readers still see the latest row
    per key."""
    from scourkit.streaming import common

    monkeypatch.setattr(common, "SNAPSHOT_EVERY", 2)
    out = f"{scratch}/keyed"
    for b in range(5):
        rows = [(k, b * 10 + k) for k in range(b + 1)]
        common.write_keyed_batch(spark.createDataFrame(rows, "k long, v long"), out, b, ["k"])
    got = sorted(tuple(r) for r in read_latest(spark, out, ["k"]).collect())
    assert got == [(k, 40 + k) for k in range(5)]
    assert os.path.isdir(f"{out}_snapshots/upto=4")


def test_late_records_count_in_every_keyed_stream(spark, scratch):
    """Two files, the second a month older than the first."""
    december = [posting(1, "Acme", "10 reviews", "job/1", T0 + dt.timedelta(days=300)), posting(2, "Acme", "5 reviews", "job/2", T0 + dt.timedelta(days=301))]
    january = [posting(3, "Acme", "7 reviews", "job/3", T0)]
    run = lambda job, start: run_in_steps(spark, f"{scratch}/{job}", start, [december, january], "postings", SCHEMAS["postings"], f"{scratch}/{job}-out", f"{scratch}/{job}-state")
    run("dedup", sp.start_dedup)
    assert spark.read.parquet(f"{scratch}/dedup-out").count() == 3
    run("totals", sp.start_company_totals)
    assert [tuple(r) for r in read_latest(spark, f"{scratch}/totals-out", ["Company"]).select("Company", "postings", "reviews_sum").collect()] == [("Acme", 3, 22)]
    run("links", sp.start_link_upsert)
    assert read_latest(spark, f"{scratch}/links-out", ["link_key"]).count() == 3


def test_streams_read_folders_and_current_data(spark, scratch):
    folder = f"{scratch}/tables"
    parts = [[vehicle(1, 100.0), vehicle(2, None)], [vehicle(3, 50.0)]]
    for i, rows in enumerate(parts):
        drop_file(f"{folder}/vehicles.parquet", "part", i, rows, SCHEMAS["vehicles"])
    count = lambda **state: st.stream_fleet_mean_mileage(spark, folder, **state).first()["vehicles"]
    assert count() == 3 and count(state=f"{scratch}/kept") == 3
    drop_file(f"{folder}/vehicles.parquet", "part", 1, [vehicle(4, 1.0), vehicle(5, 1.0)], SCHEMAS["vehicles"])
    assert count() == 4
    drop_file(f"{folder}/vehicles.parquet", "part", 2, [vehicle(6, 1.0)], SCHEMAS["vehicles"])
    assert count(state=f"{scratch}/kept") == 4


def test_a_half_written_snapshot_is_not_read(spark, scratch):
    from scourkit.streaming import common

    out = f"{scratch}/keyed"
    for b in range(3):
        common.write_keyed_batch(spark.createDataFrame([(b, b)], "k long, v long"), out, b, ["k"])
    # Made-up remains of a snapshot whose writer stopped before it was logged.
    spark.createDataFrame([(0, 0)], "k long, v long").write.parquet(f"{out}_snapshots/upto=2")
    assert read_latest(spark, out, ["k"]).count() == 3


def test_a_half_written_batch_is_not_read(spark, scratch):
    from scourkit.streaming import common

    out, rows = f"{scratch}/batches", lambda n: spark.createDataFrame([(n, n)], "k long, v long")
    for b in range(2):
        common.write_keyed_batch(rows(b), out, b, ["k"])
    # Made-up remains of a batch whose writer stopped before it was whole.
    rows(7).write.parquet(f"{out}/batch=2")
    assert sorted(tuple(r) for r in read_latest(spark, out, ["k"]).collect()) == [(0, 0), (1, 1)]
    assert [tuple(r) for r in st._latest_batch(spark, out).collect()] == [(1, 1)]
    common.write_keyed_batch(rows(2), out, 2, ["k"])
    assert read_latest(spark, out, ["k"]).count() == 3


def test_expired_links_are_corrected_by_late_records(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    day = lambda n: T0 + dt.timedelta(days=n)
    # Made-up sightings: link 1 pauses for 40 days until a late record closes the gap; 30 days exactly are no expiry.
    first = [posting(1, "A", None, "job/1?a", day(0)), posting(2, "A", None, "job/1", day(40)), posting(3, "A", None, "job/2", day(10))]
    later = [posting(4, "A", None, "job/1?b", day(15)), posting(1, "A", None, "job/1?a", day(0)), posting(5, None, None, None, day(70)), posting(6, "A", None, "job/3", day(40))]
    run_in_steps(spark, src, sp.start_link_sightings, [first], "postings", SCHEMAS["postings"], out, ckpt)
    assert rows_of(sp.read_expired_links(spark, out).collect()) == rows_of([("job/1", day(0), day(30), 1)])
    drop_file(src, "postings", 1, later, SCHEMAS["postings"])
    run_to_end(sp.start_link_sightings(stream_table(spark, src, "postings"), out, ckpt))
    assert rows_of(sp.read_expired_links(spark, out).collect()) == rows_of([("job/2", day(10), day(40), 1)])


def test_late_events_join_visits(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    event = lambda i, user, minutes: {"event_id": i, "user_id": user, "ts": None if minutes is None else T0 + dt.timedelta(minutes=minutes)}
    # Made-up events: the late one at minute 50 joins the visits at 20 and 80; id 2 comes twice within one visit.
    batches = [[event(1, 7, 0), event(2, 7, 20), event(3, 7, 80)], [event(4, 7, 50), event(2, 7, 45), event(1, 7, 0)], [event(5, 7, 111), event(6, None, 1), event(7, 8, None), event(8, 8, 3)]]
    run_in_steps(spark, src, se.start_visits, batches[:1], "events", SCHEMAS["events"], out, ckpt)
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    assert rows_of(se.read_visits(spark, out).collect()) == rows_of([(7, at(0), at(20), 2), (7, at(80), at(80), 1)])
    for i in (1, 2):
        drop_file(src, "events", i, batches[i], SCHEMAS["events"])
        run_to_end(se.start_visits(stream_table(spark, src, "events"), out, ckpt))
    assert rows_of(se.read_visits(spark, out).collect()) == rows_of([(7, at(0), at(80), 4), (7, at(111), at(111), 1), (8, at(3), at(3), 1)])


def test_latest_rows_are_dealt_by_a_key_and_small_parts_are_not_joined(spark, scratch):
    out, parts = f"{scratch}/out", int(spark.conf.get("spark.sql.shuffle.partitions"))
    for batch in range(2):
        rows = spark.range(40).selectExpr("id % 10 as k", "id as part", f"{batch} as v")
        common.write_keyed_batch(rows, out, batch, ["k", "part"])
    latest = read_latest(spark, out, ["k", "part"], near="k")
    assert latest.rdd.getNumPartitions() == parts
    placed = latest.withColumn("at", F.spark_partition_id()).groupBy("k").agg(F.count_distinct("at").alias("places"), F.count("*").alias("n"), F.min("v").alias("v"))
    assert {(r.places, r.n, r.v) for r in placed.collect()} == {(1, 4, 1)}
