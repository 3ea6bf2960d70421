"""Postings kept current while scrape records arrive as a stream.

Redelivered records are identical copies under the same ``posting_id``. They
are dropped by streaming de-duplication, which remembers every id, so a
record counts however late it comes; large tables need the RocksDB state
store. Only the daily counts, which must declare days final, use a watermark:
there a record more than ``LATENESS`` behind the newest one is too late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scourkit.functions.counts import count_or_null
from scourkit.functions.text import fold_text
from scourkit.operators.periods import stretch_of, utc_time
from scourkit.plans.postings import LATEST_POSTING_PER_LINK_SQL, latest_per_link, link_key
from scourkit.plans.sightings import join_stretches
from scourkit.streaming.common import (
    read_latest,
    run_to_end,
    stream_dirs,
    stream_table,
    write_keyed_batch,
)

LATENESS = "11 days"
POSTING_COLUMNS = ["posting_id", "JobTitle", "Company", "Location", "CompanyReviews", "Link", "scraped_at"]


def distinct_records(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each scrape record once, with its event time in ``_event``; with
    ``lateness``, ids are forgotten and records refused after that long."""
    timed = stream.withColumn("_event", utc_time("scraped_at"))
    if lateness:
        timed = timed.withWatermark("_event", lateness)
    return timed.dropDuplicates(["posting_id", "_event"])


# ---------------------------------------------------------------- de-duplicated feed


def start_dedup(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct record once to a Parquet folder (the file sink's
    log makes the append exactly-once across restarts)."""
    w = (
        distinct_records(stream)
        .select(*POSTING_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def postings_stream_dedup(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Run the de-duplicating stream over ``postings`` and return its output."""
    out, ckpt = stream_dirs(spark, "postings_stream_dedup", state)
    run_to_end(start_dedup(stream_table(spark, tables_dir, "postings"), out, ckpt))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- daily counts


def daily_counts(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Distinct records per calendar day of ``scraped_at``; a day is final
    once the watermark passes its end."""
    rec = distinct_records(stream, lateness).withColumn("_day", F.to_date("scraped_at"))
    return rec.groupBy(F.window("_event", "1 day").alias("_w"), "_day").agg(
        F.count(F.lit(1)).alias("postings")
    )


def _day_rows(df: DataFrame) -> DataFrame:
    start = F.col("_day").cast("timestamp_ntz")
    return df.select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        F.col("postings").cast("bigint").alias("postings"),
    )


def start_daily_counts(stream: DataFrame, out: str, checkpoint: str, lateness: str = LATENESS, available_now: bool = True) -> StreamingQuery:
    """Append each day's count once the day is final."""
    w = (
        _day_rows(daily_counts(stream, lateness))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def open_daily_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The provisional counts of days not yet final, read from the stream's
    aggregation state in its checkpoint."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    op = meta.where(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    state = spark.read.format("statestore").option("operatorId", op["operatorId"]).load(checkpoint)
    value = state.schema["value"].dataType.fieldNames()[0]
    return _day_rows(state.select(F.col("key._day").alias("_day"), F.col("value")[value].alias("postings")))


def postings_daily_counts_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Final days appended by the stream, plus the days still open."""
    out, ckpt = stream_dirs(spark, "postings_daily_counts_stream", state)
    run_to_end(start_daily_counts(stream_table(spark, tables_dir, "postings"), out, ckpt))
    return spark.read.parquet(out).unionByName(open_daily_counts(spark, ckpt))


# ---------------------------------------------------------------- company totals


def company_totals(stream: DataFrame) -> DataFrame:
    """Per fold-cleaned company: distinct records and their review total."""
    rec = distinct_records(stream).where(F.col("Company").isNotNull())
    return rec.groupBy(fold_text("Company").alias("Company")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(count_or_null(fold_text("CompanyReviews")).cast("bigint")).alias("reviews_sum"),
    )


def start_company_totals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed company totals as a new batch of a
    merge-on-read table keyed by company."""
    w = (
        company_totals(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_keyed_batch(df, out, batch_id, ["Company"]))
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def postings_stream_company_totals(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Run the company-totals stream and return the current totals."""
    out, ckpt = stream_dirs(spark, "postings_stream_company_totals", state)
    run_to_end(start_company_totals(stream_table(spark, tables_dir, "postings"), out, ckpt))
    return read_latest(spark, out, ["Company"]).select("Company", "postings", "reviews_sum")


# ---------------------------------------------------------------- latest per link


def start_link_upsert(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest-per-link table current: the aggregation state holds
    each key's latest record, so a late or redelivered record cannot
    replace a newer one or raise the count; changed keys are upserted."""
    w = (
        latest_per_link(distinct_records(stream))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_keyed_batch(df, out, batch_id, ["link_key"]))
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def postings_stream_upsert(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Run the upsert stream and return the current latest-per-link table."""
    out, ckpt = stream_dirs(spark, "postings_stream_upsert", state)
    run_to_end(start_link_upsert(stream_table(spark, tables_dir, "postings"), out, ckpt))
    return read_latest(spark, out, ["link_key"])


# ---------------------------------------------------------------- expired links

SILENCE = dt.timedelta(days=30)


def start_link_sightings(stream: DataFrame, out: str, checkpoint: str, silence: dt.timedelta = SILENCE, available_now: bool = True) -> StreamingQuery:
    """Count each link's sightings per stretch of time. Records without a link
    are counted too, since they tell how far the feed has come."""
    sightings = distinct_records(stream).groupBy(link_key().alias("link_key"), stretch_of("scraped_at", silence).alias("stretch"))
    w = (
        sightings.agg(F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"), F.count("*").alias("postings"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_keyed_batch(df, out, batch_id, ["link_key", "stretch"]))
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_expired_links(spark: SparkSession, out: str, silence: dt.timedelta = SILENCE) -> DataFrame:
    """Every expiry by the records that have arrived so far: a link expires
    when nobody sees it for more than ``silence``. A late record can disprove
    an expiry, which is then gone from the next reading."""
    seen = read_latest(spark, out, ["link_key", "stretch"], near="link_key")
    periods = join_stretches(seen.where("link_key is not null"), ["link_key"], silence)
    returned = F.lead("opening").over(Window.partitionBy("link_key").orderBy("opening")).isNotNull()
    expired = periods.withColumn("returned", returned).where(F.col("returned") | (seen.select(F.max("last_seen")).scalar() - F.col("last_seen") > F.lit(silence)))
    return expired.select("link_key", "last_seen", (F.col("last_seen") + F.lit(silence)).alias("expired_at"), F.col("postings").alias("sightings"))


def expired_links_stream(spark: SparkSession, tables_dir: str, silence: dt.timedelta = SILENCE, state: str | None = None) -> DataFrame:
    """Run the link stream over ``postings`` and return the links that were
    not seen for more than ``silence``."""
    out, ckpt = stream_dirs(spark, "expired_links_stream", state)
    run_to_end(start_link_sightings(stream_table(spark, tables_dir, "postings"), out, ckpt, silence))
    return read_expired_links(spark, out, silence)


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over a view named ``postings``: the tables each stream
# must hold once it has consumed the whole table.

POSTINGS_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM postings"

POSTINGS_DAILY_COUNTS_STREAM_SQL = """
SELECT date_trunc('day', scraped_at)::TIMESTAMP AS window_start,
       (date_trunc('day', scraped_at) + INTERVAL 1 DAY)::TIMESTAMP AS window_end,
       count(DISTINCT posting_id)::BIGINT AS postings
FROM postings GROUP BY 1, 2"""


def _company_totals_sql() -> str:
    from scourkit.plans.postings import count_null_sql, fold_sql

    return f"""
WITH r AS (SELECT DISTINCT * FROM postings WHERE Company IS NOT NULL)
SELECT {fold_sql('Company')} AS Company, count(DISTINCT posting_id)::BIGINT AS postings,
       sum({count_null_sql(fold_sql('CompanyReviews'))})::BIGINT AS reviews_sum
FROM r GROUP BY 1"""


POSTINGS_STREAM_COMPANY_TOTALS_SQL = _company_totals_sql()

POSTINGS_STREAM_UPSERT_SQL = LATEST_POSTING_PER_LINK_SQL

EXPIRED_LINKS_STREAM_SQL = """
WITH seen AS (SELECT DISTINCT posting_id, string_split(Link, '?')[1] AS link_key, scraped_at AS t FROM postings WHERE Link IS NOT NULL),
steps AS (SELECT *, lead(t) OVER w AS following, row_number() OVER w AS n FROM seen WINDOW w AS (PARTITION BY link_key ORDER BY t, posting_id)),
ends AS (
  SELECT link_key, t, n FROM steps
  WHERE coalesce(following, (SELECT max(scraped_at) FROM postings)) - t > INTERVAL 30 DAY)
SELECT link_key, t AS last_seen, t + INTERVAL 30 DAY AS expired_at,
       (n - coalesce(lag(n) OVER (PARTITION BY link_key ORDER BY n), 0))::BIGINT AS sightings
FROM ends"""
