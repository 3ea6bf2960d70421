"""Visits of users while their events arrive as a stream.

A late event can lengthen a visit or join two, however late it comes, so no
visit is ever final. The stream therefore keeps what visits are made of: each
event once, by user and stretch of time. Visits are read from that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scourkit.operators.periods import number_periods, stretch_of
from scourkit.streaming.common import read_latest, run_to_end, stream_dirs, stream_table, write_keyed_batch

EVENT_KEYS = ["user_id", "stretch", "event_id"]
VISIT_GAP = dt.timedelta(minutes=30)


def start_visits(stream: DataFrame, out: str, checkpoint: str, gap: dt.timedelta = VISIT_GAP, available_now: bool = True) -> StreamingQuery:
    """Keep the first and last time of every event id per user and stretch.
    Repeated and late rows change a row of that table only if they are new."""
    known = stream.where("user_id is not null and ts is not null").withColumn("stretch", stretch_of("ts", gap))
    w = (
        known.groupBy(*EVENT_KEYS)
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_keyed_batch(df, out, batch_id, EVENT_KEYS))
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_visits(spark: SparkSession, out: str, gap: dt.timedelta = VISIT_GAP) -> DataFrame:
    """All visits by the events that have arrived so far. An event more than
    ``gap`` after the user's previous one starts a new visit."""
    seen = read_latest(spark, out, EVENT_KEYS)
    stretches = seen.groupBy("user_id", "stretch").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    numbered = number_periods(stretches, ["user_id"], gap).select("user_id", "stretch", "period")
    return (
        seen.join(numbered, ["user_id", "stretch"])
        .groupBy("user_id", "period")
        .agg(F.min("first_seen").alias("session_start"), F.max("last_seen").alias("session_end"), F.countDistinct("event_id").alias("events"))
        .drop("period")
    )


def user_sessions_stream(spark: SparkSession, tables_dir: str, gap: dt.timedelta = VISIT_GAP, state: str | None = None) -> DataFrame:
    """Run the visits stream over ``events`` and return every user's visits."""
    out, checkpoint = stream_dirs(spark, "user_sessions_stream", state)
    run_to_end(start_visits(stream_table(spark, tables_dir, "events"), out, checkpoint, gap))
    return read_visits(spark, out, gap)


# ---------------------------------------------------------------- expected results as SQL
# A DuckDB statement over a view named ``events``.

USER_SESSIONS_STREAM_SQL = """
WITH steps AS (
  SELECT user_id, ts, event_id, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true)::INTEGER AS new
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM steps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id)::BIGINT AS events
FROM numbered GROUP BY user_id, visit"""
