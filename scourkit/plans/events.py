"""Reports over user events.

Job functions take ``(spark, tables_dir)`` and return a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scourkit.functions.json import json_type, strict_json
from scourkit.operators.running import asof_join
from scourkit.session import run_dir
from scourkit.sources.tables import read_table


def last_action_before_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each error, what the same user did last before it, however long
    ago; NULL if nothing. An action at the very moment of the error doesn't
    count. Among actions at the same moment the largest id wins."""
    events = read_table(spark, tables_dir, "events", ["event_id", "user_id", "ts", "event_type"])
    errors = events.where("event_type = 'error'").select("event_id", "user_id", "ts").distinct()
    actions = events.where("event_type <> 'error'")
    found = asof_join(errors, actions, on="user_id", at="ts", first=[F.bitwise_not("event_id"), F.col("event_type")])
    return found.select(
        F.col("event_id").alias("error_id"),
        "user_id",
        F.col("ts").alias("error_ts"),
        F.col("match.event_id").alias("action_id"),
        F.col("match.event_type").alias("action_type"),
        F.col("match.ts").alias("action_ts"),
    )


# ---------------------------------------------------------------- reach

SPANS = (1, 7, 28)
#: Sketches have 2^14 cells: a relative standard error below 1 %.
SKETCH_BITS = 14


def write_daily_users(events: DataFrame, out: str) -> None:
    """Add a sketch of each day's users to the table at ``out``. Later
    deliveries may add to the same days; users in several count once."""
    known = events.where("ts is not null and user_id is not null")
    daily = known.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    daily.write.mode("append").parquet(out)


def read_reach(spark: SparkSession, out: str, spans: Sequence[int] = SPANS) -> DataFrame:
    """From the first stored day to the last: the estimated number of
    different users in each of ``spans``, days that end with that day."""
    daily = spark.read.parquet(out)
    last = daily.select(F.max("day")).scalar()
    ends = F.explode(F.sequence("day", F.least(F.date_add("day", F.col("days") - 1), last)))
    within = daily.withColumn("days", F.explode(F.array(*[F.lit(n) for n in spans]))).select(ends.alias("end"), "days", "users")
    reached = within.groupBy("end", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))
    calendar = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("end"))
    every = calendar.withColumn("days", F.explode(F.array(*[F.lit(n) for n in spans])))
    return every.join(reached, ["end", "days"], "left").select(F.col("end").alias("day"), "days", F.coalesce("users", F.lit(0.0)).alias("users"))


def reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active in the 1, 7 and 28 days up to every day, estimated from
    stored daily sketches instead of all events."""
    out = run_dir(spark, "reach_by_period")
    write_daily_users(read_table(spark, tables_dir, "events", ["ts", "user_id"]), out)
    return read_reach(spark, out)


# ---------------------------------------------------------------- properties


def json_profile(texts: DataFrame, column: str) -> DataFrame:
    """Names at the top level of the JSON objects in ``column``, by type of
    value: in how many rows they are, and the range of their numbers.

    Rows without a name count texts that are ``missing`` (NULL), ``malformed``
    or hold ``no object``. Text is malformed unless it is strict JSON without
    repeated names."""
    text = F.col(column)
    parsed = texts.select(text.alias("text"), strict_json(text).alias("value"))
    fault = F.when(F.col("text").isNull(), "missing").when(F.col("value").isNull(), "malformed").when(json_type(F.col("value")) != "object", "no object")
    members = F.map_entries(F.try_variant_get("value", "$", "map<string,variant>"))
    # A row at fault has one member without a name, so that all are counted at once.
    no_name = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    named = parsed.select(fault.alias("fault"), F.inline(F.when(fault.isNull(), members).otherwise(no_name)))
    typed = named.select(F.col("key").alias("name"), F.coalesce("fault", json_type(F.col("value"))).alias("type"), "value")
    number = F.when(F.col("type") == "number", F.try_variant_get("value", "$", "double"))
    return typed.withColumn("number", number).groupBy("name", "type").agg(
        F.count("*").alias("rows"), F.min("number").alias("min_value"), F.max("number").alias("max_value")
    )


def event_props_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which properties events carry, with which types and ranges, and how
    many property texts can't be read."""
    return json_profile(read_table(spark, tables_dir, "events", ["props"]), "props")


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over a view named ``events``.

LAST_ACTION_BEFORE_ERROR_SQL = """
WITH errors AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT e.event_id AS error_id, e.user_id, e.ts AS error_ts, a.event_id AS action_id, a.event_type AS action_type, a.ts AS action_ts
FROM errors e LEFT JOIN events a ON a.user_id = e.user_id AND a.ts < e.ts AND a.event_type <> 'error'
QUALIFY row_number() OVER (PARTITION BY e.event_id, e.user_id, e.ts ORDER BY a.ts DESC, a.event_id DESC, a.event_type) = 1"""

# Tells malformed texts by json_valid, which lets repeated names pass.
EVENT_PROPS_PROFILE_SQL = """
WITH texts AS (SELECT props, props IS NOT NULL AND json_valid(props) AS valid FROM events),
objects AS (SELECT props::JSON AS o FROM texts WHERE valid AND json_type(CASE WHEN valid THEN props END) = 'OBJECT'),
members AS (SELECT key AS name, type, value FROM objects, json_each(o)),
typed AS (
  SELECT name, CASE WHEN type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS type, value
  FROM members
  UNION ALL
  SELECT NULL, CASE WHEN props IS NULL THEN 'missing' WHEN NOT valid THEN 'malformed' ELSE 'no object' END, NULL
  FROM texts WHERE NOT valid OR json_type(CASE WHEN valid THEN props END) <> 'OBJECT')
SELECT name, type, count(*)::BIGINT AS rows, min(CASE WHEN type = 'number' THEN value::DOUBLE END) AS min_value,
       max(CASE WHEN type = 'number' THEN value::DOUBLE END) AS max_value
FROM typed GROUP BY ALL"""
