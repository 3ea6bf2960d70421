"""Streams over the catalogue, the vehicle register and the subtitle corpus."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scourkit.functions.tokens import explode_tokens
from scourkit.operators.merge import read_if_exists
from scourkit.operators.ranking import top_k_per_group
from scourkit.plans.catalog import (
    CATALOG_NULL_POLICY_SQL,
    CATALOG_REQUIRED_REJECTS_SQL,
    apply_null_policy,
    required_rejects,
)
from scourkit.sources.tables import SHOE_SCHEMA
from scourkit.streaming.common import batch_path, last_batch, read_batches, run_to_end, stream_dirs, stream_table, write_batch

# ---------------------------------------------------------------- catalogue


def _policy_batch(df: DataFrame, batch_id: int, out: str) -> None:
    df.persist()
    write_batch(apply_null_policy(df), posixpath.join(out, "cleaned"), batch_id)
    write_batch(required_rejects(df), posixpath.join(out, "quarantine"), batch_id)
    df.unpersist()


def start_catalog_policy(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply the NULL policy to each micro-batch, writing cleaned rows and
    quarantined rows as batch folders; a replayed batch replaces its own
    folders, so every listing lands once."""
    w = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _policy_batch(df, batch_id, out))
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_catalog_null_policy(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Run the catalogue policy stream and return the cleaned listings."""
    out, ckpt = stream_dirs(spark, "stream_catalog_null_policy", state)
    run_to_end(start_catalog_policy(stream_table(spark, tables_dir, "shoe_listings"), out, ckpt))
    cols = [f.name for f in SHOE_SCHEMA.fields]
    return read_batches(spark, posixpath.join(out, "cleaned")).select(*cols)


def catalog_stream_quarantine(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Run the catalogue policy stream and return the listings it
    quarantined for a missing category or name."""
    out, ckpt = stream_dirs(spark, "stream_catalog_null_policy", state)
    run_to_end(start_catalog_policy(stream_table(spark, tables_dir, "shoe_listings"), out, ckpt))
    return read_batches(spark, posixpath.join(out, "quarantine")).select(
        "listing_id", "item_category", "item_name", "missing"
    )


# ---------------------------------------------------------------- fleet mean


def fleet_mean(stream: DataFrame) -> DataFrame:
    """Running fleet statistics over distinct vehicle ids. The register has
    no event time, so the de-duplication state keeps every id seen."""
    v = stream.dropDuplicates(["id"])
    return v.agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("mileage").isNull()).alias("null_mileage"),
        F.sum(F.coalesce(F.col("mileage"), F.lit(0.0))).alias("_sum"),
    ).select(
        "vehicles", "null_mileage", (F.col("_sum") / F.col("vehicles")).alias("mean_null_as_zero")
    )


def start_fleet_mean(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the one-row fleet statistics current (complete output, one row)."""
    w = (
        fleet_mean(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def _latest_batch(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(batch_path(path, last_batch(spark, path)))


def stream_fleet_mean_mileage(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Run the fleet-mean stream over ``vehicles`` and return its row."""
    out, ckpt = stream_dirs(spark, "stream_fleet_mean_mileage", state)
    run_to_end(start_fleet_mean(stream_table(spark, tables_dir, "vehicles"), out, ckpt))
    return _latest_batch(spark, out).where(F.col("vehicles") > 0)


# ---------------------------------------------------------------- season top words


def season_counts(stream: DataFrame) -> DataFrame:
    """Running word counts per season over distinct lines (the state keeps
    every line id seen, since subtitle lines carry no event time)."""
    lines = stream.dropDuplicates(["line_id"]).where(F.col("text").isNotNull())
    tokens = explode_tokens(lines.select("season", "text"), text_col="text")
    return tokens.groupBy("season", "word").agg(F.count(F.lit(1)).alias("count"))


def _publish_top(changed: DataFrame, batch_id: int, out: str, k: int) -> None:
    """Publish the new top k per season from the previous ranking and the
    counts this micro-batch changed. Counts only grow, so a word that was
    neither ranked nor changed cannot enter the ranking; the work per
    trigger is bounded by k plus the changed words."""
    spark = changed.sparkSession
    candidates = changed.select("season", "word", "count")
    # Batches are numbered without gaps, and each is finished before the next.
    previous = read_if_exists(spark, batch_path(out, batch_id - 1))
    if previous is not None:
        candidates = candidates.unionByName(previous.select("season", "word", "count"))
    latest = candidates.groupBy("season", "word").agg(F.max("count").alias("count"))
    top = top_k_per_group(latest, ["season"], "count", "word", k).select("season", "id", "word", "count")
    write_batch(top, out, batch_id)


def start_season_top_words(stream: DataFrame, out: str, checkpoint: str, k: int = 20, available_now: bool = True) -> StreamingQuery:
    """After each micro-batch, publish every season's top k words as a
    complete table. The aggregation runs in update mode, so only the
    counts that changed leave the state store."""
    w = (
        season_counts(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _publish_top(df, batch_id, out, k))
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_season_top_words(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Run the ranking stream over ``subtitle_lines`` and return the latest
    published ranking."""
    out, ckpt = stream_dirs(spark, "stream_season_top_words", state)
    run_to_end(start_season_top_words(stream_table(spark, tables_dir, "subtitle_lines"), out, ckpt))
    return _latest_batch(spark, out)


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements: the tables each stream must hold once it has consumed
# the whole source table.

STREAM_CATALOG_NULL_POLICY_SQL = CATALOG_NULL_POLICY_SQL

CATALOG_STREAM_QUARANTINE_SQL = CATALOG_REQUIRED_REJECTS_SQL

STREAM_FLEET_MEAN_MILEAGE_SQL = """
WITH v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT count(*)::BIGINT AS vehicles, count(*) FILTER (WHERE mileage IS NULL)::BIGINT AS null_mileage,
       avg(coalesce(mileage, 0)) AS mean_null_as_zero
FROM v HAVING count(*) > 0"""


def _season_top_sql() -> str:
    from scourkit.plans.subtitles import _TOKENS_SQL

    return _TOKENS_SQL + """
, counts AS (SELECT season, word, count(*)::BIGINT AS count FROM tokens GROUP BY ALL)
SELECT season, (row_number() OVER (PARTITION BY season ORDER BY count DESC, word) - 1)::INTEGER AS id,
       word, count
FROM counts QUALIFY id < 20"""


STREAM_SEASON_TOP_WORDS_SQL = _season_top_sql()
