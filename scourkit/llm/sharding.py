"""Deal documents into shards that all have the corpus's mixture of sources.

Proportional stratified interleaving: within its source every document has a
seeded random rank; ordered by rank over source size, all sources are spread
evenly along the corpus, and equal cuts of that order are the shards. Shard
sizes differ by one row at most.

Ranks come from counts per bucket plus a short ranking inside each bucket, so
neither a large source nor the whole corpus is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scourkit.llm.common import free_name
from scourkit.session import ensure_checkpointing

#: Buckets per source, and slices of the whole order.
BUCKETS = 4096


def _starts(rows: DataFrame, within: list[str], bucket: str) -> DataFrame:
    """Per group and bucket: rows in earlier buckets, and in the group."""
    counts = rows.groupBy(*within, bucket).agg(F.count("*").alias("_here"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *within, bucket, F.coalesce(F.sum("_here").over(before), F.lit(0)).alias("_before"), F.sum("_here").over(Window.partitionBy(*within)).alias("_all")
    )


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot``, the row's place in
    its shard without gaps from 0.

    The table is written to the checkpoint folder once: leave out columns
    that are not needed. A null source is a source of its own. Rows with the
    same key are neighbours within their source."""
    ensure_checkpointing(documents.sparkSession)
    documents = documents.drop("shard", "slot")
    name, mixed, bucket, depth = (free_name(documents, c) for c in ("source_key", "mixed", "bucket", "depth"))
    ranked = documents.withColumns({name: F.coalesce(F.concat(F.lit("0"), F.col(source)), F.lit("1")), mixed: F.xxhash64(F.lit(seed), F.col(key))})
    ranked = ranked.withColumn(bucket, F.shiftrightunsigned(mixed, 52).cast("int"))
    place = _place(Window.partitionBy(name, bucket).orderBy(mixed, key))
    ranked = ranked.join(_starts(ranked, [name], bucket), [name, bucket]).withColumn(depth, (place + 0.5) / F.col("_all")).drop("_before", "_all")
    ranked = ranked.withColumn(bucket, F.least(F.floor(F.col(depth) * BUCKETS), F.lit(BUCKETS - 1)).cast("int")).checkpoint()
    place = _place(Window.partitionBy(bucket).orderBy(depth, name, mixed, key))
    placed = ranked.join(F.broadcast(_starts(ranked, [], bucket)), bucket).withColumn(depth, place)
    placed = placed.withColumn("shard", F.expr(f"({depth} * {shards}) div _all").cast("int"))
    first = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    return placed.select(*documents.columns, "shard", (F.col(depth) - first).alias("slot"))


def _place(order: Window) -> Column:
    return F.row_number().over(order) - 1 + F.col("_before")
