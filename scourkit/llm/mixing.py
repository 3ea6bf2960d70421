"""Mix sources to target weights.

A source's target is its weight's share of the words wanted, at most
``most_copies`` times what it has; what a full source cannot take is shared
among the others by weight. Documents are drawn by systematic sampling: each
has an expected number of copies, these are summed up along the source from a
random offset, and a document is emitted once per whole number that the sum
crosses. Ordered by size, the documents drawn have the sizes of the source,
so the words taken come close to the target. In a source of few documents, one
long text more or less still matters. So the offset is the best of ``OFFSETS``
that are evenly spaced from a random one.

No source is summed up in one task. Its documents are dealt into lanes by
size class and hash; a table with one row per lane holds where each begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scourkit.llm.common import free_name, word_count
from scourkit.session import ensure_checkpointing

#: Lanes per size class; eight size classes per doubling.
LANES = 256
#: Offsets tried in each source.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``sizes(source_key, source_size)`` with ``target``. Weights repeat
    along the sources in order of code points, null last; the table has one
    row per source."""
    everything = Window.partitionBy()
    before = Window.orderBy("room", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy("room", "source_key").rowsBetween(0, Window.unboundedFollowing)
    place = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
    weighed = weighed.withColumn("most", F.col("source_size") * float(most_copies)).withColumn("room", F.col("most") / F.col("weight"))
    # Sources fill up in order of room. Words per unit of weight if all before a source are full: the level sought is the largest.
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source_key", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def count_copies(
    documents: DataFrame,
    size: str,
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``copies``.

    ``size`` names a column with each document's size. A null source is a
    source of its own. A document without words is as likely to be drawn as
    others of its source; a source without any words is not drawn from. The
    same rows give the same copies."""
    ensure_checkpointing(documents.sparkSession)
    lane, name, each, earlier, start = (free_name(documents, c) for c in ("lane", "source_key", "each", "earlier", "start"))
    # Null sorts after every name: "0..." before "1".
    dealt = documents.withColumns({
        name: F.coalesce(F.concat(F.lit("0"), F.col(source)), F.lit("1")),
        lane: F.floor(F.log2(F.col(size) + 1) * 8) * LANES + F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(LANES)),
    })
    sizes = dealt.select(F.col(name).alias("source_key"), F.col(lane).alias("lane"), F.col(size).alias("size"), F.col(key).alias("key")).checkpoint()
    lanes = sizes.groupBy("source_key", "lane").agg(F.count("*").alias("rows"), F.sum("size").alias("words")).checkpoint()
    targets = source_targets(lanes.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, share, most_copies)
    before = Window.partitionBy("source_key").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    begins = lanes.join(targets, "source_key").select(
        "source_key",
        "lane",
        "source_size",
        "target",
        F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("each"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"),
    )

    def crossed(offset: Column, each: Column, place: Column) -> Column:
        return F.floor(offset + each * place) - F.floor(offset + each * (place - 1))

    chance = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(1 << 30)) / float(1 << 30)
    offsets = [chance + i / OFFSETS for i in range(OFFSETS)]
    within = F.row_number().over(Window.partitionBy("source_key", "lane").orderBy("size", "key"))
    tried = sizes.withColumn("within", within).join(begins, ["source_key", "lane"]).groupBy("source_key").agg(
        F.first("target").alias("target"), *[F.sum(F.col("size") * crossed(o, F.col("each"), F.col("within") + F.col("earlier"))).alias(f"taken{i}") for i, o in enumerate(offsets)]
    )
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{i}") - F.col("target")), o.alias("offset")) for i, o in enumerate(offsets)]))
    begins = begins.join(tried.select("source_key", best["offset"].alias("start")), "source_key").select(
        F.col("source_key").alias(name), F.col("lane").alias(lane), "source_size", "target", F.col("each").alias(each), F.col("earlier").alias(earlier), F.col("start").alias(start)
    )
    place = F.row_number().over(Window.partitionBy(name, lane).orderBy(size, key)) + F.col(earlier)
    kept = [c for c in documents.columns if c.lower() not in ("source_size", "target", "copies")]
    return dealt.drop("source_size", "target", "copies").join(begins, [name, lane]).select(*kept, "source_size", "target", crossed(F.col(start), F.col(each), place).alias("copies"))


def mix(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents of the mix, repeated as often as drawn, with the columns
    of ``documents``; sizes are words. Options as in :func:`count_copies`."""
    size = free_name(documents, "words")
    drawn = count_copies(documents.withColumn(size, word_count(F.col(text))), size, **options)
    again = free_name(drawn, "again")
    return drawn.where("copies > 0").withColumn(again, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*documents.columns)
