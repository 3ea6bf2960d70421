"""Running aggregates and as-of joins that split large groups.

A window function puts each group in one task. Here the rows are dealt in
ranges of group and order instead, so a group holding a large share of them
spans many tasks. Each range then computes its own running value and adds what
its group had before it, which is one value per range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scourkit.session import ensure_checkpointing

Merge = Callable[[Column, Column], Column]


def running(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, total: Callable[[Column], Column], merge: Merge) -> DataFrame:
    """Replace ``value`` by its aggregate over the rows of the same group up
    to this one, in ascending ``order``.

    ``total`` is the aggregate and ``merge`` combines two of its results, such
    as ``F.sum`` and ``+`` or ``F.min`` and ``F.least``. ``order`` should tell
    rows apart wherever their order matters. Group keys must not be null. The
    ranges are kept in the checkpoint folder, so that they stay the same when
    tasks are retried.
    """
    ensure_checkpointing(rows.sparkSession)
    dealt = rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*group, "_range").agg(total(F.col(value)).alias("_total"))
    # Only the group that a range begins with can have rows in earlier ones, so there is at most one row per range.
    before = totals.select(*group, "_range", total(F.col("_total")).over(earlier).alias("_before")).where("_before is not null")
    own = dealt.withColumn(value, total(F.col(value)).over(within))
    joined = own.join(F.broadcast(before), [*group, "_range"], "left")
    merged = F.when(F.col("_before").isNull(), F.col(value)).when(F.col(value).isNull(), F.col("_before")).otherwise(merge(F.col(value), F.col("_before")))
    return joined.select(*[merged.alias(c) if c == value else F.col(c) for c in rows.columns])


def asof_join(left: DataFrame, right: DataFrame, on: str, at: str, first: Sequence[Column]) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` that has the same
    ``on`` and a smaller ``at``, as the struct ``match``; null if there is none.

    Among rows of ``right`` at the same time the one with the smallest ``first``
    wins. Both tables are sorted together, so a key with very many rows is
    neither paired with itself nor gathered in one task. Rows whose ``on`` or
    ``at`` is null match nothing and are left out.
    """
    known = f"{on} is not null and {at} is not null"
    # The latest time is the smallest once it is counted backwards.
    since = F.col(at) - F.lit("1970-01-01").cast(right.schema[at].dataType)
    rank = F.struct((-since).alias("_late"), *[c.alias(f"_first{i}") for i, c in enumerate(first)], F.struct(*right.columns).alias("row"))
    points = left.where(known).select(on, at, F.lit(0).alias("_side"), F.struct(*left.columns).alias("_row"))
    matches = right.where(known).select(on, at, F.lit(1).alias("_side"), rank.alias("match"))
    # A row of the left table comes before those of the right one at the same moment.
    both = running(points.unionByName(matches, allowMissingColumns=True), [on], [at, "_side"], "match", F.min, F.least)
    return both.where("_side = 0").select("_row.*", F.col("match.row").alias("match"))
