"""Ordering, top-k and ranks.

Ranks are 0-based and strict: ties on the measure are broken by the label,
so every row gets its own number. Three shapes are provided:

* :func:`top_k` -- the k best rows of a whole table, planned as a
  take-ordered (each partition sends at most k rows).
* :func:`top_k_per_group` -- the k best rows of every group, planned with a
  partial group limit before the shuffle, so a hot group ships at most k
  rows per partition.
* :func:`rank_within_groups` -- every row's rank without a cut-off. A single
  group may hold a large share of the rows, so the rank is computed from a
  global range-partitioned sort plus per-partition offsets instead of a
  window that would put each group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scourkit.session import ensure_checkpointing


def sort_ascending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort; NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def _order(measure: str, tie_key: str) -> list[Column]:
    return [F.col(measure).desc(), F.col(tie_key).asc()]


def top_k(df: DataFrame, measure: str, tie_key: str, k: int, id_col: str = "id") -> DataFrame:
    """The k rows with the largest measure (ties to the smaller key), with a
    0-based rank in ``id_col``. The window runs over at most k rows."""
    best = df.orderBy(*_order(measure, tie_key)).limit(k)
    return zero_based_rank(best, measure, tie_key, id_col)


def zero_based_rank(df: DataFrame, measure: str, tie_key: str, id_col: str = "id") -> DataFrame:
    """Number rows from 0 by descending measure, ties to the smaller key.

    Uses one unpartitioned window, so apply it to already-limited input
    (see :func:`top_k`); for whole tables use :func:`rank_within_groups`.
    """
    w = Window.orderBy(*_order(measure, tie_key))
    return df.withColumn(id_col, (F.row_number().over(w) - 1).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    tie_key: str,
    k: int,
    id_col: str = "id",
) -> DataFrame:
    """The k best rows of every group with their 0-based rank.

    The filter is on the bare ``row_number()``, which lets Spark keep only
    the k best rows per group in every partition before the shuffle
    (a partial window group limit), so a hot group ships at most k rows
    from each partition.
    """
    w = Window.partitionBy(*group).orderBy(*_order(measure, tie_key))
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .withColumn(id_col, (F.col("_rn") - 1).cast("int"))
        .drop("_rn")
    )


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    tie_key: str,
    id_col: str = "id",
) -> DataFrame:
    """Every row's 0-based rank within its group, without a cut-off.

    Steps: sort the whole table by (group, measure desc, key) with a range
    partitioning; tag each row with its partition and position; keep that
    result in the checkpoint folder so positions stay fixed if tasks are
    retried; count rows per (group, partition); and add to each row the
    number of its group's rows in earlier partitions. The only data that
    moves besides the sort is one small count per group and partition.
    """
    ensure_checkpointing(df.sparkSession)
    gcols = [F.col(g) for g in group]
    ordered = (
        df.orderBy(*gcols, *_order(measure, tie_key))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy(*group, "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    o = offsets.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_part", "_first", "_offset"
    ).withColumnRenamed("_part", "_opart")
    # NULL group keys form a group of their own, so match them null-safely.
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    cond.append(F.col("_part") == F.col("_opart"))
    return (
        ordered.join(o, on=cond)
        .withColumn(id_col, F.col("_offset") + F.col("_pos") - F.col("_first"))
        .drop("_part", "_opart", "_pos", "_first", "_offset", *[f"_g{i}" for i in range(len(group))])
    )
