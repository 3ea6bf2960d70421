"""Projection, filtering, grouping, leaders and extremes.

These are the table operators behind the postings, cohort and fleet reports.
Each is a plain ``DataFrame -> DataFrame`` function usable with
``df.transform``; none collects rows to the driver. Where a single value
has to reach every row it travels as a scalar subquery (a fleet-wide mean)
or as a one-row DataFrame joined in with a broadcast (a leader key), whose
size is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shift_column(df: DataFrame, column: str, delta: int | float) -> DataFrame:
    """Add a constant to a column in place."""
    return df.withColumn(column, F.col(column) + F.lit(delta))


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keep rows whose value lies in the closed range; NULL drops out."""
    return df.where(F.col(column).between(lo, hi))


def leader_key(df: DataFrame, key: str, total: str) -> DataFrame:
    """One row holding the key with the largest non-NULL total; ties go to
    the smaller key. No rows when every total is NULL or the table is empty.

    Planned as a take-ordered: each partition keeps its best row, so the
    work is one pass with no full sort.
    """
    return (
        df.where(F.col(total).isNotNull())
        .orderBy(F.col(total).desc(), F.col(key).asc())
        .limit(1)
    )


def extremes_by_group(
    df: DataFrame,
    group: Sequence[str] | str,
    label: str,
    total: str,
) -> DataFrame:
    """Per group, the label with the largest total and the one with the
    smallest, ties to the smaller label; NULL totals are left out.

    Output columns: the group keys, ``max_label``, ``max_total``,
    ``min_label``, ``min_total``, ``labels`` (how many labels had a total)
    and ``all_labels`` (the sum of their totals).
    Partial aggregation runs before the shuffle, so a group holding a large
    share of the rows still ships one partial result per partition.
    """
    keys = [group] if isinstance(group, str) else list(group)
    t, lab = F.col(total), F.col(label)
    best = F.min(F.struct((-t).alias("k"), lab.alias("l"), t.alias("t")))
    worst = F.min(F.struct(t.alias("k"), lab.alias("l")))
    return (
        df.where(t.isNotNull())
        .groupBy(*keys)
        .agg(best.alias("_best"), worst.alias("_worst"), F.count(F.lit(1)).alias("labels"), F.sum(t).alias("all_labels"))
        .select(
            *keys,
            F.col("_best.l").alias("max_label"),
            F.col("_best.t").alias("max_total"),
            F.col("_worst.l").alias("min_label"),
            F.col("_worst.k").alias("min_total"),
            "labels",
            "all_labels",
        )
    )


def attach_global_stat(df: DataFrame, source: DataFrame, stats: Mapping[str, Column]) -> DataFrame:
    """Put table-wide aggregates of ``source`` on every row of ``df``.

    Each aggregate is a scalar subquery: Spark computes it once, with
    map-side partial aggregation, and hands the single value to every task,
    so no join and no window over the whole table is needed.
    """
    return df.withColumns({name: source.select(agg).scalar() for name, agg in stats.items()})


def join_on_rank(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Inner equi-join of two ranked lists on their rank; the key appears
    once and the shorter list sets the length."""
    return left.join(right, on=key, how="inner")


def conform_schema(df: DataFrame, schema: T.StructType, inferred: bool = False) -> DataFrame:
    """Bind a table to a record type by name, case-insensitively.

    Fails, naming the column, when a required column is missing or its type
    would have to narrow or change kind. Integers may widen to larger
    integers or to double. Extra columns are dropped; the result has the
    record's column names, order and types, all nullable.

    ``inferred`` is for tables whose types were guessed from the data: a
    column without any value is guessed to be text, and may stand for one of
    another type. It fails on reading if there is a value after all.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    exprs: list[Column] = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            raise ValueError(f"column {field.name!r} is missing")
        if inferred and isinstance(src.dataType, T.StringType) and field.dataType != src.dataType:
            found = F.raise_error(F.lit(f"column {field.name} holds text"))
            exprs.append(F.when(F.col(f"`{src.name}`").isNotNull(), found).cast(field.dataType).alias(field.name))
            continue
        if not _safe_widening(src.dataType, field.dataType):
            raise TypeError(
                f"column {field.name!r} has type {src.dataType.simpleString()}, "
                f"which cannot be read safely as {field.dataType.simpleString()}"
            )
        exprs.append(F.col(f"`{src.name}`").cast(field.dataType).alias(field.name))
    return df.select(*exprs)


_INT_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _safe_widening(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    s, d = type(src), type(dst)
    if s in _INT_RANK and d in _INT_RANK:
        return _INT_RANK[s] <= _INT_RANK[d]
    if s in _INT_RANK and d is T.DoubleType:
        return True
    if s is T.FloatType and d is T.DoubleType:
        return True
    return False
