"""Differences between two deliveries of a table.

Most rows of a new delivery are those of the old one. So both are first
summed up in ranges of the key: the number of rows and two sums of their
hashes, computed before any shuffle. Only rows of ranges whose sums differ are
then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of the key, and so the most rows of the table of differing ones.
RANGES = 65_536


def _row_hash(df: DataFrame, seed: int) -> Column:
    """Hash of a whole row that tells which values are null."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")


def changed_ranges(old: DataFrame, new: DataFrame, part: str) -> DataFrame:
    """Values of ``part`` for which the two tables' rows differ, in number or
    content. Rows are equal if all columns are; their order doesn't matter."""
    sums = [df.groupBy(part).agg(F.count("*").alias("n"), F.sum(_row_hash(df, 1)).alias("a"), F.sum(_row_hash(df, 2)).alias("b")) for df in (old, new)]
    both = sums[0].unionByName(sums[1])
    same = (F.count("*") == 2) & (F.min("n") == F.max("n")) & (F.min("a") == F.max("a")) & (F.min("b") == F.max("b"))
    return both.groupBy(part).agg(same.alias("same")).where("not same").select(part)


def table_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``(key, change, changed_columns)`` for each key whose row differs.

    ``change`` is added, removed or changed; ``changed_columns`` names the
    columns that differ, in the order of ``old``, joined by commas. Null equals
    null. ``key`` is a whole number and never null, and both tables have the
    same columns. Repeated rows count once; if a key has several different rows,
    the smallest counts.
    """
    ends = old.select(key).union(new.select(key)).agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    low, width = ends.low or 0, ((ends.high or 0) - (ends.low or 0)) // RANGES + 1
    ranged = [df.withColumn("_range", F.expr(f"(`{key}` - {low}) div {width}")) for df in (old, new.select(*old.columns))]
    differing = F.broadcast(changed_ranges(*ranged, "_range"))
    others = [c for c in old.columns if c != key]
    rows = [df.join(differing, "_range", "left_semi").groupBy(key).agg(F.min(F.struct(*others)).alias(side)) for df, side in zip(ranged, ("_old", "_new"))]
    both = rows[0].join(rows[1], key, "full")
    names = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in others]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(names) > 0, "changed")
    changed = F.when(F.col("change") == "changed", F.array_join(names, ","))
    return both.withColumn("change", change).where("change is not null").select(key, "change", changed.alias("changed_columns"))
