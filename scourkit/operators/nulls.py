"""NULL policies: drop, fill from another column, fill with constants.

Rules are ordered, and each is one projection or filter, so a whole policy
collapses into a single scan-filter-project stage.

``DataFrame.fillna`` silently skips columns of another type and treats NaN
as missing; the functions here use explicit ``coalesce`` on the named
columns instead and check the types they are given.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scourkit.functions.text import is_blank


def drop_null_subset(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of the required columns; empty text is
    kept."""
    cond = functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(cond)


def null_subset_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows :func:`drop_null_subset` would drop."""
    cond = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond)


def fill_from_column(df: DataFrame, column: str, fallback: str) -> DataFrame:
    """Fill NULLs of ``column`` from ``fallback`` in the same row."""
    return df.withColumn(column, F.coalesce(F.col(column), F.col(fallback)))


def _fill(df: DataFrame, values: Mapping[str, object], kinds: tuple) -> DataFrame:
    for name in values:
        dtype = df.schema[name].dataType
        if not isinstance(dtype, kinds):
            raise TypeError(f"column {name!r} has type {dtype.simpleString()}")
    return df.withColumns(
        {
            name: F.coalesce(F.col(name), F.lit(v).cast(df.schema[name].dataType))
            for name, v in values.items()
        }
    )


def fill_numeric(df: DataFrame, values: Mapping[str, int | float]) -> DataFrame:
    """Fill NULLs of named numeric columns with constants."""
    return _fill(df, values, (T.NumericType,))


def fill_string(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Fill NULLs of named text columns with constants."""
    return _fill(df, values, (T.StringType,))


def fill_remaining_strings(df: DataFrame, value: str = "n/a") -> DataFrame:
    """Fill every text column's NULLs with ``value``; other types keep their
    NULLs."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return fill_string(df, {n: value for n in names})


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``rows``, ``nulls`` and, for text columns,
    ``blanks`` (non-NULL values made only of characters up to U+0020).

    All counts come from one aggregate pass; the result is reshaped from one
    wide row to one row per column without going through the driver.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"_b{i}"))
            blanks = F.col(f"_b{i}")
        else:
            blanks = F.lit(None).cast("bigint")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("nulls"),
                blanks.alias("blanks"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
