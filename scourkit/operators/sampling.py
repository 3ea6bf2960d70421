"""Stratified random samples of exact size per stratum.

Each row gets a uniform key from a seeded hash of its values, so the same
seed on the same input draws the same rows whatever the partitioning. Within
each stratum the rows with the smallest keys are kept, ``round(fraction x n)``
of them. One pass finds, per stratum, a key that somewhat more rows than needed
stay below; only those are ranked. The ranking is the skew-proof
:func:`rank_within_groups`, so a stratum holding a large share of the table is
not gathered into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scourkit.operators.ranking import rank_within_groups

_MANTISSA = (1 << 53) - 1


def uniform_key(columns: Sequence[str], seed: int):
    """A value in [0, 1) that depends only on the row's values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns])
    return (F.abs(h) % F.lit(_MANTISSA + 1)).cast("double") / float(_MANTISSA + 1)


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float, seed: int = 42, tie_key: str | None = None
) -> DataFrame:
    """Draw ``round(fraction x n)`` rows from every stratum of ``n`` rows
    (NULL is a stratum of its own), each row at most once."""
    keyed = df.withColumn("_u", uniform_key(df.columns, seed))
    strata = keyed.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("_n"), _key_below(fraction).alias("_most"))
    candidates = keyed.join(strata, F.col(stratum).eqNullSafe(F.col("_s"))).where("_u <= _most")
    # Rank by ascending key: negate it because ranks order descending.
    tie = F.to_json(F.struct(*[F.col(f"`{c}`") for c in ([tie_key] if tie_key else df.columns)]))
    ranked = rank_within_groups(candidates.withColumns({"_neg": -F.col("_u"), "_tie": tie}), [stratum], "_neg", "_tie", id_col="_r")
    return ranked.where(F.col("_r") < F.round(F.col("_n") * fraction)).select(*df.columns)


def _key_below(fraction: float) -> Column:
    """Aggregate: a key that at least ``fraction`` of a stratum's rows, rounded
    up or down, do not exceed. Its rank is approximate, so it is sought half as
    far again; of strata too small for that, all rows stay."""
    accuracy = max(10_000, math.ceil(10 / max(fraction, 1e-6)))
    near = F.percentile_approx("_u", min(1.0, 1.5 * fraction + 2 / accuracy), accuracy)
    return F.when(F.count(F.lit(1)) * fraction < 1, F.lit(1.0)).otherwise(near)
