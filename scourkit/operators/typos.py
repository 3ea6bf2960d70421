"""Names that one typing error turns into each other.

Leaving out one character of a name gives a *variant*. Two names are one error
apart exactly if

* one is a variant of the other (a character added or left out),
* both give the same variant at the same place (a character replaced), or
* both give it by leaving out the same character at neighbouring places (two
  adjacent characters swapped).

So names meet at their variants, of which each has as many as characters, and
no two names are compared. At a variant a few links suffice to connect all that
are one error apart; their number grows with the names, not with the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scourkit.operators.components import connected_components


def typo_links(names: DataFrame, name: str) -> DataFrame:
    """``(a, b)``: pairs of different names one typing error apart, such that
    all such names are connected, directly or through others. ``names`` holds
    each name once; null has no links."""
    text, size = F.col(name), F.length(name)
    left_out = F.transform(
        F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(i.alias("at"), F.substring(text, i, F.lit(1)).alias("out"), F.md5(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))).alias("variant")),
    )
    whole = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"), F.md5(text).alias("variant"))
    rows = names.where(text.isNotNull()).select(text.alias("a"), F.inline(F.concat(F.array(whole), left_out)))
    together = Window.partitionBy("variant")
    replaced = Window.partitionBy("variant", "at")
    swapped = Window.partitionBy("variant", "out").orderBy("at")
    partners = F.array(
        F.max(F.when(F.col("at") == 0, F.col("a"))).over(together),
        F.min("a").over(replaced),
        F.when((F.col("at") > 1) & (F.lag("at").over(swapped) == F.col("at") - 1), F.lag("a").over(swapped)),
    )
    return rows.select("a", partners.alias("b")).withColumn("b", F.explode("b")).where("a <> b").distinct()


def typo_groups(names: DataFrame, name: str) -> DataFrame:
    """``(name, root)`` for every name that has a neighbour one typing error
    away: ``root`` is the smallest name that neighbours lead to."""
    return connected_components(typo_links(names, name)).toDF(name, "root")
