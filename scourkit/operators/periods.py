"""Periods of activity: rows of one key that follow each other without a gap.

A busy key may have very many rows. Rows in the same stretch of time, as long
as the allowed gap, can never be further apart than that, so each stretch is
first condensed to one row; only those few are compared with their neighbours.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_time(c: str | Column) -> Column:
    """A zone-less timestamp as an instant, reading its wall clock as UTC, so
    that results do not depend on the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        F.date_part(F.lit("SECOND"), col), F.lit("UTC"),
    )


def stretch_of(at: str | Column, gap: dt.timedelta) -> Column:
    """Number of the stretch of time, ``gap`` long, that a moment is in."""
    return F.floor(F.unix_micros(utc_time(at)) / F.lit(gap // dt.timedelta(microseconds=1)))


def number_periods(stretches: DataFrame, keys: Sequence[str], gap: dt.timedelta) -> DataFrame:
    """Number each key's periods from 1 as ``period``. ``stretches`` has one
    row per key and ``stretch``, with its ``first_seen`` and ``last_seen``; a
    pause longer than ``gap`` starts a new period."""
    in_order = Window.partitionBy(*keys).orderBy("stretch")
    pause = F.col("first_seen") - F.lag("last_seen").over(in_order)
    started = stretches.withColumn("_new", F.coalesce(pause > F.lit(gap), F.lit(True)).cast("int"))
    return started.withColumn("period", F.sum("_new").over(in_order)).drop("_new")
