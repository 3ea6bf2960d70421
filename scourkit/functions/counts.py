"""Reading review counts out of free text such as ``1,234 reviews``.

The count is the leading run of ASCII digits, commas, dots and spaces with
the separators deleted. ``1.2K reviews`` therefore reads as 12 and
``4.3 out of 5 (1,204 reviews)`` as 43: the rule reads what leads the text
and does not interpret units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scourkit.functions.text import ColumnOrName, _col


def leading_digits(c: ColumnOrName) -> Column:
    """The digits of the leading run of digits, commas, dots and spaces;
    empty text when the run has no digit, NULL for NULL."""
    run = F.regexp_extract(_col(c), r"^[0-9,. ]*", 0)
    return F.regexp_replace(run, r"[,. ]", "")


def count_or_null(c: ColumnOrName) -> Column:
    """The leading count as ``int``; NULL when there is no digit or the
    value exceeds 2147483647."""
    return leading_digits(c).try_cast("int")


def count_or_zero(c: ColumnOrName) -> Column:
    """As :func:`count_or_null`, but text without leading digits counts as 0.
    NULL text and values above 2147483647 stay NULL."""
    digits = leading_digits(c)
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))


def count_reject_reason(c: ColumnOrName) -> Column:
    """Why :func:`count_or_null` gives NULL for a non-NULL text:
    ``no_digits`` or ``overflow``; NULL when the count is usable."""
    digits = leading_digits(c)
    return (
        F.when(digits == "", F.lit("no_digits"))
        .when(digits.try_cast("int").isNull(), F.lit("overflow"))
        .otherwise(F.lit(None).cast("string"))
    )


def count_for_profile(c: ColumnOrName, profile: str) -> Column:
    """The count rule that goes with a clean-up profile."""
    return {"fold": count_or_null, "preserve": count_or_zero}[profile](c)
