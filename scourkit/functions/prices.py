"""Reading text prices such as ``1,299.00SAR`` or ``189.90 SAR``.

A price text is a decimal number with optional thousands commas, optional
spaces, then a currency code of three capital letters. Other forms read as
NULL. The source text is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scourkit.functions.text import ColumnOrName, _col

PRICE_PATTERN = r"^([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]+)? *([A-Z]{3})\z"


def price_value(c: ColumnOrName) -> Column:
    """The number of a price text as ``double``; NULL for other forms."""
    text = _col(c)
    number = F.concat(
        F.regexp_replace(F.regexp_extract(text, PRICE_PATTERN, 1), ",", ""),
        F.regexp_extract(text, PRICE_PATTERN, 2),
    )
    return F.when(text.rlike(PRICE_PATTERN), number.try_cast("double"))


def price_currency(c: ColumnOrName) -> Column:
    """The currency code of a price text; NULL for other forms."""
    text = _col(c)
    return F.when(text.rlike(PRICE_PATTERN), F.regexp_extract(text, PRICE_PATTERN, 3))
