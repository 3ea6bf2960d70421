"""Category codes and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scourkit.functions.text import ColumnOrName, _col

# Gender labels and their codes; matching is exact, case and spaces included.
GENDER_CODES = {"Male": 1, "Female": 0}


def encode_category(c: ColumnOrName, mapping: dict[str, int]) -> Column:
    """Map labels to integer codes by exact match; anything else is NULL."""
    expr = None
    for label, code in mapping.items():
        cond = _col(c) == F.lit(label)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None)).cast("int")


def gender_code(c: ColumnOrName) -> Column:
    """1 for exactly ``Male``, 0 for exactly ``Female``, else NULL."""
    return encode_category(c, GENDER_CODES)


def round_half_up(c: ColumnOrName, scale: int = 1) -> Column:
    """Round to ``scale`` decimals, halves away from zero."""
    return F.round(_col(c), scale)
