"""Text clean-up expressions for scraped names and titles.

Two rule sets exist and give different answers on purpose:

* **fold** -- line feeds deleted, spaces (U+0020 only) trimmed, lower-cased,
  then each space-separated word capitalised. ``ACME`` and ``acme`` merge.
* **preserve** -- line feeds become spaces, every character up to U+0020 is
  trimmed, and each space-separated piece gets an upper-case first character
  while the rest, inner capitals and inner spacing included, stays.

All functions return Spark column expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_newlines(c: ColumnOrName) -> Column:
    """Delete every line feed, then trim spaces at both ends. Tabs and
    carriage returns stay."""
    return F.trim(F.translate(_col(c), "\n", ""))


def title_case(c: ColumnOrName) -> Column:
    """Lower-case, then capitalise each space-separated word:
    ``AI/ML lead`` becomes ``Ai/ml Lead``."""
    return F.initcap(F.lower(_col(c)))


def fold_text(c: ColumnOrName) -> Column:
    """The folding clean-up: :func:`strip_newlines` then :func:`title_case`."""
    return title_case(strip_newlines(c))


# Characters U+0000 to U+0020, the set Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def newlines_to_spaces(c: ColumnOrName) -> Column:
    """Turn line feeds into spaces, then trim every character up to U+0020
    at both ends."""
    return F.trim(F.translate(_col(c), "\n", " "), F.lit(CONTROL_AND_SPACE))


def capitalize_words(c: ColumnOrName) -> Column:
    """Upper-case the first character of each single-space-separated piece
    and keep the rest as it is, so ``AI/ML lead`` becomes ``AI/ML Lead`` and
    runs of spaces survive. A first character whose upper case is longer
    than one character (``ß``) is kept unchanged."""

    def cap(w: Column) -> Column:
        first = F.substring(w, 1, 1)
        upper = F.upper(first)
        head = F.when(F.length(upper) == 1, upper).otherwise(first)
        return F.concat(head, F.substr(w, F.lit(2)))

    return F.array_join(F.transform(F.split(_col(c), " ", -1), cap), " ")


def preserve_text(c: ColumnOrName) -> Column:
    """The case-keeping clean-up: :func:`newlines_to_spaces` then
    :func:`capitalize_words`."""
    return capitalize_words(newlines_to_spaces(c))


def clean_columns(df: DataFrame, columns: list[str], profile: str) -> DataFrame:
    """Apply one clean-up profile (``"fold"`` or ``"preserve"``) to the named
    columns in a single projection."""
    fn = {"fold": fold_text, "preserve": preserve_text}[profile]
    return df.withColumns({name: fn(name) for name in columns})


def is_blank(c: ColumnOrName) -> Column:
    """True for non-NULL text made only of characters up to U+0020, empty
    text included; NULL for NULL."""
    return _col(c).rlike(r"^[\x00-\x20]*\z")
