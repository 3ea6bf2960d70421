"""Word tokens of subtitle text.

Text is split on every run of characters other than ASCII letters, digits
and underscore, and each piece is lower-cased. Empty pieces are dropped, and
so are pieces made only of digits whose value fits a 32-bit integer
(``007`` goes; ``2147483648``, ``1e5`` and ``3rd`` stay). Non-ASCII letters
separate words: ``café`` yields ``caf`` and ``İstanbul`` yields ``stanbul``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scourkit.functions.text import ColumnOrName, _col

# Separator: any run of characters that are not ASCII word characters.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def split_words(c: ColumnOrName) -> Column:
    """The lower-cased pieces of the text, empty pieces included."""
    return F.transform(F.split(_col(c), NON_WORD_RUN, -1), lambda w: F.lower(w))


def is_kept_token(w: Column) -> Column:
    """True for a non-empty piece that is not an integer-valued digit run."""
    integer_like = w.rlike(r"^[0-9]+\z") & w.try_cast("int").isNotNull()
    return (w != "") & ~integer_like


def kept_tokens(c: ColumnOrName) -> Column:
    """The kept tokens of the text, in order, as an array."""
    return F.filter(split_words(c), is_kept_token)


def explode_tokens(
    df: DataFrame, text_col: str = "text", word_col: str = "word", with_pos: bool = False
) -> DataFrame:
    """One row per kept token, carrying the other columns of its row.

    With ``with_pos`` a ``pos`` column holds the 0-based position among the
    line's kept tokens. NULL text gives no rows.
    """
    others = [c for c in df.columns if c != text_col]
    tokens = kept_tokens(text_col)
    if with_pos:
        return df.select(*others, F.posexplode(tokens).alias("pos", word_col)).withColumn(
            "pos", F.col("pos").cast("int")
        )
    return df.select(*others, F.explode(tokens).alias(word_col))


def explode_word_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per different kept token of each row's text: ``word`` and
    ``n``, its occurrences in that text, with the other columns of the row.

    Each text is counted by itself, by sorting its tokens, so a task holds
    one text's words at a time.
    """
    others = [c for c in df.columns if c != text_col]
    words = df.select(*others, F.sort_array(kept_tokens(text_col)).alias("_words"))
    places = F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    firsts = F.filter(places, lambda p: (p["at"] == 0) | (F.get("_words", p["at"] - 1) != p["word"]))
    found = words.select(*others, F.size("_words").alias("_size"), firsts.alias("_firsts"))
    end = lambda i: F.coalesce(F.get("_firsts", i + 1)["at"], F.col("_size"))
    counted = F.transform("_firsts", lambda f, i: F.struct(f["word"].alias("word"), (end(i) - f["at"]).cast("bigint").alias("n")))
    return found.select(*others, F.inline(counted))
