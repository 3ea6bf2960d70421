"""Rows that the tests of this folder share."""

import pytest

#: Made-up texts with odd cases: none, empty, blank, no letters, repeated, long.
ODD_TEXTS = [None, "", " \t\n ", "12 34 !?", "One two three four.", "One two  three\nfour.", "One two three four.", "naïve Straße 漢字 😀 it's we'll　x", "ab " * 20_000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, repeated and null keys, and columns whose names clash with
    those that operators add."""
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "kept", 7) for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[4])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, note string, score int").repartition(3)
