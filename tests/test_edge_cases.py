"""Small edge cases of the reports, on rows the tests build (made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from scourkit.plans import catalog, shoppers, subtitles
from scourkit.sources.tables import SHOE_SCHEMA, SHOPPER_SCHEMA


def test_compare_stops_at_the_shorter_list(spark):
    few = spark.createDataFrame([(f"w{i}", 10 - i) for i in range(3)], "word string, count long")
    many = spark.createDataFrame([(f"v{i}", 100 - i) for i in range(25)], "word string, count long")
    out = subtitles.compare_top_words(subtitles.top_words(few), subtitles.top_words(many))
    assert sorted(r["id"] for r in out.collect()) == [0, 1, 2]


def test_cohort_band_applies_after_the_shift(spark):
    rows = [(1, "Male", 27, 50, 1), (2, "Male", 28, 60, 1), (3, "Female", 33, 70, 1),
            (4, "Female", 34, 80, 1), (5, None, 30, None, 1), (6, "Male", None, 40, 1)]
    df = spark.createDataFrame(rows, SHOPPER_SCHEMA)
    got = [tuple(r) for r in shoppers.cohort_income_report(df).collect()]
    assert got == [(None, 32, None, None), ("Female", 35, 70.0, 0), ("Male", 30, 60.0, 1)]


def test_rounding_halves_away_from_zero(spark):
    rows = [(1, "Male", 30, 1, 1), (2, "Male", 30, 2, 1), (3, "Male", 30, 2, 1), (4, "Male", 30, 2, 1)]
    df = spark.createDataFrame(rows, SHOPPER_SCHEMA)
    # Mean 1.75 rounds to 1.8.
    assert shoppers.cohort_income_report(df, shift=0).first()["mean_annual_income"] == 1.8


def test_catalog_fallbacks(spark):
    row = (1, "Running Shoes ", "Glide", None, None, None, None, None, None)
    out = catalog.apply_null_policy(spark.createDataFrame([row], SHOE_SCHEMA)).first()
    assert (out["item_after_discount"], out["item_price"], out["buyer_gender"]) == ("n/a", "n/a", "unknown")
    assert (out["item_rating"], out["percentage_solds"], out["item_category"]) == (0, -1, "Running Shoes ")


def test_catalog_keeps_empty_required_text(spark):
    rows = [(1, "", "", "10SAR", "9SAR", 5, 40, "Free", "men"), (2, None, "x", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SHOE_SCHEMA)
    assert [r["listing_id"] for r in catalog.apply_null_policy(df).collect()] == [1]
    assert [tuple(r) for r in catalog.required_rejects(df).collect()] == [(2, None, "x", "item_category")]


def test_word_ranks_tie_to_smaller_word(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, 0, "b a"), (2, 1, 1, 2, 0, "c"), (2, 1, 1, 2, 0, "c")],
        "line_id long, season int, episode int, line_no int, start_ms long, text string",
    )
    counts = subtitles.word_counts(lines)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, "a", 1), (1, "b", 1), (1, "c", 1)]
    top = subtitles.top_words(counts.where(F.col("season") == 1))
    assert [(r["word"], r["id"]) for r in top.orderBy("id").collect()] == [("a", 0), ("b", 1), ("c", 2)]


def test_output_folders_are_keyed_by_input(spark):
    from scourkit.session import checkpoint_root, output_dir

    a = output_dir(spark, "cohort_income", "/data/a")
    b = output_dir(spark, "cohort_income", "/data/b")
    assert a != b and a.startswith(checkpoint_root(spark))
    assert output_dir(spark, "cohort_income", "/data/a") == a
