"""Plan shapes and properties of the jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from scourkit.plans import catalog, postings, subtitles
from scourkit.sources.tables import POSTINGS_TEXT_SCHEMA

from row_checks import rows_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "job",
    [postings.postings_report_fold, postings.postings_report_preserve, subtitles.season_word_counts,
     subtitles.episode_top_words, catalog.catalog_null_policy,
     postings.company_location_extremes],
)
def test_no_python_in_plans(spark, tables, job):
    text = plan_text(job(spark, tables))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_k_per_group_has_partial_limit(spark, tables):
    text = plan_text(subtitles.episode_top_words(spark, tables))
    assert "WindowGroupLimit" in text


def test_top_words_is_take_ordered(spark, tables):
    text = plan_text(subtitles.season_top_words(spark, tables))
    assert "TakeOrderedAndProject" in text


def test_scan_prunes_and_pushes_filters(spark, tables):
    df = subtitles.season_top_words(spark, tables, season=2)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "episode" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2)" in text or "EqualTo(season,2)" in text


def test_catalog_policy_is_idempotent(spark, tables):
    once = catalog.apply_null_policy(catalog._listings(spark, tables))
    twice = catalog.apply_null_policy(once)
    assert rows_of(once.collect()) == rows_of(twice.collect())


def test_distinct_postings_idempotent(spark, tables):
    rows = postings.distinct_postings(postings._text_postings(spark, tables), "fold")
    again = rows.select("JobTitle", "Company", "Location", "reviews").distinct()
    assert rows.count() == again.count()


def test_report_survives_repartitioning(spark, tables):
    src = postings._text_postings(spark, tables)
    a = postings.postings_report(src, "fold").collect()
    b = postings.postings_report(src.repartition(13), "fold").collect()
    assert rows_of(a) == rows_of(b)


def test_profiles_agree_on_clean_input(spark):
    # Made-up postings that are already clean: title case, single spaces,
    # counts with digits, so both clean-up profiles must give one report.
    rows = []
    for i in range(60):
        rows.append((f"Data Lead {i % 4}", f"Company {i % 5}", f"City {i % 7}, Xx", f"{(i * 37) % 500 + 1} reviews", f"job/{i}"))
    src = spark.createDataFrame(rows, POSTINGS_TEXT_SCHEMA)
    fold = postings.postings_report(src, "fold").collect()
    keep = postings.postings_report(src, "preserve").collect()
    assert rows_of(fold) == rows_of(keep) and len(fold) == 4


def test_report_on_empty_and_null_counts(spark):
    src = spark.createDataFrame([("T", "C", "L", "no reviews", None)], POSTINGS_TEXT_SCHEMA)
    assert postings.postings_report(src, "fold").count() == 0
    assert postings.postings_report(src.where(F.lit(False)), "fold").count() == 0
    assert postings.postings_report(src, "preserve").count() == 4


def test_report_takes_other_dimensions(spark):
    rows = [("T1", "C1", "L1", "5 reviews", None), ("T2", "C1", "L2", "7 reviews", None),
            ("T2", "C2", "L1", "9 reviews", None)]
    src = spark.createDataFrame(rows, POSTINGS_TEXT_SCHEMA)
    got = postings.postings_report(src, "fold", {"location": "Location"}).collect()
    assert sorted((r["stats_type"], r["name"], r["location"], r["count"], r["count_type"]) for r in got) == [
        ("location", "L1", "L1", 14, "max"), ("location", "L1", "L1", 14, "min")]


def test_words_are_counted_within_each_line_without_a_table_of_lines(spark, tables):
    lines = subtitles._lines(spark, tables, ["line_id", "season", "text"])
    for df in (subtitles.season_word_counts(spark, tables), subtitles.line_word_facts(lines)):
        assert not re.search(r"keys=\[line_id[^\]]*word", plan_text(df))
