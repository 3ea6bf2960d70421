"""Column expressions on small hand-made rows, odd values included.

All names, titles and texts below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scourkit.functions import (
    count_or_null,
    count_or_zero,
    count_reject_reason,
    fold_text,
    gender_code,
    kept_tokens,
    preserve_text,
    price_currency,
    price_value,
    strip_newlines,
    title_case,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_fold_steps(spark):
    got = one_col(spark, ["data\nscientist", "\tIBM corp\r"], lambda c: title_case(strip_newlines(c)))
    assert got == ["Datascientist", "\tibm Corp\r"]


def test_fold_merges_case_and_is_idempotent(spark):
    values = ["\n Quillfeather ANALYTICS ", "quillfeather analytics", "AI/ML lead", "İSTANBUL ai", None, ""]
    once = one_col(spark, values, fold_text)
    assert once[0] == once[1] == "Quillfeather Analytics"
    assert once[2] == "Ai/ml Lead"
    assert once[3] == "İstanbul Ai"
    assert once[4] is None and once[5] == ""
    assert one_col(spark, once, fold_text) == once


def test_preserve_keeps_inner_capitals_and_spacing(spark):
    values = ["data\nscientist", "\tIBM corp\r", "AI/ML lead", "a  b", "ßtraße x", None]
    got = one_col(spark, values, preserve_text)
    assert got == ["Data Scientist", "IBM Corp", "AI/ML Lead", "A  B", "ßtraße X", None]
    assert one_col(spark, got, preserve_text) == got


def test_review_counts(spark):
    values = ["1,234 reviews", "12 345 x", "1.2K", "(12)", "-5", "3000000000", "no reviews", "", None,
              "4.3 out of 5 (1,204 reviews)", "0012"]
    assert one_col(spark, values, count_or_null) == [1234, 12345, 12, None, None, None, None, None, None, 43, 12]
    assert one_col(spark, values, count_or_zero) == [1234, 12345, 12, 0, 0, None, 0, 0, None, 43, 12]
    reasons = one_col(spark, values, count_reject_reason)
    assert reasons[3] == "no_digits" and reasons[5] == "overflow" and reasons[0] is None


def test_tokens(spark):
    got = one_col(spark, ["It's <i>café</i> a_b 42.", "007 2147483647 2147483648 1e5 3rd 1_000", None], kept_tokens)
    assert got[0] == ["it", "s", "i", "caf", "i", "a_b"]
    assert got[1] == ["2147483648", "1e5", "3rd", "1_000"]
    assert got[2] is None


def test_lower_casing_after_split(spark):
    assert one_col(spark, ["İstanbul ÆON"], kept_tokens)[0] == ["stanbul", "on"]


def test_prices(spark):
    values = ["1,299.00SAR", "189.90 SAR", "189.90", "12,34.00SAR", None, "99SAR"]
    assert one_col(spark, values, price_value) == [1299.0, 189.9, None, None, None, 99.0]
    assert one_col(spark, values, price_currency) == ["SAR", "SAR", None, None, None, "SAR"]


def test_gender_codes(spark):
    values = ["Male", "Female", "male", " Male", "Female ", "Other", "", None]
    assert one_col(spark, values, gender_code) == [1, 0, None, None, None, None, None, None]
