"""Laws of the clean-up expressions on generated text, and laziness of job
construction."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scourkit.functions.text import fold_text, preserve_text
from scourkit.plans import postings, subtitles

TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ 0\n\t\r,.-/")), max_size=24)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_fold_is_idempotent_and_case_blind(spark, values):
    once = _apply(spark, values, fold_text)
    assert _apply(spark, once, fold_text) == once
    assert _apply(spark, [v.swapcase() for v in values], fold_text) == once


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_preserve_is_idempotent(spark, values):
    once = _apply(spark, values, preserve_text)
    assert _apply(spark, once, preserve_text) == once
    for raw, clean in zip(values, once):
        assert clean.lower() == raw.replace("\n", " ").strip("".join(chr(i) for i in range(33))).lower()


def test_building_reports_starts_no_spark_job(spark, data_root):
    tables = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{tables}/postings.parquet")
    lines = spark.read.parquet(f"{tables}/subtitle_lines.parquet")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building plans")
    try:
        postings.postings_report(raw.select(*postings.TEXT_FIELDS), "fold")
        postings.postings_report(raw.select(*postings.TEXT_FIELDS), "preserve")
        subtitles.top_words(subtitles.word_counts(lines, keys=()))
        subtitles.word_counts_with_lines(lines)
        assert list(tracker.getJobIdsForGroup("build-only")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _expected_date(text):
    """Plain-Python statement of the date rule, for comparison."""
    import calendar
    import datetime as dt
    import re

    for pattern, named in ((r"(\d{4})-(\d{2})-(\d{2})", False), (r"(\d{4}) (\d{2}) (\d{2})", False),
                           (r"(\d{4}) ([A-Za-z]{3}) (\d{2})", True)):
        m = re.fullmatch(pattern, text)
        if not m:
            continue
        year, day = int(m.group(1)), int(m.group(3))
        month = MONTHS.index(m.group(2).lower()) + 1 if named and m.group(2).lower() in MONTHS else (
            None if named else int(m.group(2)))
        if not year or month is None or not 1 <= month <= 12 or not 1 <= day <= 31:
            return None
        return dt.date(year, month, min(day, calendar.monthrange(year, month)[1]))
    return None


DATE_TEXT = st.builds(
    lambda y, m, d, sep, named, case: (
        f"{y:04d}{sep}{(MONTHS[(m - 1) % 12].upper() if case else MONTHS[(m - 1) % 12].title()) if named else f'{m:02d}'}{sep}{d:02d}"
    ),
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 33),
    st.sampled_from(["-", " ", "/"]), st.booleans(), st.booleans(),
)


def _expected_count(text, zero_when_no_digits):
    import re

    if text is None:
        return None
    digits = re.sub(r"[,. ]", "", re.match(r"[0-9,. ]*", text).group(0))
    if digits == "":
        return 0 if zero_when_no_digits else None
    value = int(digits)
    return value if value <= 2147483647 else None


def _expected_tokens(text):
    import re

    if text is None:
        return None
    pieces = [p.lower() for p in re.split(r"[^A-Za-z0-9_]+", text)]
    return [p for p in pieces if p and not (p.isascii() and p.isdigit() and int(p) <= 2147483647)]


COUNT_TEXT = st.text(alphabet=st.sampled_from(list("0123456789,. kKrevi()\n")), max_size=16)
TOKEN_TEXT = st.text(alphabet=st.sampled_from(list("aZ_09 ,.'<>éİß\n-")), max_size=20)


@SETTINGS
@given(st.lists(COUNT_TEXT, min_size=1, max_size=40))
def test_counts_match_plain_python(spark, values):
    from scourkit.functions.counts import count_or_null, count_or_zero

    assert _apply(spark, values, count_or_null) == [_expected_count(v, False) for v in values]
    assert _apply(spark, values, count_or_zero) == [_expected_count(v, True) for v in values]


@SETTINGS
@given(st.lists(TOKEN_TEXT, min_size=1, max_size=40))
def test_tokens_match_plain_python(spark, values):
    from scourkit.functions.tokens import kept_tokens

    assert _apply(spark, values, kept_tokens) == [_expected_tokens(v) for v in values]
