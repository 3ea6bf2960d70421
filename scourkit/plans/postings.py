"""Reports over scraped job postings.

The core report finds, for one dimension (company or job title), the value
with the largest total review count and that value's strongest and weakest
location. It exists in two clean-up profiles that disagree on purpose (see
:mod:`scourkit.functions.text`): ``fold`` merges case variants and reads a
count without digits as NULL; ``preserve`` keeps case and reads it as 0.

Plan shape of the report, per profile:

1. scan the four text columns (the rest are pruned), drop rows with a NULL
   among them, clean, parse the count -- one narrow stage;
2. remove duplicate (title, company, location, count) rows -- one shuffle;
3. stack the dimensions (company, job title) so that one aggregation gives
   the totals per (dimension, value, location), with map-side partial sums;
   a hot company costs one partial row per partition;
4. roll those up to one row per value with its total and both extreme
   locations -- one more aggregation;
5. keep each dimension's leader with a window whose group limit runs before
   the shuffle, so the rows are read and aggregated once.

Job functions take ``(spark, tables_dir)`` and return a lazy DataFrame;
jobs that must leave a table write it under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scourkit.functions.counts import count_for_profile, count_or_null, count_or_zero, count_reject_reason
from scourkit.functions.text import fold_text, newlines_to_spaces, preserve_text, strip_newlines
from scourkit.operators.merge import merge_batch
from scourkit.operators.nulls import drop_null_subset, null_profile
from scourkit.operators.ranking import top_k_per_group
from scourkit.operators.relational import (
    conform_schema,
    extremes_by_group,
    leader_key,
)
from scourkit.operators.sampling import stratified_sample
from scourkit.operators.typos import typo_groups
from scourkit.session import output_dir
from scourkit.sources.files import read_parquet, write_parquet
from scourkit.sources.tables import POSTINGS_TEXT_SCHEMA, read_table

REPORT_FIELDS = ["JobTitle", "Company", "Location", "CompanyReviews"]
TEXT_FIELDS = ["JobTitle", "Company", "Location", "CompanyReviews", "Link"]
# Report dimensions: label written to ``stats_type`` and the column it ranks.
DIMENSIONS = {"company": "Company", "job": "JobTitle"}

_CLEANERS = {"fold": fold_text, "preserve": preserve_text}
# The part of each clean-up that can change a leading count.
_TRIMMERS = {"fold": strip_newlines, "preserve": newlines_to_spaces}


# ---------------------------------------------------------------- building blocks


def clean_postings(postings: DataFrame, profile: str, keep_review_text: bool = True) -> DataFrame:
    """Rows with all four report fields, cleaned by ``profile``, with the
    parsed count in ``reviews``. Other columns are carried unchanged.

    Capitalisation never changes the leading digits, so the count is read
    from the review text after the line-feed and trimming steps only; with
    ``keep_review_text=False`` the capitalised review text is not built.
    """
    clean = _CLEANERS[profile]
    kept = drop_null_subset(postings, REPORT_FIELDS)
    trimmed = _TRIMMERS[profile]("CompanyReviews")
    cleaned = kept.withColumns({c: clean(c) for c in REPORT_FIELDS if c != "CompanyReviews"})
    cleaned = cleaned.withColumn("reviews", count_for_profile(trimmed, profile))
    if keep_review_text:
        cleaned = cleaned.withColumn("CompanyReviews", clean("CompanyReviews"))
    return cleaned


def distinct_postings(postings: DataFrame, profile: str) -> DataFrame:
    """The cleaned, de-duplicated (JobTitle, Company, Location, reviews)
    rows; NULL counts compare equal."""
    return (
        clean_postings(postings.select(*REPORT_FIELDS), profile, keep_review_text=False)
        .select("JobTitle", "Company", "Location", "reviews")
        .distinct()
    )


def pair_totals(rows: DataFrame, dim: str, location: str = "Location", by: Sequence[str] = ()) -> DataFrame:
    """Sum of non-NULL counts per (by..., value, location); NULL when all
    counts of the pair are NULL."""
    return rows.groupBy(*by, dim, location).agg(
        F.sum(F.col("reviews").cast("bigint")).alias("total")
    )


def leader_extremes(rows: DataFrame, dim: str, by: Sequence[str] = ()) -> DataFrame:
    """For each ``by`` group (or the whole table): the value of ``dim`` with
    the largest non-NULL total (ties to the smaller value) and its max and
    min locations among those with non-NULL totals (ties to the smaller
    location). No leader gives no row.

    Columns: by..., ``dim``, ``reviews_sum``, ``max_location``,
    ``max_total``, ``min_location``, ``min_total``, ``locations``.
    """
    values = extremes_by_group(pair_totals(rows, dim, by=by), [*by, dim], "Location", "total")
    leaders = top_k_per_group(values, by, "all_labels", dim, 1) if by else leader_key(values, dim, "all_labels")
    return leaders.select(
        *by,
        dim,
        F.col("all_labels").alias("reviews_sum"),
        F.col("max_label").alias("max_location"),
        "max_total",
        F.col("min_label").alias("min_location"),
        "min_total",
        F.col("labels").alias("locations"),
    )


def stack_dimensions(rows: DataFrame, dimensions: Mapping[str, str] | None = None) -> DataFrame:
    """One row per (dimension, row): ``stats_type`` is the dimension label
    and ``name`` its value, so all dimensions share one aggregation."""
    entries = [
        F.struct(F.lit(label).alias("stats_type"), F.col(col).alias("name"))
        for label, col in (dimensions or DIMENSIONS).items()
    ]
    # Names are never NULL here (the four fields were required); saying so
    # keeps both uses of the stacked rows identical, so their shuffle is shared.
    return rows.select(F.inline(F.array(*entries)), "Location", "reviews").where(
        F.col("name").isNotNull()
    )


def postings_report(postings: DataFrame, profile: str, dimensions: Mapping[str, str] | None = None) -> DataFrame:
    """The leader report: per dimension (label to column, by default company
    and job title), the leader's max and min location. All dimensions are
    computed in one pass over the de-duplicated rows."""
    rows = distinct_postings(postings, profile)
    ext = leader_extremes(stack_dimensions(rows, dimensions), "name", by=["stats_type"])

    def entry(loc: str, total: str, kind: str) -> Column:
        return F.struct(
            F.col("name"),
            F.col("stats_type"),
            F.col(loc).alias("location"),
            F.col(total).cast("bigint").alias("count"),
            F.lit(kind).alias("count_type"),
        )

    return ext.select(
        F.inline(F.array(entry("max_location", "max_total", "max"), entry("min_location", "min_total", "min")))
    )


def _postings(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "postings", columns)


def _text_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings export bound to its declared five-text-column record."""
    return conform_schema(_postings(spark, tables_dir, TEXT_FIELDS), POSTINGS_TEXT_SCHEMA)


# ---------------------------------------------------------------- reports


def postings_report_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader report with case folding."""
    return postings_report(_text_postings(spark, tables_dir), "fold")


def postings_report_preserve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader report keeping case; counts without digits read as 0."""
    return postings_report(_text_postings(spark, tables_dir), "preserve")


def _write_clean(spark: SparkSession, tables_dir: str, profile: str, out: str | None) -> DataFrame:
    rows = distinct_postings(_text_postings(spark, tables_dir), profile)
    path = out or output_dir(spark, f"postings_clean_{profile}", tables_dir)
    write_parquet(rows, path)
    return read_parquet(spark, path)


def postings_clean_fold(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the fold-cleaned, de-duplicated postings as Parquet (replacing
    earlier output) and return the written table."""
    return _write_clean(spark, tables_dir, "fold", out)


def postings_clean_preserve(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the case-keeping cleaned, de-duplicated postings as Parquet."""
    return _write_clean(spark, tables_dir, "preserve", out)


def company_review_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned company: sum of non-NULL counts and number of rows."""
    rows = distinct_postings(_text_postings(spark, tables_dir), "fold")
    return rows.groupBy("Company").agg(
        F.sum(F.col("reviews").cast("bigint")).alias("reviews_sum"),
        F.count(F.lit(1)).alias("postings"),
    )


def leader_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company with the largest non-NULL review total."""
    totals = company_review_totals(spark, tables_dir).select("Company", "reviews_sum")
    return leader_key(totals, "Company", "reviews_sum")


def leader_job_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job title with the largest non-NULL review total after folding
    clean-up (ties to the smaller title)."""
    rows = distinct_postings(_text_postings(spark, tables_dir), "fold")
    totals = rows.groupBy("JobTitle").agg(F.sum(F.col("reviews").cast("bigint")).alias("reviews_sum"))
    return leader_key(totals, "JobTitle", "reviews_sum")


def company_location_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's highest- and lowest-total location."""
    rows = distinct_postings(_text_postings(spark, tables_dir), "fold")
    ext = extremes_by_group(pair_totals(rows, "Company"), "Company", "Location", "total")
    return ext.select(
        "Company",
        F.col("max_label").alias("max_location"),
        "max_total",
        F.col("min_label").alias("min_location"),
        "min_total",
        F.col("labels").alias("locations"),
    )


def top_companies_per_location(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k companies with the largest totals in each location."""
    rows = distinct_postings(_text_postings(spark, tables_dir), "fold")
    totals = pair_totals(rows, "Company").where(F.col("total").isNotNull())
    ranked = top_k_per_group(totals, ["Location"], "total", "Company", k)
    return ranked.select(
        "Location",
        (F.col("id") + 1).cast("int").alias("rank"),
        "Company",
        F.col("total").alias("reviews_sum"),
    )


def review_rejects(postings: DataFrame) -> DataFrame:
    """Rows whose fold-cleaned review text gives no usable count, with the
    reason (``no_digits`` or ``overflow``) and the raw text."""
    kept = drop_null_subset(postings, REPORT_FIELDS)
    reason = count_reject_reason(fold_text("CompanyReviews"))
    return (
        kept.select("posting_id", "CompanyReviews", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def postings_review_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the quarantined review texts as Parquet and return them."""
    rows = review_rejects(_postings(spark, tables_dir, ["posting_id", *REPORT_FIELDS]))
    path = out or output_dir(spark, "postings_review_rejects", tables_dir)
    write_parquet(rows, path)
    return read_parquet(spark, path)


def _clean_all_text(spark: SparkSession, tables_dir: str, profile: str) -> DataFrame:
    clean = _CLEANERS[profile]
    df = _postings(spark, tables_dir)
    return df.withColumns({c: clean(c) for c in TEXT_FIELDS}).select(
        "posting_id", *TEXT_FIELDS, "scraped_at"
    )


def fold_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of every posting, fold-cleaned."""
    return _clean_all_text(spark, tables_dir, "fold")


def preserve_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of every posting, cleaned keeping case."""
    return _clean_all_text(spark, tables_dir, "preserve")


def review_count_or_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading review count of each raw text, NULL when unusable."""
    df = _postings(spark, tables_dir, ["posting_id", "CompanyReviews"])
    return df.withColumn("reviews", count_or_null("CompanyReviews"))


def review_count_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading review count of each raw text, 0 without digits."""
    df = _postings(spark, tables_dir, ["posting_id", "CompanyReviews"])
    return df.withColumn("reviews", count_or_zero("CompanyReviews"))


def postings_profile_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both leader reports side by side per (stats_type, count_type)."""
    src = _text_postings(spark, tables_dir)

    def side(profile: str) -> DataFrame:
        return postings_report(src, profile).select(
            "stats_type",
            "count_type",
            F.col("name").alias(f"{profile}_name"),
            F.col("location").alias(f"{profile}_location"),
            F.col("count").alias(f"{profile}_count"),
        )

    both = side("fold").join(side("preserve"), on=["stats_type", "count_type"], how="full_outer")
    same = (
        F.col("fold_name").eqNullSafe(F.col("preserve_name"))
        & F.col("fold_location").eqNullSafe(F.col("preserve_location"))
        & F.col("fold_count").eqNullSafe(F.col("preserve_count"))
    )
    return both.select(
        "stats_type", "count_type", "fold_name", "fold_location", "fold_count",
        "preserve_name", "preserve_location", "preserve_count", same.alias("same"),
    )


def _monthly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold-cleaned distinct postings with their month of scraping."""
    df = _postings(spark, tables_dir, [*REPORT_FIELDS, "scraped_at"]).withColumn(
        "month", F.trunc(F.col("scraped_at"), "month")
    )
    return (
        clean_postings(df.select("month", *REPORT_FIELDS), "fold")
        .select("month", "JobTitle", "Company", "Location", "reviews")
        .distinct()
    )


def monthly_leader_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of scraping: the leading company and its extremes."""
    ext = leader_extremes(_monthly_rows(spark, tables_dir), "Company", by=["month"])
    return ext.select(
        "month", "Company", "reviews_sum", "max_location", "max_total", "min_location", "min_total"
    )


def postings_location_extremes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of scraping: the leading company and job title, each with
    its locations of largest and smallest total."""
    names = [F.struct(F.lit(kind).alias("stats_type"), F.col(c).alias("name")) for kind, c in (("company", "Company"), ("job", "JobTitle"))]
    rows = _monthly_rows(spark, tables_dir).select("month", "Location", "reviews", F.inline(F.array(*names)))
    ext = leader_extremes(rows, "name", by=["month", "stats_type"])
    ends = [
        F.struct(F.lit(end).alias("count_type"), F.col(f"{end}_location").alias("location"), F.col(f"{end}_total").alias("count"))
        for end in ("max", "min")
    ]
    return ext.select("month", "stats_type", "name", F.inline(F.array(*ends))).select(
        "month", "stats_type", "count_type", "name", "location", "count"
    )


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned company: distinct raw spellings, rows and the commonest
    raw spelling (ties to the smaller text)."""
    df = _postings(spark, tables_dir, ["Company"]).where(F.col("Company").isNotNull())
    per_raw = df.groupBy(fold_text("Company").alias("clean"), F.col("Company").alias("raw")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_raw.groupBy("clean").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("raw").alias("raw"))).alias("_top"),
    ).select(F.col("clean").alias("Company"), "variants", "rows", F.col("_top.raw").alias("top_raw"))


def review_totals_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review totals and rows per company, location and month, with every
    subtotal; a column that is summed over is NULL. A posting belongs to the
    month of its first scrape. The finest totals are computed first, so the
    subtotals are made of few rows."""
    cleaned = clean_postings(_postings(spark, tables_dir, [*REPORT_FIELDS, "scraped_at"]), "fold", keep_review_text=False)
    rows = cleaned.groupBy("JobTitle", "Company", "Location", "reviews").agg(F.to_date(F.date_trunc("month", F.min("scraped_at"))).alias("month"))
    by = ["Company", "Location", "month"]
    finest = rows.groupBy(*by).agg(F.sum(F.col("reviews").cast("bigint")).alias("reviews_sum"), F.count("*").alias("postings"))
    return finest.cube(*by).agg(F.sum("reviews_sum").alias("reviews_sum"), F.sum("postings").alias("postings"))


def company_typo_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names that differ by a typing error, directly or through other
    names, with the commonest name of their group. Case doesn't matter."""
    rows = _postings(spark, tables_dir, ["posting_id", "Company"]).where("Company is not null")
    names = rows.groupBy(fold_text("Company").alias("Company")).agg(F.countDistinct("posting_id").alias("postings"))
    names = names.withColumn("name", F.lower("Company"))
    grouped = names.join(typo_groups(names.select("name").distinct(), "name"), "name")
    commonest = grouped.groupBy("root").agg(F.min(F.struct((-F.col("postings")).alias("less"), "Company"))["Company"].alias("group_name"))
    return grouped.join(commonest, "root").select("Company", "group_name", "postings")


def title_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded titles with two or more distinct case-kept spellings."""
    df = _postings(spark, tables_dir, ["JobTitle"]).where(F.col("JobTitle").isNotNull())
    pairs = df.select(
        fold_text("JobTitle").alias("JobTitle"), preserve_text("JobTitle").alias("kept")
    ).distinct()
    return (
        pairs.groupBy("JobTitle")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sort_array(F.collect_list("kept")).alias("preserved"))
        .where(F.col("spellings") >= 2)
    )


def postings_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs and blank texts per postings column."""
    return null_profile(_postings(spark, tables_dir))


def approx_distinct_companies(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct fold-cleaned company names
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    df = _postings(spark, tables_dir, ["Company"]).where(F.col("Company").isNotNull())
    return df.agg(F.approx_count_distinct(fold_text("Company"), rsd).cast("double").alias("companies"))


def approx_review_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of counts per location, with
    rank error at most ``1/accuracy`` of the location's rows."""
    rows = distinct_postings(_text_postings(spark, tables_dir), "fold").where(
        F.col("reviews").isNotNull()
    )
    q = F.percentile_approx("reviews", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("Location")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "Location",
            "rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def postings_sample_by_location(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A seeded sample of ``round(fraction x n)`` postings per raw location."""
    df = _postings(spark, tables_dir)
    return stratified_sample(df, "Location", fraction, seed, tie_key="posting_id")


# ---------------------------------------------------------------- latest scrape per link


def link_key(c: str = "Link"):
    """The link up to, not including, its first '?'."""
    return F.regexp_extract(F.col(c), r"^[^?]*", 0)


def latest_per_link(records: DataFrame) -> DataFrame:
    """Per link key: the record with the latest scrape (largest posting_id
    on ties), the first scrape time and the number of distinct records.
    ``records`` must hold each posting_id once."""
    latest = F.max(
        F.struct(
            F.col("scraped_at"), F.col("posting_id"), F.col("JobTitle"), F.col("Company"),
            F.col("Location"), F.col("CompanyReviews"),
        )
    )
    return (
        records.where(F.col("Link").isNotNull())
        .groupBy(link_key().alias("link_key"))
        .agg(latest.alias("_l"), F.min("scraped_at").alias("first_seen"), F.count(F.lit(1)).alias("scrapes"))
        .select(
            "link_key", "_l.posting_id", "_l.JobTitle", "_l.Company", "_l.Location",
            "_l.CompanyReviews", "_l.scraped_at", "first_seen", "scrapes",
        )
    )


def merge_latest_states(states: DataFrame) -> DataFrame:
    """Combine partial latest-per-link rows of the same key: the newest
    record wins, the first scrape is the earliest, and scrape counts add up
    (each partial counts posting ids the others do not hold)."""
    latest = F.max(
        F.struct(
            F.col("scraped_at"), F.col("posting_id"), F.col("JobTitle"), F.col("Company"),
            F.col("Location"), F.col("CompanyReviews"),
        )
    )
    return (
        states.groupBy("link_key")
        .agg(latest.alias("_l"), F.min("first_seen").alias("first_seen"), F.sum("scrapes").alias("scrapes"))
        .select(
            "link_key", "_l.posting_id", "_l.JobTitle", "_l.Company", "_l.Location",
            "_l.CompanyReviews", "_l.scraped_at", "first_seen", "scrapes",
        )
    )


def merge_latest_postings(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of postings into the latest-per-link table at
    ``target``. Records are stored once per posting_id, so re-merging a
    batch or merging batches in any order gives the same table; each merge
    costs its batch, the stored keys of the batch's days and one pass over the
    current table."""
    facts = batch.where(F.col("Link").isNotNull()).dropDuplicates(["posting_id"])
    return merge_batch(spark, facts, target, ["posting_id"], latest_per_link, merge_latest_states, part=F.to_date("scraped_at"))


def latest_posting_per_link(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the whole postings table into the latest-per-link target."""
    path = target or output_dir(spark, "latest_posting_per_link", tables_dir)
    return merge_latest_postings(spark, _postings(spark, tables_dir), path)


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over a view named ``postings``, stating what the matching
# jobs return. DuckDB lower-cases 'İ' to plain 'i' and upper-cases 'ß' to
# 'ẞ', so the statements spell out the Unicode full mappings Spark applies.


def fold_sql(x: str) -> str:
    s = f"lower(replace(trim(replace({x}, chr(10), ''), ' '), 'İ', 'i' || chr(775)))"
    cap = (
        "lambda w: CASE WHEN substr(w, 1, 1) = 'ß' THEN 'Ss' ELSE upper(substr(w, 1, 1)) END"
        " || substr(w, 2)"
    )
    return f"array_to_string(list_transform(string_split({s}, ' '), {cap}), ' ')"


def _preserve_sql(x: str) -> str:
    s = f"regexp_replace(replace({x}, chr(10), ' '), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    cap = (
        "lambda w: CASE WHEN substr(w, 1, 1) = 'ß' OR length(upper(substr(w, 1, 1))) <> 1"
        " THEN substr(w, 1, 1) ELSE upper(substr(w, 1, 1)) END || substr(w, 2)"
    )
    return f"array_to_string(list_transform(string_split({s}, ' '), {cap}), ' ')"


def _digits_sql(x: str) -> str:
    return f"regexp_replace(regexp_extract({x}, '^[0-9,. ]*', 0), '[,. ]', '', 'g')"


def count_null_sql(x: str) -> str:
    d = _digits_sql(x)
    return f"(CASE WHEN length(ltrim({d}, '0')) > 10 THEN NULL ELSE TRY_CAST(TRY_CAST({d} AS BIGINT) AS INTEGER) END)"


def _count_zero_sql(x: str) -> str:
    d = _digits_sql(x)
    return f"(CASE WHEN {x} IS NOT NULL AND {d} = '' THEN 0 ELSE {count_null_sql(x)} END)"


_SQL_CLEAN = {"fold": fold_sql, "preserve": _preserve_sql}
_SQL_COUNT = {"fold": count_null_sql, "preserve": _count_zero_sql}


def _distinct_sql(profile: str, where: str = "TRUE", extra: str = "") -> str:
    c = _SQL_CLEAN[profile]
    return f"""
SELECT DISTINCT {extra} {c('JobTitle')} AS JobTitle, {c('Company')} AS Company,
       {c('Location')} AS Location, {_SQL_COUNT[profile](c('CompanyReviews'))} AS reviews
FROM postings
WHERE JobTitle IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL
  AND CompanyReviews IS NOT NULL AND {where}"""


def _report_sql(profile: str) -> str:
    parts = []
    for label, col in DIMENSIONS.items():
        parts.append(f"""
pc_{label} AS (SELECT {col} AS name, Location, sum(reviews)::BIGINT AS total FROM d GROUP BY ALL),
lead_{label} AS (SELECT name FROM pc_{label} GROUP BY name HAVING sum(total) IS NOT NULL
                 ORDER BY sum(total) DESC, name LIMIT 1),
mx_{label} AS (SELECT name, Location, total FROM pc_{label} JOIN lead_{label} USING (name)
               WHERE total IS NOT NULL ORDER BY total DESC, Location LIMIT 1),
mn_{label} AS (SELECT name, Location, total FROM pc_{label} JOIN lead_{label} USING (name)
               WHERE total IS NOT NULL ORDER BY total, Location LIMIT 1)""")
    selects = []
    for label in DIMENSIONS:
        for kind, src in (("max", "mx"), ("min", "mn")):
            selects.append(
                f"SELECT name, '{label}' AS stats_type, Location AS location, total AS count,"
                f" '{kind}' AS count_type FROM {src}_{label}"
            )
    return f"WITH d AS ({_distinct_sql(profile)}),{','.join(parts)}\n" + "\nUNION ALL ".join(selects)


POSTINGS_REPORT_FOLD_SQL = _report_sql("fold")
POSTINGS_REPORT_PRESERVE_SQL = _report_sql("preserve")
POSTINGS_CLEAN_FOLD_SQL = _distinct_sql("fold")
POSTINGS_CLEAN_PRESERVE_SQL = _distinct_sql("preserve")

COMPANY_REVIEW_TOTALS_SQL = f"""
SELECT Company, sum(reviews)::BIGINT AS reviews_sum, count(*)::BIGINT AS postings
FROM ({_distinct_sql('fold')}) GROUP BY Company"""

LEADER_COMPANY_SQL = f"""
SELECT Company, sum(reviews)::BIGINT AS reviews_sum
FROM ({_distinct_sql('fold')}) GROUP BY Company HAVING sum(reviews) IS NOT NULL
ORDER BY reviews_sum DESC, Company LIMIT 1"""

LEADER_JOB_TITLE_SQL = f"""
SELECT JobTitle, sum(reviews)::BIGINT AS reviews_sum
FROM ({_distinct_sql('fold')}) GROUP BY JobTitle HAVING sum(reviews) IS NOT NULL
ORDER BY reviews_sum DESC, JobTitle LIMIT 1"""

COMPANY_LOCATION_EXTREMES_SQL = f"""
WITH p AS (SELECT Company, Location, sum(reviews)::BIGINT AS total
           FROM ({_distinct_sql('fold')}) GROUP BY ALL HAVING sum(reviews) IS NOT NULL),
mx AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY Company ORDER BY total DESC, Location) = 1),
mn AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY Company ORDER BY total, Location) = 1),
n AS (SELECT Company, count(*)::BIGINT AS locations FROM p GROUP BY Company)
SELECT Company, mx.Location AS max_location, mx.total AS max_total,
       mn.Location AS min_location, mn.total AS min_total, locations
FROM mx JOIN mn USING (Company) JOIN n USING (Company)"""

TOP_COMPANIES_PER_LOCATION_SQL = f"""
WITH p AS (SELECT Location, Company, sum(reviews)::BIGINT AS total
           FROM ({_distinct_sql('fold')}) GROUP BY ALL HAVING sum(reviews) IS NOT NULL)
SELECT Location, row_number() OVER (PARTITION BY Location ORDER BY total DESC, Company)::INTEGER AS rank,
       Company, total AS reviews_sum
FROM p QUALIFY rank <= 3"""

POSTINGS_REVIEW_REJECTS_SQL = f"""
WITH c AS (SELECT posting_id, CompanyReviews, {_digits_sql(fold_sql('CompanyReviews'))} AS d
           FROM postings
           WHERE JobTitle IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL
             AND CompanyReviews IS NOT NULL)
SELECT posting_id, CompanyReviews,
       CASE WHEN d = '' THEN 'no_digits' ELSE 'overflow' END AS reason
FROM c WHERE d = '' OR length(ltrim(d, '0')) > 10 OR TRY_CAST(TRY_CAST(d AS BIGINT) AS INTEGER) IS NULL"""

FOLD_CLEAN_TEXT_SQL = f"""
SELECT posting_id, {', '.join(f'{fold_sql(c)} AS {c}' for c in TEXT_FIELDS)}, scraped_at FROM postings"""

PRESERVE_CLEAN_TEXT_SQL = f"""
SELECT posting_id, {', '.join(f'{_preserve_sql(c)} AS {c}' for c in TEXT_FIELDS)}, scraped_at FROM postings"""

REVIEW_COUNT_OR_NULL_SQL = f"""
SELECT posting_id, CompanyReviews, {count_null_sql('CompanyReviews')} AS reviews FROM postings"""

REVIEW_COUNT_OR_ZERO_SQL = f"""
SELECT posting_id, CompanyReviews, {_count_zero_sql('CompanyReviews')} AS reviews FROM postings"""

POSTINGS_PROFILE_DIFF_SQL = f"""
WITH f AS ({POSTINGS_REPORT_FOLD_SQL}), p AS ({POSTINGS_REPORT_PRESERVE_SQL})
SELECT coalesce(f.stats_type, p.stats_type) AS stats_type, coalesce(f.count_type, p.count_type) AS count_type,
       f.name AS fold_name, f.location AS fold_location, f.count AS fold_count,
       p.name AS preserve_name, p.location AS preserve_location, p.count AS preserve_count,
       (f.name IS NOT DISTINCT FROM p.name AND f.location IS NOT DISTINCT FROM p.location
        AND f.count IS NOT DISTINCT FROM p.count) AS same
FROM f FULL OUTER JOIN p ON f.stats_type = p.stats_type AND f.count_type = p.count_type"""

MONTHLY_LEADER_COMPANY_SQL = f"""
WITH d AS ({_distinct_sql('fold', extra="date_trunc('month', scraped_at)::DATE AS month,")}),
p AS (SELECT month, Company, Location, sum(reviews)::BIGINT AS total FROM d GROUP BY ALL),
t AS (SELECT month, Company, sum(total)::BIGINT AS reviews_sum FROM p GROUP BY ALL HAVING sum(total) IS NOT NULL),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY month ORDER BY reviews_sum DESC, Company) = 1),
lp AS (SELECT p.* FROM p JOIN l USING (month, Company) WHERE total IS NOT NULL),
mx AS (SELECT * FROM lp QUALIFY row_number() OVER (PARTITION BY month ORDER BY total DESC, Location) = 1),
mn AS (SELECT * FROM lp QUALIFY row_number() OVER (PARTITION BY month ORDER BY total, Location) = 1)
SELECT month, l.Company, l.reviews_sum, mx.Location AS max_location, mx.total AS max_total,
       mn.Location AS min_location, mn.total AS min_total
FROM l JOIN mx USING (month) JOIN mn USING (month)"""

COMPANY_NAME_VARIANTS_SQL = f"""
WITH r AS (SELECT {fold_sql('Company')} AS clean, Company AS raw, count(*) AS n
           FROM postings WHERE Company IS NOT NULL GROUP BY ALL)
SELECT clean AS Company, count(*)::BIGINT AS variants, sum(n)::BIGINT AS rows,
       arg_min(raw, (-n, raw)) AS top_raw
FROM r GROUP BY clean"""

TITLE_CASE_COLLISIONS_SQL = f"""
WITH p AS (SELECT DISTINCT {fold_sql('JobTitle')} AS JobTitle, {_preserve_sql('JobTitle')} AS kept
           FROM postings WHERE JobTitle IS NOT NULL)
SELECT JobTitle, count(*)::BIGINT AS spellings, list_sort(list(kept)) AS preserved
FROM p GROUP BY JobTitle HAVING count(*) >= 2"""

POSTINGS_NULL_PROFILE_SQL = """
SELECT column_name, rows, nulls, blanks FROM (
  SELECT 'posting_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE posting_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM postings
""" + "".join(
    f"""  UNION ALL SELECT '{c}', count(*)::BIGINT, count(*) FILTER (WHERE {c} IS NULL)::BIGINT,
    count(*) FILTER (WHERE regexp_full_match({c}, '[\\x00-\\x20]*'))::BIGINT FROM postings
"""
    for c in TEXT_FIELDS
) + """  UNION ALL SELECT 'scraped_at', count(*)::BIGINT, count(*) FILTER (WHERE scraped_at IS NULL)::BIGINT, NULL::BIGINT FROM postings
)"""

LATEST_POSTING_PER_LINK_SQL = """
WITH r AS (SELECT * FROM postings WHERE Link IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY posting_id) = 1),
k AS (SELECT *, regexp_extract(Link, '^[^?]*', 0) AS link_key FROM r),
a AS (SELECT link_key,
             arg_max({'posting_id': posting_id, 'JobTitle': JobTitle, 'Company': Company,
                      'Location': Location, 'CompanyReviews': CompanyReviews, 'scraped_at': scraped_at},
                     (scraped_at, posting_id)) AS l,
             min(scraped_at) AS first_seen, count(*)::BIGINT AS scrapes
      FROM k GROUP BY link_key)
SELECT link_key, l.posting_id, l.JobTitle, l.Company, l.Location, l.CompanyReviews, l.scraped_at,
       first_seen, scrapes FROM a"""


REVIEW_TOTALS_CUBE_SQL = f"""
WITH clean AS (
  SELECT {fold_sql('JobTitle')} AS JobTitle, {fold_sql('Company')} AS Company, {fold_sql('Location')} AS Location,
         {count_null_sql(fold_sql('CompanyReviews'))} AS reviews, date_trunc('month', min(scraped_at))::DATE AS month
  FROM postings WHERE JobTitle IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL AND CompanyReviews IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT Company, Location, month, sum(reviews)::BIGINT AS reviews_sum, count(*)::BIGINT AS postings
FROM clean GROUP BY CUBE (Company, Location, month)"""
