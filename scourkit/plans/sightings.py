"""Histories told by repeated scrapes of the same job or link.

A popular job may be seen very often, so its sightings are first combined per
stretch of time, and only the much fewer combined rows of a job or link meet
in one task.

Job functions take ``(spark, tables_dir)`` and return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scourkit.functions.counts import count_or_null
from scourkit.functions.text import fold_text, strip_newlines
from scourkit.operators.nulls import drop_null_subset
from scourkit.operators.periods import number_periods, stretch_of
from scourkit.operators.running import running
from scourkit.plans.postings import count_null_sql, fold_sql, link_key
from scourkit.session import ensure_checkpointing
from scourkit.sources.tables import read_table

JOB = ["JobTitle", "Company", "Location"]


def openings(sightings: DataFrame, job: Sequence[str], gap_days: int = 30) -> DataFrame:
    """Per job, each period in which ``sightings`` (``seen_at`` and the job's
    columns, each sighting once) are at most ``gap_days`` apart.
    """
    gap = dt.timedelta(days=gap_days)
    stretches = sightings.groupBy(*job, stretch_of("seen_at", gap).alias("stretch")).agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"), F.count("*").alias("postings")
    )
    return join_stretches(stretches, job, gap)


def join_stretches(stretches: DataFrame, job: Sequence[str], gap: dt.timedelta) -> DataFrame:
    """The same from sightings already counted per stretch of time."""
    return (
        number_periods(stretches, job, gap)
        .groupBy(*job, F.col("period").cast("int").alias("opening"))
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("postings").alias("postings"))
    )


def all_openings(spark: SparkSession, tables_dir: str, gap_days: int) -> DataFrame:
    rows = drop_null_subset(read_table(spark, tables_dir, "postings", ["posting_id", *JOB, "scraped_at"]), JOB)
    seen = rows.select("posting_id", *[fold_text(c).alias(c) for c in JOB], F.col("scraped_at").alias("seen_at")).distinct()
    return openings(seen, JOB, gap_days)


def job_openings(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """When each job was advertised: a job not seen for more than
    ``gap_days`` counts as opened anew. Jobs are equal if their title,
    company and location are, after folding clean-up."""
    return all_openings(spark, tables_dir, gap_days)


def most_at_once(periods: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per ``group``: how many ``periods`` it has, the most that hold at the
    same moment (``peak``), and the first such moment (``peak_from``). A period
    includes its start and end.

    Starts count +1 and ends -1; their running sum is the number that hold.
    Those of one moment are added up first, starts before ends."""
    changes = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    moments = periods.select(group, F.inline(changes)).groupBy(group, "at", (F.col("change") < 0).alias("ends")).agg(F.sum("change").alias("change"))
    held = running(moments.withColumn("held", F.col("change")), [group], ["at", "ends"], "held", F.sum, operator.add)
    best = F.min(F.struct((-F.col("held")).alias("less"), F.col("at")))
    return held.where("not ends").groupBy(group).agg(F.sum("change").alias("periods"), best.alias("best")).select(
        group, "periods", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("peak_from")
    )


def peak_open_jobs(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """The most jobs each company had open at the same time, and when it first
    had that many. Jobs open and close as in :func:`job_openings`."""
    jobs = all_openings(spark, tables_dir, gap_days)
    return most_at_once(jobs, "Company", "first_seen", "last_seen").withColumnRenamed("periods", "openings")


def merge_runs(rows: DataFrame, within: Sequence[str]) -> DataFrame:
    """Combine neighbouring rows with an equal ``state`` into one, in order of
    ``at``, and number them from 1 as ``run``. ``scrapes`` adds up."""
    in_order = Window.partitionBy(*within).orderBy("at")
    same = F.col("state").eqNullSafe(F.lag("state").over(in_order))
    marked = rows.withColumn("new", (~same).cast("int"))
    return (
        marked.withColumn("run", F.sum("new").over(in_order).cast("int"))
        .groupBy(*within, "run")
        .agg(F.min("at").alias("at"), F.min("state").alias("state"), F.sum("scrapes").alias("scrapes"))
    )


def posting_link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each posting link's title, company, location and
    review count, from its first scrape to that of the next version. A
    version that returns later is a new one. Days are condensed first."""
    rows = read_table(spark, tables_dir, "postings", ["posting_id", *JOB, "CompanyReviews", "Link", "scraped_at"]).where("Link is not null")
    reviews = count_or_null(strip_newlines("CompanyReviews")).alias("reviews")
    scrapes = rows.select(
        link_key().alias("link_key"),
        F.to_date("scraped_at").alias("day"),
        F.struct("scraped_at", "posting_id").alias("at"),
        F.struct(*[fold_text(c).alias(c) for c in JOB], reviews).alias("state"),
    ).distinct()
    versions = merge_runs(merge_runs(scrapes.withColumn("scrapes", F.lit(1)), ["link_key", "day"]), ["link_key"])
    following = F.lead("at.scraped_at").over(Window.partitionBy("link_key").orderBy("run"))
    return versions.select(
        "link_key", F.col("run").alias("version"), F.col("at.scraped_at").alias("valid_from"), following.alias("valid_to"), "state.*", "scrapes"
    )


def monthly_trends(periods: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per ``group`` and month: how many ``periods`` began (``opened``), how
    many held at some time (``held``), and ``change``, by how much ``opened``
    differs from the month before. Months run from the group's first to the
    last of all groups, empty ones included.

    Periods are added up per month first, so a group has few rows, however
    many periods it has."""
    ensure_checkpointing(periods.sparkSession)
    begun, over = F.trunc(start, "month"), F.add_months(F.trunc(end, "month"), 1)
    steps = F.array(*[F.struct(at.alias("month"), F.lit(n).alias("opened"), F.lit(step).alias("step")) for at, n, step in ((begun, 1, 1), (over, 0, -1))])
    monthly = periods.select(group, F.inline(steps)).groupBy(group, "month").agg(F.sum("opened").alias("opened"), F.sum("step").alias("step")).checkpoint()
    last = monthly.select(F.add_months(F.max("month"), -1)).scalar()
    months = F.sequence(F.min("month"), last, F.expr("interval 1 month"))
    calendar = monthly.groupBy(group).agg(months.alias("months")).select(group, F.explode("months").alias("month"))
    by_month = Window.partitionBy(group).orderBy("month")
    opened, step = (F.coalesce(c, F.lit(0)) for c in ("opened", "step"))
    # What began in a month holds in it, and what ended in it leaves the sum only in the next.
    return calendar.join(monthly, [group, "month"], "left").select(group, "month", opened.alias("opened"), F.sum(step).over(by_month).alias("held")).withColumn(
        "change", F.col("opened") - F.lag("opened").over(by_month)
    )


def job_title_trends(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """Month by month, how many jobs were newly advertised under each title,
    and how many were open."""
    return monthly_trends(all_openings(spark, tables_dir, gap_days), "JobTitle", "first_seen", "last_seen").withColumnRenamed("held", "open_jobs")


def unusual_days(daily: DataFrame, group: str, first: Column, last: Column, before: int = 28, times: int = 3) -> DataFrame:
    """Days on which a group's count differs from its mean of the ``before``
    days by more than ``times`` their standard deviation.

    ``daily(group, day, n)`` needs no rows for days without any: a day counts
    0 if it is missing between ``first`` and ``last``. Only days with rows and
    those soon after can be unusual, so no others are made up. Compared in
    whole numbers, without roots or fractions."""
    near = F.explode(F.sequence(F.lit(0), F.lit(before)))
    counted = daily.select(group, "day", F.col("n").cast("decimal(18,0)").alias("n"), near.alias("later"))
    days = counted.groupBy(group, F.date_add("day", F.col("later")).alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("n"))), F.lit(0)).cast("decimal(18,0)").alias("n")
    )
    earlier = Window.partitionBy(group).orderBy(F.unix_date("day")).rangeBetween(-before, -1)
    total = F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("decimal(18,0)")
    squares = F.coalesce(F.sum(F.col("n") * F.col("n")).over(earlier), F.lit(0)).cast("decimal(36,0)")
    # Both sides times ``before``: its distance from the mean, and its variance.
    compared = days.withColumns({"total": total, "squares": squares}).withColumns({
        "off": (F.col("n") * before - F.col("total")).cast("decimal(18,0)"),
        "variance": (F.col("squares") * before - F.col("total") * F.col("total")).cast("decimal(36,0)"),
    })
    unusual = F.col("off") * F.col("off") > F.col("variance") * times * times
    return compared.where(F.col("day").between(F.date_add(first, before), last) & unusual).select(
        group,
        "day",
        F.col("n").cast("long").alias("n"),
        (F.col("total").cast("double") / before).alias("expected"),
        (F.sqrt(F.col("variance").cast("double")) / before).alias("spread"),
    )


def unusual_scrape_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a location had unusually many or few postings: a scraper
    that failed, or a wave of hiring."""
    rows = read_table(spark, tables_dir, "postings", ["posting_id", "Location", "scraped_at"])
    seen = rows.where("Location is not null and scraped_at is not null")
    ids = seen.select("posting_id", fold_text("Location").alias("Location"), F.to_date("scraped_at").alias("day")).distinct()
    first, last = (rows.select(F.to_date(end("scraped_at"))).scalar() for end in (F.min, F.max))
    return unusual_days(ids.groupBy("Location", "day").agg(F.count("*").alias("n")), "Location", first, last).withColumnRenamed("n", "postings")


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over a view named ``postings``.

JOB_OPENINGS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT posting_id, {', '.join(f'{fold_sql(c)} AS {c}' for c in JOB)}, scraped_at AS t
  FROM postings WHERE JobTitle IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL),
steps AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 DAY, true)::INTEGER AS new
  FROM seen WINDOW w AS (PARTITION BY JobTitle, Company, Location ORDER BY t, posting_id)),
numbered AS (
  SELECT *, (sum(new) OVER (PARTITION BY JobTitle, Company, Location ORDER BY t, posting_id))::INTEGER AS opening FROM steps)
SELECT JobTitle, Company, Location, opening, min(t) AS first_seen, max(t) AS last_seen, count(*)::BIGINT AS postings
FROM numbered GROUP BY ALL"""

PEAK_OPEN_JOBS_SQL = f"""
WITH jobs AS ({JOB_OPENINGS_SQL}),
changes AS (
  SELECT Company, first_seen AS t, false AS ends, 1 AS change FROM jobs UNION ALL SELECT Company, last_seen, true, -1 FROM jobs),
held AS (
  SELECT Company, t, sum(change) OVER (PARTITION BY Company ORDER BY t, ends RANGE UNBOUNDED PRECEDING) AS n FROM
  (SELECT Company, t, ends, sum(change) AS change FROM changes GROUP BY ALL))
SELECT Company, (SELECT count(*) FROM jobs j WHERE j.Company = h.Company)::BIGINT AS openings,
       max(n)::BIGINT AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_from
FROM held h GROUP BY Company"""

POSTING_LINK_HISTORY_SQL = f"""
WITH seen AS (
  SELECT DISTINCT string_split(Link, '?')[1] AS link_key, posting_id, scraped_at AS t,
         {{{', '.join(f"'{c}': {fold_sql(c)}" for c in JOB)}, 'reviews': {count_null_sql(fold_sql('CompanyReviews'))}}} AS state
  FROM postings WHERE Link IS NOT NULL),
steps AS (
  SELECT *, (row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)::INTEGER AS new
  FROM seen WINDOW w AS (PARTITION BY link_key ORDER BY t, posting_id)),
numbered AS (SELECT *, (sum(new) OVER (PARTITION BY link_key ORDER BY t, posting_id))::INTEGER AS version FROM steps),
versions AS (
  SELECT link_key, version, min(t) AS valid_from, any_value(state) AS state, count(*)::BIGINT AS scrapes
  FROM numbered GROUP BY link_key, version)
SELECT link_key, version, valid_from, lead(valid_from) OVER (PARTITION BY link_key ORDER BY version) AS valid_to,
       state.JobTitle AS JobTitle, state.Company AS Company, state.Location AS Location, state.reviews AS reviews, scrapes
FROM versions"""

JOB_TITLE_TRENDS_SQL = f"""
WITH jobs AS ({JOB_OPENINGS_SQL}),
spans AS (SELECT JobTitle, date_trunc('month', first_seen)::DATE AS a, date_trunc('month', last_seen)::DATE AS b FROM jobs),
months AS (
  SELECT JobTitle, unnest(generate_series(min(a), (SELECT max(b) FROM spans), INTERVAL 1 MONTH))::DATE AS month
  FROM spans GROUP BY JobTitle),
counts AS (
  SELECT m.JobTitle, month, count(*) FILTER (WHERE a = month) AS opened, count(a) AS open_jobs
  FROM months m LEFT JOIN spans s ON s.JobTitle = m.JobTitle AND month BETWEEN a AND b GROUP BY ALL)
SELECT *, opened - lag(opened) OVER (PARTITION BY JobTitle ORDER BY month) AS change FROM counts"""

UNUSUAL_SCRAPE_DAYS_SQL = f"""
WITH days AS (SELECT unnest(generate_series(min(scraped_at)::DATE, max(scraped_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM postings),
seen AS (SELECT {fold_sql('Location')} AS Location, scraped_at::DATE AS day, count(DISTINCT posting_id) AS n FROM postings WHERE Location IS NOT NULL GROUP BY ALL),
counts AS (
  SELECT l.Location, day, coalesce(n, 0)::HUGEINT AS n
  FROM (SELECT DISTINCT Location FROM seen) l CROSS JOIN days LEFT JOIN seen USING (Location, day)),
sums AS (
  SELECT *, sum(n) OVER w AS s, sum(n * n) OVER w AS q, count(*) OVER w AS known
  FROM counts WINDOW w AS (PARTITION BY Location ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT Location, day, n::BIGINT AS postings, s::DOUBLE / 28 AS expected, sqrt((28 * q - s * s)::DOUBLE) / 28 AS spread
FROM sums WHERE known = 28 AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)"""
