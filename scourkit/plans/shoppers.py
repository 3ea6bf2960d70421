"""Shopping-centre visitor register: cohort means, codes, bands, segments.

Genders are compared as exact text: ``Male`` is coded 1 and ``Female`` 0,
while stray forms (``male``, `` Male``, ``Other``, empty, NULL) stay their
own groups and get no code. NULL is a group of its own in every grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scourkit.functions.codes import GENDER_CODES, gender_code, round_half_up
from scourkit.operators.ranking import sort_ascending
from scourkit.operators.relational import conform_schema, filter_range, shift_column
from scourkit.session import ensure_checkpointing, output_dir
from scourkit.sources.files import read_parquet, write_parquet
from scourkit.sources.tables import SHOPPER_SCHEMA, read_table

# Cohort report parameters: age correction and the band kept after it.
AGE_SHIFT = 2
AGE_BAND = (30, 35)


def _shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_schema(read_table(spark, tables_dir, "shoppers"), SHOPPER_SCHEMA)


def cohort_income_report(shoppers: DataFrame, shift: int = AGE_SHIFT, band: tuple[int, int] = AGE_BAND) -> DataFrame:
    """Correct ages by ``shift``, keep the closed ``band``, then mean income
    per (gender, age) with the gender code, sorted by gender (NULL first)
    and age."""
    shifted = filter_range(shift_column(shoppers, "age", shift), "age", *band)
    means = shifted.groupBy("gender", "age").agg(
        round_half_up(F.avg("annual_income_k"), 1).alias("mean_annual_income")
    )
    return sort_ascending(means.withColumn("gender_code", gender_code("gender")), ["gender", "age"])


def cohort_income(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The cohort report, written as Parquet (replacing earlier output) and
    returned in report order."""
    report = cohort_income_report(_shoppers(spark, tables_dir))
    path = out or output_dir(spark, "cohort_income", tables_dir)
    write_parquet(report, path)
    return sort_ascending(read_parquet(spark, path), ["gender", "age"])


def cohort_income_all_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and mean income for every (gender, recorded age)."""
    df = _shoppers(spark, tables_dir).where(F.col("age").isNotNull())
    return df.groupBy("gender", "age").agg(
        F.count(F.lit(1)).alias("shoppers"),
        round_half_up(F.avg("annual_income_k"), 1).alias("mean_annual_income"),
    )


def gender_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's gender code: Male 1, Female 0, else NULL."""
    df = read_table(spark, tables_dir, "shoppers", ["customer_id", "gender"])
    return df.withColumn("gender_code", gender_code("gender"))


def shoppers_parquet_roundtrip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the register as Parquet, replacing the folder, and read it back."""
    path = out or output_dir(spark, "shoppers_parquet_roundtrip", tables_dir)
    write_parquet(_shoppers(spark, tables_dir), path)
    return read_parquet(spark, path)


def spending_by_age_band(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Head count and mean spending score per (gender, ten-year band)."""
    df = _shoppers(spark, tables_dir).where(F.col("age").isNotNull())
    band = (F.floor(F.col("age") / width) * width).cast("int")
    return df.groupBy("gender", band.alias("band")).agg(
        F.count(F.lit(1)).alias("shoppers"),
        round_half_up(F.avg("spending_score"), 1).alias("mean_spending"),
    )


def approx_income_median_by_gender(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median income per exact gender, rank error at most
    ``1/accuracy`` of the group's rows."""
    df = _shoppers(spark, tables_dir).where(F.col("annual_income_k").isNotNull())
    return df.groupBy("gender").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.percentile_approx("annual_income_k", 0.5, accuracy).cast("int").alias("median_income"),
    )


def shoppers_gender_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each raw gender value occurs and whether it has a code."""
    df = read_table(spark, tables_dir, "shoppers", ["gender"])
    coded = F.coalesce(F.col("gender").isin(*GENDER_CODES), F.lit(False))
    return df.groupBy("gender").agg(F.count(F.lit(1)).alias("shoppers")).withColumn("coded", coded)


# ---------------------------------------------------------------- k-means


def kmeans_segments(points: DataFrame, k: int = 5, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means over (income, score) points with a fixed start.

    Start: sort points by (income, score) and take those at 0-based positions
    ``floor((j + 0.5) n / k)``. Each round assigns every point to the nearest
    centre (ties to the lower centre number) and moves each centre to the
    mean of its points (an empty centre stays). The loop stops when the
    centres stop moving -- then no assignment changes -- or after
    ``max_rounds``.

    Points with equal values always share a centre, so the rounds run on one
    weighted row per distinct (income, score). Only the k centres reach the
    driver each round.
    """
    spark = points.sparkSession
    pts = points.select("customer_id", F.col("income").cast("double"), F.col("score").cast("double"))
    ensure_checkpointing(spark)
    spots = pts.groupBy("income", "score").agg(F.count("*").alias("n")).checkpoint()
    n = spots.agg(F.sum("n")).first()[0]
    if not n:
        return spark.createDataFrame([], "customer_id bigint, segment int, centre_income double, centre_score double")
    positions = [int((j + 0.5) * n / k) for j in range(k)]
    # Points before each spot: those of smaller incomes, then smaller scores.
    upto = Window.orderBy("income").rowsBetween(Window.unboundedPreceding, -1)
    incomes = spots.groupBy("income").agg(F.sum("n").alias("all")).select("income", F.coalesce(F.sum("all").over(upto), F.lit(0)).alias("before"))
    upto = Window.partitionBy("income").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    ends = spots.withColumn("upto", F.sum("n").over(upto)).join(incomes, "income").withColumn("end", F.col("before") + F.col("upto"))
    at = F.explode(F.filter(F.array(*[F.lit(p) for p in positions]), lambda p: (p < F.col("end")) & (p >= F.col("end") - F.col("n"))))
    start = {r["at"]: (r["income"], r["score"]) for r in ends.select("income", "score", at.alias("at")).collect()}
    centres = [start[p] for p in positions]

    def assign(cs: list[tuple[float, float]]):
        dists = [
            F.struct(
                ((F.col("income") - F.lit(cx)) ** 2 + (F.col("score") - F.lit(cy)) ** 2).alias("d"),
                F.lit(j).alias("j"),
            )
            for j, (cx, cy) in enumerate(cs)
        ]
        return F.least(*dists)["j"] if len(dists) > 1 else F.lit(0)

    for _ in range(max_rounds):
        sums = (
            spots.withColumn("_c", assign(centres))
            .groupBy("_c")
            .agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(a) for c, a in (("income", "x"), ("score", "y"))])
            .collect()
        )
        moved = {r["_c"]: (r["x"], r["y"]) for r in sums}
        new = [moved.get(j, centres[j]) for j in range(k)]
        if new == centres:
            break
        centres = new
    order = sorted(range(k), key=lambda j: centres[j])
    seg_of = {j: s for s, j in enumerate(order)}
    table = spark.createDataFrame(
        [(j, seg_of[j], float(centres[j][0]), float(centres[j][1])) for j in range(k)],
        "_c int, segment int, centre_income double, centre_score double",
    )
    result = pts.withColumn("_c", assign(centres)).join(F.broadcast(table), "_c").select(
        "customer_id", "segment", "centre_income", "centre_score"
    )
    return result


def shopper_segments_kmeans(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five shopper segments by annual income and spending score."""
    df = read_table(spark, tables_dir, "shoppers", ["customer_id", "annual_income_k", "spending_score"])
    points = df.where(F.col("annual_income_k").isNotNull() & F.col("spending_score").isNotNull()).select(
        "customer_id", F.col("annual_income_k").alias("income"), F.col("spending_score").alias("score")
    )
    return kmeans_segments(points, k)


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over a view named ``shoppers``. Means are rounded half
# away from zero with integer arithmetic so no binary fraction decides a half.


def _mean1_sql(x: str) -> str:
    return f"(CASE WHEN count({x}) = 0 THEN NULL ELSE ((20 * sum({x}) + count({x})) // (2 * count({x})))::DOUBLE / 10 END)"


COHORT_INCOME_SQL = f"""
SELECT gender, (age + 2)::INTEGER AS age, {_mean1_sql('annual_income_k')} AS mean_annual_income,
       CASE WHEN gender = 'Male' THEN 1 WHEN gender = 'Female' THEN 0 END::INTEGER AS gender_code
FROM shoppers WHERE age + 2 BETWEEN 30 AND 35 GROUP BY gender, age ORDER BY gender NULLS FIRST, age"""

COHORT_INCOME_ALL_AGES_SQL = f"""
SELECT gender, age, count(*)::BIGINT AS shoppers, {_mean1_sql('annual_income_k')} AS mean_annual_income
FROM shoppers WHERE age IS NOT NULL GROUP BY gender, age"""

GENDER_CODES_SQL = """
SELECT customer_id, gender, CASE WHEN gender = 'Male' THEN 1 WHEN gender = 'Female' THEN 0 END::INTEGER AS gender_code
FROM shoppers"""

SHOPPERS_PARQUET_ROUNDTRIP_SQL = "SELECT customer_id, gender, age, annual_income_k, spending_score FROM shoppers"

SPENDING_BY_AGE_BAND_SQL = f"""
SELECT gender, (age // 10 * 10)::INTEGER AS band, count(*)::BIGINT AS shoppers,
       {_mean1_sql('spending_score')} AS mean_spending
FROM shoppers WHERE age IS NOT NULL GROUP BY ALL"""

SHOPPERS_GENDER_PROFILE_SQL = """
SELECT gender, count(*)::BIGINT AS shoppers, coalesce(gender IN ('Male', 'Female'), false) AS coded
FROM shoppers GROUP BY gender"""
