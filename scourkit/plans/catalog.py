"""Shoe catalogue: the ordered NULL policy and reports built on it.

Policy, in order:

1. drop listings whose ``item_category`` or ``item_name`` is NULL (empty text
   is kept) -- these go to a quarantine table;
2. a NULL discounted price takes the list price of the same row;
3. a NULL rating becomes 0, a NULL buyer gender ``unknown`` and a NULL share
   sold -1;
4. every remaining NULL in a text column becomes ``n/a``.

Nothing else changes: no trimming, no case change, and prices stay text
(a discounted price above the list price is reported, not repaired). The
whole policy is one filter and one projection, and applying it twice gives
the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scourkit.functions.prices import price_currency, price_value
from scourkit.operators.nulls import (
    drop_null_subset,
    fill_from_column,
    fill_numeric,
    fill_remaining_strings,
    fill_string,
    null_profile,
    null_subset_rows,
)
from scourkit.operators.relational import conform_schema
from scourkit.session import output_dir
from scourkit.sources.files import read_parquet, write_parquet
from scourkit.sources.tables import SHOE_SCHEMA, read_table

REQUIRED = ["item_category", "item_name"]
# Fill values of the policy: rating, share sold and buyer gender.
RATING_FILL = 0
SOLD_FILL = -1
GENDER_FILL = "unknown"
TEXT_FILL = "n/a"


def apply_null_policy(listings: DataFrame) -> DataFrame:
    """The catalogue NULL policy over a table with the listing columns."""
    kept = drop_null_subset(listings, REQUIRED)
    filled = fill_from_column(kept, "item_after_discount", "item_price")
    filled = fill_numeric(filled, {"item_rating": RATING_FILL, "percentage_solds": SOLD_FILL})
    filled = fill_string(filled, {"buyer_gender": GENDER_FILL})
    return fill_remaining_strings(filled, TEXT_FILL)


def required_rejects(listings: DataFrame) -> DataFrame:
    """Listings the policy drops, naming the missing field (or ``both``)."""
    cat, name = F.col("item_category").isNull(), F.col("item_name").isNull()
    missing = F.when(cat & name, "both").when(cat, "item_category").otherwise("item_name")
    return null_subset_rows(listings, REQUIRED).select(
        "listing_id", "item_category", "item_name", missing.alias("missing")
    )


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue bound to the listing record type."""
    return conform_schema(read_table(spark, tables_dir, "shoe_listings"), SHOE_SCHEMA)


def catalog_null_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings after the ordered NULL policy, bound to the record type."""
    return conform_schema(apply_null_policy(_listings(spark, tables_dir)), SHOE_SCHEMA)


def catalog_required_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the listings dropped for a missing category or name to a
    quarantine table and return it."""
    rows = required_rejects(_listings(spark, tables_dir))
    path = out or output_dir(spark, "catalog_required_rejects", tables_dir)
    write_parquet(rows, path)
    return read_parquet(spark, path)


def shoe_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs and blank texts per catalogue column before the policy."""
    return null_profile(read_table(spark, tables_dir, "shoe_listings"))


def parsed_prices(listings: DataFrame) -> DataFrame:
    """Numbers and currency read from the two price texts."""
    return listings.select(
        "listing_id",
        price_value("item_price").alias("price_value"),
        price_value("item_after_discount").alias("discount_value"),
        F.coalesce(price_currency("item_price"), price_currency("item_after_discount")).alias(
            "currency"
        ),
    )


def listing_prices_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's prices as numbers with their currency."""
    return parsed_prices(read_table(spark, tables_dir, "shoe_listings"))


def discount_above_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose discounted price exceeds the list price."""
    df = read_table(spark, tables_dir, "shoe_listings", ["listing_id", "item_name", "item_price", "item_after_discount"])
    p, d = price_value("item_price"), price_value("item_after_discount")
    return (
        df.select("listing_id", "item_name", p.alias("price_value"), d.alias("discount_value"))
        .where(F.col("discount_value") > F.col("price_value"))
        .withColumn("ratio", F.try_divide("discount_value", "price_value"))
    )


def category_gender_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per exact category and buyer gender after the policy."""
    df = apply_null_policy(_listings(spark, tables_dir))
    return df.groupBy("item_category", "buyer_gender").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("percentage_solds") != SOLD_FILL).alias("sold_known"),
    )


def category_rating_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per category with missing ratings as 0, beside the mean
    of the ratings the source really had."""
    df = drop_null_subset(_listings(spark, tables_dir), REQUIRED)
    r = F.col("item_rating")
    return df.groupBy("item_category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.coalesce(r, F.lit(RATING_FILL))).alias("mean_rating_filled"),
        F.count(r).alias("rated"),
        F.avg(r).alias("mean_rating_known"),
    )


# Colour and size at the end of a listing's name: "... for Men - Black, 43".
VARIANT = r"^(.*?)\s+-\s+([^,]+),\s*([0-9]+(?:[.,][0-9]+)?)\s*\z"


def catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of the same shoe in any colour and size as one product, with
    its price range per currency (list prices; a missing one counts as the
    discounted price).

    Names are equal whatever their case and spacing. A listing without a name
    or category belongs to no product; without a readable price it counts,
    but adds no range. Colours and sizes are lists without repeats."""
    rows = drop_null_subset(_listings(spark, tables_dir), REQUIRED)
    name = F.trim(F.regexp_replace("item_name", r"\s+", " "))

    def part(i: int) -> Column:
        return F.nullif(F.regexp_extract(name, VARIANT, i), F.lit(""))

    product = F.coalesce(part(1), name)
    priced = rows.select(
        F.lower(product).alias("key"),
        product.alias("product"),
        F.trim("item_category").alias("item_category"),
        F.initcap(part(2)).alias("colour"),
        part(3).alias("size"),
        F.coalesce(price_value("item_price"), price_value("item_after_discount")).alias("price"),
        F.coalesce(price_currency("item_price"), price_currency("item_after_discount")).alias("currency"),
    )
    per_currency = priced.groupBy("key", "currency").agg(
        F.min("product").alias("product"),
        F.min("item_category").alias("item_category"),
        F.count(F.lit(1)).alias("listings"),
        F.collect_set("colour").alias("colours"),
        F.collect_set("size").alias("sizes"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    price_range = F.when(F.col("lowest").isNotNull(), F.struct("currency", "lowest", "highest"))
    return per_currency.groupBy("key").agg(
        F.min("product").alias("product"),
        F.min("item_category").alias("item_category"),
        F.sum("listings").alias("listings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("colours")))).alias("colours"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sizes")))).alias("sizes"),
        F.array_sort(F.collect_list(price_range)).alias("price_ranges"),
    ).drop("key")


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over a view named ``shoe_listings``.

CATALOG_NULL_POLICY_SQL = """
SELECT listing_id, item_category, item_name,
       coalesce(item_after_discount, item_price, 'n/a') AS item_after_discount,
       coalesce(item_price, 'n/a') AS item_price,
       coalesce(percentage_solds, -1)::INTEGER AS percentage_solds,
       coalesce(item_rating, 0)::INTEGER AS item_rating,
       coalesce(item_shipping, 'n/a') AS item_shipping,
       coalesce(buyer_gender, 'unknown') AS buyer_gender
FROM shoe_listings WHERE item_category IS NOT NULL AND item_name IS NOT NULL"""

CATALOG_REQUIRED_REJECTS_SQL = """
SELECT listing_id, item_category, item_name,
       CASE WHEN item_category IS NULL AND item_name IS NULL THEN 'both'
            WHEN item_category IS NULL THEN 'item_category' ELSE 'item_name' END AS missing
FROM shoe_listings WHERE item_category IS NULL OR item_name IS NULL"""

_SHOE_TEXT = ["item_category", "item_name", "item_after_discount", "item_price", "item_shipping", "buyer_gender"]

SHOE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS nulls, "
    + (
        f"count(*) FILTER (WHERE regexp_full_match({f.name}, '[\\x00-\\x20]*'))::BIGINT AS blanks"
        if f.name in _SHOE_TEXT
        else "NULL::BIGINT AS blanks"
    )
    + " FROM shoe_listings"
    for f in SHOE_SCHEMA.fields
)

_PRICE_RE = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)? *([A-Z]{3})$"


def _price_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '{_PRICE_RE}') THEN "
        f"TRY_CAST(replace(regexp_extract({x}, '{_PRICE_RE}', 1), ',', '') || regexp_extract({x}, '{_PRICE_RE}', 3) AS DOUBLE) END"
    )


def _currency_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_PRICE_RE}') THEN regexp_extract({x}, '{_PRICE_RE}', 4) END"


LISTING_PRICES_PARSED_SQL = f"""
SELECT listing_id, {_price_sql('item_price')} AS price_value, {_price_sql('item_after_discount')} AS discount_value,
       coalesce({_currency_sql('item_price')}, {_currency_sql('item_after_discount')}) AS currency
FROM shoe_listings"""

DISCOUNT_ABOVE_PRICE_SQL = f"""
WITH p AS (SELECT listing_id, item_name, {_price_sql('item_price')} AS price_value,
                  {_price_sql('item_after_discount')} AS discount_value FROM shoe_listings)
SELECT listing_id, item_name, price_value, discount_value, discount_value / price_value AS ratio
FROM p WHERE discount_value > price_value"""

CATEGORY_GENDER_LISTING_COUNTS_SQL = """
SELECT item_category, coalesce(buyer_gender, 'unknown') AS buyer_gender, count(*)::BIGINT AS listings,
       count(percentage_solds)::BIGINT AS sold_known
FROM shoe_listings WHERE item_category IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL"""

CATEGORY_RATING_MEANS_SQL = """
SELECT item_category, count(*)::BIGINT AS listings, avg(coalesce(item_rating, 0)) AS mean_rating_filled,
       count(item_rating)::BIGINT AS rated, avg(item_rating) AS mean_rating_known
FROM shoe_listings WHERE item_category IS NOT NULL AND item_name IS NOT NULL GROUP BY item_category"""
