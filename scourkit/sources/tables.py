"""Loading the source tables and their record types.

Source tables are Parquet, one per name, in a folder the caller passes.
Readers select only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Scraped job postings as exported, every text field as text.
POSTINGS_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("JobTitle", T.StringType()),
        T.StructField("Company", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("CompanyReviews", T.StringType()),
        T.StructField("Link", T.StringType()),
    ]
)

POSTINGS_SCHEMA = T.StructType(
    [T.StructField("posting_id", T.LongType())]
    + POSTINGS_TEXT_SCHEMA.fields
    + [T.StructField("scraped_at", T.TimestampNTZType())]
)

# Vehicle register record; the export's header calls ``category`` ``type``.
VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("mileage", T.DoubleType()),
        T.StructField("color", T.StringType()),
        T.StructField("date_of_purchase", T.StringType()),
    ]
)

SHOPPER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("annual_income_k", T.IntegerType()),
        T.StructField("spending_score", T.IntegerType()),
    ]
)

SHOE_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_after_discount", T.StringType()),
        T.StructField("item_price", T.StringType()),
        T.StructField("percentage_solds", T.IntegerType()),
        T.StructField("item_rating", T.IntegerType()),
        T.StructField("item_shipping", T.StringType()),
        T.StructField("buyer_gender", T.StringType()),
    ]
)

SUBTITLE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "events": EVENT_SCHEMA,
    "postings": POSTINGS_SCHEMA,
    "vehicles": VEHICLE_SCHEMA,
    "shoppers": SHOPPER_SCHEMA,
    "shoe_listings": SHOE_SCHEMA,
    "subtitle_lines": SUBTITLE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one source table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
