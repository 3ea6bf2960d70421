"""Readers and writers: exact round trips of awkward values."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from scourkit.sources.files import (
    read_csv_declared,
    read_csv_first_field,
    read_csv_inferred,
    read_json,
    read_parquet,
    read_text_lines,
    write_csv,
    write_json,
    write_parquet,
    write_text_lines,
)
from scourkit.sources.tables import POSTINGS_TEXT_SCHEMA

from row_checks import rows_of

# Made-up export rows with line feeds, carriage returns, tabs, quotes,
# commas, surrounding spaces, non-ASCII letters, empty text and NULLs.
ODD_ROWS = [
    ("Data\nScientist", "\n Acme Corp ", "Orbri, Wa", "1,234 reviews", "job/1?x=1"),
    ('Say "hi", then', "", None, "4.3 out of 5 (1,204 reviews)", None),
    ("\tTab\r", "İnci Yapay Zeka\r", "Straße", "", "job/2"),
    (None, None, None, None, None),
]


def test_csv_multiline_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, POSTINGS_TEXT_SCHEMA)
    write_csv(df, f"{scratch}/p")
    back = read_csv_declared(spark, f"{scratch}/p", POSTINGS_TEXT_SCHEMA, multi_line=True, empty_as_null=False)
    assert rows_of(back.collect()) == rows_of(ODD_ROWS)
    write_csv(df, f"{scratch}/p")
    again = read_csv_declared(spark, f"{scratch}/p", POSTINGS_TEXT_SCHEMA, multi_line=True, empty_as_null=False)
    assert again.count() == len(ODD_ROWS)


def test_csv_positional_schema_and_bad_cells(spark, scratch):
    path = f"{scratch}/v"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("id,price,brand,type,mileage,color,date_of_purchase\n")
        fh.write("1,100,zenor,suv,123.5,red,2020-01-01\n")
        fh.write("2,cheap,,sedan,,blue, 2020-03-07\n")
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("price", T.IntegerType()),
         T.StructField("brand", T.StringType()), T.StructField("category", T.StringType()),
         T.StructField("mileage", T.DoubleType()), T.StructField("color", T.StringType()),
         T.StructField("date_of_purchase", T.StringType())]
    )
    got = sorted(tuple(r) for r in read_csv_declared(spark, path, schema).collect())
    assert got == [(1, 100, "zenor", "suv", 123.5, "red", "2020-01-01"),
                   (2, None, None, "sedan", None, "blue", " 2020-03-07")]


def test_csv_inferred_types(spark, scratch):
    path = f"{scratch}/s"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("listing_id,item_name,item_price,item_rating\n")
        fh.write('1,"Glide, ""Pro""",189.90SAR,80\n')
        fh.write("2,,1,299.00SAR,\n".replace("1,299.00SAR", '"1,299.00SAR"'))
    df = read_csv_inferred(spark, path)
    assert [f.dataType for f in df.schema.fields] == [T.IntegerType(), T.StringType(), T.StringType(), T.IntegerType()]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 'Glide, "Pro"', "189.90SAR", 80), (2, None, "1,299.00SAR", None)]


def test_first_field_reader(spark, scratch):
    lines = ["\t", "hello, world", ",starts with comma", '{"a": 1, "b": 2}', "  spaced  ", "no comma"]
    write_text_lines(spark.createDataFrame([(x,) for x in lines], "value string"), "value", f"{scratch}/t")
    got = sorted((r[0] for r in read_csv_first_field(spark, f"{scratch}/t").collect()), key=repr)
    assert got == sorted(["\t", "hello", None, '{"a": 1', "  spaced  ", "no comma"], key=repr)
    whole = sorted(r[0] for r in read_text_lines(spark, f"{scratch}/t").collect())
    assert whole == sorted(lines)


def test_json_and_parquet_round_trips(spark, scratch):
    schema = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("word", T.StringType()),
                           T.StructField("count", T.LongType())])
    rows = [(1, "café", 3), (2, None, None), (None, "ß", 9)]
    df = spark.createDataFrame(rows, schema)
    write_json(df, f"{scratch}/j")
    write_json(df, f"{scratch}/j")
    assert rows_of(read_json(spark, f"{scratch}/j", schema).collect()) == rows_of(rows)
    write_parquet(df, f"{scratch}/q")
    write_parquet(df, f"{scratch}/q")
    back = read_parquet(spark, f"{scratch}/q")
    assert back.schema == schema and rows_of(back.collect()) == rows_of(rows)
