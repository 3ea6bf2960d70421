"""CSV, JSON and Parquet readers and writers.

Readers:

* :func:`read_csv_declared` -- headed CSV bound by position to a declared
  schema; empty, missing and malformed cells become NULL. With
  ``multi_line`` quoted fields may span lines (each file is then read by
  one task, so split large exports into many files).
* :func:`read_csv_inferred` -- headed CSV with column types inferred from the
  values (one extra pass over the data).
* :func:`read_csv_first_field` -- headerless CSV keeping only each line's
  first field as one text column.

Writers replace their target folder, so re-running a job leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    multi_line: bool = False,
    keep_whitespace: bool = True,
    empty_as_null: bool = True,
) -> DataFrame:
    """Read CSV with a declared schema bound by position.

    Quotes inside quoted values are doubled (``""``). Values keep their
    leading and trailing whitespace. An unquoted empty cell reads as NULL;
    a quoted empty cell (``""``) reads as NULL too unless ``empty_as_null``
    is False, when it reads as empty text. Cells that do not fit their type
    read as NULL.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("enforceSchema", True)
        .option("escape", '"')
    )
    if not empty_as_null:
        # Only unquoted empty cells are NULL; no real value is U+0000.
        reader = reader.option("nullValue", "\u0000")
    if keep_whitespace:
        reader = reader.option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        )
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read headed CSV inferring column types (one extra pass over the
    data); empty cells read as NULL."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_first_field(spark: SparkSession, path: str, column: str = "word") -> DataFrame:
    """Read headerless CSV and keep each line's first field as ``column``.

    The text before the first comma is kept with its white space; a line
    starting with a comma gives NULL, an empty line no row. Quotes are not
    interpreted, so a line exported as JSON text is cut at its first comma
    like any other.
    """
    first = F.substring_index("value", ",", 1)
    return spark.read.text(path).where("value <> ''").select(F.when(first != "", first).alias(column))


def read_text_lines(spark: SparkSession, path: str, column: str = "word") -> DataFrame:
    """Read each physical line whole, commas included, as one text column."""
    return spark.read.text(path).withColumnRenamed("value", column)


def write_csv(df: DataFrame, path: str, header: bool = True, empty_as_null: bool = False) -> None:
    """Write headed CSV, quoting values that hold separators, quotes or line
    breaks (quotes doubled), keeping surrounding whitespace; replaces the
    folder. NULL is an empty cell; empty text is ``""`` unless
    ``empty_as_null``, when it is an empty cell too."""
    w = (
        df.write.mode("overwrite")
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
    )
    if empty_as_null:
        w = w.option("emptyValue", "")
    w.csv(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as plain lines, replacing the folder."""
    df.select(column).write.mode("overwrite").text(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, replacing the folder."""
    df.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema (the writer omits NULL fields,
    so the schema keeps absent fields as NULL columns)."""
    return spark.read.schema(schema).json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing the folder."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder."""
    return spark.read.parquet(path)
