"""Readers and writers for source tables and job outputs."""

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
)
from scourkit.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS", "read_csv_declared", "read_csv_first_field", "read_csv_inferred",
    "read_json", "read_parquet", "read_text_lines", "read_table", "table_path", "write_csv",
    "write_json", "write_parquet",
]
