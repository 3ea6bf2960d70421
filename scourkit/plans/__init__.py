"""Ready-made jobs over the five source tables, one module per table.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; modules also
hold DuckDB statements of the expected results where they can be stated."""
