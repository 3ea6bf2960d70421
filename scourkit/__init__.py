"""scourkit: clean and summarise messy tables with Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's
own column expressions, so a whole report stays one lazy plan that Catalyst
optimises and the caller runs with a single action.

Subpackages:

* ``functions`` -- column expressions: text clean-up, count and price parsing,
  mixed-format dates, tokens, category codes.
* ``operators`` -- table operators: NULL policies, group leaders and extremes,
  ranking, approximate statistics, profiling, merges, sampling, models.
* ``sources`` -- CSV, JSON and Parquet readers and writers, table loading.
* ``plans`` -- the end-to-end reports over the five source tables.
* ``streaming`` -- the same work kept current over Structured Streaming.
"""

__version__ = "0.1.0"
