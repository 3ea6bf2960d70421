"""Merging delivered batches into persistent keyed tables.

A merged table lives in one folder with three parts:

* ``facts/_merge=<n>/`` -- the distinct source records that merge n added. A
  batch adds only records whose key is not there yet, so merging the same
  batch twice, or batches in any order, yields the same facts. Within a merge,
  facts may be stored by a part, such as their day; a batch is then compared
  with its own parts only, and no other file of earlier merges is opened.
* ``versions/v=<n>/`` -- complete versions of the keyed result. Version n
  folds every fact of merges up to n into version n-1, so a merge costs the
  size of its batch plus one pass over the previous result, never a pass
  over all history.
* ``log/`` -- one row per committed version, written after the version
  itself. Readers use the newest logged version.

If a merge stops after appending facts but before logging its version, the
next merge folds those pending facts in too; a version folder left half
written is simply written again. The result must be a mergeable aggregate:
``reaggregate`` applied to the union of partial results gives the result of
their union.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Summarise = Callable[[DataFrame], DataFrame]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _read_facts(spark: SparkSession, path: str, kind: T.StructType) -> DataFrame | None:
    """The facts at ``path``, or None. Their columns are given, so that no
    file is opened to learn them."""
    try:
        return spark.read.schema(kind).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def _paths(target: str) -> tuple[str, str, str]:
    return (
        posixpath.join(target, "facts"),
        posixpath.join(target, "versions"),
        posixpath.join(target, "log"),
    )


def _max_of(df: DataFrame | None, column: str) -> int:
    if df is None:
        return -1
    value = df.agg(F.max(column)).first()[0]
    return -1 if value is None else int(value)


def current_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest committed version of a merged table, or None."""
    _, versions, log = _paths(target)
    latest = _max_of(read_if_exists(spark, log), "version")
    if latest < 0:
        return None
    return spark.read.parquet(posixpath.join(versions, f"v={latest}"))


def merge_batch(
    spark: SparkSession,
    batch_facts: DataFrame,
    target: str,
    fact_keys: Sequence[str],
    summarise: Summarise,
    reaggregate: Summarise,
    part: Column | None = None,
) -> DataFrame:
    """Merge one batch of facts into ``target`` and return the current
    result.

    ``summarise`` turns facts into a partial result; ``reaggregate`` merges
    partial results (the previous version and the new partial) into one.
    ``part`` names the part a fact is stored in: few values, and always the
    same one for copies of a fact. A target keeps the part it began with.
    """
    facts_path, versions, log = _paths(target)
    new = batch_facts.withColumn("_part", F.lit("all") if part is None else F.coalesce(part.cast("string"), F.lit("none")))
    kind = T.StructType([*new.schema.fields, T.StructField("_merge", T.LongType())])
    logged = _max_of(read_if_exists(spark, log), "version")
    facts = _read_facts(spark, facts_path, kind)
    merge_no = logged + 1
    if facts is not None:
        # Merges that stopped before they were logged have left facts of later numbers.
        merge_no = max(merge_no, _max_of(facts.where(F.col("_merge") > logged), "_merge") + 1)
        touched = [r["_part"] for r in new.select("_part").distinct().collect()]
        known = facts.where(F.col("_part").isin(touched)).select(*fact_keys).distinct()
        new = new.join(known, list(fact_keys), "left_anti")
    # In ranges, so that a part fills few files and a large one several tasks.
    placed = new if part is None else new.repartitionByRange("_part", *fact_keys)
    placed.withColumn("_merge", F.lit(merge_no)).write.mode("append").partitionBy("_merge", "_part").parquet(facts_path)

    pending = _read_facts(spark, facts_path, kind).where(F.col("_merge") > logged)
    newest = _max_of(pending, "_merge")
    pending = pending.drop("_merge", "_part")
    if newest <= logged:
        current = current_version(spark, target)
        return summarise(pending) if current is None else current
    partial = summarise(pending)
    previous = current_version(spark, target)
    result = partial if previous is None else reaggregate(previous.unionByName(partial))
    version_path = posixpath.join(versions, f"v={newest}")
    result.write.mode("overwrite").parquet(version_path)
    spark.createDataFrame([(newest,)], "version long").write.mode("append").parquet(log)
    return spark.read.parquet(version_path)
