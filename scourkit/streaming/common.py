"""Shared pieces of the streaming jobs: sources, event time, keyed sinks.

Sources are Spark's file stream. A source table is one Parquet file, several
files named after the table, or a folder of part files; new files arrive as
new micro-batches.

Keyed results are kept current with *merge on read*: each micro-batch writes
the rows it changed into its own sub-folder ``batch=<id>`` (rewriting that
sub-folder if the batch is replayed after a failure, so replays are
idempotent), and readers take the row of the latest batch per key. Every
``SNAPSHOT_EVERY`` batches the whole current table is written as a snapshot
and then noted in a log, so a reader combines the newest snapshot with at most that many batches.
Nothing rewrites the whole table on every batch. A batch is noted in a log once
it is whole, and readers take no others, so the half-written folder that a crash
may leave isn't seen until the replay has replaced it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scourkit.session import run_dir
from scourkit.sources.tables import SCHEMAS


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files, or folders of part files, named
    ``<name>*.parquet`` in ``folder``."""
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(posixpath.join(folder, f"{name}*.parquet"))


def stream_dirs(spark: SparkSession, job: str, state: str | None = None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a streaming job.

    Both are in ``state``, so that running the job again with the same folder
    resumes where it stopped. Without one the job starts afresh."""
    base = state or run_dir(spark, "streams", job)
    return posixpath.join(base, "out"), posixpath.join(base, "checkpoint")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``path/batch=<id>``, replacing that
    folder if the batch is replayed, and then note it as finished."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))
    done = df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch"))
    done.write.mode("append").parquet(_finished(path))


def batch_path(path: str, batch_id: int) -> str:
    return posixpath.join(path, f"batch={batch_id}")


def _finished(path: str) -> str:
    return path.rstrip("/") + "_finished"


def last_batch(spark: SparkSession, path: str) -> int:
    """The newest finished batch at ``path``. All before it are finished too."""
    return spark.read.schema("batch long").parquet(_finished(path)).agg(F.max("batch")).first()[0]


def read_batches(spark: SparkSession, path: str, after: int = -1) -> DataFrame:
    """Rows of the finished batches later than ``after``, with ``batch``."""
    return spark.read.parquet(path).where(F.col("batch").between(after + 1, last_batch(spark, path)))


# Keyed stream outputs write a snapshot of the whole table every this many
# micro-batches, so readers never scan more than this many batch folders.
SNAPSHOT_EVERY = 20


def _snapshots(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The newest snapshot that its log says is complete."""
    try:
        last = spark.read.parquet(posixpath.join(_snapshots(path), "log")).agg(F.max("upto")).first()[0]
    except AnalysisException:
        return -1, None
    return last, spark.read.parquet(posixpath.join(_snapshots(path), f"upto={last}"))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], near: str | None = None) -> DataFrame:
    """The current table of a merge-on-read folder: per key, the row of the
    latest batch, read from the newest snapshot plus the batches after it.

    Rows with the same value of the key ``near`` come in one partition, of as
    many as shuffles have, so that steps per value need no other shuffle and
    a task's share stays small however well the rows compress."""
    upto, snapshot = _latest_snapshot(spark, path)
    df = read_batches(spark, path, upto)
    if snapshot is not None:
        df = snapshot.withColumn("batch", F.lit(upto).cast(df.schema["batch"].dataType)).unionByName(df)
    if near:
        df = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), near)
    cols = [c for c in df.columns if c != "batch"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col("batch"))
    return df.groupBy(*keys).agg(latest.alias("_r")).select(*keys, "_r.*").select(*cols)


def write_keyed_batch(df: DataFrame, path: str, batch_id: int, keys: Sequence[str]) -> None:
    """Write a micro-batch of changed keyed rows, and every
    ``SNAPSHOT_EVERY`` batches a snapshot of the whole current table."""
    write_batch(df, path, batch_id)
    if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
        spark = df.sparkSession
        current = read_latest(spark, path, keys)
        target = posixpath.join(_snapshots(path), f"upto={batch_id}")
        current.write.mode("overwrite").parquet(target)
        done = spark.range(1).select(F.lit(batch_id).cast("long").alias("upto"))
        done.write.mode("append").parquet(posixpath.join(_snapshots(path), "log"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, re-raising its
    failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
