"""Where jobs keep their own files.

Jobs that write tables, checkpoints or quarantine rows need a shared folder
every executor can reach. The cluster names it in ``spark.checkpoint.dir``;
jobs read it from the session and never invent a machine-local folder.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises on a cluster when none is configured: a job writing to a folder
    only one machine can see would lose its output when that machine goes
    away. A local-mode session without one gets a fresh local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # Spark appends a per-context folder; its parent is the configured dir.
        return posixpath.dirname(root.rstrip("/"))
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # local folder serves, and is registered so later calls agree.
        folder = tempfile.mkdtemp(prefix="scourkit-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for "
        "job outputs and checkpoints"
    )


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable with the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's output under the shared folder."""
    return posixpath.join(checkpoint_root(spark), "scourkit", *parts)


def source_tag(source: str) -> str:
    """A short stable tag naming an input folder, so outputs of the same job
    over different inputs never share a folder."""
    return hashlib.sha1(source.encode()).hexdigest()[:12]


# Version of the layout of job output folders; bumped when a job's stored
# layout changes so folders written by older code are not read back.
OUTPUT_LAYOUT = "v3"


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """The stable output folder of ``job`` run over the tables in ``source``."""
    return job_dir(spark, OUTPUT_LAYOUT, job, source_tag(source))


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder, unique to this run, under the shared folder."""
    return job_dir(spark, *parts, uuid.uuid4().hex)
