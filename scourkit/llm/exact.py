"""Exact duplicates, found with two passes over a Bloom filter.

Texts are equal if they are the same once each run of white space is one
space; null counts as empty. The first pass notes which cells of a shared
filter are hit by two rows or more. The second keeps aside every row that has
such a cell under all its probes: only those rows may have a copy, so only
they are shuffled and compared by SHA-256. All others pass straight through.

The filter grows with the number of rows up to ``MOST_CELLS``. Beyond that it
fills up, and more rows are shuffled than need be; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from scourkit.llm.common import SPACES, free_name, join_groups
from scourkit.session import ensure_checkpointing

#: Largest filter, in cells of one bit: 32 MB sent to each executor.
MOST_CELLS = 1 << 28
CELLS_PER_ROW = 12
PROBES = 3
BLOCK = 1 << 20


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Cells that each hash probes, one row per hash."""
    hashes = hashes.astype(np.uint64)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) & np.uint64(cells - 1)


def repeated_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """Packed bits of the cells that two rows or more of the one long column
    of ``hashes`` probe. Each task sends the distinct cells it saw, so many
    copies of one text cost no more than two."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b.column(0).to_numpy() for b in batches]
        probed = _cells(np.concatenate(own) if own else np.zeros(0), cells)
        found, times = np.unique(probed, return_counts=True)
        blocks = (found // BLOCK).astype(np.int32)
        for block in np.unique(blocks).tolist():
            here = slice(*np.searchsorted(blocks, [block, block + 1]))
            at, many = (found[here] % BLOCK).astype(np.uint32), (times[here] > 1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "at": [at.tobytes()], "many": [many.tobytes()]})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = counts.setdefault(row["block"], np.zeros(BLOCK, np.uint8))
            at = np.frombuffer(row["at"], np.uint32)
            total[at] = np.minimum(2, total[at] + 1 + np.frombuffer(row["many"], np.uint8))
        for block, total in counts.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": [np.packbits(total > 1).tobytes()]})

    parts = hashes.mapInArrow(seen, "block int, at binary, many binary").repartition("block")
    bits = np.zeros(cells // 8, np.uint8)
    for row in parts.mapInArrow(merged, "block int, bits binary").toLocalIterator():
        bits[row.block * BLOCK // 8 : (row.block + 1) * BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def may_repeat(rows: DataFrame, digest: str) -> Column:
    """Column expression: false only if no other row of ``rows`` has this
    value in column ``digest``."""
    wanted = max(BLOCK, CELLS_PER_ROW * rows.count())
    cells = min(MOST_CELLS, 1 << (wanted - 1).bit_length())
    twice = rows.sparkSession.sparkContext.broadcast(repeated_cells(rows.select(F.xxhash64(digest)), cells))

    @arrow_udf("boolean")
    def probed_twice(hashes: pa.Array) -> pa.Array:
        at = _cells(hashes.to_numpy(), cells)
        bit = twice.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1
        return pa.array(bit.all(axis=1))

    return probed_twice(F.xxhash64(digest))


def label_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``keep_id`` (smallest key among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per distinct text is kept, also if its key is repeated.
    A null key stays only where all equal texts have one."""
    ensure_checkpointing(documents.sparkSession)
    rows = documents.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("sha"), F.monotonically_increasing_id().alias("row")).checkpoint()
    marked = rows.withColumn("again", may_repeat(rows, "sha"))
    again = marked.where("again").drop("again").checkpoint()
    groups = again.groupBy("sha").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size"), F.coalesce(F.min_by("row", "id"), F.min("row")).alias("keep_row")
    ).checkpoint()
    compared = join_groups(again, groups, "sha", "group_size", again.count()).select("id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "sha")
    single = marked.where("not again").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    return single.union(compared).toDF(key, "keep_id", "group_size", "kept", "text_sha256")


def drop_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row per distinct text, that with the smallest
    key. Of a large group each task forwards one row at most."""
    sha, again, first = (free_name(documents, c) for c in ("text_sha256", "again", "first"))
    hashed = documents.withColumn(sha, text_digest(F.col(text)))
    marked = hashed.withColumn(again, may_repeat(hashed, sha))
    order = Window.partitionBy(sha).orderBy(F.col(key).asc_nulls_last())
    compared = marked.where(F.col(again)).withColumn(first, F.row_number().over(order)).where(F.col(first) == 1)
    return marked.where(~F.col(again)).select(*documents.columns).union(compared.select(*documents.columns))
