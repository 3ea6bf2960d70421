"""Mine hard negatives: rows of another label that are nearly as close to an
anchor as one of its positives.

An anchor's positives are the closest rows of its own label. Each positive
opens a window of scores, from a share of its own score up to that score. The
windows overlap, but their upper limits cut the scores into disjoint slots.
Every task keeps the first few rows of each slot only, and merging the slots
from the lowest upwards gives each window's first rows in one pass.

Rows and anchors meet in blocks: one task multiplies some blocks of rows with
some of anchors, so memory stays the same at any size. Only what the slots
keep is shuffled.

Components are scaled and rounded down to whole numbers, so scores are exact.
Rows without an id, label or vector, or with a component that is null or not
finite, take no part. Repeated rows count once, vectors of different lengths
never meet, and scores should fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scourkit.session import ensure_checkpointing

#: Rows and anchors in a block, anchors in a task, and anchors compared at once.
ROWS, ANCHORS, TASK_ANCHORS, STRIP = 8192, 1024, 16_384, 128
BLOCK = "size int, ids binary, labels binary, values binary, kind string, limits binary"
NONE = np.iinfo(np.int64).min


def in_blocks(rows: DataFrame, most: int, scale: float) -> DataFrame:
    """Pack ``rows(id, label, vector, limits)`` into blocks of at most
    ``most``, with the vectors as whole numbers in the smallest type."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = (np.asarray(batch[c].to_numpy(zero_copy_only=False), np.int64) for c in ("id", "label"))
            starts = np.cumsum([0, *batch["vector"].value_lengths().to_pylist()])
            numbers = np.floor(batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            limits = batch["limits"].flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            sizes = np.diff(starts)
            once = np.unique(ids, return_index=True)[1]
            for size in np.unique(sizes):
                alike = once[sizes[once] == size]
                for i in range(0, len(alike), most):
                    some = alike[i : i + most]
                    values = numbers[starts[some][:, None] + np.arange(size)]
                    top = np.abs(values).max(initial=0)
                    kind = "int16" if top < 2**15 else "int32" if top < 2**31 else "int64"
                    packed = [ids[some].tobytes(), labels[some].tobytes(), values.astype(kind).tobytes(), kind, limits[some].tobytes()]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, [int(size), *packed]))], schema)

    names = [field.split()[0] for field in BLOCK.split(", ")]
    schema = pa.schema(list(zip(names, (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.string(), pa.binary()))))
    return rows.mapInArrow(pack, BLOCK)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the rows of two tables of whole numbers; in floating
    point, which is faster, where that is exact."""
    most = a.shape[1] * float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0))
    kind = np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def first_few(found: np.ndarray, few: int) -> np.ndarray:
    """Of ``found`` (columns anchor, slot, score, id), the first ``few`` rows
    of each anchor and slot: by higher score, then smaller id."""
    found = found[np.lexsort((found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.append(True, (found[1:] != found[:-1]).any(1))[: len(found)]]
    starts = np.flatnonzero(np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[: len(found)])
    place = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return found[place < few]


def best_of_own_label(scores: np.ndarray, same: np.ndarray, limits: np.ndarray, few: int) -> tuple[np.ndarray, np.ndarray]:
    """Which scores may be among the first ``few`` of the anchor's label, all
    in slot 0."""
    own = np.where(same, scores, NONE)
    least = np.partition(own, -few, 1)[:, -few] if own.shape[1] > few else np.full(len(own), NONE)
    chosen = np.nonzero(same & (own >= least[:, None]))
    return np.stack(chosen), np.zeros(len(chosen[0]), np.int64)


def slots_of_other_labels(least_percent: int) -> Callable:
    def chosen(scores: np.ndarray, same: np.ndarray, limits: np.ndarray, few: int) -> tuple[np.ndarray, np.ndarray]:
        """Which scores lie in a window, and their slots: the last upper limit
        that is not below them."""
        lowest = np.where(limits == NONE, np.iinfo(np.int64).max, limits).min(1)
        a, r = np.nonzero(~same & (scores <= limits[:, :1]) & (100 * scores >= least_percent * lowest[:, None]))
        return np.stack((a, r)), (scores[a, r][:, None] <= limits[a]).sum(1) - 1

    return chosen


def compare(rows: DataFrame, anchors: DataFrame, choose: Callable, few: int) -> DataFrame:
    """``(anchor, slot, score, id)``: per anchor, the first ``few`` rows of
    every slot that ``choose`` deals them to."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                if r["size"] != r["a_size"]:
                    continue
                ids, labels, own_ids, own_labels = (np.frombuffer(r[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
                values = np.frombuffer(r["values"], r["kind"]).reshape(len(ids), r["size"])
                own = np.frombuffer(r["a_values"], r["a_kind"]).reshape(len(own_ids), r["size"])
                limits = np.frombuffer(r["a_limits"], np.int64).reshape(len(own_ids), -1)
                parts = [held.get(r["a_ids"], np.zeros((0, 4), np.int64))]
                for i in range(0, len(own), STRIP):
                    strip = slice(i, i + STRIP)
                    scores = inner_products(own[strip], values)
                    other = own_ids[strip, None] != ids
                    same = own_labels[strip, None] == labels
                    (a, b), slot = choose(scores, same, limits[strip], few + 1)
                    kept = other[a, b]
                    a, b, slot = a[kept], b[kept], slot[kept]
                    parts.append(first_few(np.stack((own_ids[strip][a], slot, scores[a, b], ids[b]), 1), few))
                held[r["a_ids"]] = first_few(np.concatenate(parts), few)
        for kept in held.values():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept.T], ["anchor", "slot", "score", "id"])

    sent = anchors.toDF(*["a_" + c for c in anchors.columns])
    found = rows.drop("limits").crossJoin(sent).mapInArrow(matched, "anchor long, slot long, score long, id long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= few).distinct()


def mine_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`` for the rows for which ``anchors`` holds.

    Each anchor's positives are the ``positives`` closest other rows of its
    label. For each of them come the ``negatives`` closest rows of other labels
    whose score is at most the positive's and at least ``least_percent`` of it,
    ranked from 1. Ties go to the smaller id. ``label`` holds whole numbers.
    """
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(usable)
    no_limits = F.array().cast("array<bigint>").alias("limits")
    slim = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    queries = valid.where(anchors).select(*slim)
    parts = -(-queries.count() // TASK_ANCHORS)
    blocks = in_blocks(valid.select(*slim, no_limits), ROWS, scale)
    few_parts = queries.coalesce(max(1, parts))
    near = compare(blocks, in_blocks(few_parts.select("*", no_limits), ANCHORS, scale), best_of_own_label, positives)
    ranked = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", F.col("score").alias("positive_score"), F.col("id").alias("positive_id")))).alias("positives"))
    ensure_checkpointing(rows.sparkSession)
    ranked = ranked.checkpoint()
    limits = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get(F.col("positives.positive_score"), i), F.lit(NONE))).alias("limits")
    limited = queries.join(ranked, F.col("id") == F.col("anchor")).select("id", "label", "vector", limits).coalesce(max(1, parts))
    kept = compare(blocks, in_blocks(limited, ANCHORS, scale), slots_of_other_labels(least_percent), negatives)
    slots = kept.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("slot", "place", F.col("score").alias("negative_score"), F.col("id").alias("negative_id")))).alias("kept"))
    # From the last slot up: the first rows of a window are those of its own slot, then those found for the next.
    merged = F.reduce(
        F.sequence(F.lit(positives - 1), F.lit(0), F.lit(-1)),
        F.array(F.filter("kept", lambda c: F.lit(False))),
        lambda windows, slot: F.concat(F.array(F.slice(F.concat(F.filter("kept", lambda c: c["slot"] == slot), windows[0]), 1, negatives)), windows),
    )
    windows = ranked.join(slots.select("anchor", merged.alias("windows")), "anchor").select("anchor", F.explode(F.arrays_zip("positives", "windows")).alias("w")).where("w.positives is not null")
    listed = windows.select("anchor", "w.positives.*", F.posexplode("w.windows").alias("rank", "n")).where(100 * F.col("n.negative_score") >= least_percent * F.col("positive_score"))
    return listed.select(F.col("anchor").alias("anchor_id"), "positive_id", (F.col("rank") + 1).cast("int").alias("rank"), "n.negative_id", "positive_score", "n.negative_score")
