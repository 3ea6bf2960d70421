"""Near-duplicate texts by SimHash.

A fingerprint has 64 bits; a bit is set if more than half of the text's
shingles have it in their hash. Texts link when their fingerprints differ in
at most ``distance`` bits, and groups are the connected components.

Links are found by the general pigeonhole principle. The bits are split into
parts, each with a threshold of its own; if the thresholds add up to
``distance - parts + 1``, any two linked fingerprints are within the threshold
on at least one part. Bits that vary together share a part, which leaves the
other parts selective. A dynamic programme picks the split and the thresholds
with the fewest probes and candidates expected for the number of fingerprints
at hand: a few exact lookups for a small corpus, more probes on wider parts
for a large one. Candidates are verified on all 64 bits.

Equal fingerprints are one node, so copies never form pairs. A bucket with
very many different fingerprints is not paired up either: two fingerprints
differ in at most 2 bits exactly when some value is within 1 bit of both, so
its members link to the smallest fingerprint around each such value.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from scourkit.llm.common import free_name, join_groups, text_bytes
from scourkit.operators.components import connected_components

#: Fingerprints compared on the driver to see how bits vary together.
SAMPLE = 2000
#: Different fingerprints in a bucket beyond which they are not paired up.
CROWD = 500


def text_fingerprint(text: bytes, shingle: int) -> int:
    """Fingerprint of one text: A-Z count as a-z, words end at white space,
    shingles are XXH64 hashes (seed 42) of ``shingle`` words joined by a
    space. A shorter text is one shingle; one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = np.append(0, ends[:-1]).tolist()
    ends = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(begins, ends)), np.uint64, len(ends))
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Column expression: the fingerprint as a signed long; 0 for null."""

    @arrow_udf("long")
    def bits(column: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle) for t in text_bytes(column)], pa.int64())

    return bits(text)


def _parts(sample: np.ndarray, count: int) -> list[list[int]]:
    """Split the 64 bits into ``count`` parts of like size, each grown from a
    free bit by the bits that vary most with those it has."""
    with np.errstate(all="ignore"):
        alike = np.abs(np.nan_to_num(np.corrcoef(sample.T))) if len(sample) > 1 else np.zeros((64, 64))
    free, parts = list(range(64)), []
    for size in (len(x) for x in np.array_split(np.arange(64), count)):
        part = [free.pop(0)]
        while len(part) < size:
            best = max(free, key=lambda bit: (alike[bit, part].mean(), -bit))
            free.remove(best)
            part.append(best)
        parts.append(part)
    return parts


def _closeness(sample: np.ndarray, part: list[int], distance: int) -> np.ndarray:
    """Estimated share of pairs within 0, 1, ... ``distance`` bits on a part:
    the observed distances on runs of up to 8 bits, combined as if the runs
    were independent, which also reaches shares too small to be observed."""
    total = np.eye(1, distance + 1)[0]
    for at in range(0, len(part), 8):
        bits = sample[:, part[at : at + 8]].astype(np.float32)
        apart = (bits @ (1 - bits.T) + (1 - bits) @ bits.T).astype(np.int64)
        seen = np.bincount(apart[np.triu_indices(len(bits), 1)], minlength=distance + 1)[: distance + 1] + 0.5
        total = np.convolve(total, seen / max(1, len(bits) * (len(bits) - 1) / 2))[: distance + 1]
    return np.minimum(1, np.cumsum(total))


def plan_parts(fingerprints: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """Bit mask and threshold of each part to search, for ``rows``
    fingerprints that look like this sample (uint64)."""
    sample = np.unpackbits(fingerprints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1]
    best = (float("inf"), [])
    for count in range(1, distance + 2):
        parts = _parts(sample, count)
        # cheapest[s]: cost and thresholds of the parts so far that add up to s
        cheapest = {0: (0.0, [])}
        for part in parts:
            close, step = _closeness(sample, part, distance), {}
            for spent, (cost, chosen) in cheapest.items():
                for threshold in range(-1, distance + 1):
                    probes = sum(comb(len(part), k) for k in range(threshold + 1))
                    more = cost + (rows * (1 + probes) + rows * rows / 2 * close[threshold] if threshold >= 0 else 0)
                    if more < step.get(spent + threshold, (float("inf"),))[0]:
                        step[spent + threshold] = (more, [*chosen, threshold])
            cheapest = step
        cost, thresholds = cheapest[distance - count + 1]
        if cost < best[0]:
            masks = [sum(1 << bit for bit in part) for part in parts]
            best = (cost, [(m, t) for m, t in zip(masks, thresholds) if t >= 0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(mask: int, most: int) -> list[int]:
    """All ways to change up to ``most`` bits of ``mask``, none included."""
    bits = [1 << i for i in range(64) if mask >> i & 1]
    return [_signed(sum(some)) for k in range(most + 1) for some in combinations(bits, k)]


def links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` that connect all values of ``fingerprints(f)`` within
    ``distance`` bits (at most 2) of each other; ``f`` must be distinct."""
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    rows = fingerprints.count()
    sample = [r.f for r in fingerprints.orderBy(F.xxhash64("f")).limit(SAMPLE).collect()]
    plan = plan_parts(np.array(sample, np.int64).view(np.uint64), rows, distance)

    def key(part: int, mask: int, flip: int) -> Column:
        value = F.col("f").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(flip))
        return F.struct(F.lit(part).alias("part"), value.alias("key"))

    def keys(near: bool) -> DataFrame:
        entries = [key(part, mask, flip) for part, (mask, most) in enumerate(plan) for flip in _flips(mask, most if near else 0)]
        return fingerprints.select("f", F.explode(F.array(*entries)).alias("e")).select("f", "e.part", "e.key")

    index, probes = keys(False), keys(True)
    crowded = index.groupBy("part", "key").count().where(F.col("count") > CROWD).select("part", "key").checkpoint()
    crowds = not crowded.isEmpty()
    few = (index.join(crowded, ["part", "key"], "left_anti") if crowds else index).withColumnRenamed("f", "b")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = probes.withColumnRenamed("f", "a").join(few, ["part", "key"]).where((F.col("a") < F.col("b")) & (differing <= distance)).select("a", "b")
    if not crowds:
        return pairs
    many = probes.join(crowded, ["part", "key"], "left_semi").select("f").distinct()
    return pairs.union(_links_around(many, distance))


def _links_around(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Connecting pairs by shared values in between, at a cost that grows
    with the number of fingerprints only. At distance 1 each pair has one of
    its own ends in between, so only flips of a member's value that are
    members too can link."""
    around = fingerprints.select(F.col("f").alias("a"), F.explode(F.array(*[F.lit(x) for x in _flips((1 << 64) - 1, min(distance, 1))])).alias("flip"))
    around = around.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("key"))
    if distance < 2:
        return around.join(fingerprints, F.col("key") == F.col("f")).where("a < f").select("a", F.col("f").alias("b"))
    return around.join(around.groupBy("key").agg(F.min("a").alias("b")), "key").where("a <> b").select("a", "b")


def group_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key among the texts it is linked with,
    directly or through others. Nulls in ``key`` are never the smallest
    unless a component has nothing else."""
    prints = documents.select(F.col(key).alias("id"), fingerprint(F.col(text), shingle).alias("f")).checkpoint()
    nodes = prints.groupBy("f").agg(F.min("id").alias("least"), F.count("*").alias("rows")).checkpoint()
    roots = connected_components(links(nodes.select("f"), distance)).withColumnRenamed("node", "f")
    grouped = nodes.join(roots, "f").groupBy("root").agg(F.min("least").alias("linked"))
    linked = roots.join(grouped, "root").select("f", "linked")
    components = nodes.join(linked, "f", "left").select("f", "rows", F.coalesce("linked", "least").alias("component_id"))
    return join_groups(prints, components.checkpoint(), "f", "rows", prints.count()).select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with one row per group: that with the smallest key. If
    it is repeated, or null in all rows of a group, one of those rows stays."""
    same, sum_ = free_name(documents, "same"), free_name(documents, "checksum")
    marked = documents.withColumns({same: F.xxhash64(key, text), sum_: F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))})
    identity = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col(same).alias("same"), F.col(sum_).alias("checksum"))
    groups = group_near_duplicates(marked.select(identity.alias("row"), F.col(text).alias("text")), "row", "text", shingle, distance)
    stay = groups.select(F.col("component_id.same").alias(same), F.col("component_id.checksum").alias(sum_)).distinct()
    first = free_name(documents, "first")
    return (
        marked.join(stay, [same, sum_], "left_semi")
        .withColumn(first, F.row_number().over(Window.partitionBy(same, sum_).orderBy(same)))
        .where(F.col(first) == 1)
        .select(*documents.columns)
    )
