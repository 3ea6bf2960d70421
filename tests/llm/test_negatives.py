"""Hard negatives against a plain search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from scourkit.llm import negatives


def plain_negatives(rows, is_anchor, positives=5, few=5, least=80):
    whole = {r[0]: r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])}
    scaled = {i: [math.floor(256 * x) for x in v] for i, v, _ in whole.values()}
    found = set()
    for i in filter(is_anchor, whole):
        scores = sorted((-sum(x * y for x, y in zip(scaled[i], scaled[j])), j) for j in whole if j != i and len(scaled[i]) == len(scaled[j]))
        near = [(-s, j) for s, j in scores if whole[j][2] == whole[i][2]][:positives]
        for top, p in near:
            hard = [(-s, j) for s, j in scores if whole[j][2] != whole[i][2] and least * top <= -100 * s <= 100 * top][:few]
            found |= {(i, p, rank + 1, j, top, s) for rank, (s, j) in enumerate(hard)}
    return found


@pytest.mark.parametrize("rows_in_block, anchors_in_block", [(8192, 1024), (7, 3)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, rows_in_block, anchors_in_block):
    monkeypatch.setattr(negatives, "ROWS", rows_in_block)
    monkeypatch.setattr(negatives, "ANCHORS", anchors_in_block)
    chance = random.Random(5)
    # Few distinct vectors, so that many scores tie; odd rows take no part.
    rows = [(i, [chance.choice([-0.5, 0.1, 0.25, 0.9]) for _ in range(4)], chance.randrange(3)) for i in range(400)]
    rows += [(1000, [9000.0] * 4, 1), (1010, [1.0, 1.0], 1), (1011, [1.0, 1.0], 2), (1012, [0.9, 1.0], 1), (1020, [], 1), (1030, None, 1), (1040, [None, 1.0, 1.0, 1.0], 1), (1050, [float("nan")] * 4, 1), (1060, [float("-inf")] * 4, 1), (1070, [1.0] * 4, None)]
    table = spark.createDataFrame(rows + rows[:50] + [(None, [1.0] * 4, 1)], "vec_id long, embedding array<float>, label int").withColumn("limits", F.lit("extra")).repartition(4)
    got = negatives.mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives([(i, v and [x if x is None else spark_float(x) for x in v], b) for i, v, b in rows], lambda i: i % 10 == 0))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def spark_float(x):
    """``x`` in single precision, as the table holds it."""
    import numpy as np

    return float(np.float32(x))


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert negatives.mine_negatives(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1)], empty.schema)
    assert negatives.mine_negatives(one, F.lit(False)).collect() == [] == negatives.mine_negatives(one, F.lit(True)).collect()


def test_large_components_are_exact():
    import numpy as np

    a = np.array([[2**30 + 1, 3]])
    assert negatives.inner_products(a, a)[0, 0] == (2**30 + 1) ** 2 + 9
