"""Jobs whose output is not unique, checked against exact computations:
approximate counts and quantiles, samples, k-means and the price model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scourkit.functions.text import fold_text
from scourkit.plans import postings, shoppers, subtitles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_companies(spark, tables):
    est = postings.approx_distinct_companies(spark, tables).first()["companies"]
    df = spark.read.parquet(f"{tables}/postings.parquet").where(F.col("Company").isNotNull())
    exact = df.select(fold_text("Company")).distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_words(spark, tables):
    est = {r["season"]: r["words"] for r in subtitles.approx_distinct_words(spark, tables).collect()}
    exact = {r[0]: r[1] for r in subtitles.season_word_counts(spark, tables).groupBy("season").count().collect()}
    assert est.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n


def _rank_ok(values: list, answer, q: float, tolerance: float) -> bool:
    """``answer`` occurs in ``values`` at a rank within the allowed error of
    ceil(q x n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(tolerance * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_approx_review_quantiles(spark, tables):
    got = postings.approx_review_quantiles(spark, tables).collect()
    rows = postings.distinct_postings(postings._text_postings(spark, tables), "fold").where("reviews is not null")
    groups = {}
    for r in rows.select("Location", "reviews").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r["Location"]]
        assert r["rows"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5, 0.01) and _rank_ok(vals, r["p90"], 0.9, 0.01)


def test_approx_income_median(spark, tables):
    got = shoppers.approx_income_median_by_gender(spark, tables).collect()
    df = spark.read.parquet(f"{tables}/shoppers.parquet").where("annual_income_k is not null")
    groups = {}
    for r in df.select("gender", "annual_income_k").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert len(got) == len(groups)
    for r in got:
        assert r["shoppers"] == len(groups[r["gender"]])
        assert _rank_ok(groups[r["gender"]], r["median_income"], 0.5, 0.01)


def test_approx_top_words_bounds(spark, tables):
    approx = subtitles.approx_top_words(spark, tables).collect()
    ranks = subtitles.season_word_ranks(spark, tables).collect()
    truth, total, twentieth = {}, {}, {}
    for r in ranks:
        truth[(r["season"], r["word"])] = r["count"]
        total[r["season"]] = total.get(r["season"], 0) + r["count"]
        if r["id"] == 19:
            twentieth[r["season"]] = r["count"]
    by_season = {}
    for r in approx:
        c = truth.get((r["season"], r["word"]), 0)
        assert c <= r["est_count"] <= c + 0.001 * total[r["season"]]
        by_season.setdefault(r["season"], set()).add(r["word"])
    for (s, w), c in truth.items():
        if c > twentieth[s] + 0.002 * total[s]:
            assert w in by_season[s]


def test_sample_by_location(spark, tables):
    sample = postings.postings_sample_by_location(spark, tables)
    df = spark.read.parquet(f"{tables}/postings.parquet")
    n = {r[0]: r[1] for r in df.groupBy("Location").count().collect()}
    k = {r[0]: r[1] for r in sample.groupBy("Location").count().collect()}
    for loc, total in n.items():
        assert abs(k.get(loc, 0) - 0.01 * total) <= 3 * math.sqrt(0.01 * total) + 1
    assert sample.exceptAll(df).count() == 0
    assert sorted(sample.collect(), key=repr) == sorted(postings.postings_sample_by_location(spark, tables).collect(), key=repr)


def _lloyd(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Plain k-means with the same start and tie rules, for comparison."""
    order = np.lexsort((ids, points[:, 1], points[:, 0]))
    n = len(points)
    centres = points[order][[int((j + 0.5) * n / k) for j in range(k)]].astype(float)
    assign = None
    for _ in range(100):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(k):
            if (assign == j).any():
                centres[j] = points[assign == j].mean(axis=0)
    return centres[assign]


def test_kmeans_matches_plain_lloyd(spark, tables):
    got = shoppers.shopper_segments_kmeans(spark, tables).toPandas().sort_values("customer_id")
    src = spark.read.parquet(f"{tables}/shoppers.parquet").where(
        "annual_income_k is not null and spending_score is not null"
    ).toPandas().sort_values("customer_id")
    pts = src[["annual_income_k", "spending_score"]].to_numpy(dtype=float)
    want = _lloyd(pts, src["customer_id"].to_numpy(), 5)
    assert list(got["customer_id"]) == list(src["customer_id"])
    assert np.allclose(got[["centre_income", "centre_score"]].to_numpy(), want)
    centres = got[["centre_income", "centre_score"]].drop_duplicates().to_numpy()
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = ((pts - got[["centre_income", "centre_score"]].to_numpy()) ** 2).sum(axis=1)
    assert (own <= d.min(axis=1) + 1e-9).all()
    assert sorted(got["segment"].unique()) == list(range(5))
