"""Score the quality of texts with supervised subword embeddings.

Words and their character 3- and 4-grams are hashed into buckets that each
have a vector. A text is the mean of its vectors, and a softmax layer turns
it into class probabilities. Vectors and layer are learned together by
stochastic gradient descent. A word that follows itself adds a feature of its
own, the one word pair that matters for repetitive texts.

Training takes at most ``per_class`` texts of each class, so the gradient
descent runs on a bounded sample whose features Spark prepares. For scoring,
each bucket's vector and the layer reduce to one number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from scourkit.llm.common import WordTable, chunks, texts, word_grams

BUCKETS = 1 << 15
#: The bucket of a word that follows itself.
REPEATED = 0
GRAMS = (3, 4)


def word_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and their n-grams, and whose they are."""
    whole = np.array([crc32(w.encode()) for w in words], np.uint64)
    parts = [(whole, np.arange(len(words))), *[word_grams(words, n) for n in GRAMS]]
    hashes, owner = (np.concatenate(x) for x in zip(*parts))
    return 1 + (hashes % np.uint64(BUCKETS - 1)).astype(np.int64), owner


def _words(text: str) -> tuple[Counter[str], int]:
    """Word counts, and how many words equal the one before."""
    words = text.split()
    return Counter(words), sum(map(eq, words, islice(words, 1, None)))


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their shares, which add up to 1."""
    found, repeated = _words(text)
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    buckets, owner = word_buckets(list(found))
    total = np.bincount(buckets, np.array(list(found.values()))[owner], minlength=BUCKETS)
    total[REPEATED] = repeated
    kept = np.flatnonzero(total)
    return kept.astype(np.int32), (total[kept] / total.sum()).astype(np.float32)


class QualityModel:
    """Weight of each bucket for class 1 over class 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.seen = WordTable(self.word_weights)

    def word_weights(self, words: list[str]) -> np.ndarray:
        """Per word: sum of its buckets' weights, and their number."""
        buckets, owner = word_buckets(words)
        return np.stack([np.bincount(owner, self.weights[buckets]), np.bincount(owner)], axis=1)

    def score(self, documents: list[str]) -> list[float]:
        """Probability of class 1; 0.5 for a text without words."""
        counted = [_words(text) for text in documents]
        self.seen.learn([found for found, _ in counted])
        return [self._chance(*c) if c[0] else 0.5 for c in counted]

    def _chance(self, found: Counter[str], repeated: int) -> float:
        total, count = np.array(list(found.values())) @ self.seen[found]
        mean = (total + repeated * self.weights[REPEATED]) / (count + repeated)
        return float(1 / (1 + np.exp(-np.clip(mean, -50, 50))))


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 10, rate: float = 1.0, seed: int = 0) -> QualityModel:
    """Gradient descent over ``(label, buckets, shares)``."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, 2), np.float32)
    steps = max(1, epochs * len(examples))
    for step, i in enumerate(i for _ in range(epochs) for i in random.permutation(len(examples))):
        label, buckets, shares = examples[i]
        if not len(buckets):
            continue
        mean = shares @ vectors[buckets]
        odds = mean @ layer
        chance = np.exp(odds - odds.max())
        miss = -chance / chance.sum()
        miss[label] += 1
        now = rate * (1 - step / steps)
        change = layer @ miss
        layer += now * np.outer(mean, miss)
        # A bucket's share is tiny: scaled up so that vectors learn at the pace of the layer.
        vectors[buckets] += now * np.outer(shares / np.linalg.norm(shares), np.clip(change, -1, 1))
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64))


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_class: int = 1500) -> QualityModel:
    """Fit on the documents that ``labels`` marks 0 or 1. Without any, every
    text scores 0.5."""
    marked = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1) and id is not null").distinct()
    sizes = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    share = F.create_map(*[F.lit(x) for c in (0, 1) for x in (c, min(1.0, per_class / max(1, sizes.get(c, 0))))])
    sample = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("label")] * (1 << 20))
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").select("id", "label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [text_features(t) for t in texts(batch.column(2))]
            columns = [batch.column(0), batch.column(1), pa.array([b.tobytes() for b, _ in made], pa.binary()), pa.array([s.tobytes() for _, s in made], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "buckets", "shares"])

    kind = documents.schema[key].dataType.simpleString()
    found = rows.mapInArrow(features, f"id {kind}, label int, buckets binary, shares binary").toLocalIterator()
    ordered = sorted(((r.id, r.label, r.buckets, r.shares) for r in found))
    return train([(label, np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for _, label, b, s in ordered])


def score(documents: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) and
    ``predicted``, 1 from ``threshold`` on. Null counts as empty: 0.5."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array([s for part in chunks(texts(column), 1 << 20) for s in sent.value.score(part)], pa.float64())

    return documents.withColumn("score", scored(F.col(text))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
