"""Identify the language of texts.

Every word is scored by how often each language uses it. A word that the
model does not know falls back to its character 4-grams, then to shorter ones
until some are known. A text's score per language is the mean over its words.

The model is fitted on a sample of labelled texts, at most about
``per_language`` different ones of each language. It keeps the
``terms_per_language`` commonest words and n-grams of each, so what is sent to
the tasks grows with the number of languages only.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from scourkit.llm.common import WordTable, chunks, code_hashes, code_points, free_name, texts, word_grams
from scourkit.operators.ranking import rank_within_groups

# Letters, and number signs such as "½", which are told apart per word.
WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4
#: Stands for texts without letters.
UNKNOWN = "und"
#: Words beyond which a text gives no more certainty.
FULL_EVIDENCE = 20


def words(text: str) -> Counter[str]:
    """Runs of letters in lower case, with their counts."""
    found = Counter(WORD.findall(text.lower()))
    for word in [w for w in found if not w.isalpha()]:
        uses = found.pop(word)
        for part in "".join([c if c.isalpha() else " " for c in word]).split():
            found[part] += uses
    return found


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between two marks."""
    marked = f"_{word}_"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies per language of known words and n-grams."""

    def __init__(self, counts: dict[tuple[int, str], dict[str, int]]):
        """``counts``: uses per language by (n-gram size, 0 for a word; term)."""
        self.languages = sorted({lang for used in counts.values() for lang in used})
        self.words: dict[str, int] = {}
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(LONGEST + 1):
            terms = {term: used for (n, term), used in counts.items() if n == size}
            uses = np.array([[used.get(lang, 0) + 0.1 for lang in self.languages] for used in terms.values()]).reshape(len(terms), len(self.languages))
            rates = np.log(uses / (1 + uses.sum(axis=0)))
            if size:
                keys = code_hashes(code_points("".join(terms)), size)[::size]
                order = np.argsort(keys)
                self.tables[size] = keys[order], rates[order]
            else:
                self.words, self.rates = {term: i for i, term in enumerate(terms)}, rates
        self.seen = WordTable(self.word_scores)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score per word and language; zeros if not even a letter is known."""
        scores = np.zeros((len(words), len(self.languages)))
        known = np.array([self.words.get(w, -1) for w in words], np.int64)
        scores[known >= 0] = self.rates[known[known >= 0]]
        left = np.flatnonzero(known < 0)
        for size in range(LONGEST, 0, -1):
            keys, rates = self.tables[size]
            if not len(left) or not len(keys):
                continue
            hashes, owner = word_grams([words[i] for i in left], size)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[at] == hashes
            found = np.bincount(owner[hit], minlength=len(left))
            for column in range(len(self.languages)):
                total = np.bincount(owner[hit], rates[at[hit], column], minlength=len(left))
                scores[left, column] = total / np.maximum(found, 1)
            left = left[found == 0]
        return scores

    def identify(self, documents: list[str]) -> list[tuple[str, float]]:
        """Best language of each text and its probability; ``und`` and 0
        without letters, or if no language is known."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(documents)
        counted = [words(text) for text in documents]
        self.seen.learn(counted)
        return [self._best(found) for found in counted]

    def _best(self, found: Counter[str]) -> tuple[str, float]:
        if not found:
            return UNKNOWN, 0.0
        uses = np.array(list(found.values()))
        mean = uses @ self.seen[found] / uses.sum()
        odds = np.exp((mean - mean.max()) * min(uses.sum(), FULL_EVIDENCE))
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit(documents: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000, terms_per_language: int = 50_000) -> LanguageModel:
    """Fit a model on the rows that have both a text and a language. The
    sample follows a hash of the text, so the same rows give the same model.
    Copies of a text count once."""
    labelled = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                uses[lang].update(words(text))
            rows = [(lang, 0, word, n) for lang, found in uses.items() for word, n in found.items()]
            for lang, found in uses.items():
                parts: Counter = Counter()
                for word, n in found.items():
                    for size in range(1, LONGEST + 1):
                        for gram in grams(word, size):
                            parts[size, gram] += n
                rows += [(lang, size, gram, n) for (size, gram), n in parts.items()]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))], ["lang", "size", "term", "n"])

    uses = sample.mapInArrow(count, "lang string, size int, term string, n long").groupBy("size", "term", "lang").agg(F.sum("n").alias("n"))
    ranked = rank_within_groups(uses.withColumn("key", F.struct("size", "term")), ["lang"], "n", "key", "place")
    terms = ranked.groupBy("size", "term").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("uses"), F.min("place").alias("place"))
    commonest = terms.where(F.col("place") < terms_per_language)
    return LanguageModel({(r["size"], r.term): r.uses for r in commonest.select("uses", "term", "size").toLocalIterator()})


def guess(text: Column, model: LanguageModel) -> Column:
    """Column expression: struct of a text's ``lang_pred`` and ``score`` (0 to
    1). A text that is null or has no letters gets ``und`` and 0."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def guessed(column: pa.Array) -> pa.Array:
        found = [f for part in chunks(texts(column), 1 << 20) for f in sent.value.identify(part)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return guessed(text)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, see :func:`guess`."""
    made = free_name(documents, "made")
    kept = documents.drop("lang_pred", "score")
    return kept.withColumn(made, guess(F.col(text), model)).select(*kept.columns, f"{made}.*")
