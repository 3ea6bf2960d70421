"""From raw documents to token ids: the stages of the training corpus.

``STAGES`` lists (name, function). Each function takes the Spark session, the
documents that the stage before kept and the folder of source tables. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scourkit.llm import bpe, exact, language, mixing, simhash
from scourkit.llm.queries import rank_file
from scourkit.session import run_dir
from scourkit.sources.tables import read_table

#: Least probability of a text's language; texts without letters have 0.
LEAST_CERTAIN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those of no language in particular."""
    return docs.where(language.guess(F.col("text"), language.fit(docs))["score"] >= LEAST_CERTAIN)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that each source has its share of the words."""
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5, most_copies=2)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids and where they end in it."""
    return bpe.tokenize(docs, rank_file()).select("doc_id", "lang", "source", "tokens.ids", "tokens.ends")


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder
    before the next reads it."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
