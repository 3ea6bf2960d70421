"""Ready-made jobs over the corpus tables, one per operator.

Each takes ``(spark, tables_dir)``, or the rows to work on, and returns small
columns, digests mostly, that show what the operator did with every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scourkit.llm import bpe, chat, exact, fingerprints, language, mixing, negatives, quality, repair, sharding, simhash, urls, webpages
from scourkit.llm.common import word_count
from scourkit.sources.tables import read_table

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def rank_file() -> str:
    """The vocabulary used unless a caller names another, in the folder that
    the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(key: str, folds: int) -> Column:
    """A fixed pseudo-random fold of each key, for held-out rows."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def token_digests(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    encoded = bpe.tokenize(documents, ranks or rank_file(), restored="decoded")
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned on two thirds of them."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = _fold("doc_id", 3) == 1
    model = language.fit(documents.where(~held_out))
    return language.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then read turns and loss texts back from the
    formatted text; digests of both."""
    formatted = chat.format_conversations(turns)
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_texts(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash of 3-word shingles is within 2 bits."""
    return simhash.group_near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), shingle=3, distance=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes of each document,
    with weights 5, 2, 1 along the sources and at most two copies."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    drawn = mixing.count_copies(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "size", weights=(5, 2, 1), share=1.5, most_copies=2)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def edit_likeness(edits: DataFrame) -> DataFrame:
    """Fingerprints of ``edits(doc_id, text, edited, following)``, and how
    like the text's is to those of its edited form and of another text."""
    kept = edits.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.compare_edit(F.col("text"), F.col("edited"), F.col("following")).alias("found"),
    )
    return kept.select("doc_id", "n_chars", "edited_sha256", "found.*").withColumnRenamed("near_other", "near_next")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact.label_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def url_verdicts(spark: SparkSession, tables_dir: str, rules: tuple[tuple[str, str, str], ...] = URL_RULES) -> DataFrame:
    """Verdict on every page's URL by rule, else by its host's neighbours."""
    judged = urls.judge_urls(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned on three quarters of the labels."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"])
    model = quality.fit(documents, labels.where(_fold("doc_id", 4) != 2))
    return quality.score(documents.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "text"), model).drop("text")


def corpus_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and place of every document, with its size and checksum."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = documents.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(slim, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    found = pages.select("page_id", "url", webpages.extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for one row of ``vectors(vec_id, embedding, label)`` in
    a hundred."""
    return negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each of ``conversations(conv_id)``,
    also of those without ``turns``; the repaired turns as a digest."""
    repaired = repair.repair_conversations(turns)
    numbers = F.filter("turns.turn", lambda t: t.isNotNull())
    initials = F.transform("turns.role", lambda r: F.substring(r, 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns")), lambda a, b: F.concat(a, b))
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    digests = repaired.select(
        "conv_id",
        (F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))).alias("gaps"),
        *[F.size(F.filter("faults", lambda f: f == name)).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).alias("illegal"),
        "cost",
        "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    joined = conversations.select(F.col("conv_id").alias("id")).distinct().join(digests, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
