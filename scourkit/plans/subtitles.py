"""Word frequencies of subtitle corpora, one corpus per season.

Every job counts each subtitle line once: a line redelivered under the same
``line_id`` is an identical copy and is dropped by one shuffle on
``line_id``. Tokens follow :mod:`scourkit.functions.tokens`. Counting uses
Spark's hash aggregation with map-side partial counts, so very frequent
words cost one partial row per partition, not one row per occurrence.

Job functions take ``(spark, tables_dir)``, read ``subtitle_lines`` from that
folder and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scourkit.functions.text import is_blank
from scourkit.functions.tokens import explode_tokens, explode_word_counts, kept_tokens
from scourkit.operators.merge import merge_batch
from scourkit.operators.ranking import rank_within_groups, top_k, top_k_per_group
from scourkit.operators.relational import join_on_rank
from scourkit.session import output_dir
from scourkit.sources.files import read_json, write_json
from scourkit.sources.tables import read_table

# A name in capitals and a colon, at the start of the text or of a line in it.
SPEAKER = r"(?:^|\n)[ -]*(\p{Lu}[\p{Lu}\d '.-]*):"

# ---------------------------------------------------------------- building blocks


def distinct_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Each ``line_id`` once, NULL text skipped.

    Redelivered lines are identical copies, so ``distinct`` is exact and
    plans as a hash aggregate. The lines are hash-partitioned on ``line_id``
    first: that one shuffle serves the de-duplication and every later
    per-line step (counting a word within its line), which then needs no
    shuffle of the exploded tokens. ``parts`` fixes the number of partitions;
    otherwise Spark joins small ones, and repetitive lines, which compress
    well, may then fill few large tasks.
    """
    count = [] if parts is None else [parts]
    return lines.where(F.col("text").isNotNull()).repartition(*count, "line_id").distinct()


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per kept token of each distinct line, with its position."""
    return explode_tokens(
        distinct_lines(lines).select("line_id", "season", "episode", "text"),
        text_col="text",
        with_pos=True,
    )


def word_counts(lines: DataFrame, keys: tuple[str, ...] = ("season",)) -> DataFrame:
    """Occurrences of each word per key, over distinct lines."""
    tokens = explode_tokens(distinct_lines(lines).select(*keys, "text"), text_col="text")
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_with_lines(lines: DataFrame) -> DataFrame:
    """Per (season, word): occurrences and the number of distinct lines.

    Words are first counted within each line, which needs no memory for the
    words of other lines.
    """
    return counts_from_facts(line_word_facts(lines))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words of one corpus, ranked from 0, ties to the
    smaller word."""
    return top_k(counts.select("word", "count"), "count", "word", k).select(
        "word", "count", "id"
    )


def compare_top_words(first: DataFrame, second: DataFrame) -> DataFrame:
    """Two ranked lists side by side by rank, not by word."""
    a = first.select("id", F.col("word").alias("w_s1"), F.col("count").alias("cnt_s1"))
    b = second.select("id", F.col("word").alias("w_s2"), F.col("count").alias("cnt_s2"))
    return join_on_rank(a, b, "id").select("id", "w_s1", "cnt_s1", "w_s2", "cnt_s2")


def _lines(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, tables_dir, "subtitle_lines", columns)


# ---------------------------------------------------------------- jobs


def season_top_words(spark: SparkSession, tables_dir: str, season: int = 1, k: int = 20) -> DataFrame:
    """The k most frequent non-integer words of one season, ranked from 0."""
    lines = _lines(spark, tables_dir, ["line_id", "season", "text"]).where(
        F.col("season") == season
    )
    return top_words(word_counts(lines, keys=()), k)


COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("w_s1", T.StringType()),
        T.StructField("cnt_s1", T.LongType()),
        T.StructField("w_s2", T.StringType()),
        T.StructField("cnt_s2", T.LongType()),
    ]
)


def compare_season_top_words(
    spark: SparkSession,
    tables_dir: str,
    season_a: int = 1,
    season_b: int = 2,
    k: int = 20,
    out: str | None = None,
) -> DataFrame:
    """Two seasons' top words lined up by rank, saved as JSON Lines
    (replacing earlier output) and returned as written."""
    rows = compare_top_words(
        season_top_words(spark, tables_dir, season_a, k),
        season_top_words(spark, tables_dir, season_b, k),
    )
    path = out or output_dir(spark, "compare_season_top_words", tables_dir)
    write_json(rows, path)
    return read_json(spark, path, COMPARISON_SCHEMA)


def season_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full (season, word) frequency table with the number of lines."""
    lines = _lines(spark, tables_dir, ["line_id", "season", "text"])
    return word_counts_with_lines(lines).select(
        "season", "word", "count", "lines"
    )


def season_word_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every season ranked by count, ties to the smaller word."""
    counts = word_counts(_lines(spark, tables_dir, ["line_id", "season", "text"]))
    return rank_within_groups(counts, ["season"], "count", "word").select(
        "season", "word", "count", F.col("id").cast("int")
    )


def episode_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent words of every (season, episode)."""
    lines = _lines(spark, tables_dir, ["line_id", "season", "episode", "text"])
    counts = word_counts(lines, keys=("season", "episode"))
    return top_k_per_group(counts, ["season", "episode"], "count", "word", k).select(
        "season", "episode", "id", "word", "count"
    )


def word_rank_shift(
    spark: SparkSession, tables_dir: str, season_a: int = 1, season_b: int = 2
) -> DataFrame:
    """Each word's count and full rank in two seasons and its rank shift."""
    lines = _lines(spark, tables_dir, ["line_id", "season", "text"]).where(
        F.col("season").isin(season_a, season_b)
    )
    ranked = rank_within_groups(word_counts(lines), ["season"], "count", "word").withColumn("id", F.col("id").cast("int"))
    a = ranked.where(F.col("season") == season_a).select(
        "word", F.col("count").alias("cnt_a"), F.col("id").alias("rank_a")
    )
    b = ranked.where(F.col("season") == season_b).select(
        "word", F.col("count").alias("cnt_b"), F.col("id").alias("rank_b")
    )
    return a.join(b, on="word", how="full_outer").select(
        "word",
        F.coalesce("cnt_a", F.lit(0).cast("bigint")).alias("cnt_a"),
        F.coalesce("cnt_b", F.lit(0).cast("bigint")).alias("cnt_b"),
        "rank_a",
        "rank_b",
        (F.col("rank_a") - F.col("rank_b")).alias("shift"),
    )


def words_only_in_one_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words occurring in exactly one season, with that season and count."""
    counts = word_counts(_lines(spark, tables_dir, ["line_id", "season", "text"]))
    return (
        counts.groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("_seasons"),
            F.min("season").alias("season"),
            F.sum("count").alias("count"),
        )
        .where(F.col("_seasons") == 1)
        .select("word", "season", "count")
    )


def subtitle_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept token with its line, season, episode and position."""
    lines = _lines(spark, tables_dir, ["line_id", "season", "episode", "text"])
    return line_tokens(lines).select("line_id", "season", "episode", "pos", "word")


def all_seasons_top_words(
    spark: SparkSession, tables_dir: str, seasons: tuple[int, ...] = (1, 2, 3, 4), k: int = 20
) -> DataFrame:
    """The top words of several seasons side by side by rank; one row per
    rank present in every season's list."""
    lines = _lines(spark, tables_dir, ["line_id", "season", "text"]).where(
        F.col("season").isin(*seasons)
    )
    ranked = top_k_per_group(word_counts(lines), ["season"], "count", "word", k)
    cols = []
    for i, s in enumerate(seasons, start=1):
        hit = F.col("season") == s
        cols += [
            F.max(F.when(hit, F.col("word"))).alias(f"w_s{i}"),
            F.max(F.when(hit, F.col("count"))).alias(f"cnt_s{i}"),
        ]
    return (
        ranked.groupBy("id")
        .agg(F.count(F.lit(1)).alias("_n"), *cols)
        .where(F.col("_n") == len(seasons))
        .drop("_n")
    )


def subtitle_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: rows, distinct lines, NULL, blank and marked-up lines,
    kept tokens and distinct words."""
    raw = _lines(spark, tables_dir, ["line_id", "season", "text"])
    text = F.col("text")
    lines = raw.repartition("line_id").groupBy("line_id", "season", "text").agg(F.count(F.lit(1)).alias("rows"))
    measured = lines.select(
        "season",
        "rows",
        F.lit(1).alias("lines"),
        text.isNull().cast("int").alias("null_lines"),
        F.coalesce(is_blank(text), F.lit(False)).cast("int").alias("blank_lines"),
        F.coalesce(text.rlike(r"(?s)<.*>"), F.lit(False)).cast("int").alias("markup_lines"),
        F.coalesce(kept_tokens(text), F.array().cast("array<string>")).alias("found"),
    ).withColumn("tokens", F.size("found"))
    sums = ["rows", "lines", "null_lines", "blank_lines", "markup_lines", "tokens"]
    # A line's own figures travel with an entry that is no word, so one
    # aggregation serves them and the distinct words.
    words = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("found"))).alias("word")
    entries = measured.select("season", *sums, words)
    per_word = entries.groupBy("season", "word").agg(*[F.sum(F.when(F.col("word").isNull(), F.col(c))).alias(c) for c in sums])
    return per_word.groupBy("season").agg(*[F.sum(c).alias(c) for c in sums], F.count("word").alias("words"))


def season_distinctive_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k words most typical of each season: those more frequent in it
    than in all other seasons together, by log-likelihood ratio (ties to the
    smaller word)."""
    counts = word_counts(_lines(spark, tables_dir, ["line_id", "season", "text"]))
    # One row per season, joined to every word of the season.
    sizes = counts.groupBy("season").agg(F.sum("count").alias("c"))
    sizes = sizes.withColumn("d", F.sum("c").over(Window.partitionBy()) - F.col("c"))
    everywhere = F.sum("count").over(Window.partitionBy("word"))
    rows = counts.withColumn("elsewhere", everywhere - F.col("count")).join(F.broadcast(sizes), "season")
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("count", "elsewhere", "c", "d")}
    rows = rows.where(exact["count"] * exact["d"] > exact["elsewhere"] * exact["c"])
    a, b, c, d = (F.col(x).cast("double") for x in ("count", "elsewhere", "c", "d"))
    here, there = c * (a + b) / (c + d), d * (a + b) / (c + d)
    score = 2 * (a * F.ln(a / here) + F.when(b > 0, b * F.ln(b / there)).otherwise(0.0))
    ranked = top_k_per_group(rows.withColumn("score", score), ["season"], "score", "word", k)
    return ranked.select("season", "id", "word", "count", "elsewhere", "score")


def speeches(text: Column) -> Column:
    """Array of ``speaker`` and ``said`` structs: the parts of a subtitle
    text that follow a name in capitals and a colon at the start of a line.
    Markup counts as a space; text before the first name is left out."""
    plain = F.regexp_replace(text, "<[^>]*>", " ")
    names = F.transform(F.regexp_extract_all(plain, F.lit(SPEAKER), 1), lambda n: F.trim(n))
    said = F.split(plain, SPEAKER, -1)
    return F.arrays_zip(names.alias("speaker"), F.slice(said, F.lit(2), F.size(names)).alias("said"))


def subtitle_speaker_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and speaker: lines with a speech of theirs, and words in
    these speeches."""
    lines = distinct_lines(_lines(spark, tables_dir, ["line_id", "season", "text"]))
    spoken = lines.select("line_id", "season", F.inline(speeches(F.col("text"))))
    per_line = spoken.groupBy("line_id", "season", "speaker").agg(F.sum(F.size(kept_tokens("said"))).alias("n"))
    return per_line.groupBy("season", "speaker").agg(F.count(F.lit(1)).alias("lines"), F.sum("n").alias("words"))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size per season (HyperLogLog++, relative
    standard deviation ``rsd``), from one pass over the tokens."""
    lines = _lines(spark, tables_dir, ["line_id", "season", "text"])
    tokens = explode_tokens(distinct_lines(lines).select("season", "text"), text_col="text")
    return tokens.groupBy("season").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words")
    )


def word_counts_json_roundtrip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Save the season word counts as JSON Lines, replacing the folder, and
    read them back with the declared schema."""
    path = out or output_dir(spark, "word_counts_json_roundtrip", tables_dir)
    write_json(season_word_counts(spark, tables_dir), path)
    return read_json(spark, path, WORD_COUNT_SCHEMA)


WORD_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)

def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Each season's k most frequent words from one bounded summary per
    season that follows ``tracked`` words; an estimate is never too low and
    exceeds the true count by a small share of the season's tokens."""
    lines = _lines(spark, tables_dir, ["line_id", "season", "text"])
    tokens = explode_tokens(distinct_lines(lines).select("season", "text"), text_col="text")
    # More than k, so that words with equal estimates at the end are ranked by name.
    top = tokens.groupBy("season").agg(F.expr(f"approx_top_k(word, {5 * k}, {tracked})").alias("top"))
    words = top.select("season", F.inline("top")).toDF("season", "word", "est_count")
    return top_k_per_group(words, ["season"], "est_count", "word", k).select("season", "id", "word", "est_count")


# ---------------------------------------------------------------- merging deliveries


def line_word_facts(lines: DataFrame) -> DataFrame:
    """Per distinct line: each kept word and its occurrences in the line."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return explode_word_counts(distinct_lines(lines, parts).select("line_id", "season", "text"))


def counts_from_facts(facts: DataFrame) -> DataFrame:
    """The (season, word) count table implied by per-line word facts."""
    return facts.groupBy("season", "word").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("lines")
    )


def add_counts(partials: DataFrame) -> DataFrame:
    """Add up partial (season, word) counts over disjoint sets of lines."""
    return partials.groupBy("season", "word").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("lines").cast("bigint").alias("lines")
    )


def merge_subtitle_batch(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge a delivery of subtitle lines into the persistent word counts at
    ``target``; lines merged before add nothing, so re-merging a batch or
    merging batches in any order gives the same counts. Each merge counts
    only its new lines and adds them to the current table."""
    return merge_batch(spark, line_word_facts(batch), target, ["line_id"], counts_from_facts, add_counts, part=F.col("season"))


def merge_deliveries(spark: SparkSession, deliveries: list[DataFrame], target: str) -> DataFrame:
    """Merge deliveries of subtitle lines one after another, in the given
    order, and return the counts after the last one."""
    result = None
    for batch in deliveries:
        result = merge_subtitle_batch(spark, batch.select("line_id", "season", "text"), target)
    if result is None:
        raise ValueError("merge_deliveries needs at least one delivery")
    return result


def word_counts_merge(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the delivered subtitle lines into the persistent word-count
    table and return it. Lines merged by earlier runs add nothing, so
    running the job again, or after a partial delivery, leaves exact
    counts."""
    path = target or output_dir(spark, "word_counts_merge", tables_dir)
    lines = _lines(spark, tables_dir, ["line_id", "season", "text"])
    return merge_subtitle_batch(spark, lines, path).select("season", "word", "count", "lines")


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over views named after the tables, stating what the
# matching jobs return.

_TOKENS_SQL = """
WITH lines AS (
  SELECT * FROM subtitle_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1
), pieces AS (
  SELECT line_id, season, episode,
         unnest(list_transform(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda w: lower(w))) AS word,
         generate_subscripts(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), 1) AS piece
  FROM lines WHERE text IS NOT NULL
), tokens AS (
  SELECT * FROM pieces
  WHERE word <> ''
    AND NOT coalesce(regexp_full_match(word, '[0-9]+') AND TRY_CAST(word AS HUGEINT) <= 2147483647, false)
)
"""

SEASON_TOP_WORDS_SQL = _TOKENS_SQL + """
, counts AS (SELECT word, count(*)::BIGINT AS count FROM tokens WHERE season = 1 GROUP BY word)
SELECT word, count, (row_number() OVER (ORDER BY count DESC, word) - 1)::INTEGER AS id
FROM counts QUALIFY id < 20
"""

COMPARE_SEASON_TOP_WORDS_SQL = _TOKENS_SQL + """
, counts AS (SELECT season, word, count(*)::BIGINT AS count FROM tokens WHERE season IN (1, 2) GROUP BY ALL)
, ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY season ORDER BY count DESC, word) - 1)::INTEGER AS id
  FROM counts QUALIFY id < 20)
SELECT a.id, a.word AS w_s1, a.count AS cnt_s1, b.word AS w_s2, b.count AS cnt_s2
FROM ranked a JOIN ranked b ON a.id = b.id AND a.season = 1 AND b.season = 2
"""

SEASON_WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT season, word, count(*)::BIGINT AS count, count(DISTINCT line_id)::BIGINT AS lines
FROM tokens GROUP BY season, word
"""

SEASON_WORD_RANKS_SQL = _TOKENS_SQL + """
, counts AS (SELECT season, word, count(*)::BIGINT AS count FROM tokens GROUP BY ALL)
SELECT season, word, count,
       (row_number() OVER (PARTITION BY season ORDER BY count DESC, word) - 1)::INTEGER AS id
FROM counts
"""

EPISODE_TOP_WORDS_SQL = _TOKENS_SQL + """
, counts AS (SELECT season, episode, word, count(*)::BIGINT AS count FROM tokens GROUP BY ALL)
SELECT season, episode,
       (row_number() OVER (PARTITION BY season, episode ORDER BY count DESC, word) - 1)::INTEGER AS id,
       word, count
FROM counts QUALIFY id < 5
"""

WORD_RANK_SHIFT_SQL = _TOKENS_SQL + """
, counts AS (SELECT season, word, count(*)::BIGINT AS count FROM tokens WHERE season IN (1, 2) GROUP BY ALL)
, ranked AS (SELECT *, (row_number() OVER (PARTITION BY season ORDER BY count DESC, word) - 1)::INTEGER AS id FROM counts)
, a AS (SELECT * FROM ranked WHERE season = 1)
, b AS (SELECT * FROM ranked WHERE season = 2)
SELECT coalesce(a.word, b.word) AS word,
       coalesce(a.count, 0)::BIGINT AS cnt_a, coalesce(b.count, 0)::BIGINT AS cnt_b,
       a.id AS rank_a, b.id AS rank_b, (a.id - b.id)::INTEGER AS shift
FROM a FULL OUTER JOIN b ON a.word = b.word
"""

WORDS_ONLY_IN_ONE_SEASON_SQL = _TOKENS_SQL + """
, counts AS (SELECT season, word, count(*)::BIGINT AS count FROM tokens GROUP BY ALL)
SELECT word, min(season)::INTEGER AS season, sum(count)::BIGINT AS count
FROM counts GROUP BY word HAVING count(*) = 1
"""

SUBTITLE_TOKENS_SQL = _TOKENS_SQL + """
SELECT line_id, season, episode,
       (row_number() OVER (PARTITION BY line_id ORDER BY piece) - 1)::INTEGER AS pos, word
FROM tokens
"""

ALL_SEASONS_TOP_WORDS_SQL = _TOKENS_SQL + """
, counts AS (SELECT season, word, count(*)::BIGINT AS count FROM tokens WHERE season IN (1,2,3,4) GROUP BY ALL)
, r AS (SELECT *, (row_number() OVER (PARTITION BY season ORDER BY count DESC, word) - 1)::INTEGER AS id
        FROM counts QUALIFY id < 20)
SELECT r1.id, r1.word AS w_s1, r1.count AS cnt_s1, r2.word AS w_s2, r2.count AS cnt_s2,
       r3.word AS w_s3, r3.count AS cnt_s3, r4.word AS w_s4, r4.count AS cnt_s4
FROM r r1 JOIN r r2 ON r1.id = r2.id AND r2.season = 2
JOIN r r3 ON r1.id = r3.id AND r3.season = 3
JOIN r r4 ON r1.id = r4.id AND r4.season = 4
WHERE r1.season = 1
"""

SUBTITLE_LINE_PROFILE_SQL = _TOKENS_SQL + """
, raw AS (SELECT season, count(*)::BIGINT AS rows FROM subtitle_lines GROUP BY season)
, per_line AS (
  SELECT season, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_lines,
         count(*) FILTER (WHERE regexp_full_match(text, '[\\x00-\\x20]*'))::BIGINT AS blank_lines,
         count(*) FILTER (WHERE regexp_matches(text, '<[\\s\\S]*>'))::BIGINT AS markup_lines
  FROM lines GROUP BY season)
, tok AS (SELECT season, count(*)::BIGINT AS tokens, count(DISTINCT word)::BIGINT AS words FROM tokens GROUP BY season)
SELECT raw.season, rows, lines, null_lines, blank_lines, markup_lines,
       coalesce(tokens, 0)::BIGINT AS tokens, coalesce(words, 0)::BIGINT AS words
FROM raw JOIN per_line USING (season) LEFT JOIN tok USING (season)
"""

SEASON_DISTINCTIVE_WORDS_SQL = _TOKENS_SQL + """
, counts AS (SELECT season, word, count(*)::BIGINT AS a FROM tokens GROUP BY ALL)
, sums AS (
  SELECT season, word, a, sum(a) OVER (PARTITION BY word) - a AS b,
         sum(a) OVER (PARTITION BY season) AS c, sum(a) OVER () - sum(a) OVER (PARTITION BY season) AS d
  FROM counts)
, scored AS (
  SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
            + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS score
  FROM sums WHERE a * d > b * c)
SELECT season, (row_number() OVER (PARTITION BY season ORDER BY score DESC, word) - 1)::INTEGER AS id,
       word, a AS count, b::BIGINT AS elsewhere, score::DOUBLE AS score
FROM scored QUALIFY id < 20
"""

WORD_COUNTS_MERGE_SQL = SEASON_WORD_COUNTS_SQL

WORD_COUNTS_JSON_ROUNDTRIP_SQL = SEASON_WORD_COUNTS_SQL
