"""Operators that look at one text at a time, against plain versions."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from scourkit.llm import bpe, fingerprints, language, quality
from scourkit.llm.queries import edit_likeness, rank_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    with open(rank_file(), "rb") as file:
        return bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def encode_all(vocabulary, documents):
    ids, counts = vocabulary.encode(documents)
    ends = np.cumsum(counts)
    return [ids[a:b].tolist() for a, b in zip(ends - counts, ends)]


def test_token_ids_equal_those_of_a_regex_tokenizer(vocabulary, reference):
    parts = ["'", "s", "t", "re", "ve", "ll", "m", "d", " ", "  ", "\n", "\t", "1", "²", "é", "a", "!", "　", "\x1c", "<|endoftext|>", "漢", "😀", "́", "hello"]
    chance = random.Random(5)
    documents = ["".join(chance.choices(parts, k=chance.randint(0, 40))) for _ in range(3000)]
    documents += ["".join(chr(c) for c in range(a, a + 64) if not 0xD800 <= c < 0xE000) for a in range(0, 0x110000, 64)]
    assert encode_all(vocabulary, documents) == reference.encode_ordinary_batch(documents)


def test_long_pieces_and_block_borders(vocabulary, reference, monkeypatch):
    documents = ["ab" * 3000, " " * 5000 + "x", "it's " * 500, "don't'll  we\n\n've " * 200]
    expected = reference.encode_ordinary_batch(documents)
    assert encode_all(vocabulary, documents) == expected
    monkeypatch.setattr(bpe, "BLOCK", 7)
    assert encode_all(vocabulary, documents) == expected


def test_tokens_decode_to_the_text(odd_documents, spark, reference):
    made = bpe.tokenize(odd_documents, rank_file(), out="note")
    rows = made.select("text", "note", bpe.decode(spark, F.col("note"), rank_file()).alias("bytes")).collect()
    assert len(rows) == 10
    for text, tokens, data in rows:
        assert tokens.ids == reference.encode_ordinary(text or "")
        assert bytes(data).decode() == (text or "")
    assert made.where("false").collect() == []


def test_span_hashes_and_extensions():
    chance = random.Random(2)
    text, other = ("".join(chance.choices("ab", k=300)) for _ in range(2))
    a, b = fingerprints.PrefixHashes(text), fingerprints.PrefixHashes(other)
    for _ in range(500):
        i, j, n = chance.randrange(290), chance.randrange(290), chance.randint(0, 10)
        same = a.spans(np.array([i]), np.array([i + n])) == b.spans(np.array([j]), np.array([j + n]))
        assert same[0] == (text[i : i + n] == other[j : j + n])
        assert a.common_extension(i, b, j) == len(os.path.commonprefix([text[i:], other[j:]]))


def test_fingerprints_tell_shares_of_text():
    chance = random.Random(3)
    text, other = ("".join(chance.choices("abcdefgh ", k=2000)) for _ in range(2))
    like = lambda x, y: fingerprints.fingerprint_likeness(fingerprints.text_fingerprint(x), fingerprints.text_fingerprint(y))
    assert like(text, text) == like("", "") == 1
    assert like(text, other) < 0.01 and like("", text) == 0
    assert 0.4 < like(text, text[:1000] + other[:1000]) <= 0.51
    assert like(text, text[:900] + "X" + text[900:]) > 0.8
    assert like("a", "aa") < 1


def test_scattered_edits_cost_only_the_spans_they_touch():
    chance = random.Random(6)
    like = lambda x, y: fingerprints.fingerprint_likeness(fingerprints.text_fingerprint(x), fingerprints.text_fingerprint(y))
    for size in (300, 30_000):
        words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(size)]
        edited = [*words[:3], "changed", *words[4:-4], "changed", *words[-3:]]
        assert like(" ".join(words), " ".join(edited)) > 1 - 30 / size
        assert like(" ".join(words), " ".join(words[size // 2 :] + words[: size // 2])) > 1 - 30 / size
    run = "ab " * 20_000
    assert like(run, "X" + run[:30_000] + "Y" + run[30_000:] + "Z") > 0.95


def test_fingerprint_columns(odd_documents):
    made = odd_documents.select("text", fingerprints.fingerprint(F.col("text")).alias("f")).withColumn("same", fingerprints.likeness(F.col("f"), F.col("f")))
    rows = made.collect()
    assert all(r.f == fingerprints.text_fingerprint(r.text or "") and r.same == 1 for r in rows)


def test_edits_are_compared_in_one_python_step(spark):
    # Made-up texts, more than are taken at a time, some null and some equal.
    words = [None if i % 50 == 0 else f"text {i % 90} " * (i % 7) for i in range(2 * fingerprints.ROWS + 3)]
    rows = [(i, t or "", (t or "")[::2], words[i - 1]) for i, t in enumerate(words)]
    made = edit_likeness(spark.createDataFrame(rows, "doc_id long, text string, edited string, following string").coalesce(1))
    assert made._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    got = {r.doc_id: r for r in made.collect()}
    assert len(got) == len(rows)
    for i, *texts in rows:
        a, b, c = (fingerprints.text_fingerprint(t or "") for t in texts)
        want = (a, b, fingerprints.fingerprint_likeness(a, b), fingerprints.fingerprint_likeness(a, c))
        assert (got[i].fingerprint, got[i].edited_fingerprint, got[i].near_edited, got[i].near_next) == want


SENTENCES = {"en": "the cat and the dog were walking with their friends", "de": "der Hund und die Katze gingen mit ihren Freunden spazieren", "fr": "le chien et le chat se promenaient avec leurs amis"}


def test_language_of_known_and_unknown_words(spark, odd_documents):
    rows = [(f"{text} {i}", lang) for lang, text in SENTENCES.items() for i in range(5)] + [(None, "en"), ("no label", None)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert [x[0] for x in model.identify(["The dogs!", "freund katzen hunde", "chiens chats"])] == ["en", "de", "fr"]
    assert model.identify(["", "12 !", "walk"])[:2] == [("und", 0.0)] * 2
    found = language.identify(odd_documents, model)
    assert found.columns == ["doc_id", "text", "lang", "source", "note", "lang_pred", "score"]
    for row in found.collect():
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or ""))
        assert 0 <= row.score <= 1


def test_copies_of_a_text_are_learned_once(spark):
    # Made-up texts: one has far more copies than its language has other texts.
    others = spark.range(300).select(F.concat(F.lit("hund katze "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    copies = spark.range(200_000).select(F.lit("immer gleich").alias("text"))
    model = language.fit(others.union(copies).withColumn("lang", F.lit("de")), per_language=1000)
    uses = np.exp(model.rates[:, 0] - model.rates[:, 0].min())
    assert {"hund", "immer"} <= model.words.keys()
    assert uses[model.words["hund"]] / uses[model.words["immer"]] == pytest.approx(300.1 / 1.1)


def test_languages_with_few_texts_keep_their_terms(spark):
    # Made-up texts: many in one language, one in the other, without a letter in common.
    rows = [(f"{a}{b}{c} " * 3, "large") for a in "abcde" for b in "abcde" for c in "abcde"] + [("xyz zyx", "small")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), terms_per_language=20)
    assert sum(len(keys) for keys, _ in model.tables.values()) + len(model.words) == 39
    assert {"xyz", "zyx"} <= model.words.keys()
    assert [x[0] for x in model.identify(["xyz", "abc"])] == ["small", "large"]


def plain_language(rows, text):
    """Best language of a text by counting terms anew for every look-up."""
    letters = lambda t: "".join(c if c.isalpha() else " " for c in t.lower()).split()
    parts = lambda w, size: [w] if not size else [f"_{w}_"[i : i + size] for i in range(len(w) + 3 - size)]
    uses = {size: {lang: Counter(p for t, found in rows if found == lang for w in letters(t) for p in parts(w, size)) for lang in dict(map(reversed, rows))} for size in range(5)}
    total = {lang: 0.0 for lang in uses[0]}
    for word in letters(text):
        for size in (0, 4, 3, 2, 1):
            terms = set().union(*uses[size].values())
            known = [p for p in parts(word, size) if p in terms]
            if known:
                for lang, found in uses[size].items():
                    everything = 1 + sum(found.values()) + 0.1 * len(terms)
                    total[lang] += sum(math.log((found[p] + 0.1) / everything) for p in known) / len(known)
                break
    count = len(letters(text))
    odds = {lang: math.exp((x - max(total.values())) / count * min(count, 20)) for lang, x in total.items()}
    best = max(odds, key=odds.get)
    return best, odds[best] / sum(odds.values())


def test_scores_equal_those_of_a_plain_version(spark):
    rows = [(text, lang) for lang, text in SENTENCES.items()]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    for text in ("The dogs run", "freunde, katzen! xyzzy", "½chien² chats Ⅷ dog", "q"):
        lang, score = model.identify([text])[0]
        assert (lang, score) == (plain_language(rows, text)[0], pytest.approx(plain_language(rows, text)[1]))


@pytest.mark.parametrize("text", ["²", "½ ¾", "① ②", "Ⅷ", "٣", "__", "😀"])
def test_numbers_are_no_letters(text):
    model = language.LanguageModel({(0, "cat"): {"en": 9}, (1, "c"): {"en": 9}})
    assert model.identify([text]) == [("und", 0.0)]


def test_longer_n_grams_come_first():
    model = language.LanguageModel({(0, "cat"): {"en": 9}, (4, "cats"): {"de": 5}, (2, "ca"): {"en": 50}, (1, "z"): {"de": 1}})
    best = lambda word: model.languages[int(model.word_scores([word])[0].argmax())]
    assert [best("cat"), best("cats"), best("cab"), best("zzz")] == ["en", "de", "en", "de"]
    assert not model.word_scores(["q"]).any()


def test_a_language_model_without_rows(spark):
    model = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert model.identify(["text"]) == [("und", 0.0)]


def test_quality_of_held_out_texts(spark, odd_documents):
    chance = random.Random(4)
    vocabulary = ["".join(chance.choices("abcdefghij", k=6)) for _ in range(500)]
    plain = [(i, " ".join(chance.choices(vocabulary, k=60)), 1) for i in range(200)]
    poor = [(200 + i, " ".join(w + "$%" for w in chance.choices(vocabulary, k=60)), 0) for i in range(100)]
    rows = spark.createDataFrame(plain + poor, "doc_id long, text string, quality int")
    model = quality.fit(rows, rows.where("doc_id % 4 > 0"))
    held = quality.score(rows.where("doc_id % 4 = 0"), model).collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.98 * len(held)
    odd = quality.score(odd_documents, model).collect()
    assert len(odd) == 10 and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in odd if not (r.text or "").strip()} == {0.5}


def test_a_quality_model_without_labels(spark, odd_documents):
    model = quality.fit(odd_documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert model.score(["any text"]) == [0.5]


def test_token_digest_matches_plain_hash(spark, vocabulary):
    ids = encode_all(vocabulary, ["one two"])[0]
    text = F.array_join(F.array(*[F.lit(i) for i in ids]).cast("array<string>"), " ")
    assert spark.range(1).select(F.sha2(text, 256)).first()[0] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
