"""Operators that compare or order rows, against brute force on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from scourkit.llm import chat, exact, mixing, sharding, simhash, urls
from scourkit.operators.components import connected_components
from scourkit.llm.queries import URL_RULES, conversation_digests


def components(nodes, linked):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_connected_components(spark):
    chance = random.Random(1)
    edges = [(chance.randrange(150), chance.randrange(150)) for _ in range(90)] + [(200 + i, 201 + i) for i in range(40)] + [(7, 7), (None, 3), (3, None)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    whole = [e for e in edges if None not in e]
    assert found == components({n for e in whole for n in e}, whole)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def plain_simhash(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups(spark, odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    prints = [plain_simhash(r.text, 3) for r in rows]
    ids = [r.doc_id for r in rows]
    root = components(range(len(rows)), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2])
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[root[i]].append(ids[i])
    least = {k: min((x for x in v if x is not None), default=None) for k, v in groups.items()}
    found = simhash.group_near_duplicates(odd_documents)
    expected = Counter((ids[i], f"{prints[i]:016x}", least[root[i]]) for i in range(len(rows)))
    assert Counter(map(tuple, found.collect())) == expected
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(groups)
    assert {r.doc_id for r in kept.collect()} == set(least.values())
    assert simhash.group_near_duplicates(odd_documents.where("false")).collect() == []


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowd", [500, 3])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    chance = random.Random(distance)
    values = {chance.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64)) for v in list(values) * 4}
    signed = [simhash._signed(v) for v in values]
    pairs = [tuple(r) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "f long"), distance).collect()]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    assert components(signed, pairs) == components(signed, close)


def test_thresholds_cover_every_way_to_differ():
    import numpy as np

    sample = np.random.default_rng(0).integers(0, 1 << 63, 300).astype(np.uint64)
    for rows in (10, 10**6, 10**10):
        plan = simhash.plan_parts(sample, rows, 2)
        assert all((plan[i][0] & plan[j][0]) == 0 for i in range(len(plan)) for j in range(i))
        for a in range(64):
            for b in range(64):
                assert any(((1 << a | 1 << b) & mask).bit_count() <= most for mask, most in plan)


def test_exact_duplicates(spark, odd_documents):
    plain = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    groups = defaultdict(list)
    for r in odd_documents.collect():
        groups[plain(r.text)].append(r.doc_id)
    rows = exact.label_duplicates(odd_documents).collect()
    least = {k: min((x for x in v if x is not None), default=None) for k, v in groups.items()}
    assert Counter((r.doc_id, r.text_sha256) for r in rows) == Counter((i, k) for k, v in groups.items() for i in v)
    assert all(r.keep_id == least[r.text_sha256] and r.group_size == len(groups[r.text_sha256]) for r in rows)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(groups.keys())
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    kept = exact.drop_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert Counter((r.doc_id, plain(r.text)) for r in kept.collect()) == Counter((v, k) for k, v in least.items())
    assert exact.drop_duplicates(odd_documents.where("false")).collect() == []


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 2500).cast("string").alias("text"))
    monkeypatch.setattr(exact, "MOST_CELLS", 1 << 10)
    monkeypatch.setattr(exact, "BLOCK", 1 << 8)
    found = exact.label_duplicates(rows)
    assert found.where("kept").count() == 2500 and found.where("group_size = 2").count() == 1000
    monkeypatch.setattr(exact, "MOST_CELLS", 1 << 20)
    again = rows.withColumn("again", exact.may_repeat(rows, "text"))
    assert again.where("not again and (doc_id < 500 or doc_id >= 2500)").count() == 0
    assert again.where("again").count() < 1500


def plain_targets(sizes, weights, share, most):
    """Share by weight; freeze what is over its limit; share the rest anew."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, wanted, full = {s: weights[i % len(weights)] for i, s in enumerate(order)}, share * sum(sizes.values()), {}
    while True:
        left = {s: w for s, w in weight.items() if s not in full}
        level = (wanted - sum(full.values())) / sum(left.values()) if left else 0
        over = {s: most * sizes[s] for s, w in left.items() if level * w > most * sizes[s]}
        if not over:
            return full | {s: level * w for s, w in left.items()}
        full |= over


def test_a_mix_comes_close_to_its_targets(spark):
    chance = random.Random(6)
    sources = ["b", "a", "é", None, "c", "Z"]
    rows = [(i, chance.choices(sources, [30, 5, 3, 10, 8, 4])[0], int(chance.paretovariate(1.2) * 20)) for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    drawn = mixing.count_copies(documents, "size").collect()
    taken = Counter()
    for r in drawn:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.02 * target + max(r[2] for r in rows if r[1] == source)
    assert Counter(map(tuple, drawn)) == Counter(map(tuple, mixing.count_copies(documents.repartition(7), "size").collect()))


def test_small_sources_of_unequal_documents_come_close_too(spark):
    rows = [(i, f"s{i % 3}", int(1.2 ** (i // 3)) + 20) for i in range(90)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken, targets = Counter(), {}
    for r in mixing.count_copies(documents, "size").collect():
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    assert all(abs(taken[s] - target) < 0.03 * target for s, target in targets.items())


def test_a_mix_of_odd_documents(odd_documents):
    made = mixing.mix(odd_documents)
    assert made.columns == odd_documents.columns
    assert set(made.collect()) <= set(odd_documents.collect())
    assert mixing.mix(odd_documents.where("false")).collect() == []
    assert mixing.mix(odd_documents.withColumn("text", F.lit(None).cast("string"))).collect() == []


def test_shards_have_the_same_mixture(spark, odd_documents):
    rows = spark.range(5003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    placed = sharding.assign_shards(rows, 16).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == 5003 and sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(r.source for r in placed).items():
        per_shard = Counter(r.shard for r in placed if r.source == source)
        assert all(abs(per_shard[s] - n / 16) <= 2 for s in range(16))
    assert Counter(map(tuple, placed)) == Counter(map(tuple, sharding.assign_shards(rows.repartition(5), 16).collect()))
    odd = sharding.assign_shards(odd_documents, 4)
    assert odd.columns == [*odd_documents.columns, "shard", "slot"] and odd.count() == 10
    assert sharding.assign_shards(odd_documents.where("false"), 4).collect() == []


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://WWW.Example.org/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
        ("http://example.org/en/27#a", "example.org", "/en/27", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
        ("http://example.org?a=://b.com/de/", "example.org", "", None, "allow"),
        ("//x.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    row = urls.judge_urls(spark.createDataFrame([(1, url, None, "other")], "page_id int, url string, html string, found string"), URL_RULES).first()
    assert (row.host, row.path, row.rule, row.verdict, row.found) == (host, path, rule, verdict, "other")


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    # Made-up hosts: "friend" is linked from an allowed host, "farm" links to a blocked one.
    link = '<a class="x" HREF="https://{}/page">text</a>'
    pages = [("http://good.org/", link.format("Friend.net")), ("http://farm.net/", link.format("bad.com")), ("http://bad.com/de/", ""), ("http://friend.net/", None), ("http://alone.net/", "")]
    found = urls.judge_urls(spark.createDataFrame(pages, "url string, html string"), URL_RULES).collect()
    assert {r.host: r.verdict for r in found} == {"good.org": "allow", "farm.net": "block", "bad.com": "block", "friend.net": "allow", "alone.net": "allow"}
    by_host = {r.host: r for r in found}
    assert by_host["friend.net"].trust > 0 == by_host["friend.net"].distrust and by_host["farm.net"].distrust > 0
    plain = spread_by_hand({("a", "b"): 1, ("b", "c"): 2, ("b", "a"): 1}, {"a": 1.0})
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("b", "a", 1)], "a string, b string, links long")
    trust = {r.host: r.trust for r in urls.spread_trust(edges, spark.createDataFrame([("a", 3, 0)], "host string, allowed long, blocked long"), tolerance=1e-9).collect()}
    assert trust == pytest.approx(plain)


def test_distrust_reaches_hosts_many_links_away(spark):
    # Made-up hosts: each links to the next only, the last to a blocked one.
    hosts = [f"far{i}.net" for i in range(14)] + ["bad.com"]
    pages = [(f"http://{a}/", f'<a href="http://{b}/">text</a>') for a, b in zip(hosts, hosts[1:])] + [("http://bad.com/de/", "")]
    found = urls.judge_urls(spark.createDataFrame(pages, "url string, html string"), URL_RULES).collect()
    assert {r.host: r.verdict for r in found} == dict.fromkeys(hosts, "block")


def test_rounds_have_a_bound_on_a_long_chain_of_hosts(spark, monkeypatch):
    stored = []
    keep = urls.few_parts
    monkeypatch.setattr(urls, "few_parts", lambda rows: stored.append(1) or keep(rows))
    edges = spark.range(3000).selectExpr("'h' || id as a", "'h' || (id + 1) as b", "1L as links")
    found = {r.host: r for r in urls.spread_trust(edges, spark.createDataFrame([("h0", 1, 0), ("h3000", 0, 1)], "host string, allowed long, blocked long")).collect()}
    assert len(stored) <= 17
    assert found["h40"].trust == pytest.approx(0.15 * 0.85**40) and "h500" not in {h for h, r in found.items() if r.trust > 0}
    assert found["h2960"].distrust == pytest.approx(0.15 * 0.85**40)


def test_names_below_shared_domains_are_strangers(spark):
    pages = [(h, None) for h in ("a.github.io", "b.github.io", "www.shop.example.org", "x.co.uk")]
    edges = urls.host_edges(spark.createDataFrame(pages, "host string, html string")).collect()
    assert {(r.a, r.b) for r in edges} == {("www.shop.example.org", "shop.example.org"), ("shop.example.org", "www.shop.example.org"), ("shop.example.org", "example.org"), ("example.org", "shop.example.org")}


def spread_by_hand(links, start, rounds=200, damping=0.85):
    total, mass = Counter(), dict(start)
    for (a, _), n in links.items():
        total[a] += n
    for _ in range(rounds):
        after = Counter({h: (1 - damping) * m for h, m in start.items()})
        for (a, b), n in links.items():
            if a in mass:
                after[b] += damping * mass[a] * n / total[a]
        mass = after
    return dict(mass)


def test_conversations_read_back(spark):
    # Made-up turns: marks inside texts, escapes of them, odd roles, neighbours of one role, equal turn numbers.
    rows = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", r"a <\|im_part|> <\\|b <"), (1, 2, "assistant", "| second"), (1, 3, "user", None),
        (2, 0, None, "no role"), (2, 1, "odd\nrole <|nl|>", "\n\ntext\n"), (2, 1, "odd\nrole <|nl|>", "\n\ntext\n"), (2, None, "assistant", "漢字 😀"),
        (None, 5, "assistant", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = {}
    for conv in (1, 2, None):
        own = sorted([r for r in rows if r[0] == conv], key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected[conv] = (len(own), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)), len(learned), digest(learned))
    formatted = chat.format_conversations(turns).collect()
    assert {r.conv_id: r.formatted.count("<|im_start|>") for r in formatted} == {1: 3, 2: 3, None: 1}
    assert all(sum(run.chars for run in r.loss_mask) == len(r.formatted) for r in formatted)
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(turns).collect()} == expected
    assert conversation_digests(turns.where("false")).collect() == []


def test_every_page_of_large_and_small_hosts_is_judged(spark):
    host = F.when(F.col("id") % 40 == 0, F.concat(F.lit("site"), "id")).otherwise("big.example")
    pages = spark.range(4000).select("id", F.concat(F.lit("http://"), host, F.lit("/de/")).alias("url"), F.lit(None).cast("string").alias("html"))
    judged = urls.judge_urls(pages, (("block", "big.example", "/de/"),))
    assert {(r.verdict, r["count"]) for r in judged.groupBy("verdict").count().collect()} == {("block", 3900), ("allow", 100)}
    assert judged.select("id").distinct().count() == 4000
