"""Judge URLs by rules and by the company their hosts keep.

A rule names a host, its subdomains included, and the beginning of a path;
the longest that fits decides. Pages that no rule fits are judged by host:
trust spreads from hosts with allowed pages along their links, and distrust
spreads from hosts with blocked pages against the links, to those that link
to them. Both are personalised PageRanks, computed as joins over the table of
host edges. A host is blocked if its distrust exceeds its trust by a factor.

Edges are links between hosts, and both ways between a host and the domain
one level up, since subdomains share an owner; not so below domains where
anyone can get a name, which the caller may list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scourkit.llm.common import free_name, join_groups
from scourkit.session import ensure_checkpointing

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Domains whose subdomains belong to different owners.
SHARED_DOMAINS = ("ac.uk", "blogspot.com", "co.jp", "co.uk", "com.au", "com.br", "github.io", "org.uk", "wordpress.com")
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty if none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty if none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, null
    if none does. ``rules`` are (verdict, host, path); they become part of
    the plan, so their list should be short."""
    fitting = [
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def few_parts(rows: DataFrame) -> DataFrame:
    """Store a table of hosts in the checkpoint folder, in no more files than
    there are cores."""
    ensure_checkpointing(rows.sparkSession)
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).checkpoint()


def host_edges(pages: DataFrame, host: str = "host", html: str = "html", shared: Sequence[str] = SHARED_DOMAINS) -> DataFrame:
    """``(a, b, links)`` for each host ``a`` that links to another host ``b``."""
    linked = pages.select(F.col(host).alias("a"), F.explode(F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")), F.lit(LINK), 1)).alias("b"))
    linked = linked.select("a", F.translate("b", UPPER, LOWER).alias("b")).where("a <> '' and a <> b")
    hosts = pages.select(F.col(host).alias("a")).distinct()
    # www.shop.example.org, shop.example.org and example.org
    above = F.transform(F.sequence(F.lit(0), F.size("labels") - 2), lambda i: F.array_join(F.slice("labels", i + 1, F.size("labels")), "."))
    chains = hosts.withColumn("labels", F.split("a", r"\.")).where(F.size("labels") > 2).select(above.alias("up"))
    steps = chains.select(F.explode(F.arrays_zip(F.expr("slice(up, 1, size(up) - 1)").alias("a"), F.expr("slice(up, 2, size(up) - 1)").alias("b"))).alias("e")).select("e.*")
    steps = steps.where(~F.col("b").isin(*shared)).distinct()
    both = steps.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
    return linked.union(both).groupBy("a", "b").agg(F.count("*").alias("links"))


def spread_trust(edges: DataFrame, seeds: DataFrame, tolerance: float = 1e-4, damping: float = 0.85) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds(host, allowed, blocked)``.

    Each kind of seed starts with a total of 1, split by page counts. A host
    keeps ``1 - damping`` of what reaches it and passes the rest on along its
    edges; without any, the rest ends there. Rounds go on until less than
    ``tolerance`` is on its way in all, so their number has a bound, about 60,
    that holds for every graph. What lies more links than that from all
    seeds gets nothing.
    """
    stored = few_parts(edges)
    ways = F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to"), "links"),
        F.struct(F.lit("distrust").alias("kind"), F.col("b").alias("host"), F.col("a").alias("to"), "links"),
    )
    links = stored.select(F.explode(ways).alias("w")).select("w.*")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "pages")).where("pages > 0")
    start = few_parts(start)
    sums = links.groupBy("kind", "host").agg(F.sum("links").alias("all"))
    onward = links.join(sums, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all") * damping).alias("part"), F.lit(0).alias("stay"))
    # What a host has kept goes along a way of its own, back to the host.
    known = links.select("kind", "host").union(links.select("kind", "to")).union(start.select("kind", "host")).distinct()
    routes = few_parts(onward.union(known.select("kind", "host", "host", F.lit(0.0), F.lit(1))))
    totals = start.groupBy("kind").agg(F.sum("pages").alias("all"))
    state = start.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("pages") / F.col("all")).alias("moving"), F.lit(0.0).alias("kept"))
    moving = 2.0
    while moving >= tolerance:
        for _ in range(5):
            held = F.col("kept") + F.col("moving") * (1 - damping)
            sent = state.join(routes, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("moving") * F.col("part")).alias("moving"), (held * F.col("stay")).alias("kept"))
            state = sent.groupBy("kind", "host").agg(F.sum("moving").alias("moving"), F.sum("kept").alias("kept"))
        state = few_parts(state)
        moving = state.agg(F.sum("moving")).first()[0] or 0.0
    mass = F.col("kept") + F.col("moving") * (1 - damping)
    return state.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, mass)), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], factor: float = 2.0, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or
    block), and the host's ``trust`` and ``distrust``. A page without a host,
    or on a host that neither reaches, is allowed unless a rule blocks it."""
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    kept = [c for c in pages.columns if c.lower() not in added]
    found = free_name(pages, "found")
    sited = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = sited.withColumn(found, match_rule(F.col("host"), F.col("path"), rules))
    rows = free_name(pages, "rows")
    hosts = few_parts(judged.groupBy("host").agg(
        F.count_if(F.col(found)["verdict"] == "allow").alias("allowed"), F.count_if(F.col(found)["verdict"] == "block").alias("blocked"), F.count("*").alias(rows)
    ))
    spread = spread_trust(host_edges(sited, "host", html), hosts.where("host <> ''"))
    known = few_parts(hosts.select("host", rows).join(spread, "host", "left"))
    total = hosts.agg(F.sum(rows)).first()[0] or 0
    verdict = F.when(F.col("distrust") > F.col("trust") * factor, "block").otherwise("allow")
    return join_groups(judged.drop("trust", "distrust"), known, "host", rows, total).select(
        *kept, "host", "path", F.col(found)["rule"].alias("rule"), F.coalesce(F.col(found)["verdict"], verdict).alias("verdict"), "trust", "distrust"
    )
