"""Judge web addresses by rules and, where no rule fits, by their host's standing.

A host's standing follows the links between hosts. Trust starts at hosts whose
pages the rules allow and flows along links: who is linked to by trusted hosts
is trusted. Distrust starts at hosts whose pages the rules block and flows
against the links: who links to distrusted hosts is distrusted. Both are
personalised PageRanks over one table of host links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
#: What a host passes on of its standing.
DAMPING = 0.85
#: Links of one host that a single task handles; a host with more has them dealt to several.
LINKS_PER_TASK = 100_000


def host_of(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.com/en/``, that fits; else null.

    A rule fits its own host and all subdomains where the path starts with its path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, start = rule.split("/", 1)
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """How often the pages of each host link to another: ``source``, ``target``, ``weight``.

    Takes ``host`` and ``html``. Links without a host of their own stay on their
    host and are left out, as are those to the same host.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    return (
        pages.select(F.col("host").alias("source"), target.alias("link"))
        .withColumn("target", host_of(F.regexp_replace("link", "^(?:[^/]*)//", "x://")))
        .where("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target")
        .agg(F.count("*").cast("double").alias("weight"))
    )


def standing(
    seeds: DataFrame, links: DataFrame, damping: float = DAMPING, precision: float = 1e-6
) -> DataFrame:
    """Trust and distrust of every host, propagated until no round adds more than ``precision`` to any.

    ``seeds`` holds ``host``, ``trusted`` and ``blocked`` (weights, one row per
    host), ``links`` the columns of :func:`host_links`. Each round a host keeps
    ``1 - damping`` of its seed and gets ``damping`` of what its neighbours pass
    on in proportion to the links' weights. Returns ``host``, ``trust`` and
    ``distrust``; hosts that nothing reaches have 0.
    """
    ways = links.select(
        F.explode(
            F.array(
                F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "weight"),
                F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "weight"),
            )
        ).alias("x")
    ).select("x.*")
    ways = checkpoint(ways)
    totals = ways.groupBy("kind", "host").agg(
        F.sum("weight").alias("total"), F.ceil(F.count("*") / LINKS_PER_TASK).cast("int").alias("parts")
    )
    start = seeds.select(
        "host", F.explode(F.create_map(F.lit("trust"), F.col("trusted"), F.lit("distrust"), F.col("blocked"))).alias("kind", "seed")
    )
    start = checkpoint(
        start.join(totals, ["kind", "host"], "full").select(
            "kind", "host", F.coalesce("seed", F.lit(0.0)).alias("seed"), F.coalesce("parts", F.lit(1)).alias("parts"), "total"
        )
    )
    part = F.pmod(F.hash("to"), F.col("parts")).alias("part")
    shares = checkpoint(
        ways.join(start.where("total is not null"), ["kind", "host"]).select(
            "kind", "host", part, "to", (damping * F.col("weight") / F.col("total")).alias("share")
        )
    )
    kept = start.select("kind", "host", ((1 - damping) * F.col("seed")).alias("score"), "parts")
    now, step, change = kept, 0, 1.0
    while change > precision:
        before = now
        dealt = now.where("score > 0").select(
            "kind", "host", "score", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        )
        passed = shares.join(dealt, ["kind", "host", "part"]).select(
            "kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"), F.lit(1).alias("parts")
        )
        now = kept.unionByName(passed).groupBy("kind", "host").agg(
            F.sum("score").alias("score"), F.max("parts").alias("parts")
        )
        step += 1
        if step % 5 == 0:  # scores only grow, so the greatest gain shows what is still to come
            now = checkpoint(now)
            gain = F.col("score") - F.coalesce("old", F.lit(0.0))
            old = before.select("kind", "host", F.col("score").alias("old"))
            change = now.join(old, ["kind", "host"], "left").agg(F.max(gain)).first()[0] or 0.0
    of = {k: F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")}
    return now.groupBy("host").agg(*of.values())


def judge(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """Allow or block every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    ``rules`` maps addresses to ``allow`` or ``block``. A host's seeds are the
    shares of its own pages that rules allow and block. Without a fitting rule, a
    page is blocked if distrust makes up more than ``threshold`` of what reaches
    its host and is no mere trace: it must exceed what a host has by itself of whose
    pages the share ``threshold`` is blocked. All other pages are allowed. Null
    addresses have an empty host and are allowed; repeated rows are judged one by one.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()))
    judged = judged.withColumn("ruled", by_rule)
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("ruled", F.lit("")) == "allow").cast("double")).alias("trusted"),
        F.avg((F.coalesce("ruled", F.lit("")) == "block").cast("double")).alias("blocked"),
    )
    links = host_links(pages.select(host.alias("host"), "html"))
    # Stored, so that adaptive execution can split the pages of one host in the join.
    found = checkpoint(standing(seeds, links))
    weight = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    of_host = F.when(weight & (F.col("distrust") > threshold * (1 - DAMPING)), F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(found, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", of_host).alias("verdict"), "trust", "distrust"
    )
