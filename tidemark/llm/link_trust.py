"""URL filtering: rules by host and path, and trust that spreads over links between hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

DAMPING = 0.85
STRIDE = 4  # steps between two looks at the ranks
SETTLED = 1e-7  # summed change of all ranks between two looks; each kind of rank adds up to 1 at most
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """The host of a url, with A-Z in lower case; empty without ``://``."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.instr(url, "://") > 0, lower).otherwise("")


def url_path(url: Column) -> Column:
    """The path of a url, from the host's end up to a query or fragment."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, ``host/path``) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains, if the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts (``source``, ``target``) with the share of the source's links.

    Takes ``host`` and ``html``.  Relative links stay on their host and are left out.
    """
    targets = F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)),
                          lambda link: url_host(F.when(link.startswith("//"), F.concat(F.lit("http:"), link)).otherwise(link)))
    counted = (pages.where(F.col("html").contains("//"))
               .select(F.col("host").alias("source"), F.explode(targets).alias("target"))
               .where((F.col("source") != F.col("target")) & (F.col("source") != "") & (F.col("target") != ""))
               .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))
    out = counted.groupBy("source").agg(F.sum("links").alias("out"))
    into = counted.groupBy("target").agg(F.sum("links").alias("into"))
    return (counted.join(out, "source").join(into, "target")
            .select("source", "target", (F.col("links") / F.col("out")).alias("forward"),
                    (F.col("links") / F.col("into")).alias("backward")))


def host_ranks(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of hosts: ``trust`` and ``distrust``.

    ``seeds`` has every host with its ``trusted`` and ``blocked`` seed weights.
    Trust flows along links from trusted hosts.  Distrust flows against them
    from blocked hosts, to those that link there.  Weights add up to 1 for each
    kind of seed, whatever the number of hosts.  Steps go on until the ranks
    settle and reach no further host.
    """
    total = seeds.agg(F.sum("trusted").alias("all_trusted"), F.sum("blocked").alias("all_blocked"))
    start = stored(seeds.crossJoin(F.broadcast(total)).select(
        "host", F.coalesce(F.try_divide("trusted", "all_trusted"), F.lit(0.0)).alias("trust_seed"),
        F.coalesce(F.try_divide("blocked", "all_blocked"), F.lit(0.0)).alias("distrust_seed")), "host-seeds")
    links = stored(links, "host-links")
    ranks = start.select("host", F.col("trust_seed").alias("trust"), F.col("distrust_seed").alias("distrust"))
    if links.isEmpty():
        return ranks

    def spread(ranks: DataFrame) -> DataFrame:
        along = links.join(ranks, F.col("source") == F.col("host")).select(
            F.col("target").alias("host"), (F.col("trust") * F.col("forward")).alias("trust"), F.lit(0.0).alias("distrust"))
        against = links.join(ranks, F.col("target") == F.col("host")).select(
            F.col("source").alias("host"), F.lit(0.0).alias("trust"), (F.col("distrust") * F.col("backward")).alias("distrust"))
        flows = along.unionByName(against).groupBy("host").agg(
            F.sum("trust").alias("_trust"), F.sum("distrust").alias("_distrust"))
        return start.join(flows, "host", "left").select(
            "host", ((1 - DAMPING) * F.col("trust_seed") + DAMPING * F.coalesce("_trust", F.lit(0.0))).alias("trust"),
            ((1 - DAMPING) * F.col("distrust_seed") + DAMPING * F.coalesce("_distrust", F.lit(0.0))).alias("distrust"))

    settled = False
    while not settled:
        later = ranks
        for _ in range(STRIDE):
            later = spread(later)
        later = stored(later, "host-ranks")
        before = ranks.select("host", F.col("trust").alias("_trust"), F.col("distrust").alias("_distrust"))
        change = F.sum(F.abs(F.col("trust") - F.col("_trust")) + F.abs(F.col("distrust") - F.col("_distrust")))
        reached = F.count_if(((F.col("trust") > 0) & (F.col("_trust") == 0)) | ((F.col("distrust") > 0) & (F.col("_distrust") == 0)))
        moved, new = later.join(before, "host").agg(change, reached).first()
        ranks, settled = later, moved < SETTLED and not new
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Allow or block every page by rules or, where none fits, by its host's links.

    Takes ``page_id``, ``url`` and ``html``; returns ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.  Hosts with
    pages that a rule allows or blocks are seeds, in proportion to their pages.
    A page without a rule is blocked if its host has more distrust than trust.
    A host that no seed reaches has neither and is allowed, as is a url that
    is null or has no host.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
                          "html").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    own = judged.groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").cast("double").alias("trusted"),
        F.count_if(F.col("found.verdict") == "block").cast("double").alias("blocked"))
    links = host_links(judged)
    # Hosts that are only linked to pass ranks on as well.
    linked = links.select(F.col("target").alias("host"), F.lit(0.0).alias("trusted"), F.lit(0.0).alias("blocked")).distinct()
    seeds = own.unionByName(linked).groupBy("host").agg(F.sum("trusted").alias("trusted"), F.sum("blocked").alias("blocked"))
    ranks = host_ranks(seeds, links).select(F.col("host").alias("_host"), "trust", "distrust")
    spread = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return (judged.drop("html").join(ranks, F.col("host") == F.col("_host"), "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", spread).alias("verdict"), "trust", "distrust"))
