"""URL filter: rules first, then trust and distrust that spread over links of hosts.

Pages that a rule allows or blocks are seeds. Trust starts at allowed pages and follows
links; distrust starts at blocked pages and runs against them, to those who link there
(personalised PageRank, both ways). A host is blocked when more distrust than trust
reaches it, measured in seed pages for each page of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclock.llm.common import Workspace, sized

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hosts in absolute links of a page.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
#: (host and path, verdict): what a rule allows or blocks, subdomains included.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def after_scheme(url: str) -> Column:
    at = F.locate("://", F.col(url))
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise(F.lit(""))


def host_and_path(url: str) -> list[Column]:
    """Host in lower case and path; both empty where the url is null or has no ``://``."""
    rest = after_scheme(url)
    return [F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path")]


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that can apply to each host, with all it is a subdomain of: host, rules
    (longest first). ``rules`` has rule (``host/path``) and verdict."""
    parts = rules.select(F.substring_index("rule", "/", 1).alias("suffix"), F.length("rule").alias("length"), "rule",
                         F.expr("substring(rule, locate('/', rule))").alias("start"), "verdict")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (hosts.select("host", F.explode(suffixes).alias("suffix")).join(parts, "suffix").groupBy("host")
            .agg(F.sort_array(F.collect_list(F.struct("length", "rule", "start", "verdict")), False).alias("rules")))


def spread(work: Workspace, seeds: DataFrame, links: DataFrame, damping: float = 0.85,
           tolerance: float = 1e-3, steps: int = 5) -> DataFrame:
    """Personalised PageRank: kind, host, rank.

    ``seeds`` (kind, host, seed) give each kind's mass, ``links`` (kind, host, to, share)
    its way; the shares of a host add up to 1. A host keeps its own seed and passes on
    ``damping`` of its rank, so a host without links has the rank of its seed.
    """
    ranks, turn = seeds.withColumnRenamed("seed", "rank"), 0
    while True:
        before, turn = ranks, turn + 1
        for _ in range(steps):
            moved = (links.join(ranks, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
                     .agg((F.sum(F.col("share") * F.col("rank")) * damping).alias("rank")))
            ranks = (moved.unionByName(seeds.select("kind", "host", F.col("seed").alias("rank")))
                     .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        ranks = work.save(ranks, f"ranks_{turn}")
        change = (ranks.join(before.withColumnRenamed("rank", "was"), ["kind", "host"], "full")
                  .agg(F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("was", F.lit(0.0)))), F.sum("rank")).first())
        if turn > 1 and (change[0] or 0.0) <= tolerance * (change[1] or 0.0) or not change[1]:
            return ranks


def judge_urls(work: Workspace, pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               least_excess: float = 0.5) -> DataFrame:
    """Verdict for the url of every page (page_id, url, html): page_id, host, path, rule,
    verdict.

    The longest rule that fits decides. Other pages are blocked where distrust exceeds
    trust on their host by ``least_excess`` seed pages for each of its pages. Absolute
    links in the html connect hosts; so does being a subdomain of a host with pages. A
    host that nothing reaches is allowed, as are pages without a host.
    """
    visits = work.save(pages.select("page_id", *host_and_path("url")), "visits")
    hosts = work.save(visits.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    rule_rows = work.spark.createDataFrame(list(rules), "rule string, verdict string")
    ruled = work.save(hosts.join(rules_of_hosts(hosts.where("host != ''"), rule_rows), "host", "left"), "ruled")
    fit = F.element_at(F.filter("rules", lambda r: F.col("path").startswith(r["start"])), 1)
    first = F.when(F.exists("rules", lambda r: F.col("path").startswith(r["start"])), fit)
    judged = visits.join(sized(ruled), "host").withColumn("fit", first)
    seeds = work.save(judged.where("fit is not null").groupBy(F.col("fit.verdict").alias("kind"), "host").agg(
        F.count("*").cast("double").alias("seed")), "seeds")
    linked = (pages.select(host_and_path("url")[0], F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"))
              .select("host", F.translate("to", UPPER, LOWER).alias("to")))
    known = hosts.select(F.col("host").alias("to"))
    parents = hosts.select("host", F.expr("substring(host, locate('.', host) + 1)").alias("to")).join(known, "to")
    edges = work.save(linked.unionByName(parents.select("host", "to"))
                      .unionByName(parents.select(F.col("to").alias("host"), F.col("host").alias("to")))
                      .where("host != to and host != ''").groupBy("host", "to").agg(F.count("*").alias("n")), "edges")
    ways = edges.select(F.lit("allow").alias("kind"), "host", "to", "n").unionByName(
        edges.select(F.lit("block").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "n"))
    out = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    links = work.save(ways.join(out, ["kind", "host"]).select(
        "kind", "host", "to", (F.col("n") / F.col("all")).alias("share")), "links")
    excess = spread(work, seeds, links).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "block", F.col("rank")).otherwise(-F.col("rank"))).alias("excess"))
    blocked = work.save(hosts.join(excess, "host").where(F.col("excess") >= least_excess * F.col("pages"))
                        .select("host", F.lit("block").alias("found")), "blocked")
    return judged.join(sized(blocked), "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "found", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the standard rules and the links between hosts."""
    return judge_urls(Workspace(spark, "page_verdicts"), spark.read.parquet(f"{data_dir}/pages.parquet"))
