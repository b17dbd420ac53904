"""Allow and block lists for URLs, carried on to unlisted hosts over the links between hosts.

A rule names a host with its subdomains and a path prefix; the longest that fits a URL decides. For
the rest, trust starts at hosts of which the rules allow most pages and follows links (a good page
links to good ones); distrust starts at hosts of which they block most and follows links backwards
(who links to bad hosts is suspect). Both are personalised PageRanks over distinct host pairs. A host is blocked
whose distrust is above its trust by the threshold; one that neither reaches is allowed.

Null URLs and those without `://` have an empty host and path, fit no rule and are allowed. Null html
has no links. Repeated pages and links count once in the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from seizureflow.llm.graph import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
ALLOW, BLOCK = "allow", "block"
DAMPING, THRESHOLD = 0.85, 0.0
#: Ranks are passed on until they change by less than this in all.
TOLERANCE = 1e-4


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (such as `example.com/en/`) that fits, or null."""
    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")

    ordered = sorted({rule for rule, _ in rules}, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in ordered), F.lit(None).cast("string"))


def host_ranks(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """host, trust and distrust of hosts reached from the seeds.

    edges: source and target host. seeds: host and verdict. Each kind of rank adds up to 1 at most.
    """
    edges = edges.where("source <> target").distinct()
    both = edges.select(F.lit(ALLOW).alias("kind"), F.col("source").alias("host"), F.col("target").alias("next")).union(
        edges.select(F.lit(BLOCK), "target", "source"))
    both = stored(both.join(both.groupBy("kind", "host").count(), ["kind", "host"]), "links")
    totals = seeds.groupBy(F.col("verdict").alias("kind")).agg(F.count("*").alias("n"))
    start = stored(seeds.withColumnRenamed("verdict", "kind").join(totals, "kind").select("kind", "host", (1 / F.col("n")).alias("rank")), "seeds")
    ranks, change = start, 0.0 if both.isEmpty() else 1.0
    while change >= TOLERANCE:
        passed = both.join(ranks, ["kind", "host"]).select("kind", F.col("next").alias("host"), (DAMPING * F.col("rank") / F.col("count")).alias("rank"))
        before, given = ranks.withColumn("rank", -F.col("rank")), start.withColumn("rank", (1 - DAMPING) * F.col("rank"))
        ranks = stored(passed.union(given).groupBy("kind", "host").agg(F.sum("rank").alias("rank")), "ranks")
        change = ranks.union(before).groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("rank")).agg(F.sum("rank")).first()[0] or 0.0
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    return ranks.groupBy("host").agg(of(ALLOW).alias("trust"), of(BLOCK).alias("distrust"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict of every page. rules: (rule, allow or block)."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules for x in pair)) if rules else F.create_map().cast("map<string,string>")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), rule_for(host, path, rules).alias("rule"))
    judged = judged.withColumn("listed", verdicts[F.col("rule")])
    most = lambda verdict: F.avg(F.when(F.col("listed") == verdict, 1).otherwise(0)) > 0.5
    seeds = judged.groupBy("host").agg(F.when(most(BLOCK), BLOCK).when(most(ALLOW), ALLOW).alias("verdict")).where("host <> '' and verdict is not null")
    links = pages.select(host.alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("target"))
    ranks = host_ranks(links.select("source", F.translate("target", UPPER, LOWER).alias("target")).where("source <> ''"), seeds)
    suspects = ranks.where(F.col("distrust") > F.col("trust") + THRESHOLD).select("host", F.lit(BLOCK).alias("spread"))
    return judged.join(suspects, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "spread", F.lit(ALLOW)).alias("verdict"))
