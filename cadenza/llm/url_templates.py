"""URL filter from path templates and a rule list.

Every host gets a tree of path templates: segments that few of its urls share become wildcards.
Branches under one parent are merged unless a test of two shares tells one from its siblings: its
labelled urls are blocked more or less often than theirs, by more than chance explains.  A
branch is rejected if the smoothed share of blocked urls among its labelled ones is high.
Urls are labelled by the rule list, which also has the last word on the urls it covers.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialized

#: (domain, path prefix, verdict)
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule for the host or a parent domain; null if none."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
          common: float = 0.02, least: int = 3, prior_weight: float = 10.0, reject: float = 0.7,
          apart: float = 1.96) -> DataFrame:
    """``(id, host, path, rule, verdict, template, blocked_share)`` for every page.

    A path segment stays literal if at least ``common`` of its host's urls, and ``least`` of them,
    have it at that depth.
    ``blocked_share`` of a branch is drawn towards the share of its host, and that towards the
    share of all labelled urls, as if ``prior_weight`` more urls had it.  Without a rule the
    verdict is ``block`` from a share of ``reject`` on.  Repeated rows get a row each; null urls
    have an empty host and path, and are judged like others.
    """
    url = F.col(url_col)
    urls = materialized(
        pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
        .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("segments", F.split("path", "/")), "urls")
    hosts = urls.groupBy("host").agg(F.count("*").alias("n_urls"))
    literal = (urls.select("host", F.posexplode("segments").alias("depth", "segment"))
               .groupBy("host", "depth", "segment").agg(F.count("*").alias("n"))
               .where(F.col("n") >= least).join(hosts, "host")
               .where(F.col("n") >= common * F.col("n_urls"))
               .groupBy("host").agg(F.collect_set(F.concat_ws(":", "depth", "segment")).alias("literal")))
    literal = materialized(literal, "url-literals")

    def generalised(segment: Column, depth: Column) -> Column:
        return F.when(F.array_contains("literal", F.concat_ws(":", depth, segment)), segment).otherwise("*")

    parts = F.transform("segments", generalised)
    placed = (urls.join(literal, "host", "left").withColumn("parts", parts)
              .withColumn("template", F.array_join("parts", "/"))
              .withColumn("parent", F.array_join(F.slice("parts", 1, F.greatest(F.size("parts") - 2, F.lit(1))), "/"))
              .select("id", "host", "path", "fit", "template", "parent"))
    labelled = F.count("fit.verdict")
    blocked = F.count(F.when(F.col("fit.verdict") == "block", 1))
    leaves = materialized(placed.groupBy("host", "parent", "template").agg(labelled.alias("n"), blocked.alias("bad")), "url-leaves")
    everywhere = leaves.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("overall"))
    overall = (everywhere.first() or [None])[0]
    overall = 0.5 if overall is None else overall

    def smoothed(bad: Column, n: Column, prior: Column) -> Column:
        return (bad + prior_weight * prior) / (n + prior_weight)

    per_host = leaves.groupBy("host").agg(smoothed(F.sum("bad"), F.sum("n"), F.lit(overall)).alias("prior"))
    siblings = leaves.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    other_n, other_bad = F.col("all_n") - F.col("n"), F.col("all_bad") - F.col("bad")
    share = F.try_divide("all_bad", "all_n")
    chance = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), "n") + F.try_divide(F.lit(1), other_n)))
    gap = F.abs(F.try_divide("bad", "n") - F.try_divide(other_bad, other_n))
    differs = F.coalesce((chance > 0) & (gap > apart * chance), F.lit(False))  # a branch without labels has no share
    branches = (leaves.join(siblings, ["host", "parent"]).join(per_host, "host")
                .withColumn("group", F.when(differs, F.col("template")).otherwise("")))
    merged = branches.groupBy("host", "parent", "group").agg(
        smoothed(F.sum("bad"), F.sum("n"), F.first("prior")).alias("blocked_share"))
    shares = materialized(branches.join(merged, ["host", "parent", "group"]).select("host", "template", "parent", "blocked_share"),
                          "url-branches")
    own = F.when(F.col("blocked_share") >= reject, "block").otherwise("allow")
    return placed.join(shares, ["host", "template", "parent"]).select(
        "id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"),
        "template", "blocked_share")
