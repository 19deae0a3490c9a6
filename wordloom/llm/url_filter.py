"""Judging urls by listed rules and by what is known of their path template.

The paths of a host form a tree. At each level a segment stays literal only
if it is frequent and its labelled pages differ from those beside it; all
others share a wildcard. A template is blocked by the share of unwanted
pages among its labelled ones, smoothed towards that of its host and of all
pages. Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and paths that start alike."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


@dataclass(frozen=True)
class TreeSettings:
    """A literal segment has at least ``least_pages`` pages, and a rate of
    unwanted ones ``deviations`` standard errors from its siblings'.
    ``prior_pages`` is the weight of the level above in every rate; a
    template is blocked from the smoothed rate ``block_from`` on."""

    least_pages: int = 10
    deviations: float = 2.0
    prior_pages: float = 5.0
    block_from: float = 0.5


def _lower(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``; both empty for urls that are null or lack ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
                 .withColumn("_host", F.regexp_extract("_rest", "^[^/?#]*", 0))
                 .withColumn("path", F.regexp_extract(F.expr("substring(_rest, length(_host) + 1)"), "^[^?#]*", 0))
                 .withColumn("host", _lower(F.col("_host"))).drop("_rest", "_host"))


def longest_rule(rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, as text, and its verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
            for r in ordered]
    return (F.coalesce(*(F.when(fit, r.host + r.path) for fit, r in zip(fits, ordered))),
            F.coalesce(*(F.when(fit, r.verdict) for fit, r in zip(fits, ordered))))


def _rates(pages: DataFrame, *keys: str) -> DataFrame:
    return pages.groupBy(*keys).agg(F.count("*").alias("n"), F.count("unwanted").alias("labelled"),
                                    F.coalesce(F.sum("unwanted"), F.lit(0)).alias("bad"))


def _literal_segments(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """``(host, template, segment)`` of the branches that stay apart."""
    child = _rates(pages, "host", "template", "segment")
    whole = child.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")))
    others = F.col("all_labelled") - F.col("labelled")
    pooled = (F.col("all_bad") + 1) / (F.col("all_labelled") + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
    gap = F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - (F.col("all_bad") - F.col("bad")) / F.greatest(others, F.lit(1)))
    return (child.join(whole, ["host", "template"])
                 .filter((F.col("n") >= settings.least_pages) & (F.col("labelled") > 0) & (others > 0) & (gap > settings.deviations * error))
                 .select("host", "template", "segment", F.lit(True).alias("literal")))


def _may_split(pages: DataFrame, level: int, settings: TreeSettings) -> bool:
    """Whether some branch has wanted and unwanted pages, and enough of them go on below ``level``."""
    longer = F.count_if(F.size(F.split("path", "/")) > level + 1)
    mixed = (pages.groupBy("host", "template").agg(F.min("unwanted").alias("least"), F.max("unwanted").alias("most"), longer.alias("longer"))
                  .filter((F.col("least") != F.col("most")) & (F.col("longer") >= settings.least_pages)))
    return mixed.limit(1).count() > 0


def with_templates(pages: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Adds ``template``, the path with variable and similar segments as ``*``.

    It goes down the path as far as a branch can be split there. ``pages`` has ``host, path`` and ``unwanted`` (1, 0 or null if unknown).
    """
    pages, level = pages.withColumn("template", F.lit("")), 0
    while _may_split(pages, level, settings):
        level += 1
        pages = pages.withColumn("segment", F.coalesce(F.get(F.split("path", "/"), F.lit(level)), F.lit("")))
        longer = F.concat("template", F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise("*"))
        pages = (pages.join(_literal_segments(pages, settings), ["host", "template", "segment"], "left")
                      .withColumn("template", longer).drop("literal", "segment"))
        path = new_run_dir(pages.sparkSession, "url_templates")  # else each level would compute the ones before it twice
        pages.write.parquet(path)
        pages = pages.sparkSession.read.parquet(path)
    return pages


def judge_urls(pages: DataFrame, labels: DataFrame, rules=RULES, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, unwanted_rate`` for every page.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and
    ``unwanted`` (0 or 1), of which repeated ones count by their largest. A
    listed rule decides alone; ``rule`` is null where none fits. A url
    without labelled neighbours is judged by the rate of its host, then of
    all pages, and allowed when nothing is labelled.
    """
    known = labels.filter("page_id is not null").groupBy("page_id").agg(F.max("unwanted").cast("int").alias("unwanted"))
    rule, verdict = longest_rule(rules)
    tree = with_templates(with_host_and_path(pages.select("page_id", "url")).drop("url").join(known, "page_id", "left"), settings)

    k = settings.prior_pages
    templates = _rates(tree, "host", "template")
    hosts = templates.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("labelled").alias("host_labelled"))
    everywhere = hosts.agg((F.sum("host_bad") / F.greatest(F.sum("host_labelled"), F.lit(1))).alias("overall"))
    overall = F.lit(everywhere.first()[0] or 0.0)
    host_rate = (F.col("host_bad") + k * overall) / (F.col("host_labelled") + k)
    rates = (templates.join(hosts, "host")
                      .select("host", "template", ((F.col("bad") + k * host_rate) / (F.col("labelled") + k)).alias("unwanted_rate")))
    learned = F.when(F.col("unwanted_rate") >= settings.block_from, "block").otherwise("allow")
    return (tree.join(rates, ["host", "template"])
                .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
                        "template", "unwanted_rate"))
