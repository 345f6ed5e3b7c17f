"""Judge urls by host and path-prefix rules with a sorted sweep.

A rule ``example.org/en/`` covers every url on ``example.org`` and its subdomains whose
path starts with ``/en/``; of several that fit, the longest decides. In sorted order the
paths a rule covers form one interval, and intervals of one host are nested or disjoint.
A url therefore needs only the last rule that starts at or before it in sort order: every
rule that covers the url is on that rule's stack of enclosing rules.

Everything is DataFrame expressions. Equal urls are judged once, and a host with many
urls is swept in several slices, each with its own copy of that host's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

CRAWL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, in ASCII lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``news.example.org`` as ``org.example.news``: a domain is a prefix of its subdomains."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """A table of ``(rule, verdict)`` from pairs such as ``("example.org/en/", "block")``."""
    if not rules:
        return spark.range(0).select(F.lit("").alias("rule"), F.lit("").alias("verdict"))
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the rules of its host that enclose it, itself included."""
    keyed = (rules.where("rule is not null and verdict is not null")
             .groupBy("rule").agg(F.min("verdict").alias("verdict"))
             .select(reversed_host(F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER))
                     .alias("domain"),
                     F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
                     .alias("start"), "rule", "verdict"))
    prefixes = keyed.select("domain", "start", F.explode(F.expr(
        "transform(sequence(0, length(start)), n -> substring(start, 1, n))")).alias("outer"))
    outer = keyed.select("domain", F.col("start").alias("outer"),
                         F.struct(F.col("start").alias("prefix"), "rule", "verdict").alias("entry"))
    return (prefixes.join(outer, ["domain", "outer"])
            .groupBy("domain", "start").agg(F.collect_list("entry").alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               slice_rows: int = 2_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` holds ``rule`` (host and path prefix) and ``verdict``. Rows that no rule
    fits have a null rule and the ``default`` verdict; so have null urls and urls without
    ``://``, whose host and path are empty. Repeated rows stay. Columns of ``pages`` with
    one of the four names are replaced. Rules with a null field are ignored; of equal rules
    with different verdicts the alphabetically first holds. One sorted sweep takes about
    ``slice_rows`` urls of a host, or as many as the host has rules if that is more.
    An empty table gives an empty one.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
             .select(*kept, "host", "path"))
    # Written once, so that their size is known: few rules go to the urls, not urls to the rules.
    stacks = stage(_rule_stacks(rules), "rule-stacks")
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.array_join(F.slice(F.reverse(labels), F.lit(1), n), "."))
    probes = (pages.select("host", "path").distinct()
              .select("host", "path", F.explode(domains).alias("domain"))
              .join(stacks.select("domain").distinct(), "domain", "left_semi"))
    slices = stage(probes.groupBy("domain").agg(F.count("*").alias("urls"))
                   .join(stacks.groupBy("domain").agg(F.count("*").alias("rules")), "domain")
                   .select("domain", F.ceil(F.col("urls") / F.greatest("rules", F.lit(slice_rows)))
                           .alias("slices")), "sweep-slices")
    events = (probes.join(slices, "domain")
              .select("domain", F.pmod(F.xxhash64("host", "path"), "slices").alias("slice"),
                      F.col("path").alias("at"), F.lit(1).alias("is_url"), "host",
                      F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
              .unionByName(
                  stacks.join(slices, "domain")
                  .select("domain", F.explode(F.expr("sequence(0L, slices - 1)")).alias("slice"),
                          F.col("start").alias("at"), F.lit(0).alias("is_url"),
                          F.lit("").alias("host"), "stack")))
    # One column, so that rows already grouped by domain are dealt out again by slice.
    events = events.withColumn("sweep", F.concat_ws("/", "slice", "domain"))
    sweep = (Window.partitionBy("sweep").orderBy("at", "is_url")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fitting = F.filter("open", lambda r: F.startswith(F.col("at"), r["prefix"]))
    best = (events.withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
            .where("is_url = 1")
            .select("host", F.col("at").alias("path"), F.explode(fitting).alias("r"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("r.rule"), F.length("r.rule") - F.length("r.prefix"),
                                "r.rule", "r.verdict")).alias("_best")))
    return (pages.join(best, ["host", "path"], "left")
            .select(*kept, "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))


def judge_crawled_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page under ``CRAWL_RULES``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return (judge_urls(pages, rule_table(spark, CRAWL_RULES))
            .select("page_id", "host", "path", "rule", "verdict"))
