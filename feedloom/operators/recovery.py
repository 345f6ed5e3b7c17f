"""Rebuild runs from the forum's own posts, as they stood when each run started.

A run takes the newest posts of its site from before its start, so a search over a site's
whole past for every run would pair all runs with all posts. Instead each post and each run
gets a *position*: how many different urls the site had by then. The last ``cap`` positions
before a run hold at least ``cap`` different urls, and every older post comes after them.
Runs therefore meet only the blocks of posts that these positions lie in, by an equality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dictionaries import Entry
from feedloom.operators.curate import curate_hits
from feedloom.operators.ordering import day_bucket, running_sum_within
from feedloom.rules import FeedRules


def accepted_posts(posts: DataFrame, entities: list[Entry], rules: FeedRules) -> DataFrame:
    """Dated posts that pass a feed's rules for hits, with their ``entity``.

    The whole body is the snippet; null titles and bodies count as empty.
    """
    texts = {c: F.coalesce(c, F.lit("")) for c in ("title", "body")}
    hits = posts.where("posted_at is not null").withColumns(texts)
    return curate_hits(hits.withColumns({"link": F.col("url"), "snippet": F.col("body")}), entities, rules).select(
        "post_id", "url", "title", "body", "posted_at", "entity")


def newest_posts(runs: DataFrame, posts: DataFrame, block: int) -> DataFrame:
    """``run_id``, ``post_id`` and ``seq`` of the posts each run shows, newest first.

    ``runs`` have a ``site``, a start and a ``cap``; ``posts`` a ``site``, a ``url`` and a time.
    Of posts with the same url the newest before the run's start counts; ties go to the smaller
    ``post_id``. ``block`` is the number of positions that a run reads at once, best its cap.
    """
    asked = runs.where("cap > 0")
    none = F.lit(None)
    firsts = posts.groupBy("site", "url").agg(F.min("posted_at").alias("at"))
    events = (firsts.select("site", "at", F.lit(0).alias("kind"), none.cast("long").alias("post_id"),
                            none.cast("string").alias("url"), none.cast("string").alias("run_id"),
                            none.cast("int").alias("cap"))
              .unionAll(posts.select("site", "posted_at", F.lit(1), "post_id", "url", none, none))
              .unionAll(asked.select("site", "started_at", F.lit(2), none, none, "run_id", "cap")))
    placed = running_sum_within(events, ["site"], [F.col("at"), F.col("kind")], day_bucket(F.col("at")),
                                (F.col("kind") == 0).cast("long"), "position")
    shown = placed.where("kind = 1").select("site", "post_id", "url", F.col("at").alias("posted_at"), "position",
                                            F.floor(F.col("position") / block).alias("block"))
    first = F.greatest(F.col("position") - F.col("cap") + 1, F.lit(0))
    wanted = placed.where("kind = 2").select(
        "site", "run_id", "cap", F.col("at").alias("started_at"), first.alias("first"),
        F.explode(F.sequence(F.floor(first / block), F.floor(F.col("position") / block))).alias("block"))
    pairs = (wanted.join(shown, ["site", "block"]).where("position >= first and posted_at <= started_at")
             .select("run_id", "cap", "post_id", "url", "posted_at"))
    newest = [F.col("posted_at").desc(), F.col("post_id")]
    return (pairs.withColumn("_copy", F.row_number().over(Window.partitionBy("run_id", "url").orderBy(*newest)))
            .where("_copy = 1")
            .withColumn("seq", F.row_number().over(Window.partitionBy("run_id").orderBy(*newest)).cast("long"))
            .where("seq <= cap").select("run_id", "post_id", "seq"))
