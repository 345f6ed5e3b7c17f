"""Reporting jobs: run funnels, feed health, trend series, drift, corpus search.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame built from :class:`~feedloom.plans.feed_jobs.FeedContext` stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators import analytics, corpus, curate, snapshots, trends
from feedloom.plans.feed_jobs import FeedContext
from feedloom.session import new_work_dir, stage


def run_yield_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each curation stage, for every run."""
    ctx = FeedContext(spark, folder)
    totals = analytics.rule_counts(ctx.hits, ctx.rules)
    return analytics.run_yield_funnel(ctx.t.runs, totals, ctx.tagged_stage, ctx.budgeted, ctx.deduped,
                                      ctx.capped, ctx.feed_rows)


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: runs that failed, fell back, published partial or nothing, and items."""
    ctx = FeedContext(spark, folder)
    return analytics.feed_health(ctx.t.feeds, ctx.t.runs, ctx.outcomes, ctx.decisions,
                                 ctx.feed_rows)


def _fresh_with_topics(ctx: FeedContext) -> DataFrame:
    return ctx.fresh_rows.select("feed_id", "run_id", "entity", "first_seen",
                                 trends.item_topics(ctx.topics).alias("topics"))


def entity_daily_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fresh items and distinct urls per feed and entity."""
    return analytics.entity_daily_mentions(FeedContext(spark, folder).fresh_rows)


def topic_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's fresh items carrying each topic, over all feeds."""
    return analytics.topic_share_daily(_fresh_with_topics(FeedContext(spark, folder)))


def cross_feed_url_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """URLs that at least two feeds published freshly."""
    return analytics.cross_feed_url_overlap(FeedContext(spark, folder).fresh_rows)


def duplicate_rate_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the share of budgeted hits that repeat a URL of the same run."""
    ctx = FeedContext(spark, folder)
    return analytics.duplicate_rate_per_feed(ctx.t.runs, ctx.budgeted, ctx.deduped)


def snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    """URLs added, removed and kept between each feed's consecutive snapshots."""
    return analytics.snapshot_drift(FeedContext(spark, folder).t.snapshots)


def entity_topic_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly fresh items per entity and topic with the change from the week before."""
    return analytics.entity_topic_weekly(_fresh_with_topics(FeedContext(spark, folder)))


def top_entities_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The ten entities with most items over every feed's latest snapshot."""
    ctx = FeedContext(spark, folder)
    return analytics.top_entities_all_feeds(
        snapshots.read_latest_snapshot(ctx.t.manifests, ctx.t.snapshots))


def fallback_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the longest and the current streak of stale runs."""
    ctx = FeedContext(spark, folder)
    return analytics.fallback_streaks(ctx.decisions, ctx.t.runs)


def _history(ctx: FeedContext) -> DataFrame:
    """Per feed, its latest historical manifest and the size of the snapshot it names."""
    sizes = ctx.t.snapshots.select(F.col("json_path").alias("manifest_path"),
                                   F.size("items").cast("long").alias("snap_rows"))
    return (snapshots.latest_manifest(ctx.t.manifests)
            .select("feed_id", F.lit(True).alias("has_manifest"),
                    F.col("json_path").alias("manifest_path"),
                    F.col("run_id").alias("manifest_run_id"))
            .join(sizes, "manifest_path", "left"))


def fallback_origin(spark: SparkSession, folder: str) -> DataFrame:
    """For every run replayed in order, the run that originally fetched what it publishes."""
    ctx = FeedContext(spark, folder)
    return analytics.fallback_origin(ctx.t.runs, ctx.outcomes, _history(ctx))


def late_pages_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, pages that landed more than an hour after the run started."""
    ctx = FeedContext(spark, folder)
    return analytics.late_pages_per_run(ctx.t.runs, curate.first_copy_pages(ctx.t.search_pages))


def validate_search_pages(spark: SparkSession, folder: str,
                          quarantine: str | None = None) -> DataFrame:
    """Every landed page labelled with its validation state; non-ok pages are quarantined.

    The quarantine table is written to ``quarantine`` (default: a fresh folder under
    the shared folder) before the labels are returned.
    """
    ctx = FeedContext(spark, folder)
    labels = stage(analytics.validate_search_pages(ctx.t.search_pages, ctx.t.runs,
                                                   ctx.rules.last_page_start), "page_labels")
    bad = labels.where(F.col("status") != "ok").select("page_id", "status")
    (ctx.t.search_pages.join(bad, "page_id")
     .write.mode("append").parquet(quarantine or new_work_dir(spark, "quarantine_pages")))
    return labels


def tag_posts_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Every post with the first dictionary entity its text names."""
    ctx = FeedContext(spark, folder)
    return corpus.tag_posts_entity(ctx.t.posts, ctx.entities)


def classify_posts_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every post with the topics its title and body mention."""
    ctx = FeedContext(spark, folder)
    return corpus.classify_posts_topics(ctx.t.posts, ctx.topics)


def search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, posts on its site naming an entity and an interview intent, newest first."""
    ctx = FeedContext(spark, folder)
    names = sorted({e.name for e in ctx.entities})
    return corpus.search_corpus(ctx.t.feeds, ctx.t.posts, names, list(ctx.rules.intents))


def approx_distinct_urls_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accepted URLs per feed and UTC day of the run's start.

    A theta sketch per group, merged map-side: no distinct URL set of a large group is
    ever gathered. It is exact up to 4,096 URLs, with a standard error of 1.6% beyond.
    """
    ctx = FeedContext(spark, folder)
    days = ctx.t.runs.select("run_id", F.to_date("started_at").alias("day"))
    rows = ctx.tagged_stage.select("feed_id", "run_id", "link").join(days, "run_id")
    return (rows.groupBy("feed_id", "day").agg(F.theta_sketch_agg("link", 12).alias("sketch"))
            .select("feed_id", "day",
                    F.theta_sketch_estimate("sketch").cast("double").alias("approx_urls")))


def approx_run_yield_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of budgeted hits per run, for every feed.

    ``percentile_approx`` keeps a mergeable quantile summary per feed (rank error
    1/10000 of the run count), so no feed's runs are sorted in one task.
    """
    ctx = FeedContext(spark, folder)
    per_page = ctx.budget.select("run_id", "feed_id", "page_id", "used")
    hits = ctx.budgeted.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    per_run = (per_page.join(hits, "page_id", "left")
               .groupBy("feed_id", "run_id")
               .agg(F.coalesce(F.sum(F.when(F.col("used"), F.col("n"))), F.lit(0))
                    .cast("long").alias("x")))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], 10000)
    return (per_run.groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("n_runs"), q.alias("q"))
            .select("feed_id", "n_runs", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))


def approx_top_entities_global(spark: SparkSession, folder: str, share: float = 0.01
                               ) -> DataFrame:
    """Entities holding at least ``share`` of all tagged hits, with their counts.

    Entities come from a bounded dictionary, so the per-entity counts are one
    partially aggregated group-by whose output is at most the dictionary size; the
    counts reported are exact, which meets any error bound.
    """
    ctx = FeedContext(spark, folder)
    counts = ctx.tagged.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .where(F.col("n") >= F.col("total") * F.lit(share))
            .select("entity", F.col("n").cast("double").alias("n_est")))


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Items of each feed's latest snapshot, in stored order."""
    ctx = FeedContext(spark, folder)
    return snapshots.read_latest_snapshot(ctx.t.manifests, ctx.t.snapshots)


def audit_snapshots(spark: SparkSession, folder: str, unnamed: str | None = None) -> DataFrame:
    """Every distinct manifest row checked against the stored snapshots.

    Snapshots that no manifest row names are listed in a table at ``unnamed`` (default: a
    fresh folder under the shared folder).
    """
    ctx = FeedContext(spark, folder)
    (snapshots.unnamed_snapshots(ctx.t.manifests, ctx.t.snapshots)
     .write.parquet(unnamed or new_work_dir(spark, "unnamed-snapshots")))
    return snapshots.audit_snapshots(ctx.t.manifests, ctx.t.snapshots)


def alias_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity alias, the keyword-accepted hits it matched, tagged or lost to an earlier entity."""
    ctx = FeedContext(spark, folder)
    return analytics.alias_yield(ctx.keyworded, ctx.t.entity_dict, ctx.entities)


def fallback_snapshot_age(spark: SparkSession, folder: str) -> DataFrame:
    """How old the snapshot is that each stale run republished."""
    ctx = FeedContext(spark, folder)
    return analytics.fallback_snapshot_age(ctx.decisions, ctx.t.runs, ctx.t.snapshots)


def publish_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the whole seconds from its start to its manifest row; null if it never published."""
    ctx = FeedContext(spark, folder)
    logged = ctx.t.publish_log.groupBy("run_id").agg(F.min("updated_at").alias("published_at"))
    waited = F.unix_micros("published_at") - F.unix_micros("started_at")
    return (ctx.t.runs.select("feed_id", "run_id", "started_at").join(logged, "run_id", "left")
            .select("feed_id", "run_id", "started_at", "published_at",
                    F.floor(waited / 1_000_000).cast("long").alias("latency_s")))
