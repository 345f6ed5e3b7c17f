"""Publishing jobs: snapshots, manifest, summaries, current manifest, URL catalog.

Feeds are published to the store at ``root``, which later runs fall back to. Without a
``root``, and for all else, a job writes to a fresh folder below the session's shared
folder (``spark.checkpoint.dir``). It returns what it stored, read back, so the
result a caller sees is the published state, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from feedloom.functions.text import html_escape, ordered_join
from feedloom.operators import publish, reports, snapshots, trends
from feedloom.plans.feed_jobs import FeedContext
from feedloom.plans.trend_jobs import ItemLists
from feedloom.session import new_work_dir, stage

SUMMARY = StructType([
    StructField("feed_id", StringType()),
    StructField("entity_counts", MapType(StringType(), LongType())),
    StructField("entity_topic_counts", MapType(StringType(), MapType(StringType(), LongType()))),
    StructField("top_entities", ArrayType(StructType([StructField("entity", StringType()),
                                                      StructField("n", LongType())]))),
])


def publish_feed(ctx: FeedContext, root: str, owner: str | None = None) -> DataFrame:
    """Build every run's items and publish them to the feed store at ``root``, as job ``owner``."""
    return publish.publish(ctx.spark, ctx.feed_rows, ctx.t.runs, ctx.t.feeds, root, owner)


def write_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every run and list the snapshots it stored: path, token and item count."""
    root = root or new_work_dir(spark, "feed-store")
    ctx = FeedContext(spark, folder, store=root)
    publish_feed(ctx, root)
    return (publish.published_snapshots(spark, root)
            .select("feed_id", "run_id", "token", "json_path", "count"))


def build_manifest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every run and return the manifest rows it appended, one per run."""
    root = root or new_work_dir(spark, "feed-store")
    ctx = FeedContext(spark, folder, store=root)
    return publish_feed(ctx, root).select("feed_id", "run_id", "updated_at", "json_path",
                                          "count")


# --- summaries ----------------------------------------------------------------------------

def summary_records(lists: ItemLists, feeds_with_manifest: DataFrame) -> DataFrame:
    """One nested record per feed: entity counts, entity × topic counts and the top ten.

    Every group holds one feed's entities or topics, never its items.
    """
    counts = (lists.counts.groupBy("feed_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("entity", "n")))
                   .alias("entity_counts")))
    per_entity = (lists.topic_counts.groupBy("feed_id", "entity")
                  .agg(F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias("m")))
    nested = (per_entity.groupBy("feed_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("entity", "m")))
                   .alias("entity_topic_counts")))
    top = (lists.top.groupBy("feed_id")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "entity", "n"))).alias("t"))
           .select("feed_id", F.transform("t", lambda x: x.dropFields("rank"))
                   .alias("top_entities")))

    def empty(name: str):
        kind = SUMMARY[name].dataType
        blank = F.array().cast(kind) if name == "top_entities" else F.create_map().cast(kind)
        return F.coalesce(F.col(name), blank).alias(name)

    return (feeds_with_manifest
            .join(counts, "feed_id", "left")
            .join(nested, "feed_id", "left")
            .join(top, "feed_id", "left")
            .select("feed_id", empty("entity_counts"), empty("entity_topic_counts"),
                    empty("top_entities")))


def summarize_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each feed's latest snapshot and store a summary record and digest per feed."""
    ctx = FeedContext(spark, folder)
    latest = stage(snapshots.read_latest_snapshot(ctx.t.manifests, ctx.t.snapshots), "latest-items")
    items = latest.select("feed_id", "seq", "title", "url", "snippet",
                          F.coalesce("company", F.lit(trends.UNKNOWN_ENTITY)).alias("entity"))
    feeds = ctx.t.manifests.select("feed_id").distinct()
    has_items = latest.select("feed_id").distinct().withColumn("has_items", F.lit(True))
    lists_table = (feeds.join(has_items, "feed_id", "left")
                   .select("feed_id", F.coalesce("has_items", F.lit(False)).alias("has_items")))
    lists = ItemLists(items, lists_table, ["feed_id"], ctx.topics)
    out = new_work_dir(spark, "summaries")
    summary_records(lists, feeds).write.json(f"{out}/summary")
    lists.digest.write.json(f"{out}/digest")
    return spark.read.schema(SUMMARY).json(f"{out}/summary")


# --- merges -------------------------------------------------------------------------------

CURRENT_MANIFEST = StructType([
    StructField("feed_id", StringType()), StructField("run_id", StringType()),
    *[f for f in publish.MANIFESTS.fields if f.name in ("updated_at", "json_path", "count")]])


def upsert_current_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the manifest log into a current-manifest table, one row per feed.

    Merging a row again changes nothing.
    """
    log = FeedContext(spark, folder).t.manifests
    root = new_work_dir(spark, "current-manifest")
    return publish.upsert_table(spark, root, CURRENT_MANIFEST,
                                lambda current: publish.merge_current_manifest(current, log))


def url_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Fold every run's fresh items into a per-feed URL catalog (first and last run)."""
    ctx = FeedContext(spark, folder)
    root = new_work_dir(spark, "url-history")
    # Written once: the merge reads them for its ledger of runs and for the urls they saw.
    seen = ctx.fresh_rows.select("feed_id", "run_id", "url", "first_seen")
    return publish.merge_url_history(spark, root, stage(seen, "sightings"))


# --- the daily job ------------------------------------------------------------------------

def page_sections(order: DataFrame, items: DataFrame, keys: list[str]) -> DataFrame:
    """Per list: the entity sections of its feed page (a heading and the item cards)."""
    cards = reports.entity_cards(order, items, keys)
    section = F.concat(F.lit("<section id='"), F.col("slug"), F.lit("'><h2>"), F.col("label"),
                       F.lit("</h2>\n"), F.col("cards"), F.lit("\n</section>"))
    return (cards.select(*keys, "position", section.alias("section"))
            .groupBy(*keys)
            .agg(ordered_join("section", "\n", "position").alias("sections")))


def daily_feed_run(spark: SparkSession, folder: str, root: str | None = None,
                   owner: str | None = None) -> DataFrame:
    """Build, publish, summarize and render every run.

    One row per run: where its items came from, the snapshot and count it
    published, the summary it shows and the HTML body of its feed page. Trends and
    cards are computed from the stored snapshots, read back once. A job with an ``owner`` name
    goes on where it stopped when it is started again.
    """
    root = root or new_work_dir(spark, "feed-store")
    ctx = FeedContext(spark, folder, store=root)
    manifest = publish_feed(ctx, root, owner)
    stored = publish.published_snapshots(spark, root)
    items = stage(snapshots.snapshot_items(stored, "run_id")
                  .select("run_id", "seq", "title", "url", "snippet",
                          F.coalesce("company", F.lit(trends.UNKNOWN_ENTITY)).alias("entity")),
                  "stored-items")
    lists_table = stored.select("run_id", (F.col("count") > 0).alias("has_items"))
    lists = ItemLists(items, lists_table, ["run_id"], ctx.topics)
    unanswered = reports.unanswered_runs(ctx.t.runs, ctx.t.model_replies)
    digests = ItemLists(items.join(unanswered, "run_id", "left_semi"),
                        lists_table.join(unanswered, "run_id", "left_semi"), ["run_id"],
                        ctx.topics).digest
    summary = reports.choose_summary(ctx.t.runs, ctx.t.feeds, ctx.t.model_replies, digests)
    order = trends.order_entities(lists.counts, ctx.t.runs.select("run_id", "feed_id"),
                                  ctx.t.feeds, ctx.t.entity_dict, ["run_id"])
    body = page_sections(order, items, ["run_id"])
    page = F.concat(F.lit("<article class='summary'><pre>"), html_escape("shown"),
                    F.lit("</pre></article>\n"), F.coalesce("sections", F.lit("")))
    return (manifest.select("run_id", "json_path", "count")
            .join(ctx.decisions.select("run_id", "source"), "run_id", "left")
            .join(summary.select("feed_id", "run_id", F.col("source").alias("summary_source"),
                                 "shown"), "run_id", "left")
            .join(body, "run_id", "left")
            .select("feed_id", "run_id", "source", "json_path", "count", "summary_source",
                    F.col("shown").alias("summary"), page.alias("page_html")))
