"""Trend and report jobs over published item lists.

:class:`ItemLists` wraps an item table (see :mod:`feedloom.operators.trends`)
and the table of its list keys, and derives counts, rankings, trend lines,
digests and prompts from it once. The snapshot jobs below use the stored
snapshots as lists; the summary choice uses each run's published rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dictionaries import Entry
from feedloom.functions.text import is_blank
from feedloom.operators import reports, trends
from feedloom.plans.feed_jobs import FeedContext
from feedloom.session import stage


class ItemLists:
    """Counts, rankings and texts of a set of item lists sharing key columns ``keys``."""

    def __init__(self, items: DataFrame, lists: DataFrame, keys: list[str], topics: list[Entry]):
        self.items = items
        self.lists = lists
        self.keys = keys
        self.topics = topics

    @cached_property
    def counts(self) -> DataFrame:
        return trends.entity_counts(self.items, self.keys)

    @cached_property
    def topic_counts(self) -> DataFrame:
        return trends.entity_topic_counts(self.items, self.keys, self.topics)

    @cached_property
    def ranks(self) -> DataFrame:
        return trends.rank_entities(self.counts, self.keys, limit=None)

    @cached_property
    def top(self) -> DataFrame:
        return trends.rank_entities(self.counts, self.keys, limit=10)

    @cached_property
    def top_topics(self) -> DataFrame:
        return trends.top_topics_per_entity(self.topic_counts, self.keys, self.topics)

    @cached_property
    def lines(self) -> DataFrame:
        return trends.trend_lines(self.ranks, self.top_topics, self.keys)

    @cached_property
    def samples(self) -> DataFrame:
        return trends.sample_items(self.items, self.keys)

    @cached_property
    def digest(self) -> DataFrame:
        return reports.rules_digest(self.lists, self.top, self.ranks, self.top_topics,
                                    self.samples, self.keys)

    @cached_property
    def prompts(self) -> DataFrame:
        return reports.prompt_table(self.lists, self.lines, self.items, self.keys)


def snapshot_lists(ctx: FeedContext, staged: bool = False) -> ItemLists:
    """Every stored snapshot as an item list keyed by ``json_path``.

    ``staged`` writes the exploded items once, for jobs that read them several times.
    """
    items = trends.snapshot_item_table(ctx.t.snapshots)
    if staged:
        items = stage(items, "snapshot_items")
    lists = ctx.t.snapshots.select("json_path", (F.size("items") > 0).alias("has_items"))
    return ItemLists(items, lists, ["json_path"], ctx.topics)


def classify_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topic set of every stored item from its title and snippet."""
    ctx = FeedContext(spark, folder)
    lists = snapshot_lists(ctx)
    return trends.classify_topics(lists.items, lists.keys, ctx.topics)


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per entity in every snapshot."""
    return snapshot_lists(FeedContext(spark, folder)).counts.select(
        "json_path", "entity", "n", "first_seq")


def entity_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per entity and topic in every snapshot."""
    return snapshot_lists(FeedContext(spark, folder)).topic_counts.select(
        "json_path", "entity", "topic", "n", "first_seq")


def top_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most mentioned entities of every snapshot."""
    return snapshot_lists(FeedContext(spark, folder)).top.select(
        "json_path", F.col("rank").cast("int").alias("rank"), "entity", "n")


def top_topics_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent topics of every entity in every snapshot."""
    return snapshot_lists(FeedContext(spark, folder)).top_topics.select(
        "json_path", "entity", F.col("rank").cast("int").alias("rank"), "topic", "n")


def percent_of_max(spark: SparkSession, folder: str) -> DataFrame:
    """Entity counts as whole percentages of the snapshot's largest count."""
    lists = snapshot_lists(FeedContext(spark, folder))
    return trends.percent_of_max(lists.counts, lists.keys).select("json_path", "entity", "n",
                                                                  "pct")


def _snapshot_order(ctx: FeedContext, lists: ItemLists) -> DataFrame:
    return trends.order_entities(lists.counts, ctx.t.snapshots.select("json_path", "feed_id"),
                                 ctx.t.feeds, ctx.t.entity_dict, lists.keys)


def order_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Display order of every snapshot's entities by the feed's preference list."""
    ctx = FeedContext(spark, folder)
    return _snapshot_order(ctx, snapshot_lists(ctx)).select(
        "json_path", "entity", F.col("position").cast("int").alias("position"), "listed")


def group_items_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's items of a snapshot, in feed order."""
    lists = snapshot_lists(FeedContext(spark, folder))
    return trends.group_items_by_entity(lists.items, lists.keys)


def trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One ``Entity: Topic(n), ...`` line per entity of every snapshot, in rank order."""
    return snapshot_lists(FeedContext(spark, folder)).lines


def sample_items(spark: SparkSession, folder: str) -> DataFrame:
    """The first five items of every snapshot."""
    return snapshot_lists(FeedContext(spark, folder)).samples.select(
        "json_path", "seq", "entity", "title", "url")


def rules_digest(spark: SparkSession, folder: str) -> DataFrame:
    """A Markdown digest of every snapshot."""
    return snapshot_lists(FeedContext(spark, folder), staged=True).digest


def prompt_table(spark: SparkSession, folder: str) -> DataFrame:
    """One summarizer prompt per snapshot."""
    return snapshot_lists(FeedContext(spark, folder), staged=True).prompts


def entity_cards(spark: SparkSession, folder: str) -> DataFrame:
    """HTML export rows of every snapshot's listed entities."""
    ctx = FeedContext(spark, folder)
    lists = snapshot_lists(ctx, staged=True)
    return reports.entity_cards(_snapshot_order(ctx, lists), lists.items, lists.keys)


def strip_section(spark: SparkSession, folder: str) -> DataFrame:
    """Every model reply's Markdown without its sample-questions section."""
    ctx = FeedContext(spark, folder)
    replies = ctx.t.model_replies.select("reply_id", "text").dropDuplicates(["reply_id"])
    return reports.strip_section(replies, "reply_id")


def unanswered_lists(ctx: FeedContext) -> ItemLists:
    """Published rows of every run without a model reply, as item lists keyed by ``run_id``.

    The items are written once: the digest reads them in several branches.
    """
    runs = reports.unanswered_runs(ctx.t.runs, ctx.t.model_replies)
    items = stage(trends.feed_item_table(ctx.feed_rows).join(runs, "run_id", "left_semi"),
                  "run_items")
    lists = (runs
             .join(items.select("run_id").distinct().withColumn("has_items", F.lit(True)),
                   "run_id", "left")
             .select("run_id", F.coalesce("has_items", F.lit(False)).alias("has_items")))
    return ItemLists(items, lists, ["run_id"], ctx.topics)


def choose_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary every run shows: model reply, digest, stored summary or placeholder."""
    ctx = FeedContext(spark, folder)
    return reports.choose_summary(ctx.t.runs, ctx.t.feeds, ctx.t.model_replies,
                                  unanswered_lists(ctx).digest)


def check_model_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per answered run, the entities its model reply makes up and those it leaves out."""
    ctx = FeedContext(spark, folder)
    replies = reports.latest_replies(ctx.t.model_replies).where(~is_blank("text"))
    texts = reports.strip_section(replies.join(ctx.runs, "run_id", "left_semi").select("run_id", "text"), "run_id")
    summaries = stage(ctx.runs.select("feed_id", "run_id").join(texts, "run_id"), "model-summaries")
    items = stage(ctx.feed_rows.join(summaries, "run_id", "left_semi"), "summarized-items")
    return reports.check_summaries(summaries, items, ctx.t.entity_dict)
