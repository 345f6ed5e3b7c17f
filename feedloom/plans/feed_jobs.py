"""Feed-building jobs over a folder of feed tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame; ``build_feed`` also publishes it. :class:`FeedContext` builds every curation stage once per job.
Stages that later steps read more than once (tagged hits, the page budget, the
capped items, the fallback decisions) are written once as Parquet under the
session's shared checkpoint folder and read back, so the explode-and-match
scan over the landed pages runs once per job and the plans stay small.
Nothing is collected except the dictionaries, if they are small, and one scalar (the
largest feed cap).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dictionaries import Entry, LargeDictionary, read_dictionary
from feedloom.operators import curate, feed, publish
from feedloom.operators.directory import tag_from_directory
from feedloom.rules import FeedRules
from feedloom.session import new_work_dir, stage, use_job_settings
from feedloom.sources.tables import FeedTables


class FeedContext:
    """Tables, rules, compiled dictionaries and the curation stages of one job."""

    def __init__(self, spark: SparkSession, folder: str, rules: FeedRules | None = None,
                 pages: DataFrame | None = None, runs: DataFrame | None = None,
                 store: str | None = None, tagged: DataFrame | None = None):
        """``pages`` and ``runs`` replace the folder's search pages and runs, e.g. to
        rebuild only the runs a batch of newly landed pages touched. Runs fall back to
        what the folder's tables or the feed store at ``store`` have published. ``tagged``
        are the pages' tagged hits, where they are known already."""
        use_job_settings(spark)
        self.spark = spark
        self.t = FeedTables(spark, folder)
        self.rules = rules or FeedRules()
        self._pages = pages
        self._runs = runs
        self._store = store
        self._tagged = tagged

    @cached_property
    def runs(self) -> DataFrame:
        return self._runs if self._runs is not None else self.t.runs

    @cached_property
    def manifests(self) -> DataFrame:
        """Every known publish: the folder's manifest log and the store's."""
        if self._store is None:
            return self.t.manifests
        return self.t.manifests.unionByName(
            publish.stored_manifests(self.spark, self._store).select(self.t.manifests.columns))

    @cached_property
    def snapshots(self) -> DataFrame:
        """Every snapshot a run can fall back to."""
        if self._store is None:
            return self.t.snapshots
        return self.t.snapshots.unionByName(
            publish.published_snapshots(self.spark, self._store).select(self.t.snapshots.columns))

    @cached_property
    def entities(self) -> list[Entry]:
        return read_dictionary(self.t.entity_dict, "entity", "aliases")

    @cached_property
    def topics(self) -> list[Entry]:
        return read_dictionary(self.t.topic_dict, "topic", "keywords")

    @cached_property
    def cap_bound(self) -> int:
        return curate.largest_cap(self.t.feeds, self.rules)

    @cached_property
    def pages(self) -> DataFrame:
        return self._pages if self._pages is not None else self.t.search_pages

    # stages, in flow order
    @cached_property
    def every_hit(self) -> DataFrame:
        """Hits of all landed pages, those of later copies among them."""
        return curate.explode_hits(self.pages)

    @cached_property
    def later_copies(self) -> DataFrame:
        """Page ids of later copies, written once so that their size is known."""
        return stage(curate.later_copies(self.pages), "later-copies")

    def _of_first_copies(self, hits: DataFrame, columns: list[str]) -> DataFrame:
        return curate.drop_later_copies(hits, self.later_copies).select(*columns)

    @cached_property
    def hits(self) -> DataFrame:
        return self._of_first_copies(self.every_hit, curate.HIT_COLUMNS)

    @cached_property
    def allowed(self) -> DataFrame:
        return self._of_first_copies(curate.filter_url_allowlist(self.every_hit, self.rules),
                                     curate.HIT_COLUMNS)

    @cached_property
    def keyworded(self) -> DataFrame:
        allowed = curate.filter_url_allowlist(self.every_hit, self.rules)
        return self._of_first_copies(curate.filter_keywords(allowed, self.rules),
                                     curate.HIT_COLUMNS)

    @cached_property
    def tagged(self) -> DataFrame:
        try:
            entities = self.entities
        except LargeDictionary:
            names = self.t.entity_dict.select("ordinal", "entity", F.explode("aliases").alias("name"))
            return tag_from_directory(self.keyworded, names.where("ordinal is not null"),
                                      curate.hit_text()).select(*curate.TAGGED_COLUMNS)
        return self._of_first_copies(
            curate.curate_hits(self.every_hit, entities, self.rules), curate.TAGGED_COLUMNS)

    @cached_property
    def tagged_stage(self) -> DataFrame:
        """The tagged hits, written once: every later stage reads them."""
        return stage(self.tagged, "tagged") if self._tagged is None else self._tagged

    @cached_property
    def budget(self) -> DataFrame:
        return stage(curate.page_budget(self.pages, self.tagged_stage, self.t.feeds,
                                        self.rules), "budget")

    @cached_property
    def budgeted(self) -> DataFrame:
        return curate.budgeted_hits(self.tagged_stage, self.budget)

    @cached_property
    def deduped(self) -> DataFrame:
        return curate.dedup_by_url(self.budgeted, "link")

    @cached_property
    def capped(self) -> DataFrame:
        return stage(curate.cap_results(self.deduped, self.t.feeds, self.rules, self.cap_bound),
                     "capped")

    @cached_property
    def outcomes(self) -> DataFrame:
        return feed.run_outcomes(self.runs, self.budget, self.capped)

    @cached_property
    def decisions(self) -> DataFrame:
        return stage(feed.fallback_to_snapshot(self.outcomes, self.manifests,
                                               self.snapshots), "decisions")

    @cached_property
    def feed_rows(self) -> DataFrame:
        items = curate.project_items(self.capped, self.runs)
        return feed.build_feed(items, self.decisions, self.snapshots)

    @cached_property
    def fresh_rows(self) -> DataFrame:
        """Published rows the runs fetched themselves (no fallback rows)."""
        return self.feed_rows.where(~F.col("is_fallback"))


def scan_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages flattened into ordered hits."""
    return FeedContext(spark, folder).hits


def filter_url_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Hits whose link lies in an allowed forum section."""
    return FeedContext(spark, folder).allowed


def filter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed hits naming an interview keyword as a whole word."""
    return FeedContext(spark, folder).keyworded


def tag_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-accepted hits labelled with their first dictionary entity."""
    return FeedContext(spark, folder).tagged


def project_items(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged hits as feed items stamped with their run's start time."""
    ctx = FeedContext(spark, folder)
    return curate.project_items(ctx.tagged, ctx.t.runs)


def page_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Which landed pages the fetch loop would have used, and whether each run failed."""
    return FeedContext(spark, folder).budget.select(*curate.PAGE_BUDGET_COLUMNS)


def dedup_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """First item per exact URL in each run, over the used pages."""
    ctx = FeedContext(spark, folder)
    return curate.project_items(ctx.deduped, ctx.t.runs)


def cap_results(spark: SparkSession, folder: str) -> DataFrame:
    """The first C de-duplicated items of each run."""
    ctx = FeedContext(spark, folder)
    return curate.project_items(ctx.capped, ctx.t.runs)


def fallback_to_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: stale or fresh, and where its published rows come from."""
    return FeedContext(spark, folder).decisions


def build_feed(spark: SparkSession, folder: str, root: str | None = None,
               owner: str | None = None) -> DataFrame:
    """Publish every run's curated, de-duplicated, capped items, or its fallback snapshot's.

    Writes a snapshot and then a manifest row per run to the feed store at ``root``, and
    returns the published items. Later runs fall back to what the store holds. Without a
    ``root`` the store is a new folder under the shared folder.

    Jobs may overlap: each run is published by the first that claims it. Give a job that is to
    go on after a stop an ``owner`` name that no other running job has.
    """
    root, owner = root or new_work_dir(spark, "feed-store"), owner or publish.new_batch_id()
    ctx = open_context(spark, folder, root, owner, store=root)
    publish.publish_claimed(spark, ctx.feed_rows, ctx.runs, ctx.t.feeds, root, owner)
    return rows_of_runs(publish.published_rows(spark, root), ctx.t.runs)


def open_context(spark: SparkSession, folder: str, root: str, owner: str, **options) -> FeedContext:
    """Context of the runs that ``owner`` is to publish to the feed store at ``root``, and their pages."""
    everything = FeedContext(spark, folder, **options)
    runs = publish.claim_runs(spark, root, everything.t.runs, owner)
    pages = everything.t.search_pages
    if runs.count() < everything.t.runs.count():
        pages = rows_of_runs(pages, runs)
    return FeedContext(spark, folder, runs=runs, pages=pages, **options)


def rows_of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows that belong to one of ``runs``."""
    return rows.join(runs.select("run_id"), "run_id", "left_semi").select(rows.columns)


def replay_feed_runs(spark: SparkSession, folder: str, root: str | None = None,
                     owner: str = "replay") -> DataFrame:
    """Publish every feed's runs as if each had published before the next one started.

    A failed run republishes what its feed's previous run published; only a feed's first run
    falls back on the tables' manifests and snapshots. Runs that the store at ``root`` holds
    are not published again, and later runs build on them. Returns the rows of all runs. Since
    runs build on each other, only one replay at a time may use a store.
    """
    root = root or new_work_dir(spark, "replay-store")
    ctx = open_context(spark, folder, root, owner)
    published = publish.stored_manifests(spark, root).select("run_id").distinct()
    plan = stage(feed.replay_plan(ctx.t.runs, ctx.decisions, published), "replay-plan")
    own = rows_of_runs(ctx.feed_rows, plan.where("source_run = run_id"))
    repeated = plan.where("source_run <> run_id")
    sources = repeated.select(F.col("source_run").alias("run_id")).distinct()
    known = rows_of_runs(publish.published_rows(spark, root), sources)
    rows = own.unionByName(feed.repeat_rows(rows_of_runs(own, sources).unionByName(known), repeated))
    publish.publish_claimed(spark, rows, ctx.runs, ctx.t.feeds, root, owner)
    return rows_of_runs(publish.published_rows(spark, root), ctx.t.runs)
