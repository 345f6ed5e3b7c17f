"""Jobs that look after feeds over time: late pages, rule changes, dictionaries, history.

Like all jobs they take a session and the folder of tables. Those that publish or keep a
table do so at ``root``, by default a new folder below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dictionaries import with_first_entity
from feedloom.functions.text import joined
from feedloom.operators import corpus, curate, history, publish, recovery, store_upkeep, trends
from feedloom.plans.feed_jobs import FeedContext, rows_of_runs
from feedloom.rules import FeedRules
from feedloom.session import new_work_dir, stage
from feedloom.sources.tables import FeedTables


def preview_rule_change(spark: SparkSession, folder: str,
                        rules: FeedRules = FeedRules(allow_patterns=())) -> DataFrame:
    """Items that each run would gain and lose under new rules, by default without an allow-list.

    The landed pages are read and matched once for both rule sets. Each then has its own page
    budget, duplicates and cap, so that a run can also lose items.
    """
    now = FeedContext(spark, folder)
    judged = curate.judge_hits(now.every_hit, now.entities, {"_old": now.rules, "_new": rules})
    judged = stage(curate.drop_later_copies(judged, now.later_copies), "judged-hits")
    old, new = (FeedContext(spark, folder, kind, tagged=judged.where(name).select(*curate.TAGGED_COLUMNS)).capped
                for name, kind in (("_old", now.rules), ("_new", rules)))
    return rows_of_runs(history.changed_items(old.withColumnRenamed("link", "url"),
                                              new.withColumnRenamed("link", "url")), now.runs)


def untagged_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of interview hits that no entity claims, with how many links have them."""
    ctx = FeedContext(spark, folder)
    tagged = with_first_entity(ctx.keyworded, ctx.entities, curate.hit_text())
    return trends.term_links(tagged.select("link", "title", "snippet", F.col("entity").isNotNull().alias("tagged")))


def publish_again(spark: SparkSession, rows: DataFrame, changed: DataFrame, tables: FeedTables, root: str) -> None:
    """Publish the ``changed`` runs anew, their feeds' newest run staying the latest publish.

    A feed's newest run gets the present time. Any other keeps that of its former publish in the
    store; if the store lacks it, it gets the time logged elsewhere or its start, but one before
    the newest run's publish.
    """
    times = publish.stored_manifests(spark, root).groupBy("run_id").agg(F.max("updated_at").alias("_stored")).join(
        tables.publish_log.groupBy("run_id").agg(F.max("updated_at").alias("_logged")), "run_id", "full")
    runs = tables.runs.select("feed_id", "run_id", "started_at").join(times, "run_id", "left")
    newest = (runs.groupBy("feed_id").agg(F.max(F.struct("started_at", "run_id", "_stored", "_logged")).alias("_n"))
              .select("feed_id", F.col("_n.run_id").alias("_newest"),
                      F.coalesce("_n._stored", "_n._logged", "_n.started_at").alias("_limit")))
    before = F.least(F.coalesce("_logged", "started_at"), F.col("_limit") - F.expr("interval 1 second"))
    timed = (changed.join(times, "run_id", "left").join(newest, "feed_id")
             .withColumn("updated_at", F.when(F.col("run_id") != F.col("_newest"), F.coalesce("_stored", before))))
    publish.republish(spark, rows, timed, tables.feeds, root)


def republish_late_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the runs with pages that landed after they published again, and publish what changed.

    Only these runs and their pages are read. A changed run gets a new snapshot and manifest row
    in the store at ``root``. The row bears the time of the run's former publish, unless the run
    is its feed's newest, so the newest stays the latest publish.
    """
    root = root or new_work_dir(spark, "feed-store")
    tables = FeedContext(spark, folder).t
    published = tables.publish_log.groupBy("run_id").agg(F.max("updated_at").alias("_published"))
    pages = tables.search_pages.join(published, "run_id").withColumn("_late", F.col("fetched_at") > F.col("_published"))
    late = stage(tables.runs.join(pages.where("_late").select("run_id").distinct(), "run_id", "left_semi"), "late-runs")
    pages = stage(rows_of_runs(pages, late), "pages-of-late-runs")
    before, after = (stage(FeedContext(spark, folder, runs=late, pages=part.select(tables.search_pages.columns)).feed_rows,
                           "rebuilt-runs") for part in (pages.where("not _late"), pages))
    changed = stage(late.select("run_id", "feed_id").join(history.changed_runs(before, after), "run_id"), "changed-runs")
    publish_again(spark, rows_of_runs(after, changed), rows_of_runs(late, changed), tables, root)
    return changed.select("feed_id", "run_id", "added", "removed", "count")


def rebuild_item_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One table of everything ever published, tagged with today's dictionaries.

    New snapshots and runs are added to the items kept at ``root``; then all are tagged again.
    """
    root = root or new_work_dir(spark, "item-history")
    ctx = FeedContext(spark, folder)
    history.add_items(spark, root, history.old_items(ctx.t.snapshots))
    runs = ctx.runs.join(history.known_sources(spark, root).withColumnRenamed("source", "run_id"), "run_id", "left_anti")
    if not runs.isEmpty():
        runs = stage(runs, "new-runs")
        new = FeedContext(spark, folder, runs=runs, pages=rows_of_runs(ctx.t.search_pages, runs))
        history.add_items(spark, root, history.built_items(new.fresh_rows), runs.select(F.col("run_id").alias("source")))
    items = with_first_entity(history.kept_items(spark, root), ctx.entities, joined("title", "snippet", "url"))
    return history.write_tagged(items.withColumn("topics", trends.item_topics(ctx.topics)), root)


def recover_stale_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild runs whose search failed or found nothing from the forum's posts, and publish them.

    A run gets the newest posts from before its start that its feed's search and rules accept.
    Runs without any go on showing what they show.
    """
    root = root or new_work_dir(spark, "feed-store")
    ctx = FeedContext(spark, folder)
    stale = curate.with_cap(rows_of_runs(ctx.runs, ctx.decisions.where("stale")), ctx.t.feeds, ctx.rules)
    stale = stage(stale.join(corpus.feed_sites(ctx.t.feeds), "feed_id"), "stale-runs")
    posts = stage(recovery.accepted_posts(ctx.t.posts, ctx.entities, ctx.rules), "accepted-posts")
    names = sorted({e.name for e in ctx.entities})
    found = stage(corpus.site_posts(ctx.t.feeds, posts, names, list(ctx.rules.intents)), "site-posts")
    shown = recovery.newest_posts(stale, found, ctx.cap_bound)
    rows = stage(shown.join(posts, "post_id").join(stale.select("feed_id", "run_id", "started_at"), "run_id")
                 .select("feed_id", "run_id", "seq", "title", "url", F.col("body").alias("snippet"), "entity",
                         F.date_trunc("second", "started_at").alias("first_seen"), F.lit(False).alias("is_fallback")),
                 "recovered-rows")
    publish_again(spark, rows, rows_of_runs(ctx.runs, rows), ctx.t, root)
    return rows.drop("is_fallback")


def search_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, how many of the posts that its search should find ever landed in its pages."""
    ctx = FeedContext(spark, folder)
    names = sorted({e.name for e in ctx.entities})
    found = stage(corpus.site_posts(ctx.t.feeds, ctx.t.posts, names, list(ctx.rules.intents))
                  .select("site", "url").distinct(), "site-urls")
    landed = ctx.hits.select("feed_id", F.col("link").alias("url")).distinct()
    counts = corpus.landed_counts(corpus.feed_sites(ctx.t.feeds), found, landed)
    return (ctx.t.feeds.select("feed_id").join(counts, "feed_id", "left").fillna(0, ["expected", "landed"])
            .withColumn("recall", F.try_divide("landed", "expected")))


def plan_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """For every run whose search isn't complete, the result page to request next."""
    ctx = FeedContext(spark, folder)
    pages = curate.counted_pages(ctx.pages, ctx.tagged_stage)
    return curate.next_requests(pages, ctx.runs, ctx.t.feeds, ctx.rules)


def tidy_feed_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive the snapshots that no feed needs any more and compact the manifest log.

    Writes the tidied store and the archive to ``out``; every feed shows the same items from it.
    """
    tables = FeedContext(spark, folder).t
    return store_upkeep.tidy_store(tables.manifests, tables.snapshots, out or new_work_dir(spark, "tidied-store"))
