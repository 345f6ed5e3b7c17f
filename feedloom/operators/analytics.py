"""Feed analytics over the curation stages and the published rows.

Every report is a grouped aggregate (combined map-side before its shuffle) over
stage outputs, or a window over one row per run or per snapshot, never per item.
Stage counts per run come from one pass over the hits with the three rule flags,
so the funnel does not scan the pages once per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dictionaries import Entry, with_matching_terms
from feedloom.operators.curate import has_keyword, hit_text, url_allowed
from feedloom.operators.ordering import (
    day_bucket,
    last_seen_within,
    rank_within,
    running_sum_within,
)
from feedloom.rules import FeedRules


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


def _zero(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0, subset=cols)


def rule_counts(hits: DataFrame, rules: FeedRules) -> DataFrame:
    """``(run_id, hits, allowed, keyworded)`` from one pass over the hits."""
    allowed = url_allowed(F.col("link"), rules)
    flags = hits.select("run_id", allowed.alias("a"),
                        (allowed & has_keyword(hit_text(), rules)).alias("k"))
    return flags.groupBy("run_id").agg(_count("hits"), F.count_if("a").alias("allowed"),
                                       F.count_if("k").alias("keyworded"))


def run_yield_funnel(runs: DataFrame, rule_totals: DataFrame, tagged: DataFrame,
                     budgeted: DataFrame, deduped: DataFrame, capped: DataFrame,
                     published: DataFrame) -> DataFrame:
    """Rows surviving each curation stage, per run in ``runs``; 0 where a stage has none."""
    stages = [tagged.groupBy("run_id").agg(_count("tagged")),
              budgeted.groupBy("run_id").agg(_count("budgeted")),
              deduped.groupBy("run_id").agg(_count("deduped")),
              capped.groupBy("run_id").agg(_count("capped")),
              published.groupBy("run_id").agg(_count("published"))]
    out = runs.select("feed_id", "run_id").join(rule_totals, "run_id", "left")
    for s in stages:
        out = out.join(s, "run_id", "left")
    cols = ["hits", "allowed", "keyworded", "tagged", "budgeted", "deduped", "capped",
            "published"]
    return _zero(out, cols).select("feed_id", "run_id", *[F.col(c).cast("long") for c in cols])


def feed_health(feeds: DataFrame, runs: DataFrame, outcomes: DataFrame, decisions: DataFrame,
                published: DataFrame) -> DataFrame:
    """Per feed in ``feeds``: runs, failed, stale, partial, from_snapshot, empty and items."""
    per_run = (runs.select("run_id", "feed_id")
               .join(outcomes.select("run_id", "run_failed"), "run_id", "left")
               .join(decisions.select("run_id", "stale", "source"), "run_id", "left"))
    counts = per_run.groupBy("feed_id").agg(
        _count("runs"),
        F.count(F.when(F.col("run_failed"), F.lit(1))).alias("failed"),
        F.count(F.when(F.col("stale"), F.lit(1))).alias("stale"),
        F.count(F.when(F.col("source") == "partial", F.lit(1))).alias("partial"),
        F.count(F.when(F.col("source") == "snapshot", F.lit(1))).alias("from_snapshot"),
        F.count(F.when(F.col("source") == "none", F.lit(1))).alias("empty"))
    items = published.groupBy("feed_id").agg(_count("items"))
    cols = ["runs", "failed", "stale", "partial", "from_snapshot", "empty", "items"]
    out = feeds.select("feed_id").join(counts, "feed_id", "left").join(items, "feed_id", "left")
    return _zero(out, cols).select("feed_id", *[F.col(c).cast("long") for c in cols])


def entity_daily_mentions(fresh: DataFrame) -> DataFrame:
    """Per feed, entity and UTC day of ``first_seen``: items and distinct urls."""
    return (fresh.withColumn("day", F.to_date("first_seen"))
            .groupBy("feed_id", "entity", "day")
            .agg(_count("n"), F.countDistinct("url").alias("n_urls")))


def topic_share_daily(fresh_topics: DataFrame) -> DataFrame:
    """Per UTC day and topic: items with the topic, items of the day, and their share.

    ``fresh_topics`` holds one row per fresh item with its ``topics`` array.
    """
    days = fresh_topics.withColumn("day", F.to_date("first_seen"))
    totals = days.groupBy("day").agg(_count("total"))
    per_topic = (days.select("day", F.explode("topics").alias("topic"))
                 .groupBy("day", "topic").agg(_count("n")))
    return (per_topic.join(totals, "day")
            .select("day", "topic", "n", "total",
                    (F.col("n").cast("double") / F.col("total").cast("double")).alias("share")))


def cross_feed_url_overlap(fresh: DataFrame) -> DataFrame:
    """URLs published freshly by at least two feeds, with their feeds, runs and first sighting.

    Distinct feeds and runs are counted on ``(url, feed_id, run_id)`` rows grouped
    first, so a URL repeated in many runs is combined map-side.
    """
    pairs = fresh.groupBy("url", "feed_id", "run_id").agg(F.min("first_seen").alias("fs"))
    per_feed = pairs.groupBy("url", "feed_id").agg(_count("runs"), F.min("fs").alias("fs"))
    return (per_feed.groupBy("url")
            .agg(_count("n_feeds"), F.sum("runs").cast("long").alias("n_runs"),
                 F.min("fs").alias("first_seen"))
            .where(F.col("n_feeds") >= 2))


def duplicate_rate_per_feed(runs: DataFrame, budgeted: DataFrame, deduped: DataFrame) -> DataFrame:
    """Per feed with runs: budgeted and de-duplicated rows and the share of repeats."""
    run_feed = runs.select("run_id", F.col("feed_id").alias("run_feed"))
    b = budgeted.groupBy("run_id").agg(_count("b"))
    d = deduped.groupBy("run_id").agg(_count("d"))
    per_feed = (run_feed.join(b, "run_id", "left").join(d, "run_id", "left")
                .groupBy(F.col("run_feed").alias("feed_id"))
                .agg(F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("budgeted"),
                     F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("deduped")))
    return per_feed.withColumn(
        "dup_share", F.when(F.col("budgeted") > 0,
                            F.lit(1.0) - F.col("deduped").cast("double")
                            / F.col("budgeted").cast("double")))


def snapshot_drift(snapshots: DataFrame) -> DataFrame:
    """URLs added, removed and kept between each feed's consecutive snapshots.

    Snapshots are ordered per feed by ``updated_at`` read as an instant, ties by
    path; the previous snapshot is found per day slice of a feed (see
    :mod:`feedloom.operators.ordering`), so a feed with most of the publishes is not
    ordered in one task. URL sets are compared with one full outer join on
    ``(json_path, url)``.
    """
    keys = snapshots.select("feed_id", "json_path",
                            F.try_to_timestamp("updated_at").alias("ts"))
    pairs = last_seen_within(keys, ["feed_id"], [F.col("ts").asc_nulls_first(),
                                                 F.col("json_path").asc()],
                             day_bucket(F.col("ts")), F.col("json_path"), "prev_path",
                             include_current=False).select("feed_id", "json_path", "prev_path")
    urls = (snapshots.select("json_path", F.explode("items.url").alias("url"))
            .where(F.col("url").isNotNull() & (F.col("url") != ""))
            .distinct())
    cur = urls.join(pairs.select("json_path"), "json_path").withColumn("in_cur", F.lit(True))
    prev = (urls.withColumnRenamed("json_path", "prev_path")
            .join(pairs.where(F.col("prev_path").isNotNull()).select("json_path", "prev_path"),
                  "prev_path")
            .select("json_path", "url", F.lit(True).alias("in_prev")))
    both = cur.join(prev, ["json_path", "url"], "full_outer")
    counts = both.groupBy("json_path").agg(
        F.count(F.when(F.col("in_cur") & F.col("in_prev").isNull(), F.lit(1))).alias("added"),
        F.count(F.when(F.col("in_prev") & F.col("in_cur").isNull(), F.lit(1))).alias("removed"),
        F.count(F.when(F.col("in_cur") & F.col("in_prev"), F.lit(1))).alias("kept"))
    return (pairs.join(counts, "json_path", "left")
            .select("feed_id", "json_path", "prev_path",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("added", "removed", "kept")]))


def entity_topic_weekly(fresh_topics: DataFrame) -> DataFrame:
    """Per entity, topic and UTC week (its Monday): items, the previous week's, and the change.

    The previous week is found by an equi-join on ``week - 7 days``, not by the
    preceding row, so a gap week counts as 0.
    """
    weekly = (fresh_topics
              .select("entity", F.explode("topics").alias("topic"),
                      F.to_date(F.date_trunc("week", "first_seen")).alias("week"))
              .groupBy("entity", "topic", "week").agg(_count("n")))
    prev = weekly.select("entity", "topic", F.date_add("week", 7).alias("week"),
                         F.col("n").alias("prev_n"))
    return (weekly.join(prev, ["entity", "topic", "week"], "left")
            .select("entity", "topic", "week", "n",
                    F.coalesce("prev_n", F.lit(0)).cast("long").alias("prev_n"))
            .withColumn("change", F.col("n") - F.col("prev_n")))


def top_entities_all_feeds(latest_items: DataFrame, limit: int = 10) -> DataFrame:
    """Entities ranked by items over every feed's latest snapshot; ties by name.

    The top rows are taken with a per-partition top-k before the final merge; the
    ranking window then sees at most ``limit`` rows.
    """
    counts = (latest_items.select("feed_id", F.coalesce("company", F.lit("Unknown"))
                                  .alias("entity"))
              .groupBy("entity").agg(_count("n"), F.countDistinct("feed_id").alias("n_feeds")))
    top = counts.orderBy(F.col("n").desc(), F.col("entity").asc()).limit(limit)
    w = Window.orderBy(F.col("n").desc(), F.col("entity").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity", "n", "n_feeds")


def fallback_streaks(decisions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per feed with runs: the longest and the final streak of stale runs, and the last fresh run.

    Runs are ordered by ``started_at`` then ``run_id``; an island of stale runs is
    keyed by the number of fresh runs up to it, a running count taken per day slice
    of the feed (see :mod:`feedloom.operators.ordering`).
    """
    ordered = runs.select("run_id", "feed_id", "started_at").join(
        decisions.select("run_id", "stale"), "run_id", "left").fillna(False, subset=["stale"])
    islands = running_sum_within(ordered, ["feed_id"], [F.col("started_at"), F.col("run_id")],
                                 day_bucket(F.col("started_at")),
                                 (~F.col("stale")).cast("long"), "island")
    streaks = (islands.where("stale").groupBy("feed_id", "island").agg(_count("len")))
    per_feed = islands.groupBy("feed_id").agg(
        F.max("island").alias("last_island"),
        F.max_by("run_id", F.when(~F.col("stale"), F.struct("started_at", "run_id")))
        .alias("last_fresh_run_id"))
    longest = streaks.groupBy("feed_id").agg(F.max("len").alias("longest"))
    current = (streaks.join(per_feed.select("feed_id", F.col("last_island").alias("island")),
                            ["feed_id", "island"])
               .select("feed_id", F.col("len").alias("current")))
    return (per_feed.join(longest, "feed_id", "left").join(current, "feed_id", "left")
            .select("feed_id", F.coalesce("longest", F.lit(0)).cast("long").alias("longest"),
                    F.coalesce("current", F.lit(0)).cast("long").alias("current"),
                    "last_fresh_run_id"))


def fallback_origin(runs: DataFrame, outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """Replay each feed's runs in order and trace every run's rows to the run that fetched them.

    ``outcomes`` gives ``stale`` and ``n_fresh`` per run; ``history`` the feed's latest
    historical manifest: ``has_manifest``, ``manifest_path``, ``manifest_run_id`` and
    ``snap_rows`` (null when the path names no snapshot). A fresh run is its own
    origin. A stale run republishes what the run before it published; before the
    feed's first fresh run that is what the historical manifest gives the first run.
    """
    rows = (runs.select("run_id", "feed_id", "started_at")
            .join(outcomes.select("run_id", "stale", "n_fresh"), "run_id", "left")
            .fillna({"stale": True, "n_fresh": 0})
            .join(history, "feed_id", "left"))
    order = [F.col("started_at"), F.col("run_id")]
    bucket = day_bucket(F.col("started_at"))
    first = (rows.groupBy("feed_id")
             .agg(F.min(F.struct("started_at", "run_id", "n_fresh")).alias("_first"))
             .select("feed_id", F.struct("_first.run_id", "_first.n_fresh").alias("first")))
    rows = rank_within(rows, ["feed_id"], order, bucket, "pos")
    rows = last_seen_within(rows, ["feed_id"], order, bucket,
                            F.when(~F.col("stale"), F.struct("pos", "run_id", "n_fresh")),
                            "anchor").join(first, "feed_id")
    partial = F.coalesce(F.col("has_manifest"), F.lit(False)) & F.col("manifest_path").isNull()
    from_snapshot = ~partial & F.col("snap_rows").isNotNull()
    fresh_anchor = F.col("anchor").isNotNull()
    origin = (F.when(fresh_anchor, F.col("anchor.run_id"))
              .when(partial, F.col("first.run_id"))
              .when(from_snapshot, F.col("manifest_run_id")))
    hops = (F.when(fresh_anchor, F.col("pos") - F.col("anchor.pos"))
            .when(from_snapshot, F.col("pos"))
            .otherwise(F.col("pos") - F.lit(1)))
    n_rows = (F.when(fresh_anchor, F.col("anchor.n_fresh"))
              .when(partial, F.col("first.n_fresh"))
              .when(from_snapshot, F.col("snap_rows"))
              .otherwise(F.lit(0)))
    return rows.select("feed_id", "run_id", origin.alias("origin_run_id"),
                       hops.cast("long").alias("hops"), n_rows.cast("long").alias("n_rows"))


def late_pages_per_run(runs: DataFrame, pages: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Per run, the pages fetched more than ``threshold_s`` seconds after the run started."""
    delay_us = F.unix_micros("fetched_at") - F.unix_micros("started_at")
    late = (pages.select("run_id", "fetched_at")
            .join(runs.select("run_id", "feed_id", "started_at"), "run_id")
            .withColumn("delay_us", delay_us)
            .where(F.col("delay_us") > F.lit(threshold_s * 1_000_000)))
    return late.groupBy("run_id", "feed_id").agg(
        _count("n_late"), F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long")
        .alias("max_delay_s"))


def validate_search_pages(pages: DataFrame, runs: DataFrame, last_page_start: int) -> DataFrame:
    """Every landed page with its validation state, item count and items missing a link."""
    first = pages.groupBy("run_id", "start").agg(F.min("page_id").alias("first_id"))
    known = runs.select("run_id").distinct().withColumn("known", F.lit(True))
    status = (F.when(F.col("known").isNull(), F.lit("orphan"))
              .when(F.col("failed"), F.lit("failed"))
              .when(F.col("page_id") != F.col("first_id"), F.lit("duplicate"))
              .when(F.col("start") > F.lit(last_page_start), F.lit("beyond_limit"))
              .when(F.coalesce(F.col("search_information.total_results") == F.lit("0"),
                               F.lit(False)), F.lit("zero_results"))
              .when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit("no_items"))
              .otherwise(F.lit("ok")))
    missing = F.when(F.col("items").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("items", lambda it: F.coalesce(it["link"], F.lit("")) == F.lit(""))))
    return (pages.join(first, ["run_id", "start"], "left")
            .join(known, "run_id", "left")
            .select("page_id", "run_id", "start", status.alias("status"),
                    F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).cast("int")
                    .alias("n_items"),
                    missing.cast("int").alias("n_missing_link")))


def alias_yield(keyworded: DataFrame, entity_dict: DataFrame, entities: list[Entry]) -> DataFrame:
    """Per entity alias: hits it matched, hits it tagged and hits an earlier entity took.

    ``keyworded`` are the keyword-accepted hits (the input of the entity tag). A hit
    counts as tagged for the alias when the alias's entity is the one the tag picks
    (the smallest ordinal with a matching alias). Every alias of the dictionary gets
    a row, unmatched ones with zeros, so dead and shadowed aliases show up.
    """
    winner = F.array_min(F.transform("_terms", lambda x: x["ordinal"]))
    # Exploding an expression, not the column itself: Spark would add a filter on the column's
    # size below it and look up the terms twice.
    matched = (with_matching_terms(keyworded, entities, hit_text(), "_terms")
               .select(F.explode(F.transform("_terms", lambda x: F.struct(
                   x["ordinal"].alias("ordinal"), x["term"].alias("alias"),
                   (x["ordinal"] == winner).alias("tags")))).alias("t"))
               .groupBy("t.ordinal", "t.alias")
               .agg(_count("n_matched"), F.count_if("t.tags").alias("n_tagged")))
    aliases = (entity_dict.select("ordinal", "entity", F.explode("aliases").alias("alias"))
               .where(F.col("alias").isNotNull()).distinct())
    return (aliases.join(matched, ["ordinal", "alias"], "left")
            .select("ordinal", "entity", "alias",
                    F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
                    F.coalesce("n_tagged", F.lit(0)).cast("long").alias("n_tagged"))
            .withColumn("n_shadowed", F.col("n_matched") - F.col("n_tagged")))


def fallback_snapshot_age(decisions: DataFrame, runs: DataFrame, snapshots: DataFrame
                          ) -> DataFrame:
    """Per run that republished a snapshot: that snapshot, its publishing run and its age.

    ``age_s`` is the whole seconds from the snapshot's ``updated_at`` to the run's
    start (null when either is unknown). Only one row per run meets one row per
    snapshot used, never the item lists.
    """
    used = decisions.where(F.col("source") == F.lit("snapshot")).select("run_id", "json_path")
    snaps = snapshots.select("json_path", F.col("run_id").alias("snapshot_run_id"),
                             F.try_to_timestamp("updated_at").alias("snapshot_updated_at"))
    age = F.floor((F.unix_micros("started_at") - F.unix_micros("snapshot_updated_at"))
                  / F.lit(1_000_000))
    return (used.join(runs.select("run_id", "feed_id", "started_at"), "run_id")
            .join(snaps, "json_path", "left")
            .select("feed_id", "run_id", "json_path", "snapshot_run_id", "snapshot_updated_at",
                    age.cast("long").alias("age_s")))
