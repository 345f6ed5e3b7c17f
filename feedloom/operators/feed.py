"""Build each run's published item list, falling back to the last snapshot.

A run is *stale* when a page the fetch loop used failed or the run kept no
rows. A stale run takes the feed's latest manifest row: a null path keeps the
run's own rows (``partial``), a path naming a stored snapshot replaces the rows
with that snapshot's items (``snapshot``), anything else publishes nothing
(``none``). Fresh runs keep their capped items.

Only run-level rows (one per run) take part in the decision joins; item rows
meet the decisions in one semi-join on ``run_id``, and only the snapshots some
run falls back to are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import parse_iso
from feedloom.operators.ordering import day_bucket, last_seen_within, rank_within
from feedloom.operators.snapshots import latest_manifest, snapshot_items

FEED_COLUMNS = ["feed_id", "run_id", "seq", "title", "url", "snippet", "entity", "first_seen",
                "is_fallback"]
DECISION_COLUMNS = ["feed_id", "run_id", "stale", "source", "json_path", "n_rows"]


def run_outcomes(runs: DataFrame, budget: DataFrame, capped: DataFrame) -> DataFrame:
    """``(run_id, feed_id, run_failed, n_fresh, stale)`` for every run in ``runs``."""
    failed = budget.groupBy("run_id").agg(F.max("run_failed").alias("run_failed"))
    fresh = capped.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_fresh"))
    return (runs.select("run_id", "feed_id")
            .join(failed, "run_id", "left")
            .join(fresh, "run_id", "left")
            .select("run_id", "feed_id",
                    F.coalesce("run_failed", F.lit(False)).alias("run_failed"),
                    F.coalesce("n_fresh", F.lit(0)).cast("long").alias("n_fresh"))
            .withColumn("stale", F.col("run_failed") | (F.col("n_fresh") == 0)))


def fallback_to_snapshot(outcomes: DataFrame, manifests: DataFrame,
                         snapshots: DataFrame) -> DataFrame:
    """One decision row per run: stale or not, where its rows come from, and how many."""
    sizes = snapshots.select(F.col("json_path").alias("snap_path"),
                             F.size("items").cast("long").alias("snap_rows"))
    latest = latest_manifest(manifests).select(
        "feed_id", F.lit(True).alias("has_manifest"), F.col("json_path").alias("manifest_path"))
    decided = (outcomes
               .join(latest, "feed_id", "left")
               .join(sizes, F.col("manifest_path") == F.col("snap_path"), "left"))
    source = (F.when(~F.col("stale"), F.lit("fresh"))
              .when(F.col("has_manifest") & F.col("manifest_path").isNull(), F.lit("partial"))
              .when(F.col("snap_rows").isNotNull(), F.lit("snapshot"))
              .otherwise(F.lit("none")))
    return (decided.withColumn("source", source)
            .select("feed_id", "run_id", "stale", "source",
                    F.when(F.col("source") == "snapshot", F.col("snap_path")).alias("json_path"),
                    F.when(F.col("source").isin("fresh", "partial"), F.col("n_fresh"))
                    .when(F.col("source") == "snapshot", F.col("snap_rows"))
                    .otherwise(F.lit(0)).cast("long").alias("n_rows")))


# Salts per snapshot path in the fallback join: many stale runs of one feed republish the
# same snapshot, so its path is a hot key; each of its runs meets one of this many copies.
FALLBACK_SALTS = 16


def fallback_items(decisions: DataFrame, snapshots: DataFrame,
                   salts: int = FALLBACK_SALTS) -> DataFrame:
    """Items of the snapshots stale runs fall back to, re-keyed to each such run.

    A feed stuck on one snapshot sends all its stale runs to the same ``json_path``.
    The join is salted: each run takes a salt from a hash of its run_id and the
    (small) item rows of every used snapshot are copied once per salt, so the runs
    of one hot snapshot spread over ``salts`` tasks instead of one.
    """
    replaced = (decisions.where(F.col("source") == "snapshot")
                .select("feed_id", "run_id", "json_path",
                        F.pmod(F.xxhash64("run_id"), F.lit(salts)).alias("_salt")))
    used = snapshots.join(replaced.select("json_path").distinct(), "json_path", "left_semi")
    items = (snapshot_items(used, "json_path")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast(
                 "array<bigint>"))))
    return (items.join(replaced, ["json_path", "_salt"])
            .select("feed_id", "run_id", "seq", "title", "url", "snippet",
                    F.col("company").alias("entity"), parse_iso("first_seen").alias("first_seen"),
                    F.lit(True).alias("is_fallback")))


def build_feed(fresh_items: DataFrame, decisions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every run's published items: its own capped items, or its fallback snapshot's items.

    ``fresh_items`` are the capped items with ``first_seen`` stamped.
    """
    keep_own = decisions.where(F.col("source").isin("fresh", "partial")).select("run_id")
    fresh = (fresh_items.join(keep_own, "run_id", "left_semi")
             .withColumn("is_fallback", F.lit(False)))
    return (fresh.select(*FEED_COLUMNS)
            .unionByName(fallback_items(decisions, snapshots).select(*FEED_COLUMNS)))


# --- runs that build on each other --------------------------------------------------------

def replay_plan(runs: DataFrame, decisions: DataFrame, published: DataFrame) -> DataFrame:
    """``run_id``, ``feed_id`` and ``source_run`` of each run without a row in ``published``.

    ``source_run`` is the run whose rows it publishes: itself if it is fresh or its feed's
    first, else the last such run, or the last one published already, before it. The pointer
    is carried along each feed's runs in the order of their start, a day at a time.
    """
    rows = (runs.select("feed_id", "run_id", "started_at")
            .join(decisions.select("run_id", "stale"), "run_id", "left")
            .join(published.withColumn("_done", F.lit(True)), "run_id", "left"))
    order = [F.col("started_at"), F.col("run_id")]
    day = day_bucket(F.col("started_at"))
    ranked = rank_within(rows, ["feed_id"], order, day, "_nth")
    holds = F.col("_done").isNotNull() | ~F.coalesce("stale", F.lit(True)) | (F.col("_nth") == 1)
    return (last_seen_within(ranked, ["feed_id"], order, day, F.when(holds, F.col("run_id")), "source_run")
            .where("_done is null").select("feed_id", "run_id", "source_run"))


def repeat_rows(rows: DataFrame, repeated: DataFrame, salts: int = FALLBACK_SALTS) -> DataFrame:
    """The rows of each run's ``source_run`` as its own, numbered from 1 in their order.

    Each source's list (at most one run's items) is one row and is copied once per salt, so
    that the many runs repeating one source spread over as many tasks.
    """
    fields = [c for c in FEED_COLUMNS if c not in ("feed_id", "run_id", "seq", "is_fallback")]
    lists = (rows.groupBy(F.col("run_id").alias("source_run"))
             .agg(F.sort_array(F.collect_list(F.struct("seq", *fields))).alias("_rows"))
             .withColumn("_salt", F.explode(F.expr(f"sequence(0L, {salts - 1}L)"))))
    return (repeated.withColumn("_salt", F.pmod(F.xxhash64("run_id"), F.lit(salts)))
            .join(lists, ["source_run", "_salt"])
            .select("feed_id", "run_id", F.posexplode("_rows").alias("_place", "_row"))
            .select("feed_id", "run_id", (F.col("_place") + 1).cast("long").alias("seq"),
                    *(F.col(f"_row.{c}") for c in fields), F.lit(True).alias("is_fallback")))
