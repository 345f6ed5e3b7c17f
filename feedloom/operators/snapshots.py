"""Reading published snapshots and the manifest log.

A snapshot is one row per published file: its ``json_path`` key and the item
list in feed order. Items are exploded with their 1-based position as ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_FIELDS = ["title", "url", "snippet", "company", "first_seen"]


def snapshot_items(snapshots: DataFrame, *keys: str) -> DataFrame:
    """One row per stored item: ``keys``, ``seq`` (1-based position) and the item fields."""
    return (snapshots.select(*keys, F.posexplode("items").alias("pos", "it"))
            .select(*keys, (F.col("pos") + 1).cast("long").alias("seq"),
                    *[F.col("it." + f).alias(f) for f in ITEM_FIELDS]))


def latest_manifest(manifests: DataFrame) -> DataFrame:
    """Per feed, the manifest row with the greatest ``updated_at``, ties by greatest run_id.

    A grouped ``max`` over a struct: partial aggregation runs before the shuffle,
    so a feed that logs most of the publishes does not land whole in one task.
    """
    best = F.max(F.struct("updated_at", "run_id", "json_path", "count")).alias("m")
    return (manifests.groupBy("feed_id").agg(best)
            .select("feed_id", "m.run_id", "m.updated_at", "m.json_path", "m.count"))


def read_latest_snapshot(manifests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Items of each feed's latest snapshot, in stored order.

    No rows when the latest manifest has a null path or names no snapshot; an older
    manifest is never used instead.
    """
    latest = latest_manifest(manifests).where(F.col("json_path").isNotNull())
    chosen = snapshots.select("json_path", "items").join(latest.select("json_path", "feed_id"),
                                                          "json_path")
    return (snapshot_items(chosen, "feed_id", "json_path")
            .select("feed_id", "json_path", "seq", "title", "url", "snippet", "company",
                    "first_seen"))


def audit_snapshots(manifests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every distinct manifest row with whether its snapshot exists and its stored count."""
    sizes = snapshots.select("json_path", F.size("items").cast("long").alias("actual_count"))
    return (manifests.distinct()
            .join(sizes, "json_path", "left")
            .select("run_id", "feed_id", "updated_at", "json_path", "count",
                    F.col("actual_count").isNotNull().alias("exists"), "actual_count",
                    F.coalesce(F.col("actual_count") == F.col("count"), F.lit(False))
                    .alias("matches")))


def unnamed_snapshots(manifests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshots that no manifest row names (the side report of the audit)."""
    named = manifests.where(F.col("json_path").isNotNull()).select("json_path")
    return (snapshots.join(named, "json_path", "left_anti")
            .select("json_path", "feed_id", "run_id", "updated_at", "count",
                    F.size("items").cast("long").alias("actual_count")))


def current_manifest(manifests: DataFrame) -> DataFrame:
    """One row per feed: its latest publish. Same columns as the manifest log."""
    return latest_manifest(manifests).select("feed_id", "run_id", "updated_at", "json_path",
                                             "count")
