"""Looking after what feeds have published: archiving, compaction and taking posts down.

Each job reads the manifest log and the snapshots, of the feed tables or of a feed store, and
writes a new store of the same layout (see :mod:`feedloom.operators.publish`). The former one
stays as it is for readers that still hold it, until you delete it. Run these jobs between
publishes: what a running job adds to the former store is not carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import parse_iso
from feedloom.operators.history import FULL_TIME
from feedloom.operators.publish import MANIFEST_COLUMNS, new_batch_id
from feedloom.operators.snapshots import latest_manifest

DAY_MICROS = 86_400 * 1_000_000


def write_batches(rows: DataFrame, path: str) -> DataFrame:
    """Write rows into a folder for each ``batch`` and read them back."""
    rows.hint("rebalance", "batch").write.partitionBy("batch").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def snapshot_status(manifests: DataFrame, snapshots: DataFrame, keep_days: int = 30) -> DataFrame:
    """The snapshots with ``last_named``, the last publish that names each, and their ``status``.

    ``current``: a feed shows it. ``recent``: named in the ``keep_days`` before the newest publish.
    ``expired``: named before that. ``orphan``: never named and over a day older than the newest
    publish. ``unfinished``: all others, whose publish may still be going on.
    """
    newest = manifests.agg(F.unix_micros(F.max("updated_at"))).first()[0]
    shown = latest_manifest(manifests).select("json_path").distinct().withColumn("_shown", F.lit(True))
    named = (manifests.where("json_path is not null").groupBy("json_path")
             .agg(F.max("updated_at").alias("last_named")).withColumn("_named", F.lit(True))
             .join(shown, "json_path", "left"))
    written = F.when(F.col("updated_at").rlike(FULL_TIME), parse_iso("updated_at"))

    def since(days: int) -> Column:
        return F.lit(newest).cast("long") - F.lit(days * DAY_MICROS)

    status = (F.when(F.col("_shown"), "current")
              .when(F.unix_micros("last_named") >= since(keep_days), "recent")
              .when(F.col("_named"), "expired")
              .when(F.unix_micros(written) < since(1), "orphan")
              .otherwise("unfinished"))
    return (snapshots.join(named, "json_path", "left").withColumn("status", status)
            .select(*snapshots.columns, "last_named", "status"))


def tidy_store(manifests: DataFrame, snapshots: DataFrame, out: str, keep_days: int = 30) -> DataFrame:
    """Write a store at ``out`` without the snapshots that no feed needs, and with a compact log.

    Expired and orphan snapshots go to ``<out>/archive`` with their items. The log has each
    publish once, in one batch. Unfinished publishes keep their own batch, so that the job that
    began them can go on. Returns every snapshot with its status.
    """
    batch = new_batch_id()
    judged = snapshot_status(manifests, snapshots, keep_days)
    own = F.col("batch") if "batch" in snapshots.columns else F.lit(batch)
    leaves = F.col("status").isin("expired", "orphan")
    judged.where(leaves).write.parquet(f"{out}/archive")
    in_batch = F.when(F.col("status") == "unfinished", own).otherwise(batch)
    write_batches(judged.where(~leaves).withColumn("batch", in_batch).drop("last_named", "status"),
                  f"{out}/snapshots")
    write_batches(manifests.select(*MANIFEST_COLUMNS).distinct().withColumn("batch", F.lit(batch)),
                  f"{out}/manifests")
    return judged.select("feed_id", "json_path", "last_named", "status")


def link_key(url: Column) -> Column:
    """What all forms of a post's link share: no case, scheme, query, fragment or last slashes.

    Null if nothing is left.
    """
    bare = F.regexp_replace(F.regexp_replace(F.lower(url), r"^https?://", ""), r"(?s)[?#].*", "")
    return F.nullif(F.rtrim(bare, F.lit("/")), F.lit(""))


def take_down(links: DataFrame, manifests: DataFrame, snapshots: DataFrame, out: str) -> DataFrame:
    """Write a store at ``out`` without the posts that the ``url`` column of ``links`` names.

    Counts of the snapshots that lose items, and of the manifest rows that name them, are
    corrected; all else stays. Returns each such snapshot with the items ``removed`` and left
    (``count``). Delete the former store afterwards: it still holds the posts.
    """
    batch = new_batch_id()
    wanted = links.select(link_key(F.col("url")).alias("_key")).where("_key is not null").distinct()
    found = (snapshots.select(F.col("json_path").alias("_path"), F.explode("items.url").alias("_url"))
             .withColumn("_key", link_key(F.col("_url"))).join(wanted, "_key", "left_semi")
             .groupBy("_path").agg(F.collect_set("_key").alias("_gone")))

    def stays(item: Column) -> Column:
        return ~F.coalesce(F.array_contains("_gone", link_key(item["url"])), F.lit(False))

    lost = F.col("_gone").isNotNull()
    changes = {"_before": F.size("items"), "items": F.when(lost, F.filter("items", stays)).otherwise(F.col("items"))}
    if "places" in snapshots.columns:
        changes["places"] = F.when(lost, F.filter("places", lambda _, i: stays(F.get("items", i)))).otherwise(
            F.col("places"))
    cleaned = (snapshots.join(found, F.col("json_path").eqNullSafe(F.col("_path")), "left")
               .withColumns(changes)
               .withColumn("count", F.when(lost, F.size("items").cast("long")).otherwise(F.col("count")))
               .withColumn("removed", F.when(lost, F.col("_before") - F.size("items")).cast("long")))
    if "batch" not in snapshots.columns:
        cleaned, manifests = (df.withColumn("batch", F.lit(batch)) for df in (cleaned, manifests))
    stored = write_batches(cleaned.drop("_path", "_gone", "_before"), f"{out}/snapshots")
    changed = stored.where("removed > 0").select("feed_id", "json_path", "removed", "count")
    counts = changed.groupBy("json_path").agg(F.max("count").alias("_count"))
    write_batches(manifests.join(counts, "json_path", "left")
                  .withColumn("count", F.coalesce("_count", "count")).select(*MANIFEST_COLUMNS, "batch"),
                  f"{out}/manifests")
    return changed
