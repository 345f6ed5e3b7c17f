"""Publishing run results as snapshots and a manifest log, and merging catalogs.

A *feed store* is a folder every executor can reach, laid out as::

    <root>/snapshots/batch=<id>/   one row per snapshot: json_path, token, feed_id,
                                   run_id, updated_at (ISO text), count, items, and
                                   what the items' text form lacks: each one's place
                                   and time, and whether they are a fallback;
                                   owner: the job that wrote it
    <root>/manifests/batch=<id>/   one row per published run: run_id, feed_id,
                                   updated_at, json_path, count
    <root>/claims/n=<n>/           run_id, owner, claimed_at: the runs a job set out to publish

Each publish writes a new ``batch`` folder, first of snapshots and then, read back
from what was stored, of manifest rows. Nothing is ever overwritten, so a reader
of an older snapshot is never disturbed, and a snapshot only counts as published
once a manifest row names it: a job stopped between the two writes leaves a
snapshot batch no manifest names, which readers never see. A job started again
under the same ``owner`` name resumes such a batch by committing its manifest rows
instead of writing the snapshots again, and skips runs that already have a manifest
row, so every run gets exactly one snapshot and one manifest row.

Jobs that overlap in time share the runs by claims. A claim is written aside and then
renamed to the next free number, so every claim with a smaller number is complete and
in view; a run belongs to the first job that claimed it. Renaming must fail where the
target exists, as it does on HDFS. Claims of a job that stopped for good lapse after a day.

A snapshot row holds the whole item list of one run, built with one grouped
``collect_list`` per run; a run's list is bounded by its cap (or by the size of
the snapshot it fell back to), so no group grows with the data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedloom.functions.text import iso_utc
from feedloom.operators.snapshots import current_manifest
from feedloom.schemas import MANIFESTS, SNAPSHOTS
from feedloom.session import stage

PLACES = ArrayType(StructType([StructField("seq", LongType()),
                               StructField("first_seen", TimestampType())]))
STORE_SNAPSHOTS = StructType(
    [*SNAPSHOTS.fields[:1], StructField("token", StringType()), *SNAPSHOTS.fields[1:],
     StructField("places", PLACES), StructField("is_fallback", BooleanType()),
     StructField("owner", StringType()), StructField("batch", StringType())])
STORE_MANIFESTS = StructType([*MANIFESTS.fields, StructField("batch", StringType())])
CLAIMS = "run_id string, owner string, claimed_at timestamp, n int"
#: After this time another job may take over the runs that a job claimed but never published.
CLAIM_HOURS = 24
MANIFEST_COLUMNS = ["run_id", "feed_id", "updated_at", "json_path", "count"]


def snapshot_token(day: Column, salt: Column, run_id: Column) -> Column:
    """First 16 hex digits of SHA-256 over ``<day>::<salt>``; a null or empty salt uses run_id."""
    key = F.when(F.coalesce(salt, F.lit("")) == F.lit(""), run_id).otherwise(salt)
    return F.substring(F.sha2(F.concat(day, F.lit("::"), key), 256), 1, 16)


def snapshot_path(feed_id: Column, token: Column, run_id: Column) -> Column:
    """``<feed_id>/data/<token>/<run_id>/<token>.json``: same-day runs of a salt share
    the token but never the path."""
    return F.concat_ws("/", feed_id, F.lit("data"), token, run_id,
                       F.concat(token, F.lit(".json")))


def new_batch_id() -> str:
    """A unique batch name that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def publish_time() -> dt.datetime:
    """Now, in UTC, to the whole second."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def read_or_none(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row of the store, published or not (empty when none)."""
    df = read_or_none(spark, f"{root}/snapshots", STORE_SNAPSHOTS)
    return df if df is not None else spark.createDataFrame([], STORE_SNAPSHOTS)


def stored_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest row of the store (empty when none)."""
    df = read_or_none(spark, f"{root}/manifests", STORE_MANIFESTS)
    return df if df is not None else spark.createDataFrame([], STORE_MANIFESTS)


def published_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots some manifest row names: the ones readers may use."""
    named = stored_manifests(spark, root).select("json_path")
    return stored_snapshots(spark, root).join(named, "json_path", "left_semi")


def published_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows each run published, as ``build_feed`` gives them; its latest publish counts."""
    current = (stored_manifests(spark, root).groupBy("run_id")
               .agg(F.max(F.struct("updated_at", "batch", "json_path"))["json_path"].alias("json_path")))
    return snapshot_feed_rows(stored_snapshots(spark, root)
                              .join(current.select("json_path"), "json_path", "left_semi"))


def snapshot_feed_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of the feed from stored snapshots."""
    return (snapshots.select("feed_id", "run_id", "is_fallback",
                             F.explode(F.arrays_zip("items", "places")).alias("x"))
            .select("feed_id", "run_id", "x.places.seq", "x.items.title", "x.items.url",
                    "x.items.snippet", F.col("x.items.company").alias("entity"),
                    "x.places.first_seen", "is_fallback"))


def snapshot_rows(feed_rows: DataFrame, runs: DataFrame, feeds: DataFrame,
                  published_at: dt.datetime, revision: str | None = None) -> DataFrame:
    """One snapshot row per run of ``runs``, empty lists included.

    ``feed_rows`` are the runs' published items (``build_feed``). Items are stored in
    ``seq`` order with ``entity`` as ``company`` and ``first_seen`` as ISO text;
    ``updated_at`` is ``published_at`` but never before the run started; a column of that
    name in ``runs`` goes first. A ``revision`` keeps a run's new snapshot apart from its
    former one.
    """
    item = F.struct(F.col("seq"), F.col("title"), F.col("url"), F.col("snippet"),
                    F.col("entity").alias("company"), iso_utc("first_seen").alias("first_seen"))
    entry = F.struct("seq", item.alias("item"), F.struct("seq", "first_seen").alias("place"))
    lists = (feed_rows.groupBy("run_id")
             .agg(F.sort_array(F.collect_list(entry)).alias("_rows"),
                  F.max("is_fallback").alias("is_fallback"))
             .select("run_id", "is_fallback", F.col("_rows.place").alias("places"),
                     F.transform("_rows.item", lambda x: x.dropFields("seq")).alias("items")))
    started = F.timestamp_seconds(F.ceil(F.unix_micros("started_at") / F.lit(1_000_000)))
    updated = F.greatest(F.lit(published_at).cast("timestamp"), started)
    if "updated_at" in runs.columns:
        updated = F.coalesce("updated_at", updated)
    token = snapshot_token(F.date_format("started_at", "yyyy-MM-dd"), F.col("salt"),
                           F.col("run_id"))
    empty = F.array().cast(SNAPSHOTS["items"].dataType)
    folder = F.col("run_id") if revision is None else F.concat("run_id", F.lit(f"/{revision}"))
    return (runs.join(feeds.select("feed_id", "salt"), "feed_id", "left")
            .join(lists, "run_id", "left")
            .withColumn("token", token)
            .select(snapshot_path(F.col("feed_id"), F.col("token"), folder).alias("json_path"),
                    "token", "feed_id", "run_id", iso_utc(updated).alias("updated_at"),
                    F.size(F.coalesce("items", empty)).cast("long").alias("count"),
                    F.coalesce("items", empty).alias("items"),
                    F.coalesce("places", F.array().cast(PLACES)).alias("places"),
                    F.coalesce("is_fallback", F.lit(False)).alias("is_fallback")))


def write_snapshots(feed_rows: DataFrame, runs: DataFrame, feeds: DataFrame, root: str,
                    batch: str | None = None, revised: bool = False,
                    owner: str | None = None) -> str:
    """Write one snapshot row per run of ``runs`` as a new batch; returns the batch id.

    Only the snapshots are written: they stay invisible until
    :func:`commit_manifest` logs them.
    """
    batch = batch or new_batch_id()
    rows = snapshot_rows(feed_rows, runs, feeds, publish_time(), batch if revised else None)
    (rows.withColumn("owner", F.lit(owner).cast("string"))
     .write.parquet(f"{root}/snapshots/batch={batch}"))
    return batch


def commit_manifest(spark: SparkSession, root: str, batch: str) -> None:
    """Append the manifest rows of a stored snapshot batch, read back from the store.

    The batch's manifest folder is only visible once Spark commits the write; a
    commit that stopped half way left nothing readers see, and is replaced.
    """
    snaps = read_or_none(spark, f"{root}/snapshots/batch={batch}", STORE_SNAPSHOTS)
    if snaps is None:
        return
    (snaps.select("run_id", "feed_id", F.to_timestamp("updated_at").alias("updated_at"),
                  "json_path", "count")
     .write.mode("overwrite").parquet(f"{root}/manifests/batch={batch}"))


def unlogged_batches(spark: SparkSession, root: str, owner: str) -> list[str]:
    """The owner's snapshot batches without manifest rows: it stopped between the two writes.

    Only the distinct batch names (a few per job) reach the driver.
    """
    logged = stored_manifests(spark, root).select("batch").distinct()
    pending = (stored_snapshots(spark, root).where(F.col("owner") == owner).select("batch").distinct()
               .join(logged, "batch", "left_anti"))
    return sorted(r["batch"] for r in pending.collect())


def rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; False, and no change, where ``target`` exists."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    old.getFileSystem(conf).mkdirs(new.getParent())
    files = hadoop.FileContext.getFileContext(old.getFileSystem(conf).getUri(), conf)
    never_replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        files.rename(old, new, never_replace)
    except Py4JJavaError as error:
        if files.util().exists(new) and files.util().exists(old):
            return False
        raise error
    return True


def claim_runs(spark: SparkSession, root: str, runs: DataFrame, owner: str,
               claim_hours: int = CLAIM_HOURS) -> DataFrame:
    """The runs that ``owner`` is to publish: unpublished ones that no other job claimed before.

    First finishes what ``owner`` left between its two writes. Claims of other jobs count for
    ``claim_hours``.
    """
    for batch in unlogged_batches(spark, root, owner):
        commit_manifest(spark, root, batch)
    todo = runs.join(stored_manifests(spark, root).select("run_id"), "run_id", "left_anti")
    aside = f"{root}/claiming/{new_batch_id()}"
    (todo.select("run_id", F.lit(owner).alias("owner"), F.current_timestamp().alias("claimed_at"))
     .write.parquet(aside))
    claims = read_or_none(spark, f"{root}/claims", CLAIMS)
    last = None if claims is None else claims.agg(F.max("n")).first()[0]
    number = 0 if last is None else last + 1
    while not rename_new(spark, aside, f"{root}/claims/n={number}"):
        number += 1
    lapsed = F.current_timestamp() - F.make_dt_interval(hours=F.lit(claim_hours))
    first = (spark.read.schema(CLAIMS).parquet(f"{root}/claims")
             .where((F.col("n") <= number) & ((F.col("owner") == owner) | (F.col("claimed_at") > lapsed)))
             .groupBy("run_id").agg(F.min_by("owner", "n").alias("owner")).where(F.col("owner") == owner))
    return stage(todo.join(first, "run_id", "left_semi"), "claimed-runs")


def publish_claimed(spark: SparkSession, feed_rows: DataFrame, runs: DataFrame, feeds: DataFrame,
                    root: str, owner: str) -> None:
    """Publish the ``runs`` that :func:`claim_runs` gave to ``owner``: snapshots, then manifest rows."""
    rows = feed_rows.join(runs.select("run_id"), "run_id", "left_semi")
    commit_manifest(spark, root, write_snapshots(rows, runs, feeds, root, owner=owner))


def publish(spark: SparkSession, feed_rows: DataFrame, runs: DataFrame, feeds: DataFrame,
            root: str, owner: str | None = None) -> DataFrame:
    """Publish every run of ``runs`` once: snapshot first, manifest row after.

    Runs that have a manifest row or belong to another job are skipped. ``owner`` names the
    job: started again under its name it goes on where it stopped. Without a name it is a
    job of its own. Returns the store's manifest rows.
    """
    owner = owner or new_batch_id()
    publish_claimed(spark, feed_rows, claim_runs(spark, root, runs, owner), feeds, root, owner)
    return stored_manifests(spark, root).select(*MANIFEST_COLUMNS)


def republish(spark: SparkSession, feed_rows: DataFrame, runs: DataFrame, feeds: DataFrame,
              root: str) -> None:
    """Publish runs again: a new snapshot and then a new manifest row for each.

    Former snapshots and all other runs' rows stay. ``runs`` may give each run's
    ``updated_at``, so that an old run does not become its feed's latest publish.
    """
    commit_manifest(spark, root, write_snapshots(feed_rows, runs, feeds, root, revised=True))


# --- current manifest ---------------------------------------------------------------------

def merge_current_manifest(current: DataFrame, log_batch: DataFrame) -> DataFrame:
    """Merge manifest rows into a current table (one row per feed). Idempotent and
    order-free: the result is the latest row per feed, by ``(updated_at, run_id)``, of
    everything merged so far; a grouped ``max`` over a struct, combined map-side."""
    cols = ["feed_id", "run_id", "updated_at", "json_path", "count"]
    return current_manifest(current.select(*cols).unionByName(log_batch.select(*cols)))


def _versions(df: DataFrame | None) -> list[str]:
    return [] if df is None else sorted(r["v"] for r in df.select("v").distinct().collect())


def upsert_table(spark: SparkSession, root: str, schema: StructType, merge) -> DataFrame:
    """Write ``merge(current)`` as a new version of the table under ``root`` and read it back.

    Versions are folders ``v=<n>``; the newest complete one is current, and older
    ones are left for readers that still hold them.
    """
    tables = read_or_none(spark, root, StructType([*schema.fields, StructField("v", StringType())]))
    versions = _versions(tables)
    if versions:
        base = tables.where(F.col("v") == F.lit(versions[-1])).drop("v")
        nxt = f"{int(versions[-1]) + 1:08d}"
    else:
        base, nxt = spark.createDataFrame([], schema), f"{0:08d}"
    merge(base).write.mode("overwrite").parquet(f"{root}/v={nxt}")
    return spark.read.schema(schema).parquet(f"{root}/v={nxt}")


# --- URL catalog --------------------------------------------------------------------------

URL_CATALOG = StructType([
    StructField("feed_id", StringType()), StructField("url", StringType()),
    StructField("first", StructType([StructField("first_seen", MANIFESTS["updated_at"].dataType),
                                     StructField("run_id", StringType())])),
    StructField("last", StructType([StructField("first_seen", MANIFESTS["updated_at"].dataType),
                                    StructField("run_id", StringType())])),
    StructField("n_runs", MANIFESTS["count"].dataType),
])


def url_sightings(fresh_rows: DataFrame) -> DataFrame:
    """Per ``(feed_id, url)`` of fresh rows: first and last ``(first_seen, run_id)`` and runs."""
    seen = F.struct("first_seen", "run_id")
    return (fresh_rows.groupBy("feed_id", "url")
            .agg(F.min(seen).alias("first"), F.max(seen).alias("last"),
                 F.count_distinct("run_id").alias("n_runs")))


def combine_sightings(parts: DataFrame) -> DataFrame:
    """Fold sighting rows of disjoint sets of runs into one row per ``(feed_id, url)``.

    Associative: first is the smallest first, last the greatest last, and run counts
    add up because every run is folded in once.
    """
    return (parts.groupBy("feed_id", "url")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("n_runs").cast("long").alias("n_runs")))


def catalog_view(catalog: DataFrame) -> DataFrame:
    """The catalog with its first and last sightings as plain columns."""
    return catalog.select("feed_id", "url", F.col("first.run_id").alias("first_run_id"),
                          F.col("first.first_seen").alias("first_seen"),
                          F.col("last.run_id").alias("last_run_id"),
                          F.col("last.first_seen").alias("last_seen"), "n_runs")


MERGE = StructField("m", StringType())
RUN_IDS = StructType([StructField("run_id", StringType()), MERGE])
COMMITS = StructType([StructField("n_runs", MANIFESTS["count"].dataType), MERGE])


def _merge_name(n: int) -> str:
    return f"{n:010d}"


def committed_merges(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete merges of the URL history, oldest first (one row each)."""
    commits = read_or_none(spark, f"{root}/commits", COMMITS)
    return [] if commits is None else sorted(r["m"] for r in commits.select("m").collect())


def url_catalog(spark: SparkSession, root: str, merges: list[str] | None = None) -> DataFrame:
    """The URL catalog as of the committed merges: the newest compaction plus later deltas."""
    merges = committed_merges(spark, root) if merges is None else merges
    if not merges:
        return spark.createDataFrame([], URL_CATALOG)
    last = merges[-1]
    bases = read_or_none(spark, f"{root}/base", StructType([*URL_CATALOG.fields, MERGE]))
    compacted = [] if bases is None else sorted(
        r["m"] for r in bases.select("m").distinct().collect() if r["m"] <= last)
    since = compacted[-1] if compacted else ""
    deltas = (read_or_none(spark, f"{root}/delta", StructType([*URL_CATALOG.fields, MERGE]))
              .where((F.col("m") > F.lit(since)) & F.col("m").isin(merges)).drop("m"))
    if compacted:
        deltas = bases.where(F.col("m") == F.lit(since)).drop("m").unionByName(deltas)
    return combine_sightings(deltas)


def merge_url_history(spark: SparkSession, root: str, fresh_rows: DataFrame,
                      compact_every: int = 16) -> DataFrame:
    """Fold fresh rows into the per-feed URL catalog under ``root``; idempotent per run.

    A merge writes only what is new, so its cost follows the runs it folds in, not
    the catalog: the runs' sightings (``<root>/delta/m=n``), the runs themselves
    (``<root>/ledger/m=n``), then one commit row (``<root>/commits/m=n``). Rows of
    runs already in a committed ledger are ignored; a merge stopped before its
    commit row is invisible and is redone under the same number. Every
    ``compact_every`` merges the catalog is written whole (``<root>/base/m=n``) so
    readers fold few deltas. Returns the catalog after the merge.
    """
    merges = committed_merges(spark, root)
    if merges:
        ledger = (read_or_none(spark, f"{root}/ledger", RUN_IDS)
                  .where(F.col("m").isin(merges)).select("run_id"))
        rows = fresh_rows.join(ledger, "run_id", "left_anti")
    else:
        rows = fresh_rows
    name = _merge_name(int(merges[-1]) + 1 if merges else 0)
    rows.select("run_id").distinct().write.mode("overwrite").parquet(f"{root}/ledger/m={name}")
    merged_runs = spark.read.parquet(f"{root}/ledger/m={name}")
    (url_sightings(rows.join(merged_runs, "run_id", "left_semi"))
     .write.mode("overwrite").parquet(f"{root}/delta/m={name}"))
    (spark.createDataFrame([(merged_runs.count(),)], "n_runs long")
     .write.mode("overwrite").parquet(f"{root}/commits/m={name}"))
    merges.append(name)
    if len(merges) % compact_every == 0:
        url_catalog(spark, root, merges).write.mode("overwrite").parquet(f"{root}/base/m={name}")
    return catalog_view(url_catalog(spark, root, merges))
