"""Streaming jobs: the curation and feed jobs over pages and replies that arrive late.

Each job reads a folder of Parquet files as a stream (``source``), processes
everything available and returns its final state, read from what it stored
under ``root``. Checkpoints live under ``root`` too, so calling a job again with
the same ``root`` resumes where it stopped, neither losing nor repeating rows.
In production, start the same queries without ``available_now`` to run them
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.feed_jobs import FeedContext
from feedloom.operators.feed import FEED_COLUMNS
from feedloom.schemas import SEARCH_PAGES
from feedloom.session import stage
from feedloom.streaming import pages as sp


def land_pages(spark: SparkSession, source: str, root: str, folder: str | None = None,
               files_per_batch: int | None = None) -> str:
    """Land the page stream as page keys and hits under ``<root>/rows``; returns the table.

    With ``folder`` (the tables holding the entity dictionary) hits are curated
    row by row as they arrive; without, every hit is kept. ``files_per_batch`` caps
    the files a micro-batch takes (all available ones when None).
    """
    stream = sp.read_page_stream(spark, source, files_per_batch)
    entities = FeedContext(spark, folder).entities if folder else None
    table = f"{root}/rows"
    sp.drain(sp.append_to_table(sp.landed_rows(stream, entities), table,
                                f"{root}/checkpoints/rows"))
    return table


def scan_page_stream(spark: SparkSession, source: str, root: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Hits of the streamed pages, re-landed copies dropped whichever arrived first."""
    table = land_pages(spark, source, root, files_per_batch=files_per_batch)
    return sp.scanned_hits(spark.read.parquet(table))


def curate_hit_stream(spark: SparkSession, source: str, folder: str, root: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Tagged hits of the streamed pages (allow-list, keywords, entity tag per row)."""
    table = land_pages(spark, source, root, folder, files_per_batch)
    return sp.curated_hits(spark.read.parquet(table))


def keep_partials(spark: SparkSession, source: str, folder: str, root: str, name: str, summarize,
                  files_per_batch: int | None) -> str:
    """Keep partial results of the tagged hits under ``<root>/<name>``; returns that table."""
    ctx = FeedContext(spark, folder)
    handler = sp.partials_updater(spark, lambda: ctx.t.runs, f"{root}/rows", f"{root}/{name}", summarize)
    rows = sp.landed_rows(sp.read_page_stream(spark, source, files_per_batch), ctx.entities)
    sp.drain(sp.for_each_batch(rows, handler, f"{root}/checkpoints/{name}"))
    return f"{root}/{name}"


def first_sighting_stream(spark: SparkSession, source: str, folder: str, root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """First sighting of every accepted URL per feed, over the streamed pages.

    A micro-batch costs what the run days hold that it touches; late first copies of a page
    correct what later ones gave.
    """
    return sp.read_first_sightings(spark, keep_partials(
        spark, source, folder, root, "sightings", sp.first_sightings, files_per_batch))


def hourly_entity_count_stream(spark: SparkSession, source: str, folder: str, root: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Tagged hits per entity and hour, rewriting the hours each micro-batch changes."""
    return sp.read_hourly_counts(spark, keep_partials(
        spark, source, folder, root, "hourly", sp.hourly_counts, files_per_batch))


def latest_reply_stream(spark: SparkSession, source: str, root: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Latest reply per run over streamed replies, repeated deliveries counted once."""
    stream = sp.read_reply_stream(spark, source, files_per_batch)
    table = f"{root}/replies"
    sp.drain(sp.append_to_table(stream, table, f"{root}/checkpoints/replies"))
    return sp.latest_reply_per_run(spark.read.parquet(table))


# --- the feed over a page stream ----------------------------------------------------------

def feed_updater(spark: SparkSession, folder: str, root: str):
    """A ``foreachBatch`` handler that lands pages and rebuilds the runs they touch.

    Batch ``b`` writes its pages under ``<root>/pages/batch=b``, then rebuilds the feed of
    every run that has a page in the batch or was never built (runs without pages get
    their fallback too) from all pages landed so far for those runs, reading only the run
    days involved. The rows go to ``<root>/feed/batch=b`` and the rebuilt runs to
    ``<root>/touched/batch=b``. A replayed batch rewrites its own folders only.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = FeedContext(spark, folder).t.runs
        landed = sp.land_by_day(spark, batch, runs, f"{root}/pages", batch_id)
        if batch_id > 0:
            mine = landed.where(F.col("batch") == batch_id).select("run_id")
            settled = (built_runs(spark, root).where(F.col("batch") < batch_id)
                       .join(mine, "run_id", "left_anti").select("run_id"))
            runs = runs.join(settled, "run_id", "left_anti")
        runs = stage(runs, "touched-runs")
        days = sp.days_of(runs.select(sp.run_day().alias("run_day")))
        rows = _feed_of(spark, folder, runs, landed.where(F.col("run_day").isin(days)))
        rows.write.mode("overwrite").parquet(f"{root}/feed/batch={batch_id}")
        # A row without a run marks the batch as done even if it touched no run.
        done = spark.createDataFrame([(None,)], "run_id string")
        (runs.select("run_id").unionByName(done)
         .write.mode("overwrite").parquet(f"{root}/touched/batch={batch_id}"))
    return handle


def _feed_of(spark: SparkSession, folder: str, runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Published rows of ``runs`` from their pages among ``landed``."""
    pages = landed.join(runs.select("run_id"), "run_id", "left_semi")
    return FeedContext(spark, folder, pages=pages.select(*SEARCH_PAGES.fieldNames()),
                       runs=runs).feed_rows


def built_runs(spark: SparkSession, root: str) -> DataFrame:
    """``run_id`` and ``batch`` of every time a run was built, and a null run for each batch."""
    return spark.read.schema("run_id string, batch long").parquet(f"{root}/touched")


def current_feed(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Each run's rows from the latest batch that rebuilt it.

    Runs added since the last batch are built from the pages that waited for them.
    """
    latest = built_runs(spark, root).groupBy("run_id").agg(F.max("batch").alias("batch"))
    stored = (spark.read.parquet(f"{root}/feed").join(latest, ["run_id", "batch"], "left_semi")
              .select(*FEED_COLUMNS))
    added = FeedContext(spark, folder).t.runs.join(latest, "run_id", "left_anti")
    if added.isEmpty():
        return stored
    last = built_runs(spark, root).agg(F.max("batch")).first()[0]
    landed = sp.rows_by_day(spark, f"{root}/pages", SEARCH_PAGES, last)
    return stored.unionByName(
        _feed_of(spark, folder, added, landed.where(F.col("run_day") == sp.NO_DAY)))


def build_feed_stream(spark: SparkSession, source: str, folder: str, root: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """The feed job over a page stream; once all pages arrived it equals the batch job."""
    stream = sp.read_page_stream(spark, source, files_per_batch)
    sp.drain(sp.for_each_batch(stream, feed_updater(spark, folder, root),
                               f"{root}/checkpoints/feed"))
    return current_feed(spark, folder, root)
