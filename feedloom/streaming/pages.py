"""Curation over search pages that arrive as a stream.

Pages land in any order, some days late, and a page may land twice (a later
copy with a larger ``page_id``); the copy with the smallest ``page_id`` of a
``(run_id, start)`` is the one that counts, even when it arrives last. That
makes the result of one row depend on rows that may not have arrived yet, so
the jobs here split the work in two:

* a **stateless landing query** per stream: every page is exploded and its hits
  run through the per-row rules (allow-list, keywords, entity tag) as they
  arrive, and the rows are appended, exactly once, to a Parquet table through
  Spark's file sink and its checkpoint. A key row with no hit is kept for every
  page, so a first copy without items still hides a later copy's hits;
* a **final view** over that table, which keeps the rows of first copies only
  and aggregates. It is a plain batch plan (grouped ``min`` over page keys,
  semi-join on ``page_id``, partial aggregation), so it costs one scan of the
  landed rows, never a pass per micro-batch.

Jobs whose result is revised by late pages (hourly counts, first sightings, the feed itself)
use ``foreachBatch``: each micro-batch writes its rows into folders named after
its batch id and their run days (rewritten as a whole if the batch is replayed
after a failure) and then recomputes only the run days the batch touched,
reading only those days' folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedloom.functions.dictionaries import Entry
from feedloom.operators import curate
from feedloom.rules import FeedRules
from feedloom.schemas import MODEL_REPLIES, SEARCH_PAGES

PAGE_KEY = "page"
HIT = "hit"


# --- sources and sinks --------------------------------------------------------------------

def read_page_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                     ) -> DataFrame:
    """Landed pages under ``path`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SEARCH_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_reply_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                      ) -> DataFrame:
    """Model replies under ``path`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(MODEL_REPLIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def drain(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed its input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_to_table(stream: DataFrame, table: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once (file sink plus checkpoint)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch, restartable from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- per-row landing ------------------------------------------------------------------------

def landed_rows(pages: DataFrame, entities: list[Entry] | None = None,
                rules: FeedRules | None = None) -> DataFrame:
    """Per page: one key row (``kind = 'page'``) and its hits (``kind = 'hit'``).

    With ``entities`` the hits go through the allow-list, keyword filter and entity
    tag, row by row; without, every hit is kept. Works on a stream or a table.
    Pages are spread over all cores before their hits are matched: a micro-batch may hold
    few files, or one large file among small ones.
    """
    keys = pages.select(
        F.lit(PAGE_KEY).alias("kind"), "feed_id", "run_id", "page_id", "start", "fetched_at",
        F.lit(None).cast("long").alias("seq"), *[F.lit(None).cast("string").alias(c)
                                                 for c in ("link", "title", "snippet", "entity")])
    if entities is not None:
        hits = curate.curate_hits(_hits_with_time(spread_pages(pages)), entities, rules or FeedRules())
    else:
        hits = _hits_with_time(pages).withColumn("entity", F.lit(None).cast("string"))
    return keys.unionByName(
        hits.select(F.lit(HIT).alias("kind"), "feed_id", "run_id", "page_id", "start",
                    "fetched_at", "seq", "link", "title", "snippet", "entity"))


def spread_pages(pages: DataFrame) -> DataFrame:
    """The pages that have items, dealt evenly to a few tasks for each core.

    They are dealt by a hash of their keys, so a task run again gets the same pages.
    """
    tasks = pages.sparkSession.sparkContext.defaultParallelism * 3
    return pages.where(F.size("items") > 0).repartition(tasks, "page_id", "run_id", "start")


def _hits_with_time(pages: DataFrame) -> DataFrame:
    """Hits of every page (as :func:`curate.explode_hits`) with the page's ``fetched_at``."""
    return (pages
            .select("feed_id", "run_id", "page_id", "start", "fetched_at",
                    F.posexplode("items").alias("pos", "hit"))
            .select("feed_id", "run_id", "page_id", "start", "fetched_at",
                    (F.col("start").cast("long") + F.col("pos")).alias("seq"),
                    F.coalesce(F.col("hit.link"), F.lit("")).alias("link"),
                    F.coalesce(F.col("hit.title"), F.lit("")).alias("title"),
                    F.coalesce(F.col("hit.snippet"), F.lit("")).alias("snippet")))


def first_copy_hits(rows: DataFrame) -> DataFrame:
    """Hit rows of the first copy of every ``(run_id, start)`` among the landed rows."""
    first = (rows.where(F.col("kind") == PAGE_KEY)
             .groupBy("run_id", "start").agg(F.min("page_id").alias("page_id"))
             .select("page_id"))
    return rows.where(F.col("kind") == HIT).join(first, "page_id", "left_semi")


# --- final views ----------------------------------------------------------------------------

def scanned_hits(rows: DataFrame) -> DataFrame:
    """The hits of :func:`curate.scan_search_pages`, from landed rows."""
    return first_copy_hits(rows).select(*curate.HIT_COLUMNS)


def curated_hits(rows: DataFrame) -> DataFrame:
    """Tagged hits (see :func:`curate.curate_hits`) of first page copies, from curated landed rows."""
    return first_copy_hits(rows).select(*curate.TAGGED_COLUMNS)


# --- counts and first sightings kept up to date --------------------------------------------

#: Day of rows whose run isn't known yet, and of runs without a start time.
NO_DAY, UNDATED = "none", "undated"


def run_day() -> Column:
    """The UTC start date of a run, as text."""
    return F.coalesce(F.date_format("started_at", "yyyy-MM-dd"), F.lit(UNDATED))


def land_by_day(spark: SparkSession, batch: DataFrame, runs: DataFrame, table: str,
                batch_id: int) -> DataFrame:
    """File a micro-batch's rows under their run days; returns all rows landed so far.

    Rows that arrive before their run's own row wait under ``NO_DAY``. Every batch takes
    up those the last one left waiting, and files them under their day once it is known.
    A batch replayed after a failure rewrites its own folder and nothing else. A day's rows are
    gathered first: else every task would write a file for every day.
    """
    if batch_id > 0:
        waiting = rows_by_day(spark, table, batch.schema, batch_id - 1).where(
            F.col("run_day") == NO_DAY)
        batch = batch.unionByName(waiting.select(batch.columns))
    days = runs.groupBy("run_id").agg(F.min(run_day()).alias("run_day"))
    (batch.join(days, "run_id", "left").withColumn("run_day", F.coalesce("run_day", F.lit(NO_DAY)))
     .hint("rebalance", "run_day")
     .write.mode("overwrite").partitionBy("run_day").parquet(f"{table}/batch={batch_id}"))
    return rows_by_day(spark, table, batch.schema, batch_id)


def rows_by_day(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows of :func:`land_by_day` after ``batch_id``, with their ``run_day`` and ``batch``."""
    keys = [StructField("batch", LongType()), StructField("run_day", StringType())]
    return (spark.read.schema(StructType([*schema.fields, *keys])).parquet(table)
            .where((F.col("batch") == batch_id)
                   | (F.col("batch") < batch_id) & (F.col("run_day") != NO_DAY)))


def days_of(df: DataFrame) -> list[str]:
    """Distinct ``run_day`` values of ``df`` (at most one per calendar day of runs)."""
    return sorted(r["run_day"] for r in df.select("run_day").distinct().collect())


def partials_updater(spark: SparkSession, read_runs: Callable[[], DataFrame], rows_table: str,
                     partials_table: str, summarize: Callable[[DataFrame], DataFrame]
                     ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that lands curated rows and refreshes partial results.

    Every landed row carries the start day of its run, and all copies of a page share their
    run, so a page landing late can only change results of its own run day. ``read_runs`` reads
    the runs known by now. The handler writes the batch's rows under their run days, then
    summarizes each run day the batch touched, from the rows of those days only, and replaces
    those days' partial results. ``summarize`` groups hits by ``run_day`` and its own keys and
    counts them as ``n``; a reader folds the partial results of all run days.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = land_by_day(spark, batch, read_runs(), rows_table, batch_id)
        # Rows may have left the waiting ones, so their results are replaced each time.
        touched = sorted({NO_DAY, *days_of(rows.where(F.col("batch") == batch_id))})
        scoped = rows.where(F.col("run_day").isin(touched))
        # A zero row per touched day replaces a day whose hits all turned out hidden.
        zeros = spark.createDataFrame([(d, 0) for d in touched], "run_day string, n long")
        (summarize(first_copy_hits(scoped)).unionByName(zeros, allowMissingColumns=True)
         .hint("rebalance", "run_day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_day").parquet(partials_table))
    return handle


def hourly_counts(hits: DataFrame) -> DataFrame:
    """Tagged hits per run day, entity and UTC hour of their page's ``fetched_at``."""
    return (hits.groupBy("run_day", "entity", F.date_trunc("hour", "fetched_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def read_hourly_counts(spark: SparkSession, partials_table: str) -> DataFrame:
    """The hourly counts: ``entity, hour, n`` summed over the run days' partial counts."""
    return (spark.read.parquet(partials_table).where(F.col("n") > 0)
            .groupBy("entity", "hour").agg(F.sum("n").cast("long").alias("n")))


def first_sightings(hits: DataFrame) -> DataFrame:
    """Per run day, feed and link of tagged hits: the earliest sighting and all sightings.

    Earliest is by ``fetched_at``, then ``run_id``, then ``seq``.
    """
    return (hits.groupBy("run_day", "feed_id", "link")
            .agg(F.min(F.struct("fetched_at", "run_id", "seq", "entity")).alias("first"),
                 F.count(F.lit(1)).alias("n")))


def read_first_sightings(spark: SparkSession, partials_table: str) -> DataFrame:
    """Each feed's first sighting of every link, folded over the run days' partial results."""
    return (spark.read.parquet(partials_table).where(F.col("n") > 0)
            .groupBy("feed_id", "link")
            .agg(F.min("first").alias("f"), F.sum("n").cast("long").alias("n_sightings"))
            .select("feed_id", "link", "f.run_id", "f.seq", "f.fetched_at", "f.entity", "n_sightings"))


# --- model replies ------------------------------------------------------------------------

def latest_reply_per_run(replies: DataFrame) -> DataFrame:
    """Per run: the reply with the greatest ``(received_at, reply_id)`` and the reply count.

    Repeated deliveries of a reply count once.
    """
    best = F.max(F.struct("received_at", "reply_id", "text", "feed_id")).alias("r")
    return (replies.groupBy("run_id")
            .agg(best, F.count_distinct("reply_id").alias("n_replies"))
            .select("run_id", "r.feed_id", "r.reply_id", "r.received_at", "r.text",
                    "n_replies"))
