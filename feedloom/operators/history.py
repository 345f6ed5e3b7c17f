"""Compare builds of the feed, and keep the history of everything published.

The item history is a folder::

    <root>/items/batch=<id>/     items as published, one write for each addition
    <root>/sources/batch=<id>/   the snapshots and runs that the batch holds, written after it
    <root>/tagged/v=<n>/         all items with their entity and topics, by month

Items count once a row of ``sources`` names their batch. An addition that stopped half way is
therefore never read, and the next one brings its items again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import parse_iso
from feedloom.operators.publish import new_batch_id, read_or_none
from feedloom.operators.snapshots import snapshot_items

ITEMS = ("source string, feed_id string, run_id string, seq long, title string, url string, snippet string, "
         "first_seen timestamp, old_entity string")
HISTORY_COLUMNS = ["feed_id", "run_id", "seq", "title", "url", "snippet", "first_seen", "old_entity",
                   "entity", "topics"]
#: A date, a time and an offset.
FULL_TIME = r"^\s*\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?(:\d\d?(\.\d*)?)?\s*(Z|UTC|[+-]\d\d?(:?\d\d)?)\s*$"


def changed_items(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``run_id`` and ``url`` that only one build has: ``gained`` or ``lost``."""
    rest = ["feed_id", "seq", "title", "entity"]
    sides = [df.select("run_id", "url", F.struct(*rest).alias(name)) for df, name in ((old, "_old"), (new, "_new"))]
    only = F.coalesce("_old", "_new")
    return (sides[0].join(sides[1], ["run_id", "url"], "full")
            .where("_old is null or _new is null")
            .select(only["feed_id"].alias("feed_id"), "run_id", "url",
                    F.when(F.col("_old").isNull(), "gained").otherwise("lost").alias("change"),
                    *(only[c].alias(c) for c in rest[1:])))


def changed_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Runs whose rows differ in any column, with their urls ``added`` and ``removed``.

    ``count`` is the number of rows after the change. Nulls equal nulls.
    """
    rows = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    differing = (rows.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
                 .select("run_id").distinct())
    urls = (rows.groupBy("run_id", "url")
            .agg(F.min("_n").alias("_least"), F.max("_n").alias("_most"), F.count_if(F.col("_n") == 1).alias("_after")))
    only = F.col("url").isNotNull() & (F.col("_least") == F.col("_most"))
    return (urls.join(differing, "run_id", "left_semi").groupBy("run_id")
            .agg(F.count_if(only & (F.col("_most") == 1)).alias("added"),
                 F.count_if(only & (F.col("_most") == -1)).alias("removed"), F.sum("_after").alias("count")))


def old_items(snapshots: DataFrame) -> DataFrame:
    """Items of stored snapshots; a time without date, time of day and offset is null."""
    return (snapshot_items(snapshots, "json_path", "feed_id", "run_id")
            .select(F.col("json_path").alias("source"), "feed_id", "run_id", "seq", "title", "url", "snippet",
                    F.when(F.col("first_seen").rlike(FULL_TIME), parse_iso("first_seen")).alias("first_seen"),
                    F.col("company").alias("old_entity")))


def built_items(fresh_rows: DataFrame) -> DataFrame:
    """Items that runs fetched themselves."""
    return fresh_rows.select(F.col("run_id").alias("source"), "feed_id", "run_id", "seq", "title", "url", "snippet",
                             "first_seen", F.col("entity").alias("old_entity"))


def known_sources(spark: SparkSession, root: str) -> DataFrame:
    """``source`` of every snapshot and run in the history."""
    found = read_or_none(spark, f"{root}/sources", "source string, batch string")
    return spark.createDataFrame([], "source string") if found is None else found.select("source")


def add_items(spark: SparkSession, root: str, items: DataFrame, sources: DataFrame | None = None) -> None:
    """Add the items of snapshots or runs that the history lacks.

    ``sources`` names them all, those without items among them; by default the items do.
    """
    batch, known = new_batch_id(), known_sources(spark, root)
    items.join(known, "source", "left_anti").write.parquet(f"{root}/items/batch={batch}")
    named = spark.read.schema(ITEMS).parquet(f"{root}/items/batch={batch}") if sources is None else sources
    (named.select("source").distinct().join(known, "source", "left_anti")
     .write.parquet(f"{root}/sources/batch={batch}"))


def kept_items(spark: SparkSession, root: str) -> DataFrame:
    """All items of the history as they were published."""
    complete = spark.read.schema("source string, batch string").parquet(f"{root}/sources").select("batch").distinct()
    return (spark.read.schema(f"{ITEMS}, batch string").parquet(f"{root}/items")
            .join(complete, "batch", "left_semi").drop("batch"))


def write_tagged(items: DataFrame, root: str) -> DataFrame:
    """Write the tagged items as a new version, a folder for each month first seen, and read it."""
    path = f"{root}/tagged/v={new_batch_id()}"
    (items.select(*HISTORY_COLUMNS, F.date_format("first_seen", "yyyy-MM").alias("month"))
     .hint("rebalance", "month").write.partitionBy("month").parquet(path))
    return items.sparkSession.read.parquet(path).select(*HISTORY_COLUMNS)
