"""Import snapshots kept as JSON files, one file each, into a snapshots table.

A file lies at ``<source>/<feed_id>/data/<token>/<token>.json`` and holds one JSON object, as a
rule over several lines. Its place below ``source`` becomes ``json_path``. Both outcomes are
written in one pass::

    <out>/imported/batch=<id>/status=ok/           rows of the snapshots table
    <out>/imported/batch=<id>/status=quarantine/   json_path and raw_text of unreadable files

An import adds only what the table lacks, so it can be repeated, also after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.operators.publish import new_batch_id, read_or_none
from feedloom.schemas import SNAPSHOTS
from feedloom.sources.landing import OK, QUARANTINE

IMPORTED = StructType([*SNAPSHOTS.fields, StructField("raw_text", StringType()), StructField("status", StringType())])
#: What a file says itself; its place says the rest.
CONTENT = [SNAPSHOTS[name] for name in ("updated_at", "count", "items")]
#: Shares of the search for empty files that each core takes.
TASKS_PER_CORE = 4


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """``json_path`` and text of every snapshot file below ``source``.

    Spark's file tables spread small files over many tasks but leave out empty ones, which must
    not go unnoticed here. Those come from a second pass over the folder.
    """
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(source)
    root = folder.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    places = f"{source.rstrip('/')}/*/data/*/*.json"
    full = spark.read.format("binaryFile").load(places).select("path", F.col("content").cast("string"))
    texts = context.wholeTextFiles(places, context.defaultParallelism * TASKS_PER_CORE)
    empty = spark.createDataFrame(texts.filter(lambda file: not file[1]), full.schema, verifySchema=False)
    return full.unionByName(empty).select(
        F.substring("path", len(root.rstrip("/")) + 2, 1 << 20).alias("json_path"), F.col("content").alias("raw_text"))


def parse_snapshots(files: DataFrame) -> DataFrame:
    """The snapshot in each file, or the raw text of files that hold no JSON object.

    A missing item list is empty, other missing fields are null, and unknown ones are ignored.
    A field of another type than declared makes a file unreadable.
    """
    checked = StructType([*CONTENT, StructField("_broken", StringType())])
    doc = F.from_json("raw_text", checked, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                            "columnNameOfCorruptRecord": "_broken"})
    whole = F.json_array_length(F.concat(F.lit("["), "raw_text", F.lit("]"))) == 1
    good = F.coalesce(F.col("raw_text").rlike(r"\A\s*\{") & whole & F.col("doc._broken").isNull(), F.lit(False))
    items = F.coalesce("doc.items", F.array().cast(SNAPSHOTS["items"].dataType))
    return (files.withColumn("doc", doc).withColumn("good", good)
            .select("json_path", F.split_part("json_path", F.lit("/"), F.lit(1)).alias("feed_id"),
                    F.lit(None).cast("string").alias("run_id"),
                    *(F.when(F.col("good"), value).alias(name) for name, value in
                      (("updated_at", F.col("doc.updated_at")), ("count", F.col("doc.count")), ("items", items))),
                    F.when(~F.col("good"), F.col("raw_text")).alias("raw_text"),
                    F.when(F.col("good"), OK).otherwise(QUARANTINE).alias("status")))


def import_snapshot_files(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Import every snapshot file below ``source`` that the table at ``out`` lacks, and return the table."""
    rows = parse_snapshots(read_files(spark, source))
    known = read_or_none(spark, f"{out}/imported", IMPORTED)
    if known is not None:
        old = known.select("json_path", "status", F.col("raw_text").alias("_text")).alias("old")
        same = [F.col(f"old.{c}") == F.col(f"new.{c}") for c in ("json_path", "status")]
        rows = rows.alias("new").join(old, [*same, F.col("old._text").eqNullSafe(F.col("new.raw_text"))], "left_anti")
    # Files are read by many tasks; gathered, their rows fill few Parquet files.
    rows.hint("rebalance", "status").write.partitionBy("status").parquet(f"{out}/imported/batch={new_batch_id()}")
    return imported_snapshots(spark, out)


def imported_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """The snapshots table of the imports at ``out``."""
    return (spark.read.schema(IMPORTED).parquet(f"{out}/imported").where(F.col("status") == OK)
            .select(*SNAPSHOTS.fieldNames()))


def unreadable_files(spark: SparkSession, out: str) -> DataFrame:
    """Place and raw text of the files that no import could read so far."""
    return (spark.read.schema(IMPORTED).parquet(f"{out}/imported").where(F.col("status") == QUARANTINE)
            .select("json_path", "raw_text").join(imported_snapshots(spark, out), "json_path", "left_anti"))
