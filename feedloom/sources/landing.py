"""Land raw search responses (one JSON document per line) into the pages table.

Lines are read as text and parsed with ``from_json`` against the declared page
schema, never by inference. A line must be one whole JSON document with a
``page_id`` and declared fields of the declared types; any other is quarantined
with its raw text. Both outcomes are written in one pass, as two partitions of
one dataset::

    <out>/landed/status=ok/          the pages table (search_pages columns)
    <out>/landed/status=quarantine/  raw_text of every rejected line

Unknown fields in a document are ignored; absent fields become null. Timestamps
are read as ISO-8601 text with an offset, at any fractional precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.schemas import SEARCH_PAGES

OK = "ok"
QUARANTINE = "quarantine"
LANDED = StructType([*SEARCH_PAGES.fields, StructField("raw_text", StringType()),
                     StructField("status", StringType())])


def parse_pages(lines: DataFrame) -> DataFrame:
    """``status``, ``raw_text`` (rejected lines only) and the page columns of each line."""
    checked = StructType([*SEARCH_PAGES.fields, StructField("_broken", StringType())])
    doc = F.from_json("value", checked, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                         "columnNameOfCorruptRecord": "_broken"})
    # Parsing a document stops at its end. As the only element of an array, the line must
    # end there too.
    alone = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    parsed = lines.select("value", doc.alias("p"), alone.alias("alone"))
    good = F.coalesce(F.col("alone") & F.col("p.page_id").isNotNull() & F.col("p._broken").isNull(),
                      F.lit(False))
    return parsed.select(
        *[F.when(good, F.col("p." + f.name)).alias(f.name) for f in SEARCH_PAGES.fields],
        F.when(~good, F.col("value")).alias("raw_text"),
        F.when(good, F.lit(OK)).otherwise(F.lit(QUARANTINE)).alias("status"))


def land_search_pages(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Parse every line under ``source``, write pages and quarantine under ``out``,
    and return the pages table."""
    parse_pages(spark.read.text(source)).write.partitionBy("status").parquet(f"{out}/landed")
    return landed_pages(spark, out)


def landed_pages(spark: SparkSession, out: str) -> DataFrame:
    """The pages table of a landing (the ``status=ok`` partition)."""
    return (spark.read.schema(LANDED).parquet(f"{out}/landed")
            .where(F.col("status") == F.lit(OK))
            .select(*SEARCH_PAGES.fieldNames()))


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """The rejected lines of a landing, with their raw text."""
    return (spark.read.schema(LANDED).parquet(f"{out}/landed")
            .where(F.col("status") == F.lit(QUARANTINE)).select("raw_text"))
