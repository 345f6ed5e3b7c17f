"""Read the feed tables of one folder with declared schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy:
a ``FeedTables`` only builds scans, and Catalyst prunes the columns and pushes
the filters of whatever query uses them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FeedTables:
    """Lazy scans of every feed table in one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
