"""Declared schemas of the tables the jobs read and write.

Tables are always read with these schemas so a job never depends on schema
inference and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HIT = _struct(("link", StringType()), ("title", StringType()), ("snippet", StringType()))

SNAPSHOT_ITEM = _struct(
    ("title", StringType()),
    ("url", StringType()),
    ("snippet", StringType()),
    ("company", StringType()),
    ("first_seen", StringType()),
)

FEEDS = _struct(
    ("feed_id", StringType()),
    ("site", StringType()),
    ("max_results", IntegerType()),
    ("display_order", ArrayType(StringType())),
    ("salt", StringType()),
    ("last_summary", StringType()),
    ("created_at", TimestampType()),
)

ENTITY_DICT = _struct(
    ("ordinal", IntegerType()), ("entity", StringType()), ("aliases", ArrayType(StringType())))

TOPIC_DICT = _struct(
    ("ordinal", IntegerType()), ("topic", StringType()), ("keywords", ArrayType(StringType())))

RUNS = _struct(
    ("run_id", StringType()),
    ("feed_id", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
)

POSTS = _struct(
    ("post_id", LongType()),
    ("url", StringType()),
    ("title", StringType()),
    ("body", StringType()),
    ("section", StringType()),
    ("posted_at", TimestampType()),
)

SEARCH_PAGES = _struct(
    ("page_id", LongType()),
    ("feed_id", StringType()),
    ("run_id", StringType()),
    ("start", IntegerType()),
    ("failed", BooleanType()),
    ("fetched_at", TimestampType()),
    ("items", ArrayType(HIT)),
    ("search_information", _struct(("total_results", StringType()))),
)

SNAPSHOTS = _struct(
    ("json_path", StringType()),
    ("feed_id", StringType()),
    ("run_id", StringType()),
    ("updated_at", StringType()),
    ("count", LongType()),
    ("items", ArrayType(SNAPSHOT_ITEM)),
)

MANIFESTS = _struct(
    ("run_id", StringType()),
    ("feed_id", StringType()),
    ("updated_at", TimestampType()),
    ("json_path", StringType()),
    ("count", LongType()),
)

PUBLISH_LOG = _struct(
    ("run_id", StringType()),
    ("feed_id", StringType()),
    ("updated_at", TimestampType()),
)

MODEL_REPLIES = _struct(
    ("reply_id", LongType()),
    ("run_id", StringType()),
    ("feed_id", StringType()),
    ("received_at", TimestampType()),
    ("text", StringType()),
)

TABLES: dict[str, StructType] = {
    "feeds": FEEDS,
    "entity_dict": ENTITY_DICT,
    "topic_dict": TOPIC_DICT,
    "runs": RUNS,
    "posts": POSTS,
    "search_pages": SEARCH_PAGES,
    "snapshots": SNAPSHOTS,
    "manifests": MANIFESTS,
    "model_replies": MODEL_REPLIES,
    "publish_log": PUBLISH_LOG,
}
