"""Properties the jobs keep on the test tables, whatever the data.

Dedup is idempotent, entity counts add up to the items, every item has a topic,
results do not depend on partitioning, and feeds do not affect each other.
"""

from __future__ import annotations

import pytest
from conftest import table_folder
from pyspark.sql import functions as F

from feedloom.operators import curate, trends
from feedloom.plans import feed_jobs, trend_jobs
from feedloom.plans.feed_jobs import FeedContext
from feedloom.schemas import TABLES
from feedloom.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return table_folder(request.param)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedup_is_idempotent(spark, folder):
    ctx = FeedContext(spark, folder)
    once = curate.dedup_by_url(ctx.budgeted, "link")
    assert _rows(curate.dedup_by_url(once, "link")) == _rows(once)


def test_counts_add_up_and_items_have_topics(spark, folder):
    lists = trend_jobs.snapshot_lists(FeedContext(spark, folder))
    totals = dict(_rows(lists.counts.groupBy("json_path").agg(F.sum("n"))))
    sizes = dict(_rows(lists.items.groupBy("json_path").count()))
    assert totals == sizes
    topics = trends.classify_topics(lists.items, lists.keys, lists.topics)
    assert topics.where(F.size("topics") == 0).count() == 0


def test_repartitioned_pages_give_the_same_feed(spark, folder):
    ctx = FeedContext(spark, folder)
    shuffled = FeedContext(spark, folder, pages=ctx.t.search_pages.repartition(7, "page_id"))
    assert _rows(shuffled.feed_rows) == _rows(ctx.feed_rows)


def test_feeds_do_not_affect_each_other(spark, folder, tmp_path):
    feed = (read_table(spark, folder, "runs").groupBy("feed_id").count()
            .orderBy(F.desc("count"), "feed_id").first()["feed_id"])
    own = str(tmp_path / "one-feed")
    for name in TABLES:
        df = read_table(spark, folder, name)
        if "feed_id" in df.columns:
            df = df.where(F.col("feed_id") == F.lit(feed))
        df.write.parquet(f"{own}/{name}.parquet")
    alone = feed_jobs.build_feed(spark, own)
    together = feed_jobs.build_feed(spark, folder).where(F.col("feed_id") == F.lit(feed))
    assert _rows(alone) == _rows(together)
