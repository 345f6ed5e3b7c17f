"""Runs that build on what earlier ones published, over one lasting store."""

from __future__ import annotations

from conftest import table_folder
from oracle import assert_same, spark_rows
from pyspark.sql import functions as F

from feedloom.operators import publish
from feedloom.plans import feed_jobs, feed_jobs_sql


def _copy_tables(spark, folder, out, **changed):
    for name in ("feeds", "entity_dict", "topic_dict", "runs", "search_pages", "manifests", "snapshots",
                 "publish_log"):
        table = changed.get(name)
        (spark.read.parquet(f"{folder}/{name}.parquet") if table is None else table).write.parquet(
            f"{out}/{name}.parquet")
    return str(out)


def test_feed_built_twice_returns_what_the_store_holds(spark, tmp_path):
    folder, root = table_folder("sf0.001"), str(tmp_path / "store")
    first = spark_rows(feed_jobs.build_feed(spark, folder, root))
    again = spark_rows(feed_jobs.build_feed(spark, folder, root))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    manifest = publish.stored_manifests(spark, root)
    assert manifest.count() == manifest.select("run_id").distinct().count()


def test_replay_goes_on_where_it_ended(spark, tmp_path):
    folder, root = table_folder("sf0.001"), str(tmp_path / "store")
    runs = spark.read.parquet(f"{folder}/runs.parquet")
    middle = runs.agg(F.percentile_approx("started_at", 0.5)).first()[0]
    early = _copy_tables(spark, folder, tmp_path / "early", runs=runs.where(F.col("started_at") < middle))
    feed_jobs.replay_feed_runs(spark, early, root)
    half = publish.stored_manifests(spark, root).count()
    for _ in range(2):
        assert_same(feed_jobs.replay_feed_runs(spark, folder, root), folder, feed_jobs_sql.REPLAY_FEED_RUNS_SQL)
    manifest = publish.stored_manifests(spark, root)
    assert 0 < half < manifest.count() == manifest.select("run_id").distinct().count() == runs.count()
