"""Overlapping jobs, tidying and taking posts down. All rows are made up for these tests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from conftest import table_folder
from oracle import spark_rows
from pyspark.sql import functions as F

from feedloom.operators import publish, store_upkeep
from feedloom.operators.snapshots import read_latest_snapshot
from feedloom.plans import upkeep_jobs
from feedloom.schemas import MANIFESTS, SNAPSHOTS


def _runs(spark, low, high):
    return spark.range(low, high).select(F.format_string("r%03d", "id").alias("run_id"))


def test_jobs_that_overlap_never_share_a_run(spark, tmp_path):
    root = str(tmp_path / "store")
    spans = {"a": (0, 60), "b": (30, 90), "c": (0, 100)}
    with ThreadPoolExecutor(3) as pool:
        got = list(pool.map(lambda o: [r.run_id for r in publish.claim_runs(
            spark, root, _runs(spark, *spans[o]), o).collect()], spans))
    assert sorted(sum(got, [])) == [f"r{i:03d}" for i in range(100)]
    again = publish.claim_runs(spark, root, _runs(spark, 0, 60), "a").collect()
    assert sorted(r.run_id for r in again) == sorted(got[0])
    assert publish.claim_runs(spark, root, _runs(spark, 0, 100), "late").isEmpty()
    assert publish.claim_runs(spark, root, _runs(spark, 0, 100), "heir", claim_hours=0).count() == 100


def test_tidy_store_shows_the_same_items_after_many_publishes(spark, tmp_path):
    path = F.concat(F.lit("p"), F.col("id"))
    rows = (spark.range(1000).withColumn("feed_id", F.concat(F.lit("f"), F.col("id") % 7))
            .withColumn("at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 86_400)))
    manifests = rows.select(path.alias("run_id"), "feed_id", F.col("at").alias("updated_at"),
                            path.alias("json_path"), F.lit(1).cast("long").alias("count"))
    item = F.struct(path.alias("title"), path.alias("url"), *(F.lit("x").alias(c) for c in ("snippet", "company", "first_seen")))
    snapshots = rows.select(path.alias("json_path"), "feed_id", path.alias("run_id"),
                            F.date_format("at", "yyyy-MM-dd'T'HH:mm:ssxxx").alias("updated_at"),
                            F.lit(1).cast("long").alias("count"), F.array(item).alias("items"))
    extra = spark.createDataFrame([("old", "f1", "o", "2023-12-01T00:00:00+00:00", 0, []),
                                   ("new", "f1", "n", "2999-12-01T00:00:00+00:00", 0, []),
                                   ("odd", "f1", "n", "soon", 0, None)], SNAPSHOTS)
    snapshots = snapshots.unionByName(extra)
    manifests = manifests.unionByName(manifests)
    out = str(tmp_path / "out")
    status = {r.json_path: r.status for r in store_upkeep.tidy_store(manifests, snapshots, out).collect()}
    assert status["old"] == "orphan" and status["new"] == status["odd"] == "unfinished"
    assert [status[f"p{i}"] for i in (999, 993, 992, 969, 968, 0)] == [
        "current", "current", "recent", "recent", "expired", "expired"]
    tidy = publish.stored_manifests(spark, out), publish.stored_snapshots(spark, out)
    assert tidy[0].count() == 1000 and tidy[0].select("batch").distinct().count() == 1
    assert tidy[1].count() == 33 and spark.read.parquet(f"{out}/archive").count() == 970
    before, after = (sorted(map(repr, spark_rows(read_latest_snapshot(*pair)))) for pair in ((manifests, snapshots), tidy))
    assert before == after and len(after) == 7


def test_tidy_feed_store_shows_the_same_items(spark, tmp_path):
    folder, out = table_folder("odd"), str(tmp_path / "out")
    upkeep_jobs.tidy_feed_store(spark, folder, out)
    old = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("manifests", "snapshots"))
    new = publish.stored_manifests(spark, out), publish.stored_snapshots(spark, out)
    assert sorted(map(repr, spark_rows(read_latest_snapshot(*old)))) == sorted(
        map(repr, spark_rows(read_latest_snapshot(*new))))


def test_taken_down_posts_leave_every_snapshot(spark, tmp_path):
    urls = ["HTTPS://A.example/x/?q=1", "a.example/x#top", None, "", "http://a.example/xy", "?a", "a.example/x//"]
    items = [("t", u, "s", "c", None) for u in urls]
    snapshots = spark.createDataFrame([("p", "f", "r", None, 99, items), ("q", "f", "r", None, 42, items[2:6]),
                                       ("n", "f", "r", None, 7, None)], SNAPSHOTS)
    manifests = spark.createDataFrame([("r", "f", None, "p", 99), ("r", "f", None, "q", 42), ("r", "f", None, None, 1)],
                                      MANIFESTS)
    links = spark.createDataFrame([("http://a.EXAMPLE/x",), ("https://",), (None,)], "url string")
    out = str(tmp_path / "out")
    assert [tuple(r) for r in store_upkeep.take_down(links, manifests, snapshots, out).collect()] == [("f", "p", 3, 4)]
    stored = {r.json_path: r for r in publish.stored_snapshots(spark, out).collect()}
    assert [i.url for i in stored["p"]["items"]] == urls[2:6]
    assert [stored[p]["count"] for p in "pqn"] == [4, 42, 7] and stored["n"]["items"] is None
    assert sorted((r.json_path or "", r["count"]) for r in publish.stored_manifests(spark, out).collect()) == [
        ("", 1), ("p", 4), ("q", 42)]
    again = store_upkeep.take_down(links, publish.stored_manifests(spark, out), publish.stored_snapshots(spark, out),
                                   str(tmp_path / "again"))
    assert again.isEmpty()
