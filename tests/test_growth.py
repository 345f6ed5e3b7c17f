"""Work that must not grow faster than its input. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from feedloom.functions.dictionaries import Entry
from feedloom.operators import analytics, corpus
from feedloom.sources.snapshot_files import read_files
from feedloom.streaming import pages


def test_aliases_share_one_lower_casing_of_a_text(spark):
    entities = [Entry(1, "Acme", ("acme", "ACM")), Entry(2, "Blue", ("blue", "acme b")), Entry(3, "Kelp", ("kelp",))]
    hits = spark.createDataFrame([("Acme blue", "", ""), ("ACM", "b", "x"), ("Kelp İ", "acm", ""), ("none", "", "")],
                                 "title string, snippet string, link string")
    table = spark.createDataFrame([(e.ordinal, e.name, list(e.terms)) for e in entities],
                                  "ordinal int, entity string, aliases array<string>")
    found = analytics.alias_yield(hits, table, entities)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
    assert {(r.alias, r.n_matched, r.n_tagged, r.n_shadowed) for r in found.collect()} == {
        ("acme", 1, 1, 0), ("ACM", 3, 3, 0), ("blue", 1, 0, 1), ("acme b", 1, 0, 1), ("kelp", 1, 0, 1)}


def test_landed_pages_fill_one_file_a_day(spark, tmp_path):
    runs = spark.createDataFrame([(f"r{i}", dt.datetime(2026, 3, 1 + i % 3)) for i in range(60)],
                                 "run_id string, started_at timestamp")
    batch = spark.createDataFrame([(f"r{i % 62}", i) for i in range(620)], "run_id string, page_id long").repartition(8)
    landed = pages.land_by_day(spark, batch, runs, str(tmp_path), 0)
    assert landed.count() == 620 and landed.where(F.col("run_day") == pages.NO_DAY).count() == 20
    assert [len(glob.glob(f"{day}/*.parquet")) for day in glob.glob(f"{tmp_path}/batch=0/run_day=*")] == [1] * 4


def test_found_urls_are_counted_once_a_site(spark):
    sites = spark.createDataFrame([("a", "s"), ("b", "s"), ("c", "s/t"), ("c", "s"), ("d", "none")], "feed_id string, site string")
    found = spark.createDataFrame([("s", "u1"), ("s", "u2"), ("s/t", "u2"), ("s/t", "u3")], "site string, url string")
    landed = spark.createDataFrame([("a", "u1"), ("a", "u3"), ("c", "u2"), ("c", "u3"), ("d", "u1")], "feed_id string, url string")
    counts = corpus.landed_counts(sites, found, landed).fillna(0).collect()
    assert {tuple(r) for r in counts} == {("a", 2, 1), ("b", 2, 0), ("c", 3, 2)} and len(counts) == 3


def test_small_snapshot_files_are_read_by_many_tasks(spark, tmp_path):
    for i in range(40):
        path = tmp_path / "f" / "data" / f"t{i}" / f"t{i}.json"
        path.parent.mkdir(parents=True)
        path.write_text("{}" if i else "")
    shares = read_files(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 40 and max(r["count"] for r in shares) <= 20


def test_posts_are_spread_before_they_meet_their_feeds(spark, tmp_path):
    feeds = spark.createDataFrame([(f"f{i}", "s.example") for i in range(5)], "feed_id string, site string")
    feeds.write.parquet(str(tmp_path / "feeds"))
    feeds = spark.read.parquet(str(tmp_path / "feeds"))
    posts = spark.createDataFrame([(i, f"http://s.example/{i}", "Acme onsite", "", dt.datetime(2026, 3, 1)) for i in range(200)],
                                  "post_id long, url string, title string, body string, posted_at timestamp")
    found = corpus.search_corpus(feeds, posts, ["Acme"], ["onsite"])
    shares = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 1000 and len(shares) > 1


def test_pages_of_one_file_are_matched_by_many_tasks(spark, tmp_path):
    rows = [(i, "f", f"r{i}", 1, [(f"https://forum.example.net/discuss/study-guide/{i}", "Acme onsite", "")]) for i in range(200)]
    (spark.createDataFrame(rows, "page_id long, feed_id string, run_id string, start int, "
                                 "items array<struct<link:string,title:string,snippet:string>>")
     .withColumn("fetched_at", F.lit(dt.datetime(2026, 3, 1))).coalesce(1).write.parquet(str(tmp_path / "pages")))
    landed = pages.landed_rows(spark.read.parquet(str(tmp_path / "pages")), [Entry(1, "Acme", ("acme",))])
    shares = landed.where(F.col("kind") == pages.HIT).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 200 and max(r["count"] for r in shares) <= 100
