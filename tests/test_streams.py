"""Stream jobs stopped and restarted over the same checkpoint give the batch result.

Pages come from the made-up folder of ``test_cases``; they arrive as Parquet files in
two rounds, newest first, and the jobs are run once per round on the same root.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from test_cases import write_case_tables

from feedloom.plans import stream_jobs
from feedloom.plans.feed_jobs import FeedContext
from feedloom.operators import curate
from feedloom.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_case_tables(spark, str(tmp_path_factory.mktemp("stream-cases")))


def _arrive(spark, folder_path, source, newest_first_half):
    pages = FeedContext(spark, folder_path).t.search_pages
    early = pages.where(F.col("page_id") >= 7) if newest_first_half else pages.where("page_id < 7")
    ids = sorted((r["page_id"] for r in early.select("page_id").collect()), reverse=True)
    for chunk in (ids[0::2], ids[1::2]):
        early.where(F.col("page_id").isin(chunk)).coalesce(1).write.mode("append").parquet(source)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_feed_stream_resumes(spark, folder, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    _arrive(spark, folder, source, True)
    stream_jobs.build_feed_stream(spark, source, folder, root, 1)
    _arrive(spark, folder, source, False)
    resumed = stream_jobs.build_feed_stream(spark, source, folder, root, 1)
    again = stream_jobs.build_feed_stream(spark, source, folder, root, 1)
    expected = FeedContext(spark, folder).feed_rows
    assert _rows(resumed) == _rows(expected)
    assert _rows(again) == _rows(expected)


def test_scan_stream_resumes_without_repeats(spark, folder, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    _arrive(spark, folder, source, True)
    stream_jobs.scan_page_stream(spark, source, root, 1)
    _arrive(spark, folder, source, False)
    stream_jobs.scan_page_stream(spark, source, root, 1)
    got = stream_jobs.scan_page_stream(spark, source, root, 1)
    expected = curate.scan_search_pages(FeedContext(spark, folder).t.search_pages)
    assert _rows(got) == _rows(expected)


def test_hourly_stream_resumes(spark, folder, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    _arrive(spark, folder, source, True)
    stream_jobs.hourly_entity_count_stream(spark, source, folder, root, 1)
    _arrive(spark, folder, source, False)
    got = stream_jobs.hourly_entity_count_stream(spark, source, folder, root, 1)
    ctx = FeedContext(spark, folder)
    expected = (ctx.tagged.join(ctx.t.search_pages.select("page_id", "fetched_at"), "page_id")
                .groupBy("entity", F.date_trunc("hour", "fetched_at").alias("hour"))
                .agg(F.count(F.lit(1)).alias("n")))
    assert _rows(got.select("entity", "hour", "n")) == _rows(expected)


def test_first_sightings_follow_late_first_copies(spark, folder, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    _arrive(spark, folder, source, True)
    stream_jobs.first_sighting_stream(spark, source, folder, root, 1)
    _arrive(spark, folder, source, False)
    got = stream_jobs.first_sighting_stream(spark, source, folder, root, 1)
    ctx = FeedContext(spark, folder)
    seen = {}
    for r in ctx.tagged.join(ctx.t.search_pages.select("page_id", "fetched_at"), "page_id").collect():
        seen.setdefault((r.feed_id, r.link), []).append((r.fetched_at, r.run_id, r.seq, r.entity))
    want = [(*k, run, seq, at, entity, len(v)) for k, v in seen.items() for at, run, seq, entity in [min(v)]]
    assert _rows(got) == sorted(want)


def _cut_runs(spark, folder, part, keep):
    """A copy of the tables of which ``runs`` holds only what ``keep`` selects."""
    for name in (file.removesuffix(".parquet") for file in os.listdir(folder)):
        table = read_table(spark, folder, name)
        (table.where(keep) if name == "runs" else table).write.parquet(f"{part}/{name}.parquet")
    return part


def test_runs_added_later_get_their_rows(spark, folder, tmp_path):
    """Runs missing while their pages land appear in full, whether or not pages follow."""
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    runs = sorted(r["run_id"] for r in FeedContext(spark, folder).t.runs.collect())
    early = _cut_runs(spark, folder, str(tmp_path / "early"), F.col("run_id").isin(runs[::2]))
    _arrive(spark, folder, source, True)
    stream_jobs.build_feed_stream(spark, source, early, root, 1)
    stream_jobs.hourly_entity_count_stream(spark, source, early, f"{root}-hourly", 1)
    before = FeedContext(spark, folder, pages=spark.read.parquet(source)).feed_rows
    assert _rows(stream_jobs.current_feed(spark, folder, root)) == _rows(before)
    _arrive(spark, folder, source, False)
    got = stream_jobs.build_feed_stream(spark, source, folder, root, 1)
    assert _rows(got) == _rows(FeedContext(spark, folder).feed_rows)
    counts = stream_jobs.hourly_entity_count_stream(spark, source, folder, f"{root}-hourly", 1)
    whole = stream_jobs.hourly_entity_count_stream(spark, source, folder, f"{root}-whole")
    assert _rows(counts) == _rows(whole)
