"""Jobs without a SQL statement, checked against brute-force versions of their result.

The approximate jobs are held to their error bounds against exact counts; the
section stripper is compared with a line-by-line walk written in plain Python.
"""

from __future__ import annotations

import re

import pytest
from conftest import table_folder
from pyspark.sql import functions as F

from feedloom.plans import feed_jobs, report_jobs, trend_jobs
from feedloom.plans.feed_jobs import FeedContext


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return table_folder(request.param)


def test_approx_distinct_urls_daily(spark, folder):
    got = {(r["feed_id"], r["day"]): r["approx_urls"]
           for r in report_jobs.approx_distinct_urls_daily(spark, folder).collect()}
    tagged = feed_jobs.tag_entity(spark, folder)
    days = FeedContext(spark, folder).t.runs.select("run_id", F.to_date("started_at").alias("day"))
    exact = {(r["feed_id"], r["day"]): r["n"]
             for r in tagged.join(days, "run_id").groupBy("feed_id", "day")
             .agg(F.count_distinct("link").alias("n")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert max(errors, default=0) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(got[k] - n) <= 0.02 * n for k, n in exact.items() if n <= 100)


def test_approx_top_entities_global(spark, folder):
    got = {r["entity"]: r["n_est"]
           for r in report_jobs.approx_top_entities_global(spark, folder).collect()}
    exact = {r["entity"]: r["count"]
             for r in feed_jobs.tag_entity(spark, folder).groupBy("entity").count().collect()}
    total = sum(exact.values())
    for entity, n in exact.items():
        if n >= 0.01 * total:
            assert entity in got
        if n < 0.009 * total:
            assert entity not in got
    for entity, est in got.items():
        assert abs(est - exact[entity]) <= 0.001 * total


def test_approx_run_yield_quantiles(spark, folder):
    got = {r["feed_id"]: r for r in report_jobs.approx_run_yield_quantiles(spark, folder).collect()}
    ctx = FeedContext(spark, folder)
    per_run = (ctx.budget.select("run_id", "feed_id").distinct()
               .join(ctx.budgeted.groupBy("run_id").count(), "run_id", "left")
               .fillna(0, ["count"]).collect())
    xs: dict[str, list[int]] = {}
    for r in per_run:
        xs.setdefault(r["feed_id"], []).append(r["count"])
    assert got.keys() == xs.keys()
    for feed, values in xs.items():
        values.sort()
        n = len(values)
        assert got[feed]["n_runs"] == n
        slack = max(1, int(0.01 * n))
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[feed][col]]
            assert ranks, (feed, col)
            target = q * n
            assert min(abs(rk - target) for rk in ranks) <= slack + 1, (feed, col)


def _strip(text: str | None, heading: str = "## sample questions") -> str | None:
    """The sample-questions section removed by walking the lines one by one."""
    if text is None:
        return None
    lines = re.split(r"\r\n|[\n\r  ]", text)
    if lines and lines[-1] == "":
        lines.pop()
    kept, skipping = [], False
    for line in lines:
        s = line.strip()
        if not skipping:
            if s.lower().startswith(heading):
                skipping = True
                continue
            kept.append(line)
        elif s.startswith("## "):
            skipping = False
            kept.append(line)
    return "\n".join(kept)


def test_strip_section_walks_lines(spark, folder):
    replies = FeedContext(spark, folder).t.model_replies.select("reply_id", "text")
    raw = {r["reply_id"]: r["text"] for r in replies.collect()}
    got = {r["reply_id"]: r["text"] for r in trend_jobs.strip_section(spark, folder).collect()}
    assert got.keys() == raw.keys()
    for reply_id, text in raw.items():
        assert got[reply_id] == _strip(text), reply_id
