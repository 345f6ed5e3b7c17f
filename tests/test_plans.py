"""Physical plans: no Python in the row path, no pairing of all rows, pruned scans.

Plans are read from ``explain`` on the smallest folder of tables; only their
shape is checked, not their results.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from conftest import table_folder

from feedloom.plans import feed_jobs, publish_jobs, report_jobs, trend_jobs



def feed_rows(spark, folder):
    return feed_jobs.FeedContext(spark, folder).feed_rows


JOBS = [
    feed_rows, feed_jobs.tag_entity, feed_jobs.page_budget,
    trend_jobs.rules_digest, trend_jobs.choose_summary, trend_jobs.entity_cards,
    report_jobs.run_yield_funnel, report_jobs.fallback_streaks, report_jobs.fallback_origin,
    report_jobs.snapshot_drift, report_jobs.search_corpus, report_jobs.alias_yield,
    publish_jobs.url_history_merge,
]

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|"
                       r"CartesianProduct|BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_all_pairs(spark, job):
    plan = _plan(job(spark, table_folder("sf0.001")))
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)


def test_page_scan_is_pruned(spark):
    plan = _plan(feed_jobs.tag_entity(spark, table_folder("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "items" in line]
    assert scans, plan
    for line in scans:
        assert "fetched_at" not in line and "search_information" not in line
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(items\)", plan), plan
