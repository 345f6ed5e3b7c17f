"""Publishing to a lasting store, its side outputs, and strict landing of raw lines."""

from __future__ import annotations

import json

import pytest
from conftest import table_folder
from pyspark.sql import functions as F

from feedloom.functions.text import any_literal, any_whole_word
from feedloom.operators import publish
from feedloom.plans import feed_jobs, report_jobs
from feedloom.schemas import SEARCH_PAGES
from feedloom.sources.landing import parse_pages


def test_failed_run_falls_back_to_what_an_earlier_one_published(spark, tmp_path):
    folder, root = table_folder("sf0.001"), str(tmp_path / "store")
    built = feed_jobs.build_feed(spark, folder, root)
    manifest = publish.stored_manifests(spark, root)
    assert manifest.count() == spark.read.parquet(f"{folder}/runs.parquet").count()
    assert manifest.agg(F.sum("count")).first()[0] == built.count()
    latest = (manifest.where("count > 0").orderBy(F.desc("updated_at"), F.desc("run_id")).first())
    later = feed_jobs.FeedContext(
        spark, folder, pages=spark.createDataFrame([], SEARCH_PAGES), store=root,
        runs=spark.createDataFrame([("run-later", latest.feed_id, latest.updated_at, None)],
                                   "run_id string, feed_id string, started_at timestamp, finished_at timestamp"))
    decision = later.decisions.first()
    named = publish.stored_manifests(spark, root).where(F.col("json_path") == decision.json_path).first()
    assert decision.source == "snapshot" and named.feed_id == latest.feed_id
    assert later.feed_rows.count() == named["count"]


def test_audit_lists_snapshots_without_manifest_rows(spark, tmp_path):
    folder, out = table_folder("odd"), str(tmp_path / "unnamed")
    report_jobs.audit_snapshots(spark, folder, out)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    named = {r[0] for r in read("manifests").select("json_path").collect()}
    expected = sorted(r[0] for r in read("snapshots").select("json_path").collect() if r[0] not in named)
    assert sorted(r.json_path for r in spark.read.parquet(out).collect()) == expected


def test_quarantine_holds_every_rejected_page(spark, tmp_path):
    folder, out = table_folder("odd"), str(tmp_path / "quarantine")
    labels = report_jobs.validate_search_pages(spark, folder, out)
    bad = sorted(r.page_id for r in labels.where("status <> 'ok'").collect())
    assert sorted(r.page_id for r in spark.read.parquet(out).select("page_id").distinct().collect()) == sorted(set(bad))


# Damaged lines made up for this test.
GOOD = '{"page_id": 7, "start": 1, "items": [{"link": "https://a.example/x", "title": "t"}], "new": 1}'


@pytest.mark.parametrize("line", [
    GOOD + " tail", GOOD + GOOD, GOOD + "," + GOOD, GOOD[:60], GOOD.replace('"', "'"),
    GOOD.replace('"start": 1', '"start": "one"'), '{"page_id": 7, "items": 3}',
    '{"page_id": 7, "fetched_at": "soon"}', '{"start": 1}', "", "null", "[]"])
def test_damaged_lines_are_rejected(spark, line):
    row = parse_pages(spark.createDataFrame([(line,), (GOOD,)], "value string")).collect()
    assert (row[0].status, row[0].raw_text, row[0].page_id) == ("quarantine", line, None)
    assert (row[1].status, row[1].raw_text, row[1].page_id) == ("ok", None, 7)
    assert json.loads(GOOD)["items"][0]["link"] == row[1]["items"][0].link


@pytest.mark.parametrize("pattern,text,found", [
    (any_whole_word(["interview"]), "INTERVIEW", True),
    (any_whole_word(["interview"]), "ınterview", False),
    (any_whole_word(["interview"]), "İnterview", False),
    (any_literal(["dış"]), "DıŞ", True),
    (any_literal(["dış"]), "diş", False),
    (any_whole_word(["oa"]), "\U0001D400oa", False),
    (any_whole_word(["oa"]), "oa\U0001D400", False),
    (any_whole_word(["oa"]), "\U0001F600oa", True),
    (any_whole_word(["oa"]), "éoa", False),
    (any_whole_word(["oa"]), "an OA.", True),
])
def test_case_and_word_edges(spark, pattern, text, found):
    assert spark.createDataFrame([(text,)], "t string").select(F.col("t").rlike(pattern)).first()[0] is found
