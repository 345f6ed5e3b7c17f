"""Hand-derived cases of the matching, budget, fallback, ranking and text rules.

Every table here is made up for the test: a small folder of feed tables written
to a temporary folder, with one run per case.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from feedloom.functions.text import html_escape, slug
from feedloom.operators import publish, reports, trends
from feedloom.plans import publish_jobs, trend_jobs
from feedloom.plans.feed_jobs import FeedContext
from feedloom.plans.trend_jobs import ItemLists
from feedloom.schemas import TABLES

SITE = "https://forum.example.net/discuss/"
T0 = dt.datetime(2026, 3, 2, 8, 0, 0, 500000)


def _hit(path, title, snippet):
    return {"link": None if path is None else SITE + path, "title": title, "snippet": snippet}


def _page(page_id, feed, run, start, items, failed=False, total="100"):
    return (page_id, feed, run, start, failed, T0 + dt.timedelta(minutes=page_id), items,
            {"total_results": total})


def _distinct_hits(prefix, n, word="onsite"):
    return [_hit(f"study-guide/{prefix}{i}", f"Google {word} {i}", "") for i in range(n)]


# Run A: the classic cases. Page of ten hits; seq = position + 1.
RUN_A_HITS = [
    _hit("interview-question/1", "Google onsite", "graph bfs and dp"),
    _hit("study-guide/2", "Meta vs Amazon phone screen", "design a cache"),
    _hit("interview-question/1", "Apple onsite", "palindrome"),          # repeated URL
    _hit("compensation/4", "Google interview", "offer"),                # section not allowed
    _hit("study-guide/5", "Netflix roadmap", "goals"),                  # 'oa' only inside words
    _hit("interview-experience/6", "Tesla", "rejected"),                # keyword in the URL
    _hit("general-discussion/7", "Metadata question", None),            # alias inside a word
    _hit("study-guide/8", "Startup interview", "arrays"),               # no entity
    _hit(None, "Apple interview", "heap"),                              # no link
    _hit("study-guide/5", "Google OA", "regex & more"),
]

PAGES = [
    _page(1, "fa", "A", 1, RUN_A_HITS),
    # Run B, cap 10: page one accepts ten rows with eight URLs, so page two is unused.
    _page(2, "fb", "B", 1, _distinct_hits("b", 8) + _distinct_hits("b", 2)),
    _page(3, "fb", "B", 11, _distinct_hits("b2-", 5)),
    # Run C, cap 10: pages accept 6, 6, 6 distinct rows; two pages used, ten items kept.
    _page(4, "fb", "C", 1, _distinct_hits("c1-", 6)),
    _page(5, "fb", "C", 11, _distinct_hits("c2-", 6)),
    _page(6, "fb", "C", 21, _distinct_hits("c3-", 6)),
    # Runs D, E, F: page two fails, so the run falls back.
    _page(7, "fd", "D", 1, _distinct_hits("d", 3)),
    _page(8, "fd", "D", 11, None, failed=True),
    _page(9, "fe", "E", 1, _distinct_hits("e", 3)),
    _page(10, "fe", "E", 11, None, failed=True),
    _page(11, "ff", "F", 1, _distinct_hits("f", 3)),
    _page(12, "ff", "F", 11, None, failed=True),
    # Run A landed page one twice; the later copy (larger page_id) is ignored.
    _page(13, "fa", "A", 1, _distinct_hits("copy", 4)),
]

SNAP_ITEMS = [{"title": f"old {i}", "url": f"{SITE}study-guide/old{i}", "snippet": "",
               "company": "Apple", "first_seen": "2026-02-01T00:00:00+00:00"} for i in range(3)]


def write_case_tables(spark, path: str) -> str:
    """Write the made-up feed tables of these cases under ``path``."""
    ts = dt.datetime(2026, 2, 1)
    rows = {
        "feeds": [(f, "forum.example.net/discuss", 10 if f == "fb" else None, None,
                   "s" if f == "fa" else None, None, ts) for f in ("fa", "fb", "fd", "fe", "ff")],
        "entity_dict": [(1, "Amazon", ["amazon"]), (2, "Apple", ["apple"]),
                        (3, "Google", ["google"]), (5, "Meta", ["meta"]),
                        (7, "Netflix", ["netflix"]), (9, "Tesla", ["tesla"])],
        "topic_dict": [(1, "Graph", ["graph", "bfs"]), (2, "DP", ["dp"]),
                       (3, "System Design", ["design"]), (4, "SQL", ["cte"]),
                       (5, "String", ["regex"])],
        "runs": [(r, f, T0, None) for r, f in (("A", "fa"), ("B", "fb"), ("C", "fb"),
                                               ("D", "fd"), ("E", "fe"), ("F", "ff"))],
        "posts": [],
        "search_pages": PAGES,
        "snapshots": [("fd/data/t/t.json", "fd", "old", "2026-02-01T00:00:00+00:00", 3,
                       SNAP_ITEMS)],
        "manifests": [("old", "fd", ts, "fd/data/t/t.json", 3),
                      ("old-e", "fe", ts, "fe/data/missing.json", 3),
                      ("old-f", "ff", ts, None, 0)],
        "model_replies": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_case_tables(spark, str(tmp_path_factory.mktemp("cases")))


@pytest.fixture(scope="module")
def ctx(spark, folder):
    return FeedContext(spark, folder)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_run_a_tags_and_dedups(ctx):
    got = _rows(ctx.feed_rows.where("run_id = 'A'"), "seq", "entity", "is_fallback")
    assert got == [(1, "Google", False), (2, "Amazon", False), (6, "Tesla", False),
                   (7, "Meta", False), (10, "Google", False)]


def test_first_seen_is_run_start_to_the_second(ctx):
    seen = {r["first_seen"] for r in ctx.feed_rows.where("run_id = 'A'").collect()}
    assert seen == {T0.replace(microsecond=0)}


def test_page_budget_counts_duplicates(ctx):
    used = _rows(ctx.budget.where("run_id in ('B', 'C')"), "run_id", "start", "used")
    assert used == [("B", 1, True), ("B", 11, False),
                    ("C", 1, True), ("C", 11, True), ("C", 21, False)]
    counts = dict(_rows(ctx.feed_rows.groupBy("run_id").count(), "run_id", "count"))
    assert counts["B"] == 8 and counts["C"] == 10


def test_fallback_branches(ctx):
    sources = dict(_rows(ctx.decisions, "run_id", "source"))
    assert sources == {"A": "fresh", "B": "fresh", "C": "fresh", "D": "snapshot", "E": "none",
                       "F": "partial"}
    d = _rows(ctx.feed_rows.where("run_id = 'D'"), "seq", "title", "entity", "is_fallback")
    assert d == [(1, "old 0", "Apple", True), (2, "old 1", "Apple", True),
                 (3, "old 2", "Apple", True)]
    assert ctx.feed_rows.where("run_id = 'E'").count() == 0
    assert _rows(ctx.feed_rows.where("run_id = 'F'"), "is_fallback") == [(False,)] * 3


def _run_lists(ctx):
    items = trends.feed_item_table(ctx.feed_rows.where("run_id = 'A'"))
    lists = items.select("run_id").distinct().withColumn("has_items", F.lit(True))
    return ItemLists(items, lists, ["run_id"], ctx.topics)


def test_ranks_percentages_and_trend_line(ctx):
    lists = _run_lists(ctx)
    assert _rows(lists.ranks, "rank", "entity", "n") == [
        (1, "Google", 2), (2, "Amazon", 1), (3, "Tesla", 1), (4, "Meta", 1)]
    pct = dict(_rows(trends.percent_of_max(lists.counts, ["run_id"]), "entity", "pct"))
    assert pct == {"Google": 100, "Amazon": 50, "Tesla": 50, "Meta": 50}
    lines = dict(_rows(lists.lines, "rank", "line"))
    assert lines[1] == "Google: Graph(1), DP(1), String(1)"
    topics = dict(_rows(trends.classify_topics(lists.items, ["run_id"], ctx.topics),
                        "seq", "topics"))
    assert topics[3] == ["SQL"] and topics[4] == ["Other"]


def test_percent_rounds_half_to_even(spark):
    counts = spark.createDataFrame([("k", e, n) for e, n in
                                    (("a", 8), ("b", 5), ("c", 3), ("d", 1))],
                                   "k string, entity string, n long")
    pct = dict(_rows(trends.percent_of_max(counts, ["k"]), "entity", "pct"))
    assert pct == {"a": 100, "b": 62, "c": 38, "d": 12}


def test_empty_digest(spark, ctx):
    empty = spark.createDataFrame([], "run_id string, seq long, title string, url string, "
                                      "snippet string, entity string")
    lists = spark.createDataFrame([("Z", False)], "run_id string, has_items boolean")
    digest = ItemLists(empty, lists, ["run_id"], ctx.topics).digest.collect()
    assert digest[0]["digest"] == "# Daily Interview Feed Summary\n\n## Sample Questions\n"


def test_strip_section(spark):
    docs = spark.createDataFrame(
        [(1, "a\n## Sample Questions\nx\n### y\n## B\nz\n"),
         (2, "## Sample Questions\nx\n## Sample Questions\ny"),
         (3, None)], "id int, text string")
    got = dict(_rows(reports.strip_section(docs, "id"), "id", "text"))
    assert got == {1: "a\n## B\nz", 2: "## Sample Questions\ny", 3: None}


def test_slug_and_label(spark):
    df = spark.createDataFrame([("A&B é",)], "e string")
    row = df.select(slug("e").alias("s"), html_escape("e").alias("l")).first()
    assert (row["s"], row["l"]) == ("tab-A-B--", "A&amp;B é")


def test_snapshot_token(spark):
    df = spark.createDataFrame([("2024-01-01", "s", "r1"), ("2024-01-01", "", "r1")],
                               "d string, salt string, run string")
    got = [r[0] for r in df.select(publish.snapshot_token(F.col("d"), F.col("salt"),
                                                          F.col("run"))).collect()]
    assert got[0] == "51d525d2de6c6972"
    assert got[1] == hashlib.sha256(b"2024-01-01::r1").hexdigest()[:16]


def test_publish_is_idempotent_and_resumes(spark, ctx, tmp_path):
    root = str(tmp_path / "store")
    publish.write_snapshots(ctx.feed_rows, ctx.runs, ctx.t.feeds, root, owner="daily")   # stopped here
    assert publish.published_snapshots(spark, root).count() == 0
    first = publish.publish(spark, ctx.feed_rows, ctx.runs, ctx.t.feeds, root, "daily")
    again = publish.publish(spark, ctx.feed_rows, ctx.runs, ctx.t.feeds, root)
    assert _rows(first, "run_id", "count") == _rows(again, "run_id", "count")
    assert _rows(again, "run_id", "count") == [("A", 5), ("B", 8), ("C", 10), ("D", 3),
                                               ("E", 0), ("F", 3)]
    stored = publish.published_snapshots(spark, root)
    assert stored.count() == 6
    items = stored.where("run_id = 'A'").first()["items"]
    assert [i["company"] for i in items] == ["Google", "Amazon", "Tesla", "Meta", "Google"]


def test_url_history_by_run_equals_all_at_once(spark, ctx, tmp_path):
    fresh = ctx.fresh_rows
    whole = publish.merge_url_history(spark, str(tmp_path / "all"), fresh)
    one_by_one = None
    for run in ("A", "B", "C", "F", "A"):       # A twice: merging is idempotent per run
        one_by_one = publish.merge_url_history(spark, str(tmp_path / "each"),
                                               fresh.where(F.col("run_id") == run),
                                               compact_every=2)
    cols = whole.columns
    assert _rows(whole, *cols) == _rows(one_by_one, *cols)


def test_current_manifest_any_split(spark, folder, tmp_path):
    log = FeedContext(spark, folder).t.manifests
    a = publish.upsert_table(spark, str(tmp_path / "a"), publish_jobs.CURRENT_MANIFEST,
                             lambda cur: publish.merge_current_manifest(cur, log))
    for part in ("feed_id = 'fe'", "feed_id <> 'fe'", "true"):
        b = publish.upsert_table(spark, str(tmp_path / "b"), publish_jobs.CURRENT_MANIFEST,
                                 lambda cur, p=part: publish.merge_current_manifest(
                                     cur, log.where(p)))
    cols = a.columns
    assert _rows(a, *cols) == _rows(b, *cols)


def test_manifest_times_and_daily_run(spark, ctx, folder):
    manifest = publish_jobs.build_manifest(spark, folder)
    starts = {r["run_id"]: r["started_at"] for r in ctx.t.runs.collect()}
    for r in manifest.collect():
        assert r["updated_at"].microsecond == 0
        assert r["updated_at"] >= starts[r["run_id"]]
    daily = {r["run_id"]: r for r in publish_jobs.daily_feed_run(spark, folder).collect()}
    counts = dict(_rows(ctx.feed_rows.groupBy("run_id").count(), "run_id", "count"))
    assert {k: v["count"] for k, v in daily.items()} == {r: counts.get(r, 0) for r in starts}
    shown = {r["run_id"]: r["shown"] for r in trend_jobs.choose_summary(spark, folder).collect()}
    assert {k: v["summary"] for k, v in daily.items()} == shown
    assert "<section id='tab-Google'>" in daily["A"]["page_html"]


def test_landing_parses_and_quarantines(spark, tmp_path):
    from feedloom.sources.landing import land_search_pages, quarantined_lines

    # Made-up landed lines for the test: two good pages (one with an unknown field and
    # no items), then broken lines.
    lines = [
        '{"page_id": 5, "feed_id": "fa", "run_id": "A", "start": 1, "failed": false, '
        '"fetched_at": "2026-03-02T08:00:00.123456Z", "items": [{"link": "x", "title": null}], '
        '"search_information": {"total_results": "7"}, "extra": 1}',
        '{"page_id": 6, "feed_id": "fa", "run_id": "A", "start": 11, "failed": true}',
        '{"page_id": 7, "feed_id": ',
        '{"feed_id": "fa"}',
        "plain text",
    ]
    src = tmp_path / "raw.jsonl"
    src.write_text("\n".join(lines) + "\n")
    pages = land_search_pages(spark, str(src), str(tmp_path / "out")).orderBy("page_id").collect()
    assert [p["page_id"] for p in pages] == [5, 6]
    assert pages[0]["fetched_at"] == dt.datetime(2026, 3, 2, 8, 0, 0, 123456)
    assert pages[0]["items"][0]["link"] == "x" and pages[0]["items"][0]["title"] is None
    assert pages[1]["items"] is None and pages[1]["failed"] is True
    bad = {r["raw_text"] for r in quarantined_lines(spark, str(tmp_path / "out")).collect()}
    assert bad == set(lines[2:])
