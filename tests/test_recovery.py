"""Runs rebuilt from posts, and snapshots imported from files. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from conftest import table_folder

from feedloom.operators import publish
from feedloom.operators.recovery import newest_posts
from feedloom.operators.snapshots import latest_manifest
from feedloom.plans import feed_jobs, upkeep_jobs
from feedloom.sources.snapshot_files import import_snapshot_files, unreadable_files


def test_runs_take_the_newest_posts_of_their_time(spark):
    rng = random.Random(5)
    day = dt.datetime(2026, 3, 1)

    def time():
        return day + dt.timedelta(hours=rng.randrange(300))

    posts = [(rng.choice("aab"), i, f"u{rng.randrange(60)}", time()) for i in range(400)]
    runs = [(f"r{i}", rng.choice("abc"), rng.choice([0, 1, 3, 8, 90]), time()) for i in range(60)]
    want = set()
    for run, site, cap, start in runs:
        seen = {}
        for _, i, url, at in sorted((p for p in posts if p[0] == site and p[3] <= start), key=lambda p: (-p[3].timestamp(), p[1])):
            seen.setdefault(url, i)
        want |= {(run, i, n) for n, i in enumerate(list(seen.values())[:cap], 1)}
    for block in (2, 8, 90):
        found = newest_posts(spark.createDataFrame(runs, "run_id string, site string, cap int, started_at timestamp"),
                             spark.createDataFrame(posts, "site string, post_id long, url string, posted_at timestamp"), block)
        assert sorted(map(tuple, found.collect())) == sorted(want)


def test_recovered_runs_replace_only_their_own_items(spark, tmp_path):
    folder, root = table_folder("sf0.001"), str(tmp_path / "store")

    def shown():
        rows = {}
        for r in publish.published_rows(spark, root).select("run_id", "seq", "url").collect():
            rows.setdefault(r.run_id, set()).add((r.seq, r.url))
        return rows

    feed_jobs.build_feed(spark, folder, root)
    before = shown()
    recovered = {}
    for r in upkeep_jobs.recover_stale_runs(spark, folder, root).collect():
        recovered.setdefault(r.run_id, set()).add((r.seq, r.url))
    assert recovered and shown() == before | recovered
    runs = feed_jobs.FeedContext(spark, folder).t.runs.collect()
    newest = {r.feed_id: r.run_id for r in sorted(runs, key=lambda r: (r.started_at, r.run_id))}
    latest = latest_manifest(publish.stored_manifests(spark, root)).collect()
    assert all(newest[r.feed_id] == r.run_id for r in latest if newest[r.feed_id] in recovered)


def test_import_adds_what_the_table_lacks(spark, tmp_path):
    def put(name, text):
        path = tmp_path / "files" / "feed é+1" / "data" / name / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")

    def load():
        return {r.json_path.split("/")[-2]: r for r in
                import_snapshot_files(spark, str(tmp_path / "files"), str(tmp_path / "out")).collect()}

    put("full", json.dumps({"updated_at": "t", "count": 9, "items": [{"title": "ü\n", "url": None}], "x": [1]}, indent=1))
    put("bare", "\n {}\n")
    for name, text in {"empty": "", "cut": '{"count": 1', "list": "[{}]", "two": "{} {}", "type": '{"count": "x"}'}.items():
        put(name, text)
    rows = load()
    assert set(rows) == {"full", "bare"} and rows["bare"]["items"] == [] and rows["bare"]["count"] is None
    assert rows["full"].feed_id == "feed é+1" and rows["full"]["count"] == 9
    assert tuple(rows["full"]["items"][0]) == ("ü\n", None, None, None, None)
    assert load() == rows and unreadable_files(spark, str(tmp_path / "out")).count() == 5
    put("cut", '{"count": 1}')
    assert set(load()) == {"full", "bare", "cut"} and unreadable_files(spark, str(tmp_path / "out")).count() == 4
