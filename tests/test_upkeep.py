"""Late pages, rule changes, large directories and the item history. All texts are made up."""

from __future__ import annotations

import pytest
from conftest import table_folder
from oracle import spark_rows
from pyspark.sql import functions as F

from feedloom.functions import dictionaries
from feedloom.functions.folding import folded_char
from feedloom.operators import curate, history, publish
from feedloom.operators.directory import tag_from_directory
from feedloom.plans import feed_jobs, upkeep_jobs
from feedloom.rules import FeedRules

NAMES = [(3, "Orb", "orb tree"), (1, "Late", "TREES"), (2, "Sigma", "σς"), (9, "One", "x"),
         (5, "Wide", "\U00010400b"), (4, "Null", None), (7, "Twice", "tree"), (8, "Twice", "absorb tree")]


def test_directory_tags_like_a_plain_search(spark):
    texts = ["Absorb trees", "absorb  tree", "ΣΣ!", "max", "\U00010428B", "nothing", "", None, "Iİ", "TREE " * 3000]
    hits = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, t string, entity string")
    names = spark.createDataFrame(NAMES, "ordinal int, entity string, name string")
    found = tag_from_directory(hits, names, F.coalesce("t", F.lit(""))).select("id", "entity").collect()

    def fold(text):
        return "".join(map(folded_char, text or ""))

    want = {(i, min((o, e) for o, e, n in NAMES if n is not None and fold(n) in fold(t))[1])
            for i, t in enumerate(texts) if any(n is not None and fold(n) in fold(t) for _, _, n in NAMES)}
    assert {(r.id, r.entity) for r in found} == want and len(found) == len(want)
    with_empty = names.unionByName(spark.createDataFrame([(6, "Any", "")], names.schema))
    assert tag_from_directory(hits, with_empty, F.coalesce("t", F.lit(""))).count() == len(texts)
    assert tag_from_directory(hits, names.limit(0), F.col("t")).count() == 0


def test_large_dictionaries_tag_like_small_ones(spark, monkeypatch):
    folder = table_folder("odd")
    small = sorted(map(repr, spark_rows(feed_jobs.tag_entity(spark, folder))))
    monkeypatch.setattr(dictionaries, "MAX_TERMS", 3)
    assert small == sorted(map(repr, spark_rows(feed_jobs.tag_entity(spark, folder))))


@pytest.mark.parametrize("patterns,kept", [((), ["a", "HTTP://B/x"]), (("^http", "zzz"), ["HTTP://B/x"]), (("q|a",), ["a"])])
def test_any_allow_list_can_replace_the_sections(spark, patterns, kept):
    hits = spark.createDataFrame([("a",), ("",), (None,), ("HTTP://B/x",)], "link string")
    found = curate.filter_url_allowlist(hits, FeedRules(allow_patterns=patterns))
    assert [r.link for r in found.collect()] == kept


def test_equal_rules_change_nothing(spark):
    assert upkeep_jobs.preview_rule_change(spark, table_folder("sf0.001"), FeedRules()).count() == 0


def test_republishing_leaves_other_runs_and_the_newest_publish(spark, tmp_path):
    folder, root = table_folder("sf0.01"), str(tmp_path / "store")
    feed_jobs.build_feed(spark, folder, root)
    old = {r.json_path: r for r in publish.stored_snapshots(spark, root).collect()}
    changed = {r.run_id: r["count"] for r in upkeep_jobs.republish_late_runs(spark, folder, root).collect()}
    new = publish.stored_snapshots(spark, root).where(~F.col("json_path").isin(*old)).collect()
    assert changed and {r.run_id: r["count"] for r in new} == changed
    assert {r.json_path: r for r in publish.stored_snapshots(spark, root).where(
        F.col("json_path").isin(*old)).collect()} == old


def test_item_history_grows_by_what_is_new(spark, tmp_path):
    folder, root = table_folder("sf0.001"), str(tmp_path)
    first = sorted(map(repr, spark_rows(upkeep_jobs.rebuild_item_history(spark, folder, root))))
    # An addition that stopped before it named its sources is not read.
    (spark.read.schema(history.ITEMS).parquet(f"{root}/items").limit(5)
     .write.parquet(f"{root}/items/batch=stopped"))
    assert first == sorted(map(repr, spark_rows(upkeep_jobs.rebuild_item_history(spark, folder, root))))
