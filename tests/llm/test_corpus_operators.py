"""Corpus operators against brute force, round trips and odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm import (components, language, mixing, near_duplicates, neighbours, packing,
                          repeated_passages, sharding, similar_vectors, token_files, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdegilmnorstu", k=draw.randint(2, 8)))
                    + draw.choice(["", "", "", "", "", "", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = words(1, 200).split()
    near = [" ".join("changed" if i in (k, 90 + k) else w for i, w in enumerate(base)) for k in range(12)]
    return [None, "", "  \n ", "one", "one", "Two Words", *near, near[0], *(words(s, 80) for s in range(2, 30)),
            words(99, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None)], DOCS).repartition(3)


def test_url_rules_match_a_plain_loop(spark):
    hosts = ["example.org", "a.example.org", "xexample.org", "org", "b.com", "EXAMPLE.org"]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/12", "/es/x?q=/en/1", "/en#a")]
    urls += [None, "no scheme", "x://", urls[0]]
    rules = [*url_rules.CRAWL_RULES, ("example.org/en/12", "allow")]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules), slice_rows=2, default="none")

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        rest = rest.split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(r), r, v) for r, v in rules for h, _, p in [r.partition("/")]
                if ("." + host).endswith("." + h) and path.startswith("/" + p)]
        return (url, host, path, *(max(fits)[1:] if fits else (None, "none")))

    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(judge, urls), key=repr)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, k) for k in range(51, 70)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 21)} | {k: 50 for k in range(51, 70)}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, width):
    sets = [set(near_duplicates.shingles((t or "").encode(), width).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if i == j or sets[i] and
                     100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in range(len(texts))]
    rows = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, words=width).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert rows[None].component_id is None and rows[None].kept
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_words_hash_alike_wherever_they_stand():
    words = [b"a", b"ab", b"ba", b"\xc3\x89t\xc3\xa9", b"x" * 100_000, b"\x1c", b"\x00", b"end."] * 3_000
    hashes = near_duplicates.word_hashes(b" \t" + b"\x0b\r\n".join(words[:9]) + b" " + b" ".join(
        w for w in words if len(w) < 9) + b"\f")
    known = {w: int(near_duplicates.word_hashes(w)[0]) for w in set(words)}
    assert len(set(known.values())) == len(known)
    assert hashes.tolist() == [known[w] for w in words[:9] + [w for w in words if len(w) < 9]]
    assert [len(near_duplicates.word_hashes(t)) for t in (b"", b" ", b"\n\t")] == [0, 0, 0]


def test_repeated_passages_stay_in_the_first_document_only(spark):
    passage = words(7, 60)
    made = [(3, f"{words(i, 40)}\n{passage} {words(i + 50, 40)}", "old") for i in (1,)]
    made += [(4, f"{words(2, 33)} {passage}\n{words(60, 20)}", "old"), (5, words(3, 90), "old"), (6, None, "old")]
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(
        spark.createDataFrame(made, "doc_id long, text string, removed_words string")).collect()}
    before = {i: t for i, t, _ in made}
    assert all(rows[i].text == before[i] and rows[i].removed_words == 0 for i in (3, 5, 6))
    assert 30 <= rows[4].removed_words <= 75
    assert rows[4].text.startswith(words(2, 20)) and rows[4].text.endswith(words(60, 20)[-40:])


def test_every_passage_of_51_words_holds_a_common_run():
    draw = random.Random(8)
    some = lambda n: " ".join("".join(draw.choices("abdegilmnorstu", k=5)) for _ in range(n))
    for _ in range(2000):
        passage = some(51)
        one, other = (repeated_passages.sentence_runs(f"{some(15)} {passage} {some(15)}".encode(), 20)[0] for _ in "ab")
        assert np.isin(one, other).any()
    assert repeated_passages.cut_repeats(b"same " * 1000, np.zeros(0, np.int64), 20)[1] > 900


def test_shards_have_equal_bytes_and_gapless_places(docs, texts):
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == len(texts) + 1
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 8 for r in rows if r.doc_id is not None)


def test_rebalancing_moves_few_slots():
    sizes = {s: 100 + s % 17 for s in range(1000)}
    placed = sharding.deal_slots(sizes, 8)
    grown = sharding.rebalance_slots(placed, sizes, 9)
    load = [sum(sizes[s] for s in sizes if grown[s] == k) for k in range(9)]
    assert max(load) - min(load) < 0.03 * max(load)
    assert sum(placed[s] != grown[s] for s in sizes) < 1000 / 7


def test_a_stored_slot_map_is_rebalanced(spark, tmp_path):
    path = str(tmp_path / "map")
    table = spark.createDataFrame([(i, words(i, 20)) for i in range(1200)], "doc_id long, text string")
    runs = [{r.doc_id: r for r in sharding.shard_by_bytes(some, n, 512, path).collect()}
            for some, n in ((table.where("doc_id < 1000"), 4), (table, 5), (table, 3))]
    assert [len(rows) for rows in runs] == [1000, 1200, 1200]
    assert sharding.read_slot_map(spark, path).first()["version"] == 3
    for rows, n in zip(runs, (4, 5, 3)):
        load = [sum(r["size"] for r in rows.values() if r.shard == k) for k in range(n)]
        assert max(load) - min(load) < 0.03 * max(load)
        places = sorted((r.shard, r.slot) for r in rows.values())
        assert places == [(k, i) for k in range(n) for i in range(sum(r.shard == k for r in rows.values()))]
    assert sum(runs[1][i].shard != r.shard for i, r in runs[0].items()) < 1000 / 3


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs, [5, 2, 1]).collect()
    for pattern in {r.pattern for r in rows}:
        own = [r for r in rows if r.pattern == pattern]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert sum(r["size"] for r in own) == own[0].source_size
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)


def test_flow_repeats_only_where_it_must():
    taken = mixing.route_words({("a",): 10, ("b",): 100, ("a", "b"): 20}, {"a": 35, "b": 60})
    assert sum(taken.values()) == 95 and taken[("a", "b")] == 20 and taken[("a",)] == 15


def test_packing_keeps_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    encode = lambda t: [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1]
    rows = packing.pack_documents(docs, length=256, tokenizer=path).collect()
    for doc_id in (0, 1, 5, 6, len(texts) - 1):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == encode(texts[doc_id])
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 256


def test_cuts_cost_no_more_than_any_others():
    draw = random.Random(5)
    for _ in range(30):
        places = sorted(draw.sample(range(1, 40), 14))
        if max(np.diff([0, *places])) > 12:
            continue
        price = [draw.randint(0, 5) for _ in places]
        best = {0: 0}
        for p, c in zip(places, price):
            best[p] = min(best[q] + 12 - (p - q) + c for q in best if p - q <= 12)
        cuts = packing.choose_cuts(np.array(places), np.array(price), 12)
        cost = sum(12 - (b - a) + price[places.index(b)] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and cost == best[places[-1]]


def test_token_files_answer_queries():
    ids = np.random.default_rng(1).integers(0, 70, 3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all() and [matrix.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    for token in (0, 3, 69, 70, 500):
        assert matrix.places(token) == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 1000) == (ids[:1000] == token).sum()


def test_token_files_come_back_in_order(spark, docs, texts, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path)
    rows = (token_files.read_token_files(spark, path).join(token_files.block_starts(spark, path), ["shard", "block"])
            .select((F.col("first") + F.col("place")).alias("start"), "doc_id", "n_tokens", "ids").orderBy("start").collect())
    assert [r.doc_id for r in rows] == [None, *range(len(texts))]
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert all(len(r.ids) == 4 * r.n_tokens and r.ids[-4:] == b"\2\0\0\0" for r in rows)


def vectors(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(400, 8)).astype(np.float32)
    points[300:] = points[0] + draw.normal(size=(100, 8)) * 0.2
    points[390:] = points[389]
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [None] * 8, 0), (904, [1.0, 2.0], 0)]
    return points.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_exact_search_matches_brute_force(spark):
    points, table = vectors(spark)
    found = neighbours.nearest(neighbours.build_index(table), table.where("vec_id < 40"), k=5).collect()
    scores = points[:40] @ points.T
    np.fill_diagonal(scores, -np.inf)
    for q in range(40):
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == q)
        assert [v for _, v in own] == np.lexsort((np.arange(400), -scores[q].round(12)))[:5].tolist()


def test_similar_vectors_match_all_pairs(spark):
    points, table = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    same = np.arange(400) % 2
    linked = (unit @ unit.T >= 0.93) & (same[:, None] == same)
    np.fill_diagonal(linked, False)
    rows = {r.vec_id: r for r in similar_vectors.group_similar_vectors(table).collect()}
    assert [rows[i].n_links for i in range(400)] == linked.sum(axis=1).tolist()
    group = np.arange(400)
    for _ in range(20):
        group = np.minimum(group, np.where(linked, group, 400).min(axis=1))
    assert [rows[i].component_id for i in range(400)] == group.tolist()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(900, 905))


def test_no_link_is_lost_between_hundreds_of_cells(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "PER_CENTRE", 10)
    monkeypatch.setattr(similar_vectors, "SAMPLE", 1)
    draw = np.random.default_rng(4)
    points = draw.normal(size=(4000, 64))
    points[2000:] = points[:2000] + draw.normal(size=(2000, 64)) * 0.38
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    assert 1000 < linked.sum() < 4000
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)],
                                  "vec_id long, embedding array<double>, label int")
    rows = {r.vec_id: r for r in similar_vectors.group_similar_vectors(table).collect()}
    assert [rows[i].n_links for i in range(4000)] == linked.sum(axis=1).tolist()


def test_language_of_held_out_texts(spark):
    made = [(i, " ".join(random.Random(i).choices(pool, k=30)), lang) for i in range(60) for lang, pool in
            [[("aa", ["bado", "kobu", "duka", "obak"]), ("bb", ["sirt", "tris", "ists", "rits"])][i % 2]]]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(table.where(~language.held_out()))
    assert all(profiles.identify(text)[0] == lang for i, text, lang in made if zlib.crc32(str(i).encode()) % 3 == 1)
    assert profiles.identify(None) == profiles.identify("12 !?") == ("und", 0.0)
    assert language.learn_profiles(table.limit(0)).identify("bado") == ("und", 0.0)


@pytest.mark.parametrize("lang_of_digits", [None, "aa"])
def test_texts_stay_where_no_language_is_known(spark, lang_of_digits):
    made = [None, "", "12 !?", "bado kobu", "\u65e5\u672c", "3\u00e9"]
    table = spark.createDataFrame([(i, t, lang_of_digits if i == 2 else None) for i, t in enumerate(made)],
                                  "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5] and kept.columns == table.columns


def test_texts_of_unknown_scripts_go(spark):
    only_held_out = next(i for i in range(10, 100) if zlib.crc32(str(i).encode()) % 3 == 1)
    made = [(i, "bado kobu duka", "aa") for i in range(8)]
    made += [(8, "\u65e5\u672c", None), (9, "kobu", None), (only_held_out, "\u03b1\u03b2\u03b3", "bb")]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(8), 9, only_held_out]
