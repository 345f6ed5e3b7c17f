"""The whole pipeline on a small corpus, and edge cases of single operators. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm import memory, near_duplicates, repeated_passages, tokens, url_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abdegilmnorstu", k=draw.randint(2, 8))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    passage = _prose(0, 90)
    texts = [_prose(i, 150) for i in range(1, 30)]
    texts += [texts[0], texts[1] + " more", "12345 ...", None, "", f"{_prose(40, 60)}. {passage} {_prose(41, 60)}",
              f"{_prose(42, 60)}. {passage} {_prose(43, 60)}"]
    rows = [(i, t, "xx", f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(29))
    assert kept["language"].keys() == clean | {29, 30, 34, 35}
    assert kept["near_duplicates"].keys() == clean | {34, 35}
    assert len(kept["repeated_passages"][35]) < len(texts[35]) - len(passage) / 2
    assert all(kept["repeated_passages"][i] == texts[i] for i in clean | {34})
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(pieces["doc_id"]) == kept["mixing"].keys()
    assert (pieces.groupby("doc_id")["length"].sum() % pieces.groupby("doc_id")["doc_tokens"].first() == 0).all()


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_special_tokens_get_the_tokenizers_ids():
    coder = tokens.encoder(tokens.default_tokenizer())
    texts = ["a <|endoftext|> b", "a<|endoftext|>b  <|endoftext|>\n\n<|endoftext|>", "<|endoftext|"]
    ids, sizes = coder.encode(texts, 7)
    whole = [[*coder.tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts]
    assert ids.tolist() == sum(whole, []) and sizes.tolist() == list(map(len, whole))


def test_nul_bytes_count_in_words():
    words = [b"a", b"a\0", b"\0", b"\0\0", b"\0a"]
    assert len({int(near_duplicates.word_hashes(w)[0]) for w in words}) == len(words)


def test_columns_may_have_any_names(spark):
    pages = spark.createDataFrame([("http://x.org/a", 1, 2)], "url string, best int, _hash int")
    rules = url_rules.rule_table(spark, url_rules.CRAWL_RULES)
    assert url_rules.judge_urls(pages, rules).first().best == 1
    docs = spark.createDataFrame([(1, _prose(1, 60), 5, 6), (2, _prose(1, 60), 5, 6)],
                                 "doc_id long, text string, runs int, run int")
    found = repeated_passages.remove_repeated_passages(docs).where(F.col("removed_words") > 0).first()
    assert (found.doc_id, found.runs, found.run) == (2, 5, 6)


def test_a_worker_remembers_one_purpose():
    first = memory.remember("a", lambda: np.zeros(3))
    assert memory.remember("a", lambda: None) is first
    memory.remember("b", list)
    assert memory.remember("a", lambda: 5) == 5
