"""The corpus jobs on empty tables, and their token ids and neighbours against plain versions."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from conftest import table_folder
from tokenizers import Tokenizer

from feedloom.llm import centroids, language, mixing, near_duplicates, neighbours, packing, repeated_passages
from feedloom.llm import sharding, similar_vectors, token_files, url_rules, warc, whitening

JOBS = [url_rules.judge_crawled_pages, near_duplicates.group_documents, sharding.shard_documents,
        neighbours.search_embeddings, packing.pack_corpus, mixing.mix_documents, similar_vectors.group_embeddings,
        token_files.index_corpus_tokens, repeated_passages.clean_documents, language.identify_documents,
        whitening.whiten_embeddings, warc.archive_crawled_pages, centroids.cluster_embeddings]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages"):
        (spark.read.parquet(f"{table_folder('sf0.001')}/{name}.parquet").limit(0)
         .write.parquet(f"{folder}/{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_and_written_ids_are_those_of_the_tokenizer(spark, tmp_path):
    texts = [None, "", " ", "One  two\n\nthree.", "naïve 日本 \U0001f600‍", "a<|endoftext|>b", "same", "same",
             "long text, " * 2500, "x" * 5000]
    spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = {3 * i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    start = 0
    for row in sorted(token_files.index_corpus_tokens(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id):
        want = [*ids[row.doc_id], 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), _crc(want))
        start += len(want)
    assert start == sum(len(i) + 1 for i in ids.values())
    pieces = packing.pack_corpus(spark, str(tmp_path)).collect()
    for doc_id, own in ids.items():
        at = 0
        for row in sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.start):
            assert row.start == at and row.ids_crc32 == _crc([*own, 1][at:at + row.length])
            at += row.length
        assert at == len(own) + 1


def test_relaxed_search_finds_nine_of_ten_neighbours(spark):
    table = spark.read.parquet(f"{table_folder('sf0.1')}/embeddings.parquet").select("vec_id", "embedding")
    rows = table.where("embedding is not null").toPandas()
    names, points = rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), np.float64)
    found = {}
    for row in neighbours.nearest(neighbours.build_index(table), table.where("vec_id % 20 = 0"), factor=0.8).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = 0
    for query, own in found.items():
        scores = points @ points[names == query][0]
        scores[names == query] = -np.inf
        hits += len(own & set(names[np.argsort(-scores)[:20]].tolist()))
    assert len(found) == (names % 20 == 0).sum() and hits >= 0.9 * 20 * len(found)
