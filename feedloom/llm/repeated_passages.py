"""Remove passages that repeat across documents, sentence by sentence.

Every run of consecutive sentences that reaches a minimum of words is hashed, at every
sentence start. The first document with a run keeps it; elsewhere the sentences it covers
go. Sentences are also parted after the word with the smallest hash of every few neighbours.
Where a part ends thus depends on the words around that place alone, so a passage is cut
alike wherever it stands, and no part is longer than those few words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.memory import remember
from feedloom.session import stage

WORD = re.compile(rb"\S+\s*")
MIN_WORDS = 20
#: A part ends at least once in so many words. Every repeated passage of
#: ``min_words + 3 * WINDOW - 2`` words (51) then holds a run that is cut alike in all places.
WINDOW = 11
_FACTOR = 0x9E3779B97F4A7C15


class _Words(dict):
    """Hash of a word with the white space after it; the last bit says if a sentence ends."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        word = token.rstrip()
        value = xxhash.xxh3_64_intdigest(word.lower())
        ends = word.rstrip(b"\"')").endswith((b".", b"!", b"?")) or b"\n" in token[len(word):]
        self[token] = value = value & ~1 | ends
        return value


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 15), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _slide(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest value of each ``WINDOW`` neighbours."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _part_ends(values: np.ndarray) -> np.ndarray:
    """Whether each word has the smallest hash of some ``WINDOW`` neighbours it is one of."""
    if len(values) < WINDOW:
        return np.zeros(len(values), bool)
    least = np.zeros(len(values) + WINDOW - 1, np.uint64)
    least[WINDOW - 1:len(values)] = _slide(np.minimum, values)
    return _slide(np.maximum, least) == values


def sentence_runs(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last word (exclusive) of each run, and where each word starts.

    A run starts at a sentence and takes as many whole ones as ``min_words`` words need.
    The places of the words have one more entry, the end of the text.
    """
    tokens = WORD.findall(text)
    known = remember("words of passages", _Words)
    values = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    places = len(text) - int(sizes.sum()) + np.concatenate([[0], np.cumsum(sizes)])
    words = values | np.uint64(1)
    ends = np.flatnonzero((values & np.uint64(1)).astype(bool) | _part_ends(words)) + 1
    if len(tokens) and (not len(ends) or ends[-1] < len(tokens)):
        ends = np.append(ends, len(tokens))
    starts = np.concatenate([[0], ends[:-1]])[:len(ends)].astype(np.int64)
    last = np.searchsorted(ends, starts + min_words)
    starts, last = starts[last < len(ends)], ends[last[last < len(ends)]]
    up, down = _power_tables(len(tokens) + 1)
    # The sentence mark stays out of the hash: a passage may end a text or be followed by a line end.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(values)])])
    return ((sums[last] - sums[starts]) * down[starts]).view(np.int64), starts, last, places


def _hash_runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, runs = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            found = np.unique(sentence_runs(text.as_py(), min_words)[0])
            runs.append(found)
            ids.append(np.full(len(found), doc_id, np.int64))
        if runs:
            yield pa.RecordBatch.from_pydict({"run": np.concatenate(runs), "doc_id": np.concatenate(ids)})


def cut_repeats(text: bytes, repeated: np.ndarray, min_words: int) -> tuple[bytes, int]:
    """The text without the ``repeated`` runs and without runs it has itself before.

    Also returns the number of words removed.
    """
    runs, starts, ends, places = sentence_runs(text, min_words)
    first = np.zeros(len(runs), bool)
    first[np.unique(runs, return_index=True)[1]] = True
    gone = ~first | np.isin(runs, repeated)
    if not gone.any():
        return text, 0
    cover = np.zeros(len(places), np.int64)
    np.add.at(cover, starts[gone], 1)
    np.add.at(cover, ends[gone], -1)
    removed = np.cumsum(cover)[:-1] > 0
    edges = np.flatnonzero(np.diff(removed, prepend=True, append=True))
    kept = [text[places[a]:places[b]] for a, b in zip(edges[::2], edges[1::2])]
    return text[:places[0]] + b"".join(kept), int(removed.sum())


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.int64)
    for batch in batches:
        out = [(None, 0) if text is None else
               cut_repeats(text, none if runs is None else np.array(runs, np.int64), min_words)
               for text, runs in zip(batch["text"].to_pylist(), batch["_runs"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names if c not in ("text", "_runs")),
             pa.array([t for t, _ in out], pa.binary()).cast(pa.string()),
             pa.array([n for _, n in out], pa.int64())],
            [*(c for c in batch.schema.names if c not in ("text", "_runs")), "text", "removed_words"])


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove runs of sentences that an earlier document has already.

    Returns every row of ``docs`` with its columns, a shortened ``text`` and the number of
    ``removed_words`` (a column of that name is replaced). The document with the smallest
    ``doc_id`` keeps a run; a document that repeats a run itself keeps the first. Runs are
    compared word by word, A-Z in lower case. Null and empty texts stay as they are. Rows
    without an id lose what they repeat themselves only. Rows that share an id count as one
    document, so equal ones stay alike. An empty table gives an empty one.
    """
    columns = [c for c in docs.columns if c != "removed_words"]
    texts = docs.select(*columns).withColumn("text", F.col("text").cast("binary"))
    runs = stage(texts.where("doc_id is not null and text is not null").select("doc_id", "text")
                 .mapInArrow(lambda b: _hash_runs(b, min_words), "run long, doc_id long"), "sentence-runs")
    repeated = stage(runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .where("first < last").select("run", "first"), "repeated-runs")
    later = (runs.join(repeated, "run").where("doc_id > first")
             .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("run").alias("_runs")))
    others = [c for c in columns if c != "text"]
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "text string", "removed_words long"])
    return (texts.join(later, F.col("doc_id") == F.col("_doc"), "left").select(*others, "text", "_runs")
            .mapInArrow(lambda b: _cut(b, min_words), schema).select(*columns, "removed_words"))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier ones have already."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
