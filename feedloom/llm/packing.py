"""Pack documents into training sequences in their order, with little padding.

The token stream of a partition is cut into windows of at most ``length`` tokens. Cuts fall
at document ends, sentence ends or, in long stretches without either, at fixed steps. A
dynamic program picks the cuts with the least padding plus penalties for split documents.
The best window start for each end comes from a monotone queue, so time is linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.tokens import default_tokenizer, encoder, small_batches

#: Padding tokens that a cut inside a document is worth: at a sentence end, and elsewhere.
SENTENCE_CUT, FORCED_CUT = 6, 60
#: Without sentence ends a cut is possible every so many tokens.
FORCED_STEP = 256
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=1)
def _ends_sentence(path: str) -> np.ndarray:
    """For each token id, whether a sentence can end with it."""
    tokenizer = encoder(path).tokenizer
    words = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())],
                                   skip_special_tokens=False)
    return np.array([w.rstrip(" \"')").endswith((".", "!", "?", "\n")) for w in words])


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Window ends with the least total padding and penalties.

    ``places`` are the allowed cuts in ascending order, the last one the end of the stream;
    neighbours are at most ``length`` apart, the first at most ``length`` from 0.
    """
    at, price = [0, *places.tolist()], [0, *penalties.tolist()]
    before = [0] * len(at)
    best = [0] * len(at)  # least cost of a cut here, plus its place
    queue, head = [0], 0  # candidates for the window start, cheapest first
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[head]] < here - length:
            head += 1
        i = before[j] = queue[head]
        cost = best[j] = best[i] + length + price[j]
        while len(queue) > head and best[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts in a token stream whose documents end at ``ends``, and their penalties."""
    soft = np.flatnonzero(closing[ids]) + 1
    known = np.union1d(soft, ends)
    gaps = np.diff(known, prepend=0)
    extra = [np.arange(known[i] - gaps[i] + FORCED_STEP, known[i], FORCED_STEP)
             for i in np.flatnonzero(gaps > FORCED_STEP)]
    places = np.union1d(known, np.concatenate(extra)) if extra else known
    penalties = np.full(len(places), FORCED_CUT)
    penalties[np.searchsorted(places, soft)] = SENTENCE_CUT
    penalties[np.searchsorted(places, ends)] = 0
    return places, penalties


def _powers(total: int) -> list[int]:
    """``total`` as a sum of falling powers of two."""
    return [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int,
          end_id: int) -> Iterator[pa.RecordBatch]:
    closing = _ends_sentence(path)
    sequence = TaskContext.get().partitionId() << 32
    ids = np.zeros(0, np.uint32)  # not packed yet
    names: list = []  # of the documents in ids
    sizes = np.zeros(0, np.int64)
    skipped = 0  # tokens of the first document that are packed already

    def pieces(cuts: list[int]) -> pa.RecordBatch:
        doc_ends = np.cumsum(sizes) - skipped
        doc_starts = doc_ends - sizes
        cut = np.array(cuts, np.int64)
        starts = np.union1d(np.concatenate([[0], cut[:-1]]), doc_starts[(doc_starts > 0) & (doc_starts < cut[-1])])
        ends = np.append(starts[1:], cut[-1])
        doc = np.searchsorted(doc_ends, starts, side="right")
        window = np.searchsorted(cut, starts, side="right")
        raw = ids.astype("<u4").tobytes()
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([names[d] for d in doc], pa.int64()),
            "start": starts - doc_starts[doc], "length": ends - starts,
            "ids": pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
            "doc_tokens": sizes[doc], "sequence_id": sequence + window,
            "offset": starts - np.concatenate([[0], cut])[window]})

    for batch in small_batches(batches):
        new, counts = encoder(path).encode(batch["text"].to_pylist(), end_id)
        ids = np.concatenate([ids, new])
        names += batch["doc_id"].to_pylist()
        sizes = np.concatenate([sizes, counts])
        cuts = choose_cuts(*_places(ids, np.cumsum(sizes) - skipped, closing), length)[:-1]
        if cuts:
            yield pieces(cuts)
            sequence += len(cuts)
            done = int(np.searchsorted(np.cumsum(sizes) - skipped, cuts[-1], side="right"))
            skipped += cuts[-1] - int(sizes[:done].sum())
            ids, names, sizes = ids[cuts[-1]:], names[done:], sizes[done:]
    if len(ids):
        yield pieces(np.cumsum(_powers(len(ids))).tolist())


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 1,
                   tokenizer: str | None = None) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into sequences of at most ``length`` tokens.

    Returns a row per piece of a document: ``start`` (its place among the document's
    tokens), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence). ``end_id`` closes each
    document; null and empty texts consist of it alone. Documents keep the order of their
    partition, and repeated rows are packed each. What is left at a partition's end goes to
    sequences whose lengths are powers of two, which need no padding. Other columns of
    ``docs`` are ignored. An empty table gives an empty one. There is no shuffle.
    """
    path = tokenizer or default_tokenizer()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, path, length, end_id), PIECES)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
