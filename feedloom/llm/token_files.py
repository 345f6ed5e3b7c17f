"""Token ids of a corpus in compressed files that answer queries.

Each shard is one Parquet file. Its rows are wavelet matrices of about a million tokens: a
plane of bits for each binary digit of the ids, highest first, and below each plane the
tokens regrouped by that digit, zeros before ones. Counts of ones before a place (rank) and
their inverse (select) then give the token at a place, a token's number of occurrences and
their places, without unpacking the other tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.tokens import default_tokenizer, encoder, small_batches
from feedloom.session import new_work_dir

#: Tokens of one matrix, give or take a document.
BLOCK = 1 << 20
FILE = ("shard int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, "
        "zeros array<long>, planes array<binary>")


class WaveletMatrix:
    """A sequence of token ids as planes of bits; ``zeros[i]`` counts the zeros of plane i."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes]):
        self.size, self.zeros, self.planes = size, zeros, planes
        self._ranks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, size = [], [], len(ids)
        width = max(1, int(ids.max()).bit_length()) if size else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for digit in range(width - 1, -1, -1):
            ones = (ids >> digit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            low, high = ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))
            zeros.append(len(low))
            ids = np.concatenate([low, high])
        return cls(size, zeros, planes)

    def decode(self) -> np.ndarray:
        """All ids in order, put together from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for digit, (zero, plane) in enumerate(zip(self.zeros[::-1], self.planes[::-1])):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size,
                                 bitorder="little").view(bool)
            above = np.empty(self.size, kind)
            above[np.flatnonzero(~ones)] = ids[:zero]
            above[np.flatnonzero(ones)] = ids[zero:] | kind(1 << digit)
            ids = above
        return ids.astype(np.uint32)

    def _words(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """A plane as 64-bit words, and the ones before each word."""
        if level not in self._ranks:
            raw = self.planes[level]
            words = np.frombuffer(raw + bytes(-len(raw) % 8 + 8), "<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self._ranks[level] = words, before
        return self._ranks[level]

    def _ones_before(self, level: int, place: int) -> int:
        words, before = self._words(level)
        word, bit = divmod(place, 64)
        return int(before[word]) + (int(words[word]) & (1 << bit) - 1).bit_count()

    def _find(self, level: int, bit: int, nth: int) -> int:
        """Place of the nth (from 0) bit of this value in a plane."""
        words, before = self._words(level)
        seen = before if bit else 64 * np.arange(len(before)) - before
        word = int(np.searchsorted(seen, nth, side="right")) - 1
        value = int(words[word]) if bit else ~int(words[word])
        for _ in range(nth - int(seen[word])):
            value &= value - 1
        return 64 * word + (value & -value).bit_length() - 1

    def token(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        found = 0
        for level, zero in enumerate(self.zeros):
            ones = self._ones_before(level, place)
            here = self._ones_before(level, place + 1) - ones
            found = found << 1 | here
            place = zero + ones if here else place - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` stand below the last plane."""
        first = 0
        if token >> len(self.planes):
            return 0, 0
        for level, zero in enumerate(self.zeros):
            ones = self._ones_before(level, first), self._ones_before(level, end)
            if token >> len(self.planes) - 1 - level & 1:
                first, end = zero + ones[0], zero + ones[1]
            else:
                first, end = first - ones[0], end - ones[1]
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before ``end``, by default everywhere."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def places(self, token: int) -> list[int]:
        """All places of a token in ascending order."""
        found = []
        for place in range(*self._range(token, self.size)):
            for level in range(len(self.planes) - 1, -1, -1):
                bit = token >> len(self.planes) - 1 - level & 1
                place = self._find(level, bit, place - self.zeros[level] if bit else place)
            found.append(place)
        return found


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    shard, block = TaskContext.get().partitionId(), 0
    names, lengths, parts, held = [], [], [], 0

    def row() -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(parts))
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
            "n_tokens": [matrix.size], "doc_ids": pa.array([names], pa.list_(pa.int64())),
            "lengths": pa.array([lengths], pa.list_(pa.int64())),
            "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
            "planes": pa.array([matrix.planes], pa.list_(pa.binary()))})

    for batch in small_batches(batches, most=1 << 20):
        ids, sizes = encoder(path).encode(batch["text"].to_pylist(), end_id)
        names += batch["doc_id"].to_pylist()
        lengths += sizes.tolist()
        parts.append(ids)
        held += len(ids)
        if held >= BLOCK:
            yield row()
            names, lengths, parts, held, block = [], [], [], 0, block + 1
    if held:
        yield row()


def write_token_files(docs: DataFrame, path: str, end_id: int = 2,
                      tokenizer: str | None = None) -> None:
    """Write the ids of every whole text in ascending ``doc_id`` order, one file per shard.

    ``end_id`` closes each document; null and empty texts consist of it alone. Null ids
    come first, and repeated rows are written each. Other columns are ignored. An empty
    table gives files without rows.
    """
    file = tokenizer or default_tokenizer()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _encode(batches, file, end_id), FILE)
     .write.option("compression", "zstd").parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            r = {name: batch[name][row] for name in batch.schema.names}
            ids = WaveletMatrix(r["n_tokens"].as_py(), r["zeros"].as_py(), r["planes"].as_py()).decode()
            lengths = r["lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([r["shard"].as_py()] * len(ends), pa.int32()),
                "block": pa.array([r["block"].as_py()] * len(ends), pa.int32()),
                "doc_id": r["doc_ids"].values, "place": ends - lengths, "n_tokens": lengths,
                "ids": pa.array([raw[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), lengths.tolist())],
                                pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files with its ids (little-endian unsigned 32-bit).

    ``place`` is the document's start in its block of its shard.
    """
    return spark.read.schema(FILE).parquet(path).mapInArrow(
        _decode, "shard int, block int, doc_id long, place long, n_tokens long, ids binary")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Tokens in all blocks before each ``shard`` and ``block``, summed shard by shard."""
    blocks = spark.read.schema(FILE).parquet(path).select("shard", "block", "n_tokens")
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    return (blocks.withColumn("inside", inside)
            .join(shards.select("shard", before.alias("before")), "shard")
            .select("shard", "block", (F.col("before") + F.col("inside")).alias("first")))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``shard``, ``block`` and ``places`` of every occurrence of a token, by rank and select."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix(r["n_tokens"], r["zeros"], r["planes"]).places(token)
                     for r in batch.select(["n_tokens", "zeros", "planes"]).to_pylist()]
            yield pa.RecordBatch.from_pydict({"shard": batch["shard"], "block": batch["block"],
                                              "places": pa.array(found, pa.list_(pa.int64()))})

    return (spark.read.schema(FILE).parquet(path)
            .mapInArrow(search, "shard int, block int, places array<long>").where("size(places) > 0"))


def index_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, and describe each document as read back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    docs = (read_token_files(spark, path)
            .select("shard", "block", "doc_id", "place", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    return (docs.join(block_starts(spark, path), ["shard", "block"])
            .select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))
