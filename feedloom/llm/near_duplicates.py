"""Find near-duplicate documents by MinHash and keep one of each group.

A document is the set of its word shingles. Many universal hash functions give it a
signature of minima, and equal runs of minima (bands) put similar documents into common
buckets. Links are confirmed on the full sets, and links make groups.

No bucket is paired out. Documents with equal sets are one entry from the start. In each
bucket every entry is compared with one hub. Distances between sets obey the triangle
inequality, so the distances to the hub rule out most other pairs, and entries of one group
need no comparison. Of the rest, pairs whose signatures leave them a chance are compared
exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.components import connected_components
from feedloom.session import stage

BANDS, ROWS = 40, 7
SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = bytes(SPACE.match(bytes([c])) is not None for c in range(256))
#: Bytes hashed at once; a longer text is parted at white space.
PIECE = 1 << 16
_FACTOR = 0xD6E8FEB86659FD93
#: Members that one comparison task may meet for one hub.
BLOCK = 200
SETS = ("doc_id long, n_shingles long, key_a long, key_b long, buckets array<long>, "
        "sketch array<long>")


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash factor and of its inverse modulo 2**64."""
    steps = np.full((2, n), [[_FACTOR], [pow(_FACTOR, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


_piece_powers = _powers(PIECE)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: its bytes are the digits of a number, which is scrambled."""
    found, at = [], 0
    while at < len(text):
        space = SPACE.search(text, at + PIECE - 256)
        end = space.start() if space else len(text)
        piece = b" " + text[at:end] + b" "
        at = end
        up, down = _piece_powers if len(piece) <= PIECE else _powers(len(piece))
        blank = np.frombuffer(piece.translate(_IS_SPACE), np.uint8)
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        digits = np.frombuffer(piece, np.uint8) + np.uint64(1)  # else NUL bytes would not count
        sums = np.cumsum(digits * up[:len(piece)])
        starts, ends = edges[::2], edges[1::2]
        found.append(_mix((sums[ends - 1] - sums[starts - 1]) * down[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``words`` words, A-Z in lower case.

    Words are separated by ASCII white space. A shorter text is one shingle; a text without
    words has none.
    """
    hashes = word_hashes((text or b"").lower())
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
    runs = np.sort(_mix(runs))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Parameters of n universal hash functions ``a * x + b`` modulo 2**32, ``a`` odd."""
    draw = np.random.default_rng(20_011).integers(0, 1 << 32, (2, n, 1), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def minima(shingle_set: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    x = (shingle_set >> np.uint64(32)).astype(np.uint32)
    parts = [(a * x[i:i + 256] + b).min(axis=1) for i in range(0, len(x), 256)]
    return np.minimum.reduce(parts)


def sketch(signature: np.ndarray) -> np.ndarray:
    """One bit of each minimum, packed into 64-bit words."""
    bits = np.packbits((signature >> np.uint32(5) & np.uint32(1)).astype(bool))
    return np.append(bits, np.zeros(-len(bits) % 8, np.uint8)).view(np.int64)


def may_be_alike(percent: int) -> str:
    """Whether the sketches of x and y differ in no more bits than those of similar sets.

    Sets alike by J differ in a bit with a chance of (1 - J) / 2. The limit lies 5.5
    standard deviations above the mean: it is passed wrongly once in 10 million times.
    """
    n, p = BANDS * ROWS, (1 - percent / 100) / 2
    differing = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(-(-n // 64)))
    return f"{differing} <= {n * p + 5.5 * (n * p * (1 - p)) ** 0.5}"


def _sign(batches: Iterator[pa.RecordBatch], words: int, bands: int,
          rows: int) -> Iterator[pa.RecordBatch]:
    a, b = _multipliers(bands * rows)
    band = np.arange(bands, dtype=np.uint64)
    for batch in batches:
        out = []
        for text in batch["text"]:
            found = shingles(text.as_py(), words)
            if not len(found):
                out.append((0, 0, 0, None, None))
                continue
            runs = band
            signature = minima(found, a, b)
            for column in signature.reshape(bands, rows).T:
                runs = _mix(runs * np.uint64(0x9E3779B97F4A7C15) + column)
            keys = np.array([found.sum(), _mix(found + np.uint64(1)).sum()]).view(np.int64)
            out.append((len(found), int(keys[0]), int(keys[1]), runs.view(np.int64), sketch(signature)))
        sizes, key_a, key_b, buckets, sketches = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(key_a, pa.int64()),
             pa.array(key_b, pa.int64()), pa.array(buckets, pa.list_(pa.int64())),
             pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "key_a", "key_b", "buckets", "sketch"])


def _compare(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Compare each member with the hub that precedes it in the sorted rows."""
    hub, hub_set = None, None
    for batch in batches:
        rows = []
        for name, doc_id, is_member, text in zip(
                *(batch[c].to_pylist() for c in ("hub", "id", "is_member", "text"))):
            found = shingles(text, words)
            if not is_member:
                hub, hub_set = name, found
            elif hub == name:
                both = len(hub_set) + len(found)
                own = np.setdiff1d(found, hub_set, assume_unique=True)
                union = len(hub_set) + len(own)
                rows.append((name, doc_id, both - union, union,
                             own.view(np.int64) if 3 * len(own) <= len(found) else None))
        columns = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 4 + [pa.list_(pa.int64())])],
            ["hub", "id", "common", "total", "own"])


def compare_pairs(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``common`` and ``total`` shingles of each pair of ``hub`` and ``id``.

    ``own`` are those that the hub lacks, or null if they are over a third of the set.
    A hub with many partners meets them in blocks, in as many tasks.
    """
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = pairs.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    members = dealt.join(texts, "id").select("hub", "block", "id", F.lit(1).alias("is_member"), "text")
    hubs = (blocks.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .join(texts.withColumnRenamed("id", "hub"), "hub")
            .select("hub", "block", F.col("hub").alias("id"), F.lit(0).alias("is_member"), "text"))
    return (members.unionByName(hubs)
            .withColumn("task", F.xxhash64("hub", "block"))
            .repartition("task").sortWithinPartitions("task", "hub", "is_member")
            .select("hub", "id", "is_member", "text")
            .mapInArrow(lambda batches: _compare(batches, words),
                        "hub long, id long, common long, total long, own array<long>"))


def _links(near: DataFrame, entries: DataFrame, texts: DataFrame, words: int,
           percent: int) -> DataFrame:
    """All links between entries that share a bucket, or enough of them to join each group."""
    linked = f"100 * common >= {percent} * total"
    # The entry that shares the most buckets is the most central one of its group.
    central = near.groupBy("id").agg(F.sum("members").alias("met"))
    hubs = (near.join(central, "id").groupBy("bucket")
            .agg(F.max(F.struct("met", -F.col("id")))["col2"].alias("hub"))
            .select("bucket", (-F.col("hub")).alias("hub")))
    placed = stage(near.join(hubs, "bucket"), "hubs")
    tested = stage(compare_pairs(placed.where("id <> hub").select("hub", "id").distinct(),
                                 texts, words), "hub-distances")
    to_hub = tested.where(linked).select("hub", "id")
    groups = connected_components(to_hub)
    known = (placed.join(tested, ["hub", "id"], "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component"),
                     F.coalesce(1 - F.col("common") / F.col("total"), F.lit(0.0)).alias("away"),
                     "common", "own"))
    open_ = (known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    known = stage(known.join(open_, "bucket", "left_semi").join(entries.select("id", "sketch"), "id"),
                  "open-buckets")
    rest = (known.alias("x").join(known.alias("y"), "bucket")
            .where("x.component < y.component")
            .where(f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)")
            .where(f"abs(x.away - y.away) <= {1 - percent / 100 + 1e-9} and x.away > 0 and y.away > 0")
            .where(may_be_alike(percent))
            # What two sets share lies in what each shares with the hub, or in both rests.
            .where(f"""x.own is null or y.own is null or
                {100 + percent} * (least(x.common, y.common) + size(array_intersect(x.own, y.own)))
                >= {percent} * (x.n_shingles + y.n_shingles)""")
            .select(F.col("x.id").alias("hub"), F.col("y.id").alias("id")).distinct())
    return to_hub.unionByName(compare_pairs(rest, texts, words).where(linked).select("hub", "id"))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent alike.

    Likeness is the size of the intersection over that of the union. Returns for each row
    of ``docs`` its ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest ``doc_id`` that links lead to, its own included) and ``kept`` (whether that is
    its own). Null and empty texts have no shingles and link with nothing, like rows
    without an id, which are kept. Repeated rows stay. Other columns are ignored. Two documents that are
    just ``percent`` alike miss each other in all 40 bands with a chance of 1 in 10,000.
    An empty table gives an empty one.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sets = stage(texts.mapInArrow(lambda b: _sign(b, words, BANDS, ROWS), SETS), "shingle-sets")
    keys = ["key_a", "key_b", "n_shingles"]
    entries = stage(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*keys)
                    .agg(F.min("doc_id").alias("id"), F.min_by("buckets", "doc_id").alias("buckets"),
                         F.min_by("sketch", "doc_id").alias("sketch")),
                    "distinct-sets")
    placed = entries.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    near = stage(placed.join(shared, "bucket"), "shared-buckets")
    needed = stage(texts.withColumnRenamed("doc_id", "id")
                   .join(near.select("id").distinct(), "id", "left_semi"), "near-texts")
    groups = connected_components(_links(near, entries, needed, words, percent))
    classes = (entries.select(*keys, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select(*keys, F.coalesce("component", "id").alias("component_id")))
    return (sets.join(classes, keys, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 80 per cent of their pairs of neighbouring words."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
