"""Deal records to shards of near-equal bytes through fixed virtual slots.

A record's hash names one of a few thousand slots, for good. What moves between shards is
slots: a small versioned map says which shard holds which slot, and rebalancing writes an
edited map as the next version. The map has one row per slot, so its size is bounded by
``n_slots`` however large the corpus is.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import new_work_dir, stage

N_SLOTS = 8192
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, first_place long"


def virtual_slot(*key: str | Column, n_slots: int = N_SLOTS) -> Column:
    """The fixed slot of a record."""
    return F.pmod(F.xxhash64(*key), F.lit(n_slots)).cast("int")


def deal_slots(sizes: dict[int, int], n_shards: int) -> dict[int, int]:
    """Shard of each slot: largest slot first, always to the lightest shard."""
    shards = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(shards)
        placed[slot] = shard
        heapq.heappush(shards, (load + sizes[slot], shard))
    return placed


def rebalance_slots(placed: dict[int, int], sizes: dict[int, int], n_shards: int,
                    tolerance: float = 0.01) -> dict[int, int]:
    """Edit a slot map for new sizes or another number of shards, moving few slots.

    Slots of removed shards move first. Then the heaviest shard gives the lightest one its
    largest slot that narrows the gap, until both are within ``tolerance`` of the mean or
    no slot helps.
    """
    kept = {slot: shard for slot, shard in placed.items() if shard < n_shards}
    load, held = [0] * n_shards, [set() for _ in range(n_shards)]
    for slot, shard in kept.items():
        load[shard] += sizes.get(slot, 0)
        held[shard].add(slot)

    def move(slot: int, to: int) -> None:
        kept[slot] = to
        load[to] += sizes.get(slot, 0)
        held[to].add(slot)

    for slot in sorted(set(sizes) - set(kept), key=lambda s: (-sizes[s], s)):
        move(slot, load.index(min(load)))
    margin = tolerance * sum(load) / n_shards
    while max(load) - min(load) > 2 * margin:
        heavy, light = load.index(max(load)), load.index(min(load))
        gap = load[heavy] - load[light]
        slot = max((s for s in held[heavy] if 0 < sizes.get(s, 0) < gap),
                   key=lambda s: (-abs(gap / 2 - sizes[s]), s), default=None)
        if slot is None:
            break
        held[heavy].remove(slot)
        load[heavy] -= sizes[slot]
        move(slot, light)
    return kept


def write_slot_map(spark: SparkSession, path: str, version: int, placed: dict[int, int],
                   totals: dict[int, tuple[int, int]]) -> DataFrame:
    """Append one version of the slot map and return it.

    ``totals`` holds bytes and rows per slot; ``first_place`` is the number of rows that
    the shard's earlier slots hold.
    """
    filled, rows = {}, []
    for slot in sorted(placed):
        size, count = totals.get(slot, (0, 0))
        shard = placed[slot]
        rows.append((version, slot, shard, size, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + count
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return read_slot_map(spark, path, version)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the slot map, by default the newest."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(version))


def newest_slots(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The newest version and its shard of each slot; 0 and none if there is no map yet."""
    try:
        rows = read_slot_map(spark, path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return rows[0]["version"] if rows else 0, {r["virtual_slot"]: r["shard"] for r in rows}


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard (0, 1, 2, ...).

    ``records`` holds ``virtual_slot``. Places follow virtual slots and then ``order``, so
    each virtual slot is numbered by itself.
    """
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("_nth", F.row_number().over(within))
            .join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_place")),
                  "virtual_slot")
            .withColumn("slot", F.col("first_place") + F.col("_nth") - 1)
            .drop("_nth", "first_place"))


def shard_by_bytes(docs: DataFrame, n_shards: int, n_slots: int = N_SLOTS,
                   map_path: str | None = None) -> DataFrame:
    """Place every document in one of ``n_shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``slot``. A null text has no bytes and checksum 0. Null
    ids and repeated rows are records like any other. If ``map_path`` holds a slot map, its
    newest version is edited for the new sizes and number of shards, so that few slots move,
    and written as the next version. Otherwise a new map is written there (to a new shared
    folder if no path is given). Other columns are ignored. An empty table gives an empty one.
    Documents with equal texts may lie in different shards.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    records = stage(
        docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("virtual_slot", virtual_slot("doc_id", "text_crc32", n_slots=n_slots)),
        "shard-records")
    totals = {r[0]: (r[1], r[2]) for r in records.groupBy("virtual_slot")
              .agg(F.sum("size"), F.count("*")).collect()}
    sizes = {slot: size for slot, (size, _) in totals.items()}
    version, known = newest_slots(spark, map_path) if map_path else (0, {})
    placed = rebalance_slots(known, sizes, n_shards) if known else deal_slots(sizes, n_shards)
    slot_map = write_slot_map(spark, map_path or new_work_dir(spark, "slot-map"), version + 1, placed, totals)
    return place_records(records, slot_map, ["doc_id", "text_crc32", "size"])


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, with each one's place in its shard."""
    placed = shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet"), n_shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
