"""Sharding through fixed virtual slots.

A record's key is hashed into one of a few thousand slots, once and for all.
Bytes are summed per slot, and a small, versioned map says which shard owns each
slot.  Rebalancing never rehashes a record: it edits the map, moving the smallest
slots out of shards that hold more than their share, and stores it as the next
version.  Whoever knows the map's version finds a record's shard from its key.

Only the per-slot totals (one row per slot, however large the data) reach the
driver, where the map is planned.  Records are read twice, and shuffled once
without their text, to number them within their shard.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exitwatch.llm.tables import read
from exitwatch.sources.workspace import table_path

SLOTS = 4096
SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map; ``owners[slot]`` is the slot's shard."""

    version: int
    shards: int
    owners: tuple[int, ...]


def first_map(shards: int, slots: int = SLOTS) -> SlotMap:
    """The map before any sizes are known: slots dealt out in turn."""
    return SlotMap(1, shards, tuple(slot % shards for slot in range(slots)))


def rebalance(current: SlotMap, slot_bytes: dict[int, int], shards: int | None = None) -> SlotMap:
    """The next version of the map, edited so that shards hold nearly equal bytes.

    Each shard above the mean gives up slots, smallest first, until it is at the
    mean or below; slots of shards that no longer exist are given up whole.  The
    freed slots go, largest first, to the shard with the fewest bytes.  All other
    slots stay, so little data moves.
    """
    shards = shards or current.shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    freed = []
    for slot, owner in enumerate(current.owners):
        (held[owner] if owner < shards else freed).append((slot_bytes.get(slot, 0), slot))
    mean = sum(slot_bytes.values()) / shards
    owners, loads = list(current.owners), []
    for shard, own in enumerate(held):
        load = sum(size for size, _ in own)
        for size, slot in sorted(own):
            if load <= mean:
                break
            freed.append((size, slot))
            load -= size
        loads.append((load, shard))
    heapq.heapify(loads)
    for size, slot in sorted(freed, reverse=True):
        load, shard = heapq.heappop(loads)
        owners[slot] = shard
        heapq.heappush(loads, (load + size, shard))
    return SlotMap(current.version + 1, shards, tuple(owners))


def save_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Append one version of the map to the table at ``path`` (one row per slot)."""
    (spark.range(0, len(slot_map.owners), 1, 1)
     .select(F.lit(slot_map.version).alias("version"), F.lit(slot_map.shards).alias("shards"),
             F.col("id").cast("int").alias("slot"),
             _lookup(slot_map.owners, F.col("id")).alias("shard"))
     .write.mode("append").parquet(path))


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """One stored version of the map, the latest unless ``version`` names another."""
    table = spark.read.parquet(path)
    version = version or table.agg(F.max("version")).first()[0]
    rows = table.filter(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, rows[0]["shards"], tuple(r["shard"] for r in rows))


def slot_of(keys: list[str], slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its key columns (rows with equal keys share it)."""
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(slots)).cast("int")


def _lookup(values: tuple[int, ...], index: Column) -> Column:
    """``values[index]`` through one constant array (a value per slot, never more)."""
    text = "[" + ",".join(map(str, values)) + "]"
    return F.get(F.from_json(F.lit(text), "array<bigint>"), index.cast("int")).cast("int")


def _offsets(slot_map: SlotMap, slot_rows: dict[int, int]) -> tuple[int, ...]:
    """Per slot, the rows in earlier slots of the same shard."""
    seen, out = [0] * slot_map.shards, []
    for slot, owner in enumerate(slot_map.owners):
        out.append(seen[owner])
        seen[owner] += slot_rows.get(slot, 0)
    return tuple(out)


def shard(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, key: str = "doc_id",
          text: str = "text", map_path: str | None = None) -> DataFrame:
    """Assign every record to a shard so that shards hold nearly equal bytes.

    Returns the key, ``size`` (UTF-8 bytes of the text plus a fixed overhead),
    ``text_crc32``, ``shard``, ``slot`` (the record's place in its shard, gapless
    from 0), ``virtual_slot`` and ``map_version``.  A null text counts as empty.
    Rows with equal or null keys share a virtual slot and each get a place of
    their own.  An empty table gives an empty result.  ``map_path`` names the
    table of map versions: the latest is the starting point and the new version
    is appended; without it the map starts anew in the shared work folder.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    records = docs.select(
        F.col(f"`{key}`").alias("doc_id"), slot_of([key], slots).alias("virtual_slot"),
        (F.octet_length(body) + RECORD_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(body).alias("text_crc32"))
    totals = (records.groupBy("virtual_slot")
              .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
    if map_path is None:
        map_path = table_path(spark, "slot-map")
        current = first_map(shards, slots)
        save_map(spark, current, map_path)
    else:
        current = load_map(spark, map_path)
    slot_map = rebalance(current, {r["virtual_slot"]: r["bytes"] for r in totals}, shards)
    save_map(spark, slot_map, map_path)
    offsets = _offsets(slot_map, {r["virtual_slot"]: r["rows"] for r in totals})
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    # Places are longs; a shard's rows before a slot can pass the int range.
    before = F.get(F.from_json(F.lit("[" + ",".join(map(str, offsets)) + "]"), "array<bigint>"),
                   F.col("virtual_slot"))
    return records.select(
        "doc_id", "size", "text_crc32",
        _lookup(slot_map.owners, F.col("virtual_slot")).alias("shard"),
        (before + F.row_number().over(within) - 1).alias("slot"),
        "virtual_slot", F.lit(slot_map.version).alias("map_version"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, each with its place in its shard."""
    placed = shard(read(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
