"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots. A small versioned table maps slots to shards so that the shards' bytes
are nearly equal; rebalancing edits that table and moves only the slots it must.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.common import documents, stored

SLOTS = 8192


def assign(slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """Largest slots first, each to the shard with the fewest bytes so far."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for slot, size in sorted(slot_bytes.items(), key=lambda x: (-x[1], x[0])):
        total, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (total + size, shard))
    return out


def rebalance(slot_bytes: dict[int, int], shard_of: dict[int, int], shards: int) -> dict[int, int]:
    """``shard_of`` edited for the present sizes: slots leave the fullest shard for the emptiest while that helps.

    New shards start empty. Slots without a shard, or whose shard is no more, go first, the largest to the emptiest shard.
    Every later move lessens the difference between two shards, so the edit ends.
    """
    out = {s: k for s, k in shard_of.items() if s in slot_bytes and k < shards}
    total = dict.fromkeys(range(shards), 0)
    members: dict[int, list[int]] = {s: [] for s in range(shards)}
    filled = [sum(slot_bytes[s] for s, k in out.items() if k == shard) for shard in range(shards)] if len(out) < len(slot_bytes) else []
    for slot in sorted(slot_bytes.keys() - out.keys(), key=lambda s: (-slot_bytes[s], s)):
        out[slot] = min(range(shards), key=lambda k: (filled[k], k))
        filled[out[slot]] += slot_bytes[slot]
    for slot, shard in out.items():
        total[shard] += slot_bytes[slot]
        members[shard].append(slot)
    while True:
        high, low = max(total, key=lambda s: (total[s], s)), min(total, key=lambda s: (total[s], s))
        gap = total[high] - total[low]
        fitting = [s for s in members[high] if 0 < slot_bytes[s] < gap]
        if not fitting:
            return out
        slot = min(fitting, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        members[high].remove(slot)
        members[low].append(slot)
        total[high] -= slot_bytes[slot]
        total[low] += slot_bytes[slot]
        out[slot] = low


def slot_map(spark: SparkSession, shard_of: dict[int, int], version: int) -> DataFrame:
    """The map as a stored table (version, vslot, shard); it has at most ``SLOTS`` rows."""
    rows = [(version, k, v) for k, v in sorted(shard_of.items())]
    return stored(spark.createDataFrame(rows, "map_version int, vslot int, shard int"), "slot-map")


def sharded(docs: DataFrame, shards: int = 40, earlier: DataFrame | None = None) -> DataFrame:
    """Per document its size, shard and gapless position there. A null text has no bytes; each row adds 16.

    Without an ``earlier`` slot map slots are dealt anew. Otherwise its latest version is edited for the present sizes and
    number of shards and stored as the next one, and only the documents of moved slots change their shard. The map is
    small: it has the columns ``vslot``, ``shard`` and ``map_version``, which the result also carries for each document.
    """
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("vslot"))
    rows = stored(rows, "sizes")
    totals = {r.vslot: (r.size, r.n) for r in rows.groupBy("vslot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sizes, version = {k: v[0] for k, v in totals.items()}, 1
    if earlier is None:
        shard_of = assign(sizes, shards)
    else:
        known = earlier.select("vslot", "shard", "map_version").distinct().collect()
        version += max((r.map_version for r in known), default=0)
        shard_of = rebalance(sizes, {r.vslot: r.shard for r in known if r.map_version == version - 1}, shards)
    filled, starts = dict.fromkeys(range(shards), 0), []
    for slot in sorted(totals):
        starts.append((slot, filled[shard_of[slot]]))
        filled[shard_of[slot]] += totals[slot][1]
    table = slot_map(docs.sparkSession, shard_of, version).join(
        docs.sparkSession.createDataFrame(starts, "vslot int, first long"), "vslot")
    order = Window.partitionBy("vslot").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(table), "vslot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("place")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "vslot", "map_version")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    return sharded(documents(spark, base_dir))
