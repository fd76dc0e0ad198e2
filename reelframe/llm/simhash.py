"""Near-duplicates by SimHash: documents whose fingerprints differ in at most two bits, and what they link to.

Each fingerprint is embedded as the bit counts of its 16 segments. One differing bit moves that point by one, so
fingerprints within two bits are within two in Manhattan distance and share a grid cell at most one step from
both. Cells with a single fingerprint are dropped. In the others each fingerprint names the one-bit neighbours
that lie in the cell; those who name the same one are within two bits of each other, which is the exact check.
Each meeting links to its smallest member only, so a large group costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.common import documents, stored
from reelframe.operators.components import components

SEGMENTS, WIDTH = 16, 4
#: Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The bits that more than half of the shingles' hashes have; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + words_per_shingle]), 42)
                  for i in range(at, min(n, at + BLOCK))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in range(64) if 2 * counts[i] > n)


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.array([fingerprint(t, words_per_shingle) for t in b["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fp})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fp long")


def _segment(i: int) -> Column:
    return F.bit_count(F.shiftrightunsigned("fp", i * WIDTH).bitwiseAND(F.lit(15))).cast("long")


def links(fps: DataFrame) -> DataFrame:
    """Pairs (a, b), b < a, of ``node`` of distinct fingerprints ``fp`` that connect all within two bits."""
    cell = sum((F.shiftleft(_segment(i), 3 * i) for i in range(1, SEGMENTS)), _segment(0))
    steps = F.array(F.lit(0).cast("long"), *(F.lit(s << (3 * i)).cast("long") for i in range(SEGMENTS) for s in (1, -1)))
    placed = fps.withColumn("home", cell).select("node", "fp", "home", F.explode(steps).alias("step"))
    placed = placed.withColumn("cell", F.col("home") + F.col("step"))
    shared = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    met = placed.join(shared, "cell")
    # A step names its segment and direction: up sets one of the segment's zero bits, down clears a one bit.
    flips = F.array(*(F.struct(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long").alias("bit"),
                               F.lit(1 << (3 * (b // WIDTH))).cast("long").alias("size")) for b in range(64)))
    near = F.when(F.col("step") == 0, F.array("fp")).otherwise(F.transform(
        F.filter(flips, lambda x: (x["size"] == F.abs("step"))
                 & ((F.col("fp").bitwiseAND(x["bit"]) == 0) == (F.col("step") > 0))),
        lambda x: F.col("fp").bitwiseXOR(x["bit"])))
    named = met.select("node", F.explode(near).alias("near"))
    least = named.groupBy("near").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    return named.join(least, "near").where("b < node").select(F.col("node").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` in hex and ``component_id``, the smallest doc_id reachable.

    Null texts and texts without words share fingerprint zero. Repeated rows stay. Other columns are not read.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    roots = components(links(nodes.where("node IS NOT NULL")))
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(documents(spark, base_dir))
