"""Ranked lexical search: the best documents for every item of a query table, over whole texts.

Texts are read once for a block of items and stored as counts of the items' terms. The documents of a stored part
are then grouped, for each item, by a bit mask of the terms that they hold. No document can score more than the terms
of its mask allow, so masks are evaluated by descending maximum until no other can reach the ten best. Each part
hands on its best documents only, from which the best of all are chosen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.common import documents, stored

#: Bytes that separate terms become spaces, and A-Z become small letters; other letters keep their bytes.
FOLD = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Bytes of a text that are split at a time, documents whose masks are compared at a time, and items of a block.
PIECE, PART, ITEMS = 1 << 20, 4096, 1000
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded part of it at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(FOLD)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and the numbers and counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            sizes, held = [], []
            for text in batch.column(1):
                n, own = 0, Counter()
                for part in terms(text.as_py()):
                    n += len(part)
                    for term, count in Counter(part).items():
                        if term in number:
                            own[number[term]] += count
                sizes.append(n)
                held.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array([list(x) for x in held], schema.field(2).type),
                                              pa.array([list(x.values()) for x in held], schema.field(3).type)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


class Part:
    """Some documents and, sorted by term, which of them hold it and how much it adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weight: np.ndarray, texts: int, length: int):
        self.ids = batch.column(0).fill_null(NO_ID).to_numpy()
        n = batch.column(1).to_numpy()
        term, count = (batch.column(i).flatten().to_numpy() for i in (2, 3))
        doc = np.repeat(np.arange(len(n)), batch.column(2).value_lengths().to_numpy())
        m = 10 + 90 * n * texts // max(length, 1)
        score = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * m[doc]))
        self.starts = np.searchsorted(doc, np.arange(len(n) + 1))
        self.term, self.score = term, score
        order = np.argsort(term, kind="stable")
        self.doc, ordered = doc[order], score[order]
        self.found, first = np.unique(term[order], return_index=True)
        self.cuts = np.append(first, len(order))
        self.most = np.maximum.reduceat(ordered, first) if len(first) else ordered

    def masks(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document, equal for equal sets of held ``wanted`` terms, and each group's largest possible score."""
        held = np.flatnonzero(np.isin(self.found, wanted))
        mask, most = np.zeros((len(self.ids), len(held) // 64 + 1), np.uint64), np.zeros(len(self.ids), np.int64)
        for bit, t in enumerate(held):
            own = self.doc[self.cuts[t]:self.cuts[t + 1]]
            mask[own, bit // 64] |= np.uint64(1 << bit % 64)
            most[own] += self.most[t]
        _, first, group = np.unique(mask[:, 0] if mask.shape[1] == 1 else mask, axis=0, return_index=True, return_inverse=True)
        return group.reshape(-1), most[first]

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        value = np.where(wanted[self.term[at]], self.score[at], 0)
        return np.diff(np.concatenate([[0], np.cumsum(value)])[np.concatenate([[0], ends])])

    def best(self, item: np.ndarray, wanted: np.ndarray, top: np.ndarray, k: int) -> np.ndarray:
        """``top``, rows of (-score, doc_id), with this part's documents; the ``k`` first of them."""
        group, most = self.masks(item)
        members = np.argsort(-most[group], kind="stable")
        limits = most[group][members]
        at, step = 0, 4 * k
        while at < len(members) and limits[at] > 0 and (len(top) < k or limits[at] >= -top[-1, 0]):
            end = np.searchsorted(-limits, -limits[min(at + step, len(members)) - 1], "right")  # whole masks
            docs = members[at:end]
            new = np.stack([-self.scores(docs, wanted), self.ids[docs]], axis=1)
            top = np.concatenate([top, new[new[:, 0] < 0]])
            top = top[np.lexsort((top[:, 1], top[:, 0]))][:k]
            at, step = end, 2 * step
        return top


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item, equal scores by ascending ``doc_id``.

    Rows of ``items`` with one ``item_id`` are one item. Items without a term that some document holds get no rows, as
    do null and empty texts on either side. A document's repeated rows are ranked one by one; a null ``doc_id`` comes
    last among equals. Other columns are not read. Any number of items is searched, a block at a time.
    """
    parts = max(1, math.ceil(items.count() / ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    out = None
    for part in range(parts):
        found = _search_block(docs, items.where(block == part).select("item_id", "text").distinct(), k)
        out = found if out is None else out.union(found)
    return out


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    wanted: dict = {}
    for item, text in items.collect():
        wanted.setdefault(item, set()).update(*terms(text))
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*wanted.values())))}
    counts = stored(term_counts(docs, vocabulary), "term-counts")
    texts, length = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1)))
    numbers = [(item, np.array(sorted(vocabulary[t] for t in own), np.int64)) for item, own in wanted.items()]
    shared = spark.sparkContext.broadcast((weight, numbers))
    kind = items.schema["item_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, numbers = shared.value
        tops = [np.zeros((0, 2), np.int64) for _ in numbers]
        flags = np.zeros(len(weight), bool)
        for batch in batches:
            for at in range(0, len(batch), PART):
                part = Part(batch.slice(at, PART), weight, texts, length)
                for i, (_, own) in enumerate(numbers):
                    flags[own] = True
                    tops[i] = part.best(own, flags, tops[i], k)
                    flags[own] = False
        rows = np.concatenate([np.zeros((0, 2), np.int64), *tops])
        item = np.repeat(np.arange(len(tops)), [len(t) for t in tops])
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(rows[:, 1], mask=rows[:, 1] == NO_ID), pa.array(-rows[:, 0])],
                                         names=["item", "doc_id", "score"])

    found = counts.mapInArrow(run, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(numbers)], f"item int, item_id {kind.simpleString()}")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
