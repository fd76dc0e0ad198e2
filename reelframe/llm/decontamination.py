"""Benchmark decontamination: BM25 search of every passage against an inverted index of the test items.

Scores are shares of an item's own BM25 score. A passage is searched only if its rarer words could lift an item
over the threshold; block maxima then rule out most blocks of items, and the rest are scored in full. What passes
must also repeat the word pairs of the item's question and of its answer. Every passage is searched. A large set of items
is searched in parts, with word statistics of the whole set, so the result does not depend on the parts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.common import documents

K1, B, BLOCK = 1.2, 0.75, 32
#: The largest share of any item's score that its common words, which are not looked at first, may hold.
COMMON = 0.35


def pairs(words: list[str]) -> set:
    return set(zip(words, words[1:], strict=False)) or set(words)


class Statistics(NamedTuple):
    """Of all items with a word: their number, mean and greatest length, and how many hold each word."""

    items: int
    mean: float
    longest: int
    held: dict[str, int]


class Lists:
    """Lists of (number, value) by term, one after another, so that those of many terms are taken at once."""

    def __init__(self, lists: list[tuple[np.ndarray, np.ndarray]]):
        self.starts = np.cumsum([0, *(len(n) for n, _ in lists)])
        self.numbers, self.values = (np.concatenate([x[i] for x in lists]) for i in (0, 1))

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[terms] - ends + sizes, sizes)
        return self.numbers[at], self.values[at]


class Index:
    """Postings of some items by word, in blocks of ``BLOCK`` items with each block's highest impact."""

    def __init__(self, split: list[tuple[int, list[str]]], threshold: float, whole: Statistics):
        self.items, self.threshold = [i for i, _ in split], threshold
        lengths = np.array([len(w) for _, w in split])
        held = whole.held
        impact: dict[str, list] = defaultdict(list)
        for n, (_, words) in enumerate(split):
            own = {w: np.log1p((whole.items - held[w] + 0.5) / (held[w] + 0.5)) * c * (K1 + 1)
                   / (c + K1 * (1 - B + B * lengths[n] / whole.mean)) for w, c in Counter(words).items()}
            total = sum(own.values())
            for w, x in own.items():
                impact[w].append((n, x / total))
        self.number = {w: i + 1 for i, w in enumerate(impact)}
        self.postings = [(np.zeros(0, np.int64), np.zeros(0))] + [
            (np.array([n for n, _ in p]), np.array([x for _, x in p])) for p in impact.values()]
        self.blocks = []
        for at, x in self.postings:
            b, first = np.unique(at // BLOCK, return_index=True)
            self.blocks.append((b, np.maximum.reduceat(x, first) if len(x) else x))
        self.bound = np.array([x.max(initial=0) for _, x in self.postings])
        common = np.zeros(len(split))
        for w in sorted(impact, key=lambda w: (-held[w], w)):
            at, x = self.postings[self.number[w]]
            if (common[at] + x).max() > COMMON:
                break
            common[at] += x
            self.bound[self.number[w]] = 0
        self.common = common.max(initial=0)
        self.postings, self.blocks = Lists(self.postings), Lists(self.blocks)
        self.passage = max(64, 2 * whole.longest)
        # The answer is what follows the question: here the last quarter of an item.
        cuts = [max(1, len(w) * 3 // 4) for _, w in split]
        self.parts = [(pairs(w[:c]), pairs(w[c:] or w)) for c, (_, w) in zip(cuts, split, strict=True)]

    def search(self, numbers: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items at or above the threshold for one passage, with their scores."""
        terms = np.unique(numbers)
        terms = terms[terms > 0]
        if not len(terms) or self.bound[terms].sum() + self.common < self.threshold - 1e-9:
            return
        most = np.bincount(*self.blocks.of(terms))
        if most.max() < self.threshold - 1e-9:
            return
        at, x = self.postings.of(terms)
        alive = most[at // BLOCK] >= self.threshold - 1e-9
        scores = np.bincount(at[alive], x[alive])
        for n in np.flatnonzero(scores >= self.threshold - 1e-9):
            score = round(float(scores[n]), 9)  # a sum that doesn't depend on the order of the words
            if score >= self.threshold:
                yield int(n), score

    def matches(self, text: str | None, overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items that the text holds: the best score, and the shares of question and answer."""
        words = (text or "").lower().split()
        found: dict[int, tuple[float, float, float]] = {}
        if not words or not self.items:
            return found
        numbers = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        sums = np.concatenate([[0], np.cumsum(self.bound[numbers])])
        starts = np.arange(0, max(1, len(words) - self.passage // 2), self.passage // 2)
        bound = sums[np.minimum(starts + self.passage, len(words))] - sums[starts] + self.common
        for start in starts[bound >= self.threshold - 1e-9]:
            own = None
            for n, score in self.search(numbers[start:start + self.passage]):
                own = own or pairs(words[start:start + self.passage])
                q, a = (len(p & own) / len(p) for p in self.parts[n])
                if q >= overlap and a >= overlap:
                    found[n] = max(found.get(n, (0.0, 0.0, 0.0)), (score, q, a))
        return found


def item_words(items: DataFrame) -> DataFrame:
    """``item_id`` and ``words`` of every item with a word, split as passages are."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"item_id": b["item_id"], "words": [(t or "").lower().split() for t in b["text"]]})

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInPandas(run, f"item_id {kind}, words array<string>").where("size(words) > 0")


def contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.6,
                  words_per_index: int = 5_000_000) -> DataFrame:
    """One row for each document and benchmark item found in it; empty texts and items match nothing.

    An index goes to every task. It holds about ``words_per_index`` words; more items are searched in several parts.
    """
    split = item_words(benchmark)
    size = F.size("words")
    total = split.agg(F.count(F.lit(1)), F.coalesce(F.avg(size), F.lit(0.0)), F.coalesce(F.max(size), F.lit(0)), F.coalesce(F.sum(size), F.lit(0))).first()
    parts = max(1, math.ceil(total[3] / words_per_index))
    each = F.explode(F.array_distinct("words")).alias("word")
    held = split.select(each).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    found = None
    for part in range(parts):
        items = split.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part)
        own = held if parts == 1 else held.join(items.select(each), "word", "left_semi")
        whole = Statistics(*total[:3], dict(map(tuple, own.collect())))
        index = Index([tuple(r) for r in items.orderBy("item_id", "words").collect()], threshold, whole)
        rows = _search(docs, benchmark.schema["item_id"].dataType.simpleString(), index, overlap)
        found = rows if found is None else found.union(rows)
    return found


def _search(docs: DataFrame, kind: str, built: Index, overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(built)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for b in batches:
            rows = [(d, index.items[n], *x) for d, t in zip(b["doc_id"], b["text"], strict=True)
                    for n, x in index.matches(t, overlap).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id long, item_id {kind}, score double, question_overlap double, answer_overlap double")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return contamination(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
