"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

from reelframe.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counts = [Counter(split(t)) for _, t in docs]
    sizes = [sum(c.values()) for c in counts]
    texts, length = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for c in counts for t in c)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(split(text))
    out = []
    for item, own in wanted.items():
        scores = []
        for (doc, _), c, n in zip(docs, counts, sizes, strict=True):
            m = 10 + 90 * n * texts // max(length, 1)
            s = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if s:
                scores.append((-s, doc is None, doc or 0))
        out += [(item, n + 1, None if null else doc, -s) for n, (s, null, doc) in enumerate(sorted(scores)[:k])]
    return out


def found(spark, docs, items, k=10):
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS item_id")
    i = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "2 AS doc_id")
    return [tuple(r) for r in lexical_search.search(d, i, k).collect()]


def same(a, b):
    return sorted(map(repr, a)) == sorted(map(repr, b))


DOCS = [(n, " ".join(f"w{n * i % (3 + n % 11)}" for i in range(n % 37))) for n in range(120)] + [
    (200, None), (201, ""), (202, " .,- "), (203, "Straße STRASSE ÉCOLE école w1 w2"), (204, "w1 " * 3000 + "rare"), (None, "w1 w2 w3"),
    (7, "w1 w2"), (7, "w1 w2"), (205, "W1,w2;W3")]
ITEMS = [(1, "w1 w2 w3 w4 w5"), (2, "W7 w7 rare"), (3, None), (4, ""), (5, "nothing here"), (6, " ".join(f"w{i}" for i in range(90)) + " école"),
         (1, "w9"), (None, "straße w1")]


def test_same_ranks_as_scoring_every_document(spark, monkeypatch):
    assert same(found(spark, DOCS, ITEMS), expected(DOCS, ITEMS, 10))
    monkeypatch.setattr(lexical_search, "PIECE", 50)  # long texts are split in parts
    monkeypatch.setattr(lexical_search, "ITEMS", 3)  # several blocks of items
    assert same(found(spark, DOCS, ITEMS, 3), expected(DOCS, ITEMS, 3))


def test_empty_tables(spark):
    assert found(spark, [], ITEMS) == []
    assert found(spark, DOCS, []) == []
    assert found(spark, [(1, None)], [(1, None)]) == []
