"""Periodic runs against a search of every period, on texts of few words that repeat by chance."""

from __future__ import annotations

import random

from reelframe.llm import periodic_runs


def expected(words):
    """Runs by trying every period, smallest first; a multiple of a period that holds over the same stretch is none."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            lo = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - lo + q
            if length >= max(6, 4 * q) and not any(s <= lo and lo + length <= s + n_ and q % p == 0 for s, p, n_ in runs):
                runs.append((lo, q, length))
            i += 1
    dropped = {i for s, q, n_ in runs for i in range(s + q, s + n_)}
    return sorted(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)


def found(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS runs", "1 AS id")
    return {r.doc_id: (list(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.collapse_runs(rows.repartition(3), **options).collect()}


def test_same_runs_as_trying_every_period(spark, monkeypatch):
    draw = random.Random(5)
    texts = [None, "", " \t\n", "one", "a " * 3000, "a b\tc\n" * 40, "x " + "ä ß " * 9 + "y"]
    for _ in range(300):
        block = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(1, 40))]
        texts.append(" ".join([*draw.choices("abcd", k=draw.randint(0, 9)), *(block * draw.randint(1, 9)), *draw.choices("abcd", k=draw.randint(0, 9))]))
    want = {i: expected((t or "").split()) for i, t in enumerate(texts)}
    assert found(spark, texts) == want
    monkeypatch.setattr(periodic_runs, "TILE", 8)  # runs lie across many tiles
    monkeypatch.setattr(periodic_runs, "PIECE", 300)
    monkeypatch.setattr(periodic_runs, "PAIRS", 16)
    assert found(spark, texts) == want


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a " * 8), (1, "a " * 8), (None, "a " * 8)], "doc_id long, text string")
    assert [(r.n_runs, r.length, r.exponent_milli) for r in periodic_runs.run_digests(rows).collect()] == [(1, 8, 8000)] * 3
    assert periodic_runs.run_digests(rows.limit(0)).count() == 0
