"""Exact means and rounding: a mean is rounded once, half away from zero, from exact sums."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from reelframe.functions.numeric import mean_ratio_round, mean_round, round_ratio, split_items, sum_round


def half_away(x: Fraction, places: int = 2) -> float:
    scaled = abs(x) * 10**places
    whole = int(scaled + Fraction(1, 2))
    return (whole if x >= 0 else -whole) / 10**places


def test_mean_of_ratings_rounds_exactly(spark):
    # 100 ratings of 6.6 and 1,901 of 6.5: the exact mean 6.504997... rounds to 6.50, not 6.51.
    rows = [(6.6,)] * 100 + [(6.5,)] * 1901
    df = spark.createDataFrame(rows, "v double").select(F.col("v").cast("decimal(3,1)").alias("v"))
    assert df.agg(mean_round(F.col("v"), 1)).first()[0] == 6.50


def test_rounding_matches_fractions_on_random_groups(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(-10**9, 10**10)) for g in range(40) for _ in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g int, x bigint")
    got = {r[0]: (r[1], r[2]) for r in df.groupBy("g").agg(
        mean_round(F.col("x"), per=1_000_000), sum_round(F.col("x"), per=1_000_000)).collect()}
    for g in range(40):
        xs = [x for gg, x in rows if gg == g]
        assert got[g][0] == half_away(Fraction(sum(xs), len(xs) * 1_000_000))
        assert got[g][1] == half_away(Fraction(sum(xs), 1_000_000))


def test_ratio_rounding_and_mean_of_ratios(spark):
    df = spark.createDataFrame([(2923706026, 237000000), (1, 3), (2, 3), (-5, 2)], "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [12.34, 0.33, 0.67, -2.5]
    pairs = spark.createDataFrame([(1, 3), (1, 3), (1, 3)], "n bigint, d bigint")
    assert pairs.agg(mean_ratio_round(F.col("n"), F.col("d"))).first()[0] == 0.33
    assert spark.createDataFrame([(1, 0)], "n bigint, d bigint").select(round_ratio(F.col("n"), F.col("d"))).first()[0] is None


def test_list_items_keep_empty_and_repeated_entries(spark):
    df = spark.createDataFrame([("A, B",), ("A,,B",), ("A,A",), ("",), (None,), ("\tA ,B, ",)], "s string")
    got = [r[0] for r in df.select(split_items(F.col("s"))).collect()]
    assert got == [["A", " B"], ["A", "", "B"], ["A", "A"], [], None, ["\tA ", "B", " "]]
