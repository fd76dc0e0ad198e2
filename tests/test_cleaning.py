"""Cleaning and category bands on hand-made cells, including boundary and dirty values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelframe.functions.bands import (
    budget_category, coarse_budget, coarse_rating, profitability, rating_category, runtime_category, success_category,
)
from reelframe.functions.cleaning import clean_cell


def one_column(spark, values, sql_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {sql_type}")


def cleaned(spark, name, values):
    return [r[0] for r in one_column(spark, values).select(clean_cell(name, F.col("v"))).collect()]


def test_numbers_round_half_away_and_drop_infinity(spark):
    assert cleaned(spark, "vote_average", ["7.95", "7.94", "8", "inf", "-inf", "NaN", "", None, "6.25"]) == [
        Decimal("8.0"), Decimal("7.9"), Decimal("8.0"), None, None, None, None, None, Decimal("6.3")]
    assert cleaned(spark, "release_year", ["2020.0", "2015", "NA", "1999.5"]) == [2020, 2015, None, 2000]
    assert cleaned(spark, "popularity", ["inf", "1.2345", "-inf", "nan"]) == [None, Decimal("1.235"), None, None]


def test_flags_are_true_only_for_the_word_true(spark):
    assert cleaned(spark, "adult", ["TRUE", "true", "True", "yes", "1", "", None, "False", "NA"]) == [
        True, True, True, False, False, False, False, False, False]


def test_dates_take_real_calendar_dates_only(spark):
    assert cleaned(spark, "release_date", ["2021-02-30", "2020-13-01", "unknown", "2024-06-16 00:00:00",
                                            "2019-01-05", ""]) == [
        None, None, None, dt.date(2024, 6, 16), dt.date(2019, 1, 5), None]


def test_missing_tokens_and_spaces(spark):
    tokens = ["NA", "nan", "None", "NULL", "N/A", "<NA>", "#N/A", "null", "n/a", "-nan"]
    assert cleaned(spark, "status", tokens) == [None] * len(tokens)
    assert cleaned(spark, "status", ["   ", " x ", "Na"]) == ["   ", " x ", "Na"]


def test_long_text_is_cut_to_1000_characters(spark):
    long_title = "é" * 1001
    out = cleaned(spark, "title", [long_title, "a, \"quoted\"\nline"])
    assert out[0] == "é" * 1000
    assert out[1] == "a, \"quoted\"\nline"
    assert cleaned(spark, "homepage", ["x" * 1500]) == ["x" * 1500]


def test_stored_bands(spark):
    df = spark.createDataFrame([(8.0, 180, 100_000_000), (7.9, 179, 50_000_000), (7.0, 120, 10_000_000),
                                (6.0, 90, 1_000_000), (5.0, 60, 1), (4.9, 59, 0), (None, 0, None)],
                               "r double, t int, b bigint")
    rows = df.select(rating_category(F.col("r")), runtime_category(F.col("t")), budget_category(F.col("b"))).collect()
    assert [r[0] for r in rows] == ["excellent", "good", "good", "average", "below_average", "poor", "poor"]
    assert [r[1] for r in rows] == ["very_long", "long", "long", "standard", "short", "very_short", "very_short"]
    assert [r[2] for r in rows][:5] == ["blockbuster", "big_budget", "medium_budget", "low_budget", "micro_budget"]


def test_coarse_bands_put_missing_values_lowest(spark):
    df = spark.createDataFrame([(8.0, 100_000_000), (7.0, 50_000_000), (None, None), (6.9, 0)], "r double, b bigint")
    rows = df.select(coarse_rating(F.col("r")), coarse_budget(F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [("excellent", "blockbuster"), ("good", "big_budget"),
                                        ("average", "low_budget"), ("average", "low_budget")]


def test_profit_classes_use_strict_comparisons(spark):
    df = spark.createDataFrame([(10, 10), (10, 20), (10, 21), (10, 30), (10, 31)], "b bigint, rev bigint")
    rows = df.select(profitability(F.col("rev"), F.col("b")), success_category(F.col("rev"), F.col("b"))).collect()
    assert [r[0] for r in rows] == ["not_profitable", "profitable", "highly_profitable", "highly_profitable",
                                    "highly_profitable"]
    assert [r[1] for r in rows] == ["unsuccessful", "successful", "very_successful", "very_successful", "blockbuster"]
