"""Catalogue reports on six made-up movies, with every expected figure worked out by hand.

The movies have double, missing and wrong labels, a missing key, missing ratings, equal ratings and empty list items.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from reelframe.operators import labels, runlog
from reelframe.plans import reports as R
from reelframe.schema import BUDGET, RATING, RUNTIME

M = 1_000_000
MOVIES = [
    (1, "Ada", 2020, "8.5", 100, 100 * M, 350 * M, 181, "5.5", "Drama, War", "Acme,Bell", "Ann", "Bob", "Cy", "Di"),
    (2, "Bea", 2020, "7.0", 50, 50 * M, 60 * M, 120, "2.0", "Drama", "Acme", "Ann", "Bob", "Cy", None),
    (3, "Cox", 2019, None, None, 10 * M, 5 * M, 59, None, "War,,", None, None, None, None, None),
    (4, "Dot", 2018, "8.5", 70, 0, 10, 90, "1.0", None, "", "Bob", "Bob", "Bob", "Bob"),
    (None, "Eve", 2020, "9.0", 10, 1 * M, 2 * M, 100, "3.0", "Drama", "Bell", "Ann", "Ann", "Cy", "Di"),
    (6, "Fay", 2017, "6.0", 1, None, None, None, None, "Drama", "Acme", None, None, None, None)]
COLUMNS = ("movie_id int, title string, release_year int, vote_average decimal(3,1), vote_count int, budget bigint, revenue bigint, runtime int, "
           "popularity decimal(10,3), genres string, production_companies string, star1 string, star2 string, star3 string, star4 string")
LABELS = [(1, RATING, "excellent"), (1, RATING, "good"), (1, BUDGET, "blockbuster"), (1, RUNTIME, "very_long"), (2, RATING, "good"),
          (2, BUDGET, "big_budget"), (2, RUNTIME, "short"), (3, BUDGET, "medium_budget"), (9, RATING, "good"), (None, RATING, "good")]

RANKED = [(None, "Eve", 9.0, 1 * M, None, None), (1, "Ada", 8.5, 100 * M, "excellent", "blockbuster"), (1, "Ada", 8.5, 100 * M, "good", "blockbuster"),
          (4, "Dot", 8.5, 0, None, None), (2, "Bea", 7.0, 50 * M, "good", "big_budget"), (6, "Fay", 6.0, None, None, None)]
PROFITS = [(1, "Ada", 181, 100 * M, 350 * M, "very_long", "highly_profitable"), (2, "Bea", 120, 50 * M, 60 * M, "short", "profitable"),
           (None, "Eve", 100, 1 * M, 2 * M, None, "profitable"), (3, "Cox", 59, 10 * M, 5 * M, None, "not_profitable")]

EXPECTED = {
    "top_rated": (lambda m, kv: R.top_rated(m), [(None, "Eve", 9.0, 10, 2020), (1, "Ada", 8.5, 100, 2020), (4, "Dot", 8.5, 70, 2018)]),
    "best_of_year": (lambda m, kv: R.best_of_year(m, n=2).select("title"), [("Eve",), ("Ada",)]),
    "with_categories": (R.with_categories, RANKED),
    "with_categories, first ones": (lambda m, kv: R.with_categories(m, kv, n=2), RANKED[:2]),
    "rated_with_categories": (R.rated_with_categories, [(*r[:3], *r[4:]) for r in RANKED[:4]]),
    "runtime_profitability": (R.runtime_profitability, PROFITS),
    "runtime_profitability since a year": (lambda m, kv: R.runtime_profitability(m, kv, since=2020), PROFITS[:3]),
    "inline_labels": (lambda m, kv: R.inline_labels(m).orderBy("title"),
                      [("Ada", "excellent", "blockbuster"), ("Bea", "good", "big_budget"), ("Eve", "excellent", "low_budget")]),
    "list_attributes": (lambda m, kv: R.list_attributes(m, kv).orderBy("title", "key_name", "key_value"),
                        [("Ada", BUDGET, "blockbuster"), ("Ada", RATING, "excellent"), ("Ada", RATING, "good"), ("Bea", BUDGET, "big_budget"), ("Bea", RATING, "good")]),
    "stored_rating_labels": (R.stored_rating_labels, [("Ada", "excellent"), ("Ada", "good"), ("Bea", "good")]),
    "inline_rating_labels": (lambda m, kv: R.inline_rating_labels(m), [("Eve", "excellent"), ("Ada", "excellent"), ("Bea", "good")]),
    "stored_label_pairs": (R.stored_label_pairs, [("Ada", "excellent", "blockbuster"), ("Ada", "good", "blockbuster"), ("Bea", "good", "big_budget")]),
    "inline_label_pairs": (lambda m, kv: R.inline_label_pairs(m), [
        ("Cox", "average", "low_budget"), ("Eve", "excellent", "low_budget"), ("Ada", "excellent", "blockbuster"), ("Dot", "excellent", "low_budget"),
        ("Bea", "good", "big_budget")]),
    "stored_rating_distribution": (R.stored_rating_distribution, [("good", 2, 7.75), ("excellent", 1, 8.5)]),
    "inline_rating_distribution": (lambda m, kv: R.inline_rating_distribution(m), [
        ("excellent", 3, 26 / 3), ("average", 1, 6.0), ("good", 1, 7.0), ("poor", 1, None)]),
    "rating_budget_crosstab": (R.rating_budget_crosstab, [
        ("excellent", "blockbuster", 1, 8.5, 100.0 * M), ("good", "big_budget", 1, 7.0, 50.0 * M), ("good", "blockbuster", 1, 8.5, 100.0 * M)]),
    "category_crosstab": (lambda m, kv: R.category_crosstab(m, kv, min_count=1), [
        ("excellent", "blockbuster", "very_long", 1, 8.5, 100.0 * M), ("good", "big_budget", "short", 1, 7.0, 50.0 * M),
        ("good", "blockbuster", "very_long", 1, 8.5, 100.0 * M)]),
    "category_crosstab, common ones": (lambda m, kv: R.category_crosstab(m, kv, min_count=2), []),
    "yearly_report": (lambda m, kv: R.yearly_report(m), [
        (2020, 3, 24.5 / 3, 151 * M / 3, 412 * M / 3, 412 * M, 401 / 3, 2, 87.0 * M), (2019, 1, None, 10.0 * M, 5.0 * M, 5 * M, 59.0, 0, -5.0 * M)]),
    "genre_report": (lambda m, kv: R.genre_report(m, kv, min_count=1), [
        ("", 2, None, 0, 0, 10.0 * M, 5.0 * M, -10 * M), ("War", 3, 8.5, 1, 1, 70.0 * M, 235.0 * M, 495 * M), ("Drama", 4, 8.25, 1, 2, 62.75 * M, 190.5 * M, 511 * M)]),
    "company_report": (lambda m, kv: R.company_report(m, min_count=1), [
        ("Acme", 2, 7.75, 410 * M, 75.0 * M, 260 * M, 130.0 * M), ("Bell", 2, 8.75, 352 * M, 50.5 * M, 251 * M, 125.5 * M)]),
    "actor_report": (lambda m, kv: R.actor_report(m, min_count=1), [
        ("Ann", 3, 8.83, 34.0, 118.0, 252.0), ("Cy", 2, 8.75, 50.5, 176.0, 251.0), ("Di", 2, 8.75, 50.5, 176.0, 251.0), ("Bob", 1, 8.5, 100.0, 350.0, 250.0)]),
    "attribute_summary": (R.attribute_summary, [
        (BUDGET, "big_budget", 1, 7.0, 50.0, 60.0), (BUDGET, "blockbuster", 1, 8.5, 100.0, 350.0), (BUDGET, "medium_budget", 1, None, 10.0, 5.0),
        (RATING, "good", 2, 7.75, 75.0, 205.0), (RATING, "excellent", 1, 8.5, 100.0, 350.0), (RUNTIME, "short", 1, 7.0, 50.0, 60.0),
        (RUNTIME, "very_long", 1, 8.5, 100.0, 350.0)]),
    "reconcile_attributes": (lambda m, kv: labels.reconcile_attributes(labels.derive_labels(m), kv), [
        (BUDGET, 3, 0, 0, 0), (RATING, 2, 0, 2, 1), (RUNTIME, 1, 1, 2, 0)]),
    "stale_labels": (lambda m, kv: labels.stale_labels(labels.derive_labels(m), kv), [(2, RUNTIME, ["short"], "long")]),
}


@pytest.fixture(scope="module")
def tables(spark):
    number = lambda x: None if x is None else Decimal(x)
    rows = [(*r[:3], number(r[3]), *r[4:8], number(r[8]), *r[9:]) for r in MOVIES]
    return spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(LABELS, "movie_id bigint, key_name string, key_value string")


@pytest.mark.parametrize("name", EXPECTED)
def test_report(tables, name):
    report, want = EXPECTED[name]
    plain = lambda x: float(x) if isinstance(x, Decimal) else x
    got = [tuple(map(plain, r)) for r in report(*tables).collect()]
    assert len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        assert a == tuple(pytest.approx(x, rel=1e-12) if isinstance(x, float) else x for x in b)


def test_approximate_quantiles(spark):
    rows = [("a", n, "x", "q", float(n), 1, None) for n in range(1, 101)] + [("b", 0, "x", "failed", None, 1, None)]
    runs = spark.createDataFrame(rows, "log_file string, line_no bigint, category string, test_name string, execution_time double, "
                                       "row_count bigint, timestamp timestamp_ntz")
    assert [tuple(r) for r in runlog.approx_time_quantiles(runs).collect()] == [("q", 100, 50.0, 90.0, 99.0)]
