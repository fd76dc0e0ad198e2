"""Catalogue queries over a folder of stored tables, each a function of ``(spark, base_dir)``.

``base_dir`` holds ``movie_raw`` (delivered text records) and ``movie_labels`` (stored key-value labels).
The catalogue each report reads is the typed first delivery of every movie, built lazily from
``movie_raw`` so the optimizer prunes it to the columns the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import labels as L
from reelframe.operators.catalog import catalog_from_raw
from reelframe.plans import reports as R
from reelframe.sources import tables


def catalogue(spark: SparkSession, base: str, with_id: bool = False) -> DataFrame:
    """Typed catalogue rows of all records delivered to ``base`` so far."""
    return catalog_from_raw(tables.movie_raw(spark, base), with_id=with_id)


def stored_labels(spark: SparkSession, base: str) -> DataFrame:
    return tables.movie_labels(spark, base)


def top_rated(spark: SparkSession, base: str) -> DataFrame:
    return R.top_rated(catalogue(spark, base))


def best_of_year(spark: SparkSession, base: str) -> DataFrame:
    return R.best_of_year(catalogue(spark, base))


def biggest_budgets(spark: SparkSession, base: str) -> DataFrame:
    return R.biggest_budgets(catalogue(spark, base))


def longest_movies(spark: SparkSession, base: str) -> DataFrame:
    return R.longest_movies(catalogue(spark, base))


def most_recent(spark: SparkSession, base: str) -> DataFrame:
    return R.most_recent(catalogue(spark, base))


def text_search(spark: SparkSession, base: str) -> DataFrame:
    return R.text_search(catalogue(spark, base))


def text_search_rated(spark: SparkSession, base: str) -> DataFrame:
    return R.text_search_rated(catalogue(spark, base))


def financials(spark: SparkSession, base: str) -> DataFrame:
    return R.financials(catalogue(spark, base))


def with_categories(spark: SparkSession, base: str) -> DataFrame:
    return R.with_categories(catalogue(spark, base), stored_labels(spark, base))


def rated_with_categories(spark: SparkSession, base: str) -> DataFrame:
    return R.rated_with_categories(catalogue(spark, base), stored_labels(spark, base))


def runtime_profitability(spark: SparkSession, base: str) -> DataFrame:
    return R.runtime_profitability(catalogue(spark, base), stored_labels(spark, base))


def runtime_profitability_recent(spark: SparkSession, base: str) -> DataFrame:
    return R.runtime_profitability(catalogue(spark, base), stored_labels(spark, base), since=2010, n=50)


def rating_budget_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return R.rating_budget_crosstab(catalogue(spark, base), stored_labels(spark, base))


def category_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return R.category_crosstab(catalogue(spark, base), stored_labels(spark, base))


def yearly_report(spark: SparkSession, base: str) -> DataFrame:
    return R.yearly_report(catalogue(spark, base))


def yearly_report_detailed(spark: SparkSession, base: str) -> DataFrame:
    return R.yearly_report_detailed(catalogue(spark, base))


def company_report(spark: SparkSession, base: str) -> DataFrame:
    return R.company_report(catalogue(spark, base))


def company_report_millions(spark: SparkSession, base: str) -> DataFrame:
    return R.company_report_millions(catalogue(spark, base))


def genre_report(spark: SparkSession, base: str) -> DataFrame:
    return R.genre_report(catalogue(spark, base), stored_labels(spark, base))


def genre_report_all(spark: SparkSession, base: str) -> DataFrame:
    return R.genre_report_all(catalogue(spark, base), stored_labels(spark, base))


def genre_report_detailed(spark: SparkSession, base: str) -> DataFrame:
    return R.genre_report_detailed(catalogue(spark, base), stored_labels(spark, base))


def industry_trend(spark: SparkSession, base: str) -> DataFrame:
    return R.industry_trend(catalogue(spark, base), stored_labels(spark, base))


def industry_trend_basic(spark: SparkSession, base: str) -> DataFrame:
    return R.industry_trend_basic(catalogue(spark, base), stored_labels(spark, base))


def actor_report(spark: SparkSession, base: str) -> DataFrame:
    return R.actor_report(catalogue(spark, base))


def attribute_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.attribute_summary(catalogue(spark, base), stored_labels(spark, base))


def attribute_trend(spark: SparkSession, base: str) -> DataFrame:
    return R.attribute_trend(catalogue(spark, base), stored_labels(spark, base))


def list_attributes(spark: SparkSession, base: str) -> DataFrame:
    return R.list_attributes(catalogue(spark, base), stored_labels(spark, base))


def inline_labels(spark: SparkSession, base: str) -> DataFrame:
    return R.inline_labels(catalogue(spark, base))


def stored_rating_labels(spark: SparkSession, base: str) -> DataFrame:
    return R.stored_rating_labels(catalogue(spark, base), stored_labels(spark, base))


def inline_rating_labels(spark: SparkSession, base: str) -> DataFrame:
    return R.inline_rating_labels(catalogue(spark, base))


def stored_label_pairs(spark: SparkSession, base: str) -> DataFrame:
    return R.stored_label_pairs(catalogue(spark, base), stored_labels(spark, base))


def inline_label_pairs(spark: SparkSession, base: str) -> DataFrame:
    return R.inline_label_pairs(catalogue(spark, base))


def stored_rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    return R.stored_rating_distribution(catalogue(spark, base), stored_labels(spark, base))


def inline_rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    return R.inline_rating_distribution(catalogue(spark, base))


def attach_attributes(spark: SparkSession, base: str) -> DataFrame:
    return L.attach_attributes(catalogue(spark, base), stored_labels(spark, base))


def label_coverage(spark: SparkSession, base: str) -> DataFrame:
    return L.label_coverage(catalogue(spark, base), stored_labels(spark, base))


def language_group_summary(spark: SparkSession, base: str) -> DataFrame:
    return L.language_group_summary(catalogue(spark, base), stored_labels(spark, base))


def reconcile_attributes(spark: SparkSession, base: str) -> DataFrame:
    computed = L.derive_labels(catalogue(spark, base))
    return L.reconcile_attributes(computed, stored_labels(spark, base))


def stale_labels(spark: SparkSession, base: str) -> DataFrame:
    computed = L.derive_labels(catalogue(spark, base))
    return L.stale_labels(computed, stored_labels(spark, base))
