"""Catalogue reports: rankings, searches, yearly trends, list breakdowns and label distributions.

Each report is a function of the catalogue ``m`` (typed movie rows) and, where it reads stored labels, the
key-value table ``kv``. Thresholds, years and limits are arguments. Sorts state their NULL placement
explicitly and end with the movie key, so a top-k cut is reproducible; a sort followed by a limit is
planned as a per-partition top-k, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.bands import (
    coarse_budget, coarse_rating, profitability, rating_category, success_category,
)
from reelframe.functions.numeric import (
    MILLION, mean_double, mean_ratio_round, mean_round, round_ratio, split_items, sum_long, sum_round,
    trim_spaces,
)
from reelframe.operators.labels import with_any_label, with_labels
from reelframe.schema import BUDGET, RATING, RUNTIME


def key_last() -> Column:
    """The movie key as the final sort key: ascending, NULL last."""
    return F.col("movie_id").asc_nulls_last()


def funded(m: DataFrame) -> DataFrame:
    """Movies with known (positive) budget and revenue."""
    return m.where((F.col("budget") > 0) & (F.col("revenue") > 0))


def profit() -> Column:
    return F.col("revenue") - F.col("budget")


def contains_any(cols: list[str], terms: list[str]) -> Column:
    """Case-insensitive substring match of any term in any column; NULL text matches nothing."""
    cond = F.lit(False)
    for c in cols:
        for t in terms:
            cond = cond | F.coalesce(F.lower(F.col(c)).contains(t.lower()), F.lit(False))
    return cond


# ---------------------------------------------------------------- rankings over the catalogue alone

def top_rated(m: DataFrame, min_rating: float = 8.0, n: int = 20) -> DataFrame:
    return (m.where(F.col("vote_average") > min_rating)
            .orderBy(F.col("vote_average").desc_nulls_first(), F.col("vote_count").desc_nulls_first(), key_last())
            .limit(n)
            .select("movie_id", "title", "vote_average", "vote_count", "release_year"))


def best_of_year(m: DataFrame, year: int = 2020, n: int = 15) -> DataFrame:
    return (m.where(F.col("release_year") == year)
            .orderBy(F.col("vote_average").desc_nulls_first(), key_last())
            .limit(n)
            .select("movie_id", "title", "vote_average", "budget", "revenue"))


def biggest_budgets(m: DataFrame, min_budget: int = 100_000_000, n: int = 10) -> DataFrame:
    return (m.where(F.col("budget") > min_budget)
            .orderBy(F.col("budget").desc_nulls_first(), key_last())
            .limit(n)
            .select("movie_id", "title", "budget", "revenue", profit().alias("profit")))


def longest_movies(m: DataFrame, min_runtime: int = 180, n: int = 20) -> DataFrame:
    return (m.where(F.col("runtime") > min_runtime)
            .orderBy(F.col("runtime").desc_nulls_first(), key_last())
            .limit(n)
            .select("movie_id", "title", "runtime", "vote_average", "release_year"))


def most_recent(m: DataFrame, since: int = 2020, n: int = 40) -> DataFrame:
    return (m.where(F.col("release_year") >= since)
            .orderBy(F.col("release_date").desc_nulls_first(), key_last())
            .limit(n)
            .select("movie_id", "title", "release_date", "vote_average", "popularity"))


def text_search(m: DataFrame, terms: list[str] = ("action",), n: int = 50) -> DataFrame:
    """Movies whose title or overview contains a term anywhere, ignoring case; unrated movies lead."""
    return (m.where(contains_any(["title", "overview"], list(terms)))
            .orderBy(F.col("vote_average").desc_nulls_first(), key_last())
            .limit(n)
            .select("movie_id", "title", "vote_average", "overview"))


def text_search_rated(m: DataFrame, terms: list[str] = ("action", "adventure"), min_rating: float = 6.0,
                      n: int = 75) -> DataFrame:
    return (m.where((F.col("vote_average") > min_rating) & contains_any(["title", "overview"], list(terms)))
            .orderBy(F.col("vote_average").desc_nulls_first(), key_last())
            .limit(n)
            .select("movie_id", "title", "vote_average", "overview"))


def financials(m: DataFrame, min_budget: int = 1_000_000, n: int = 60) -> DataFrame:
    """Profit ranking with revenue-to-budget ratio and success class."""
    return (m.where((F.col("budget") > min_budget) & (F.col("revenue") > 0))
            .withColumn("profit", profit())
            .orderBy(F.col("profit").desc_nulls_first(), key_last())
            .limit(n)
            .select("movie_id", "title", "budget", "revenue", "profit",
                    round_ratio(F.col("revenue"), F.col("budget")).alias("roi"),
                    "release_year",
                    success_category(F.col("revenue"), F.col("budget")).alias("success_category")))


# ---------------------------------------------------------------- rankings with stored labels

def with_categories(m: DataFrame, kv: DataFrame, min_rating: float | None = None, n: int = 20,
                    with_budget: bool = True) -> DataFrame:
    """Rated movies (above ``min_rating`` when given) with their stored rating and budget labels."""
    rated = m.where(F.col("vote_average").isNotNull() if min_rating is None
                    else F.col("vote_average") > min_rating)
    cols = ["movie_id", "title", "vote_average", *(["budget"] if with_budget else []), RATING, BUDGET]
    return (with_labels(rated.select("movie_id", "title", "vote_average", "budget"), kv, [RATING, BUDGET])
            .orderBy(F.col("vote_average").desc_nulls_first(), key_last(),
                     F.col(RATING).asc_nulls_last(), F.col(BUDGET).asc_nulls_last())
            .limit(n)
            .select(*cols))


def rated_with_categories(m: DataFrame, kv: DataFrame, min_rating: float = 7.0, n: int = 100) -> DataFrame:
    return with_categories(m, kv, min_rating=min_rating, n=n, with_budget=False)


def runtime_profitability(m: DataFrame, kv: DataFrame, since: int | None = None, n: int = 25) -> DataFrame:
    """Funded movies by profit, once per stored runtime label (or once without), with a profitability class."""
    movies = funded(m)
    if since is not None:
        movies = movies.where(F.col("release_year") >= since)
    movies = movies.select("movie_id", "title", "runtime", "budget", "revenue")
    return (with_labels(movies, kv, [RUNTIME])
            .orderBy(profit().desc_nulls_first(), key_last(), F.col(RUNTIME).asc_nulls_last())
            .limit(n)
            .select("movie_id", "title", "runtime", "budget", "revenue", RUNTIME,
                    profitability(F.col("revenue"), F.col("budget")).alias("profitability")))


# ---------------------------------------------------------------- label cross tabulations

def rating_budget_crosstab(m: DataFrame, kv: DataFrame) -> DataFrame:
    movies = m.where(F.col("budget") > 0).select("movie_id", "vote_average", "budget")
    return (with_labels(movies, kv, [RATING, BUDGET], "inner")
            .groupBy(RATING, BUDGET)
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 mean_double(F.col("vote_average"), 1).alias("avg_rating"),
                 mean_double(F.col("budget")).alias("avg_budget"))
            .orderBy(F.col("movie_count").desc(), RATING, BUDGET))


def category_crosstab(m: DataFrame, kv: DataFrame, min_count: int = 5) -> DataFrame:
    movies = m.where(F.col("budget") > 0).select("movie_id", "vote_average", "budget")
    return (with_labels(movies, kv, [RATING, BUDGET, RUNTIME], "inner")
            .groupBy(RATING, BUDGET, RUNTIME)
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 mean_round(F.col("budget")).alias("avg_budget"))
            .where(F.col("movie_count") >= min_count)
            .orderBy(F.col("movie_count").desc(), RATING, BUDGET, RUNTIME))


# ---------------------------------------------------------------- yearly series

def yearly_report(m: DataFrame, first_year: int = 2010, last_year: int = 2023) -> DataFrame:
    """Funded movies per stored release year: counts, unrounded means and the rounded mean profit."""
    return (funded(m).where(F.col("release_year").between(first_year, last_year))
            .groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("total_movies"),
                 mean_double(F.col("vote_average"), 1).alias("avg_rating"),
                 mean_double(F.col("budget")).alias("avg_budget"),
                 mean_double(F.col("revenue")).alias("avg_revenue"),
                 sum_long(F.col("revenue")).alias("total_revenue"),
                 mean_double(F.col("runtime")).alias("avg_runtime"),
                 F.count_if(F.col("vote_average") > 7.0).alias("high_rated_movies"),
                 mean_round(profit()).alias("avg_profit"))
            .orderBy(F.col("release_year").desc()))


def yearly_report_detailed(m: DataFrame, first_year: int = 2000, last_year: int = 2023) -> DataFrame:
    """As :func:`yearly_report` with every mean rounded, excellent counts and popularity."""
    return (funded(m).where(F.col("release_year").between(first_year, last_year))
            .groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("total_movies"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 mean_round(F.col("budget")).alias("avg_budget"),
                 mean_round(F.col("revenue")).alias("avg_revenue"),
                 sum_long(F.col("revenue")).alias("total_revenue"),
                 mean_round(F.col("runtime")).alias("avg_runtime"),
                 F.count_if(F.col("vote_average") > 7.0).alias("high_rated_movies"),
                 F.count_if(F.col("vote_average") > 8.0).alias("excellent_movies"),
                 mean_round(profit()).alias("avg_profit"),
                 mean_round(F.col("popularity"), 3).alias("avg_popularity"))
            .orderBy(F.col("release_year").desc()))


def _label_count(col: str, label: str) -> Column:
    return F.count_if(F.col(col) == label)


def industry_trend(m: DataFrame, kv: DataFrame, first_year: int = 2000, last_year: int = 2023,
                   detailed: bool = True) -> DataFrame:
    """Funded movies per year with stored label counts, money in millions and mean return on budget.

    Each movie counts once per combination of its stored rating, budget and runtime labels.
    """
    movies = (funded(m).where(F.col("release_year").between(first_year, last_year))
              .select("movie_id", "release_year", "vote_average", "budget", "revenue", "runtime", "popularity"))
    rows = with_labels(movies, kv, [RATING, BUDGET, RUNTIME])
    total_profit = sum_round(profit(), per=MILLION).alias("total_profit_millions")
    roi = mean_ratio_round(F.col("revenue"), F.col("budget")).alias("avg_roi")
    if detailed:
        aggs = [
            F.count(F.lit(1)).alias("total_movies"),
            mean_round(F.col("vote_average"), 1).alias("avg_rating"),
            _label_count(RATING, "excellent").alias("excellent_count"),
            _label_count(RATING, "good").alias("good_count"),
            _label_count(RATING, "average").alias("average_count"),
            mean_round(F.col("budget"), per=MILLION).alias("avg_budget_millions"),
            _label_count(BUDGET, "blockbuster").alias("blockbuster_count"),
            _label_count(BUDGET, "big_budget").alias("big_budget_count"),
            _label_count(BUDGET, "medium_budget").alias("medium_budget_count"),
            mean_round(F.col("runtime")).alias("avg_runtime"),
            _label_count(RUNTIME, "very_long").alias("very_long_movies"),
            _label_count(RUNTIME, "long").alias("long_movies"),
            _label_count(RUNTIME, "standard").alias("standard_movies"),
            total_profit, roi,
            mean_round(F.col("popularity"), 3).alias("avg_popularity"),
        ]
    else:
        aggs = [
            F.count(F.lit(1)).alias("total_movies"),
            mean_round(F.col("vote_average"), 1).alias("avg_rating"),
            _label_count(RATING, "excellent").alias("excellent_count"),
            _label_count(RATING, "good").alias("good_count"),
            mean_round(F.col("budget")).alias("avg_budget"),
            _label_count(BUDGET, "blockbuster").alias("blockbuster_count"),
            _label_count(BUDGET, "big_budget").alias("big_budget_count"),
            mean_round(F.col("runtime")).alias("avg_runtime"),
            _label_count(RUNTIME, "long").alias("long_movies"),
            _label_count(RUNTIME, "very_long").alias("very_long_movies"),
            total_profit, roi,
        ]
    return rows.groupBy("release_year").agg(*aggs).orderBy("release_year")


def industry_trend_basic(m: DataFrame, kv: DataFrame, first_year: int = 2000, last_year: int = 2023) -> DataFrame:
    return industry_trend(m, kv, first_year, last_year, detailed=False)


# ---------------------------------------------------------------- list breakdowns

def explode_items(df: DataFrame, text: str, item: str, drop_empty: bool = False) -> DataFrame:
    """One row per item of a comma-separated list column, stripped of spaces; repeats stay."""
    out = (df.withColumn(item, F.explode(split_items(F.col(text))))
           .withColumn(item, trim_spaces(F.col(item))))
    return out.where(F.col(item) != "") if drop_empty else out


def company_report(m: DataFrame, since: int = 2010, min_count: int = 5, n: int = 15) -> DataFrame:
    movies = (funded(m).where((F.col("release_year") >= since) & F.col("production_companies").isNotNull()
                              & (F.col("production_companies") != ""))
              .select("production_companies", "vote_average", "budget", "revenue"))
    return (explode_items(movies, "production_companies", "company")
            .groupBy("company")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 sum_long(F.col("revenue")).alias("total_revenue"),
                 mean_round(F.col("budget")).alias("avg_budget"),
                 sum_long(profit()).alias("total_profit"),
                 mean_round(profit()).alias("avg_profit_per_movie"))
            .where(F.col("movie_count") >= min_count)
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("company"))
            .limit(n))


def company_report_millions(m: DataFrame, since: int = 2010, min_count: int = 10, n: int = 20) -> DataFrame:
    movies = (funded(m).where((F.col("release_year") >= since) & F.col("production_companies").isNotNull()
                              & (F.col("production_companies") != ""))
              .select("production_companies", "vote_average", "budget", "revenue", "popularity"))
    return (explode_items(movies, "production_companies", "company")
            .groupBy("company")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 sum_round(F.col("revenue"), per=MILLION).alias("total_revenue_millions"),
                 mean_round(F.col("budget"), per=MILLION).alias("avg_budget_millions"),
                 sum_round(profit(), per=MILLION).alias("total_profit_millions"),
                 mean_round(profit(), per=MILLION).alias("avg_profit_per_movie_millions"),
                 mean_round(F.col("popularity"), 3).alias("avg_popularity"),
                 sum_long(F.col("revenue")).alias("_total_revenue"))
            .where(F.col("movie_count") >= min_count)
            .orderBy(F.col("_total_revenue").desc_nulls_first(), F.col("company"))
            .limit(n)
            .drop("_total_revenue"))


def _genre_rows(m: DataFrame, kv: DataFrame, since: int, funded_only: bool) -> DataFrame:
    movies = m.where((F.col("release_year") >= since) & F.col("genres").isNotNull())
    if funded_only:
        movies = funded(movies).where(F.col("genres") != "")
    movies = movies.select("movie_id", "genres", "vote_average", "budget", "revenue", "runtime", "popularity")
    return explode_items(with_labels(movies, kv, [RATING]), "genres", "genre")


def genre_report(m: DataFrame, kv: DataFrame, since: int = 2000, min_count: int = 10, n: int = 20) -> DataFrame:
    return (_genre_rows(m, kv, since, funded_only=True)
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("total_movies"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 _label_count(RATING, "excellent").alias("excellent_movies"),
                 _label_count(RATING, "good").alias("good_movies"),
                 mean_round(F.col("budget")).alias("avg_budget"),
                 mean_round(F.col("revenue")).alias("avg_revenue"),
                 sum_long(profit()).alias("total_profit"))
            .where(F.col("total_movies") >= min_count)
            .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("total_movies").desc(), F.col("genre"))
            .limit(n))


def genre_report_all(m: DataFrame, kv: DataFrame, since: int = 2010, min_count: int = 10, n: int = 15) -> DataFrame:
    return (_genre_rows(m, kv, since, funded_only=False)
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("total_movies"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 _label_count(RATING, "excellent").alias("excellent_movies"))
            .where(F.col("total_movies") >= min_count)
            .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("genre"))
            .limit(n))


def genre_report_detailed(m: DataFrame, kv: DataFrame, since: int = 2000, min_count: int = 20,
                          n: int = 25) -> DataFrame:
    return (_genre_rows(m, kv, since, funded_only=True)
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("total_movies"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 _label_count(RATING, "excellent").alias("excellent_movies"),
                 _label_count(RATING, "good").alias("good_movies"),
                 _label_count(RATING, "average").alias("average_movies"),
                 mean_round(F.col("budget"), per=MILLION).alias("avg_budget_millions"),
                 mean_round(F.col("revenue"), per=MILLION).alias("avg_revenue_millions"),
                 mean_round(F.col("runtime")).alias("avg_runtime"),
                 mean_round(F.col("popularity"), 3).alias("avg_popularity"),
                 sum_round(profit(), per=MILLION).alias("total_profit_millions"))
            .where(F.col("total_movies") >= min_count)
            .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("total_movies").desc(), F.col("genre"))
            .limit(n))


def actor_report(m: DataFrame, since: int = 2010, min_count: int = 5, n: int = 30) -> DataFrame:
    """Actors of funded movies by total profit. A movie with any of its four star cells missing has no actors."""
    stars = [F.col(f"star{i}") for i in range(1, 5)]
    joined = F.concat(*[part for star in stars for part in (star, F.lit(","))][:-1])
    movies = (funded(m).where(F.col("release_year") >= since)
              .select(joined.alias("_all"), "vote_average", "budget", "revenue"))
    return (explode_items(movies, "_all", "actor", drop_empty=True)
            .groupBy("actor")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 mean_round(F.col("budget"), per=MILLION).alias("avg_budget_millions"),
                 mean_round(F.col("revenue"), per=MILLION).alias("avg_revenue_millions"),
                 sum_round(profit(), per=MILLION).alias("total_profit_millions"))
            .where(F.col("movie_count") >= min_count)
            .orderBy(F.col("total_profit_millions").desc_nulls_first(), F.col("actor"))
            .limit(n))


# ---------------------------------------------------------------- attribute summaries

def attribute_summary(m: DataFrame, kv: DataFrame) -> DataFrame:
    movies = funded(m).select("movie_id", "vote_average", "budget", "revenue")
    return (with_any_label(movies, kv)
            .groupBy("key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("count"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"),
                 mean_round(F.col("budget"), per=MILLION).alias("avg_budget_millions"),
                 mean_round(F.col("revenue"), per=MILLION).alias("avg_revenue_millions"))
            .orderBy(F.col("key_name").asc_nulls_last(), F.col("count").desc(), F.col("key_value")))


def attribute_trend(m: DataFrame, kv: DataFrame, first_year: int = 2015, last_year: int = 2023,
                    min_count: int = 10) -> DataFrame:
    movies = (m.where(F.col("release_year").between(first_year, last_year))
              .select("movie_id", "release_year", "vote_average"))
    return (with_any_label(movies, kv)
            .groupBy("release_year", "key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("count"),
                 mean_round(F.col("vote_average"), 1).alias("avg_rating"))
            .where(F.col("count") >= min_count)
            .orderBy("release_year", F.col("key_name").asc_nulls_last(), F.col("count").desc(),
                     F.col("key_value")))


# ---------------------------------------------------------------- stored against inline labels

def list_attributes(m: DataFrame, kv: DataFrame, year: int = 2020,
                    names: list[str] = (RATING, BUDGET)) -> DataFrame:
    movies = m.where(F.col("release_year") == year).select("movie_id", "title")
    return (with_any_label(movies, kv.where(F.col("key_name").isin(list(names))))
            .select("title", "key_name", "key_value"))


def inline_labels(m: DataFrame, year: int = 2020) -> DataFrame:
    return (m.where(F.col("release_year") == year)
            .select("title", coarse_rating(F.col("vote_average")).alias(RATING),
                    coarse_budget(F.col("budget")).alias(BUDGET)))


def stored_rating_labels(m: DataFrame, kv: DataFrame, year: int = 2020, n: int = 100) -> DataFrame:
    movies = m.where(F.col("release_year") == year).select("movie_id", "title", "vote_average")
    return (with_labels(movies, kv, [RATING], "inner")
            .orderBy(F.col("vote_average").desc_nulls_first(), key_last(), F.col(RATING).asc_nulls_last())
            .limit(n)
            .select("title", RATING))


def inline_rating_labels(m: DataFrame, year: int = 2020, n: int = 100) -> DataFrame:
    return (m.where(F.col("release_year") == year)
            .orderBy(F.col("vote_average").desc_nulls_first(), key_last())
            .limit(n)
            .select("title", rating_category(F.col("vote_average")).alias(RATING)))


def stored_label_pairs(m: DataFrame, kv: DataFrame, since: int = 2018, n: int = 200) -> DataFrame:
    movies = m.where(F.col("release_year") >= since).select("movie_id", "title", "vote_average")
    return (with_labels(movies, kv, [RATING, BUDGET], "inner")
            .orderBy(F.col("vote_average").desc_nulls_first(), key_last(),
                     F.col(RATING).asc_nulls_last(), F.col(BUDGET).asc_nulls_last())
            .limit(n)
            .select("title", RATING, BUDGET))


def inline_label_pairs(m: DataFrame, since: int = 2018, n: int = 200) -> DataFrame:
    return (m.where(F.col("release_year") >= since)
            .orderBy(F.col("vote_average").desc_nulls_first(), key_last())
            .limit(n)
            .select("title", coarse_rating(F.col("vote_average")).alias(RATING),
                    coarse_budget(F.col("budget")).alias(BUDGET)))


def stored_rating_distribution(m: DataFrame, kv: DataFrame, since: int = 2015) -> DataFrame:
    movies = m.where(F.col("release_year") >= since).select("movie_id", "vote_average")
    return (with_labels(movies, kv, [RATING], "inner")
            .groupBy(F.col(RATING).alias("category"))
            .agg(F.count(F.lit(1)).alias("count"), mean_double(F.col("vote_average"), 1).alias("avg_rating"))
            .orderBy(F.col("count").desc(), "category"))


def inline_rating_distribution(m: DataFrame, since: int = 2015) -> DataFrame:
    return (m.where(F.col("release_year") >= since)
            .groupBy(rating_category(F.col("vote_average")).alias("category"))
            .agg(F.count(F.lit(1)).alias("count"), mean_double(F.col("vote_average"), 1).alias("avg_rating"))
            .orderBy(F.col("count").desc(), "category"))
