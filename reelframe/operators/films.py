"""Films behind the catalogue's rows: the same film under several keys, and estimates of unknown revenues."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.operators.components import components

FEATURES = ["log_budget", "log_budget_2", "log_votes", "log_popularity", "rating", "runtime_hours", "age", "unrated", "undated"]


def _name(c: str) -> Column:
    return F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", "")


def resolve_films(movies: DataFrame) -> DataFrame:
    """One row per film that the catalogue holds more than once: ``records, movie_ids, imdb_ids``.

    ``movies`` needs a unique ``id``. Rows are linked by a shared IMDb id, TMDb id, or title and release year;
    links chain. Every row links to the first one that shares a value with it, so a value held by many rows gives
    one link for each of them.
    """
    said = lambda c: F.col(c).rlike(r"(?U)\S")
    signs = F.array_compact(F.array(
        F.when(said("imdb_id"), F.struct(F.lit("imdb").alias("sign"), F.col("imdb_id").alias("value"), F.lit(None).cast("int").alias("year"))),
        F.when(said("tmdb_id"), F.struct(F.lit("tmdb").alias("sign"), F.col("tmdb_id").alias("value"), F.lit(None).cast("int").alias("year"))),
        F.when(said("title") & F.col("release_year").isNotNull(),
               F.struct(F.lit("title").alias("sign"), _name("title").alias("value"), F.col("release_year").alias("year")))))
    held = movies.select("id", F.inline(signs)).withColumn("year", F.coalesce("year", F.lit(0)))
    first = held.groupBy("sign", "value", "year").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    links = held.join(first, ["sign", "value", "year"]).where("b < id").select(F.col("id").alias("a"), "b").distinct()
    roots = components(links)
    members = roots.union(roots.select("root", "root").distinct())
    return (movies.select("id", "movie_id", "imdb_id").join(members, F.col("id") == F.col("node"))
            .groupBy("root").agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
                                 F.array_sort(F.collect_set("imdb_id")).alias("imdb_ids")).drop("root"))


def estimate_revenue(movies: DataFrame, folds: int = 3) -> DataFrame:
    """Movies with a budget, each with the revenue that similar movies suggest.

    A linear model of the logarithm of revenue learns from all movies with a known revenue outside the movie's own
    fold, so no estimate has seen the revenue it stands beside. Without any such movie the budget is the estimate.
    """
    log = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
    number = lambda c, other: F.coalesce(F.col(c).cast("double"), F.lit(other))
    rows = movies.where("budget > 0").select(
        "movie_id", "budget", "revenue", F.pmod(F.xxhash64("movie_id", "title", "budget"), F.lit(folds)).alias("fold"),
        log("budget").alias("log_budget"), (log("budget") * log("budget") / 10).alias("log_budget_2"), log("vote_count").alias("log_votes"),
        log("popularity").alias("log_popularity"), number("vote_average", 6.0).alias("rating"),
        (F.least(number("runtime", 100.0), F.lit(400.0)) / 60).alias("runtime_hours"), ((number("release_year", 2000.0) - 2000) / 10).alias("age"),
        F.col("vote_average").isNull().cast("double").alias("unrated"), F.col("release_year").isNull().cast("double").alias("undated"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    known = rows.where("revenue > 0").withColumn("label", F.log("revenue"))
    counts = {r.fold: r["count"] for r in known.groupBy("fold").count().collect()}

    def estimated(fold: int) -> DataFrame:
        own = rows.where(F.col("fold") == fold)
        if sum(counts.values()) == counts.get(fold, 0):
            return own.withColumn("prediction", F.log("budget"))
        model = LinearRegression(regParam=0.001, solver="normal").fit(known.where(F.col("fold") != fold))
        return model.transform(own)

    bounded = F.exp(F.greatest(F.least("prediction", F.lit(40.0)), F.lit(0.0)))
    return reduce(DataFrame.unionByName, [
        estimated(f).select("movie_id", "budget", "revenue", bounded.alias("estimated_revenue")) for f in range(folds)])
