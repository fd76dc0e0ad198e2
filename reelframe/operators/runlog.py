"""Statistics over query-run logs and stored-versus-inline comparison logs.

A run log has one row per timed query execution: ``log_file, line_no, category, test_name, execution_time,
row_count, timestamp``; ``(log_file, line_no)`` identifies a record and repeated copies count once. A NULL
``execution_time`` marks a failed run. Every statistic is an aggregation that combines partially before
its shuffle; medians and quartiles use the exact distributed ranking of :mod:`reelframe.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.ranking import exact_quantiles, group_positions

RECORD_KEY = ["log_file", "line_no"]
LOG_ORDER = ["timestamp", "test_name", "log_file", "line_no"]
KV, TRADITIONAL = "Key-Value", "Traditional"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per record: copies sharing ``(log_file, line_no)`` count once."""
    return runs.dropDuplicates(RECORD_KEY)


def timed_runs(runs: DataFrame) -> DataFrame:
    """Distinct records of successful runs."""
    return distinct_runs(runs).where(F.col("execution_time").isNotNull())


def categorised_runs(runs: DataFrame) -> DataFrame:
    """Distinct successful runs of a known suite category."""
    return timed_runs(runs).where(F.col("category").isNotNull())


def run_totals(runs: DataFrame) -> DataFrame:
    """Number of runs, total, mean and exact median execution time."""
    timed = timed_runs(runs)
    totals = timed.agg(F.count(F.lit(1)).alias("total_tests"),
                       F.sum("execution_time").alias("total_time"),
                       F.avg("execution_time").alias("average_time"))
    median = exact_quantiles(timed, [], "execution_time", {"median_time": 0.5}, tie_cols=RECORD_KEY)
    both = totals.withColumn("median_time", F.lit(None).cast("double")).unionByName(
        median.select(F.lit(None).cast("bigint").alias("total_tests"), F.lit(None).cast("double").alias("total_time"),
                      F.lit(None).cast("double").alias("average_time"), "median_time"))
    return both.agg(*[F.max(c).alias(c) for c in ("total_tests", "total_time", "average_time", "median_time")])


def run_extremes(runs: DataFrame) -> DataFrame:
    """The whole record of the fastest and of the slowest run; ties go to the first in log order."""
    timed = timed_runs(runs)
    record = F.struct(*[F.col(c) for c in
                        ["log_file", "line_no", "category", "test_name", "execution_time", "row_count", "timestamp"]])
    order = [F.col(c) for c in LOG_ORDER]
    picked = timed.agg(
        F.min_by(record, F.struct(F.col("execution_time"), *order)).alias("fastest"),
        F.min_by(record, F.struct(-F.col("execution_time"), *order)).alias("slowest"),
    )
    return (picked.select(F.inline(F.array(
        F.struct(F.lit("fastest").alias("which"), F.col("fastest").alias("r")),
        F.struct(F.lit("slowest").alias("which"), F.col("slowest").alias("r")))))
        .where(F.col("r").isNotNull())
        .select("which", "r.*"))


def _r4(c: Column) -> Column:
    return F.bround(c, 4)


def category_stats(runs: DataFrame) -> DataFrame:
    """Per category: runs, mean, sample deviation, min, max and total time; mean and total rows."""
    return category_stats_of(categorised_runs(runs))


def category_stats_of(records: DataFrame) -> DataFrame:
    """:func:`category_stats` over records already reduced to distinct, timed, categorised runs."""
    return (records.groupBy("category")
            .agg(F.count(F.lit(1)).alias("runs"),
                 _r4(F.avg("execution_time")).alias("mean_time"),
                 _r4(F.stddev_samp("execution_time")).alias("std_time"),
                 _r4(F.min("execution_time")).alias("min_time"),
                 _r4(F.max("execution_time")).alias("max_time"),
                 _r4(F.sum("execution_time")).alias("total_time"),
                 _r4(F.avg("row_count")).alias("mean_rows"),
                 F.sum("row_count").cast("bigint").alias("total_rows"))
            .orderBy("category"))


def category_extremes(runs: DataFrame) -> DataFrame:
    """Fastest and slowest category by mean time rounded to 4 places; ties go to the first name."""
    means = categorised_runs(runs).groupBy("category").agg(_r4(F.avg("execution_time")).alias("mean"))
    return means.agg(
        F.min_by("category", F.struct(F.col("mean"), F.col("category"))).alias("fastest_category"),
        F.min_by("category", F.struct(-F.col("mean"), F.col("category"))).alias("slowest_category"),
    )


def _fences(records: DataFrame) -> DataFrame:
    q = exact_quantiles(records, ["category"], "execution_time",
                        {"q1": 0.25, "median": 0.5, "q3": 0.75}, tie_cols=RECORD_KEY)
    iqr = F.col("q3") - F.col("q1")
    return q.select("category", "q1", "median", "q3",
                    (F.col("q1") - iqr * 1.5).alias("_low"), (F.col("q3") + iqr * 1.5).alias("_high"))


def _beside_fences(records: DataFrame, salts: int = 64) -> DataFrame:
    """Records with their category's quartiles and whiskers; a category is dealt over ``salts`` join keys."""
    fences = _fences(records).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = records.withColumn("_salt", F.pmod(F.xxhash64(*RECORD_KEY), F.lit(salts)).cast("int"))
    return salted.join(fences, ["category", "_salt"])


def time_distribution(runs: DataFrame) -> DataFrame:
    """Box-plot figures per category: quartiles, whiskers at 1.5 IQR and the count of outliers."""
    t = F.col("execution_time")
    return (_beside_fences(categorised_runs(runs).select("category", "execution_time", *RECORD_KEY))
            .groupBy("category", "q1", "median", "q3")
            .agg(F.min(F.when(t >= F.col("_low"), t)).alias("whisker_low"),
                 F.max(F.when(t <= F.col("_high"), t)).alias("whisker_high"),
                 F.count_if((t < F.col("_low")) | (t > F.col("_high"))).alias("outliers"))
            .orderBy("category"))


def time_outliers(runs: DataFrame) -> DataFrame:
    """Runs whose time lies outside their category's whiskers (beyond 1.5 IQR from the quartiles)."""
    t = F.col("execution_time")
    return (_beside_fences(categorised_runs(runs))
            .where((t < F.col("_low")) | (t > F.col("_high")))
            .select("log_file", "line_no", "category", "test_name", "execution_time"))


def time_vs_rows_trend(runs: DataFrame) -> DataFrame:
    """Least-squares line of execution time against returned rows; NULL without two distinct row counts."""
    points = timed_runs(runs).where(F.col("row_count").isNotNull())
    y, x = F.col("execution_time"), F.col("row_count").cast("double")
    return points.agg(F.count(F.lit(1)).alias("points"),
                      F.regr_slope(y, x).alias("slope"),
                      F.regr_intercept(y, x).alias("intercept"))


def time_vs_rows_fitted(runs: DataFrame) -> DataFrame:
    """Each timed run with a row count, and the time that the trend line expects for it; NULL without a line."""
    line = time_vs_rows_trend(runs)
    slope, intercept = line.select("slope").scalar(), line.select("intercept").scalar()
    return (timed_runs(runs).where(F.col("row_count").isNotNull())
            .select(*RECORD_KEY, "row_count", "execution_time", (intercept + slope * F.col("row_count")).alias("fitted_time")))


def monthly_query_times(runs: DataFrame) -> DataFrame:
    """Per query name and month: runs, exact median time, and its change against the name's month before."""
    records = timed_runs(runs).withColumn("month", F.trunc("timestamp", "month"))
    medians = exact_quantiles(records, ["test_name", "month"], "execution_time", {"median_time": 0.5}, tie_cols=RECORD_KEY)
    before = F.lag("median_time").over(Window.partitionBy("test_name").orderBy("month"))
    return (medians.withColumn("previous_median", before)
            .select("test_name", "month", F.col("n").cast("bigint").alias("runs"), "median_time", "previous_median",
                    F.when(F.col("previous_median") != 0, 100 * (F.col("median_time") - F.col("previous_median"))
                           / F.col("previous_median")).alias("change_pct")))


def run_positions(runs: DataFrame) -> DataFrame:
    """Zero-based position of each run among its log file's runs of the same category, failed runs included."""
    records = distinct_runs(runs).select("log_file", "line_no", "category", "test_name", "execution_time")
    ranked = group_positions(records.where(F.col("category").isNotNull()), ["log_file", "category"], ["line_no"])
    unranked = records.where(F.col("category").isNull()).withColumn("position", F.lit(None).cast("int"))
    return ranked.unionByName(unranked)


def time_matrix(runs: DataFrame) -> DataFrame:
    """Category by position matrix of mean time, with 0 where no timed run exists."""
    positioned = run_positions(runs).where(F.col("category").isNotNull())
    means = positioned.groupBy("category", "position").agg(F.avg("execution_time").alias("_mean"))
    grid = (positioned.groupBy("category").agg(F.max("position").alias("_last"))
            .withColumn("_last", F.max("_last").over(Window.partitionBy()))
            .select("category", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("position")))
    return (grid.join(means, ["category", "position"], "left")
            .select("category", "position", F.coalesce(F.col("_mean"), F.lit(0.0)).alias("mean_time"))
            .orderBy("category", "position"))


def category_shares(runs: DataFrame) -> DataFrame:
    """Each category's percentage of runs and of total execution time, unrounded."""
    per = categorised_runs(runs).groupBy("category").agg(F.count(F.lit(1)).alias("runs"),
                                                         F.sum("execution_time").alias("total_time"))
    everything = Window.partitionBy()
    all_runs, all_time = F.sum("runs").over(everything), F.sum("total_time").over(everything)
    return (per.select("category", "runs", "total_time",
                       (F.col("runs") * 100.0 / all_runs).alias("run_share_pct"),
                       F.when(all_time != 0, F.col("total_time") * 100.0 / all_time).alias("time_share_pct"))
            .orderBy("category"))


def test_time_stats(runs: DataFrame) -> DataFrame:
    """Latency per query name: runs, failures, mean, exact median and maximum time, mean rows."""
    records = distinct_runs(runs)
    base = records.groupBy("test_name").agg(
        F.max("category").alias("category"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("execution_time").isNull()).alias("failed"),
        F.avg("execution_time").alias("mean_time"),
        F.max("execution_time").alias("max_time"),
        F.avg("row_count").alias("mean_rows"))
    medians = exact_quantiles(records, ["test_name"], "execution_time", {"median_time": 0.5}, tie_cols=RECORD_KEY)
    return (base.join(medians.select("test_name", "median_time"), "test_name", "left")
            .select("test_name", "category", "runs", "failed", "mean_time", "median_time", "max_time", "mean_rows"))


def approx_time_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of time per query name from mergeable sketches (rank error at most n / accuracy)."""
    q = F.percentile_approx("execution_time", [0.5, 0.9, 0.99], accuracy)
    return (timed_runs(runs).groupBy("test_name")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("test_name", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- comparison logs

def winner(kv_time: Column, traditional_time: Column) -> Column:
    """'Key-Value' when the stored-label query was strictly faster, else 'Traditional'; NULL without timings."""
    valid = (traditional_time > 0) & kv_time.isNotNull()
    return F.when(valid, F.when(kv_time < traditional_time, F.lit(KV)).otherwise(F.lit(TRADITIONAL)))


def improvement(kv_time: Column, traditional_time: Column) -> Column:
    """Percentage by which the winner was faster than the other approach."""
    valid = (traditional_time > 0) & kv_time.isNotNull()
    kv_faster = (traditional_time - kv_time) / traditional_time * 100
    trad_faster = F.when(kv_time == traditional_time, F.lit(0.0)).otherwise(
        (kv_time - traditional_time) / kv_time * 100)
    return F.when(valid, F.when(kv_time < traditional_time, kv_faster).otherwise(trad_faster))


def compare_runs(pairs: DataFrame) -> DataFrame:
    """Every distinct timed pair with its winner and improvement."""
    kv, trad = F.col("kv_time"), F.col("traditional_time")
    return (pairs.distinct()
            .withColumn("winner", winner(kv, trad))
            .withColumn("improvement", improvement(kv, trad)))


def winner_tally(pairs: DataFrame) -> DataFrame:
    """Wins per approach over all distinct pairs, their shares and the overall verdict."""
    compared = compare_runs(pairs)
    decided = F.count("winner")
    tally = compared.agg(
        F.count(F.lit(1)).alias("comparisons"),
        F.count_if(F.col("winner") == KV).alias("kv_wins"),
        F.when(decided > 0, F.count_if(F.col("winner") == KV) * 100.0 / decided).alias("kv_share_pct"),
        F.when(decided > 0, F.count_if(F.col("winner") == TRADITIONAL) * 100.0 / decided)
        .alias("traditional_share_pct"))
    trad = F.col("comparisons") - F.col("kv_wins")
    return tally.select(
        "comparisons", "kv_wins", trad.alias("traditional_wins"), "kv_share_pct", "traditional_share_pct",
        F.when(F.col("kv_wins") > trad, F.lit(KV)).when(F.col("kv_wins") < trad, F.lit(TRADITIONAL))
        .otherwise(F.lit("tie")).alias("verdict"))


def summary_report(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The whole run log and all comparisons as one nested record, to be kept as a JSON document.

    ``summary`` has the number of runs, their total and mean time and the whole records of the fastest and the slowest
    run. ``category_analysis`` maps each category to its mean and deviation. ``comparison_results`` has an entry for
    each compared query name: mean times and rows of both approaches, wins, and the mean improvement by the winner. A
    name that was compared once has the figures of that pair. Without runs or pairs the parts are empty or NULL.
    """
    timed = timed_runs(runs)
    extremes = run_extremes(runs)
    record = F.struct("log_file", "line_no", "category", "test_name", "execution_time", "row_count", "timestamp")
    totals = timed.agg(F.count(F.lit(1)).alias("total_tests"), F.sum("execution_time").alias("total_time"), F.avg("execution_time").alias("average_time"))
    of = lambda which: extremes.where(F.col("which") == which).select(record).scalar()
    summary = totals.select(F.struct("*", of("fastest").alias("fastest_test"), of("slowest").alias("slowest_test")))
    figures = category_stats(runs).select(F.struct("category", F.struct("runs", "mean_time", "std_time")).alias("entry"))
    categories = figures.agg(F.map_from_entries(F.sort_array(F.collect_list("entry"))))
    wins = lambda name: F.count_if(F.col("winner") == name)
    compared = compare_runs(pairs).groupBy("test_name").agg(
        F.count(F.lit(1)).alias("comparisons"), *[F.avg(c).alias(c) for c in ("kv_time", "traditional_time", "kv_rows", "traditional_rows")],
        wins(KV).alias("kv_wins"), wins(TRADITIONAL).alias("traditional_wins"), F.avg("improvement").alias("improvement"))
    results = compared.agg(F.sort_array(F.collect_list(F.struct("*"))))
    return runs.sparkSession.range(1).select(
        summary.scalar().alias("summary"), categories.scalar().alias("category_analysis"), results.scalar().alias("comparison_results"),
        F.localtimestamp().cast("timestamp_ntz").alias("timestamp"))
