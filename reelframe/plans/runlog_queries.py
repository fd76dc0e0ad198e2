"""Run-log queries over a folder of stored tables, each a function of ``(spark, base_dir)``.

``base_dir`` holds ``query_runs`` (one row per timed query execution) and ``run_pairs`` (stored-label
against inline-rule timings).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import runlog as RL
from reelframe.session import work_dir
from reelframe.sources import run_log_json, tables


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return tables.query_runs(spark, base)


def run_totals(spark: SparkSession, base: str) -> DataFrame:
    return RL.run_totals(_runs(spark, base))


def run_extremes(spark: SparkSession, base: str) -> DataFrame:
    return RL.run_extremes(_runs(spark, base))


def category_stats(spark: SparkSession, base: str) -> DataFrame:
    return RL.category_stats(_runs(spark, base))


def category_extremes(spark: SparkSession, base: str) -> DataFrame:
    return RL.category_extremes(_runs(spark, base))


def time_distribution(spark: SparkSession, base: str) -> DataFrame:
    return RL.time_distribution(_runs(spark, base))


def time_outliers(spark: SparkSession, base: str) -> DataFrame:
    return RL.time_outliers(_runs(spark, base))


def time_vs_rows_trend(spark: SparkSession, base: str) -> DataFrame:
    return RL.time_vs_rows_trend(_runs(spark, base))


def time_vs_rows_fitted(spark: SparkSession, base: str) -> DataFrame:
    return RL.time_vs_rows_fitted(_runs(spark, base))


def monthly_query_times(spark: SparkSession, base: str) -> DataFrame:
    return RL.monthly_query_times(_runs(spark, base))


def export_run_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the run log as JSON files into a new folder and return the records read back from them."""
    path = work_dir(spark, "run-log-json", uuid.uuid4().hex)
    run_log_json.write(RL.distinct_runs(_runs(spark, base)), path)
    return run_log_json.read(spark, path)


def summary_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the report on all runs and comparisons as a JSON document into a new folder and return it as read back."""
    report = RL.summary_report(_runs(spark, base), tables.run_pairs(spark, base))
    return run_log_json.write_report(report, work_dir(spark, "summary-report", uuid.uuid4().hex))


def run_positions(spark: SparkSession, base: str) -> DataFrame:
    return RL.run_positions(_runs(spark, base)).select("log_file", "line_no", "category", "test_name", "position")


def time_matrix(spark: SparkSession, base: str) -> DataFrame:
    return RL.time_matrix(_runs(spark, base))


def category_shares(spark: SparkSession, base: str) -> DataFrame:
    return RL.category_shares(_runs(spark, base))


def test_time_stats(spark: SparkSession, base: str) -> DataFrame:
    return RL.test_time_stats(_runs(spark, base))


def approx_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return RL.approx_time_quantiles(_runs(spark, base))


def compare_runs(spark: SparkSession, base: str) -> DataFrame:
    return RL.compare_runs(tables.run_pairs(spark, base))


def winner_tally(spark: SparkSession, base: str) -> DataFrame:
    return RL.winner_tally(tables.run_pairs(spark, base))
