"""Run-log statistics on small made-up logs with repeats, failed runs and ties."""

from __future__ import annotations

import datetime as dt

from reelframe.operators import runlog as RL
from reelframe.sources import run_log_json

SCHEMA = ("log_file string, line_no bigint, category string, test_name string, execution_time double, "
          "row_count bigint, timestamp timestamp_ntz")
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def runs(spark, rows):
    return spark.createDataFrame([(*r, T0 + dt.timedelta(seconds=i)) for i, r in enumerate(rows)], SCHEMA)


def test_totals_extremes_and_repeats(spark):
    df = runs(spark, [
        ("a", 0, "basic", "q1", 0.2, 10), ("a", 0, "basic", "q1", 0.2, 10),  # exact repeat counts once
        ("a", 1, "basic", "q2", 0.0, 5), ("a", 2, "heavy", "q3", 0.4, None),
        ("b", 0, None, "q1", 0.0, 1), ("b", 1, "heavy", "q4", None, None),   # failed run
    ])
    t = RL.run_totals(df).first()
    assert (t.total_tests, round(t.total_time, 9), t.median_time) == (4, 0.6, 0.1)
    ext = {r.which: r for r in RL.run_extremes(df).collect()}
    assert (ext["fastest"].log_file, ext["fastest"].line_no) == ("a", 1)   # first of the tied zeros in log order
    assert (ext["slowest"].test_name, ext["slowest"].execution_time) == ("q3", 0.4)
    stats = {r.category: r for r in RL.category_stats(df).collect()}
    assert stats["basic"].runs == 2 and stats["heavy"].std_time is None and stats["basic"].total_rows == 15


def test_positions_and_matrix(spark):
    df = runs(spark, [("a", 0, "x", "q", 1.0, 1), ("a", 1, "y", "q", 2.0, 1), ("a", 2, "x", "q", 3.0, 1),
                      ("b", 0, "x", "q", 5.0, 1), ("b", 1, None, "q", 1.0, 1)])
    pos = {(r.log_file, r.line_no): r.position for r in RL.run_positions(df).collect()}
    assert pos == {("a", 0): 0, ("a", 1): 0, ("a", 2): 1, ("b", 0): 0, ("b", 1): None}
    matrix = {(r.category, r.position): r.mean_time for r in RL.time_matrix(df).collect()}
    assert matrix == {("x", 0): 3.0, ("x", 1): 3.0, ("y", 0): 2.0, ("y", 1): 0.0}


def test_compare_and_tally(spark):
    pairs = spark.createDataFrame([
        ("l", "p1", 0.5, 0.5, 1, 1, T0), ("l", "p2", 0.1, 0.0, 1, 1, T0), ("l", "p3", 0.1, 0.4, 1, 1, T0),
        ("l", "p3", 0.1, 0.4, 1, 1, T0), ("l", "p4", None, 0.3, -1, 1, T0), ("l", "p5", 0.9, 0.3, 1, 1, T0)],
        "log_file string, test_name string, kv_time double, traditional_time double, kv_rows bigint, "
        "traditional_rows bigint, compared_at timestamp_ntz")
    got = {r.test_name: (r.winner, r.improvement) for r in RL.compare_runs(pairs).collect()}
    assert got["p1"] == ("Traditional", 0.0) and got["p2"] == (None, None) and got["p4"] == (None, None)
    assert got["p3"][0] == "Key-Value" and abs(got["p3"][1] - 75.0) < 1e-9
    assert got["p5"][0] == "Traditional" and abs(got["p5"][1] - 200 / 3) < 1e-9
    tally = RL.winner_tally(pairs).first()
    assert (tally.comparisons, tally.kv_wins, tally.traditional_wins, tally.verdict) == (5, 1, 4, "Traditional")
    assert abs(tally.kv_share_pct - 100 / 3) < 1e-9


def test_box_plot_fences_and_trend(spark):
    times = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = runs(spark, [("a", i, "c", "q", t, i * 10) for i, t in enumerate(times)])
    box = RL.time_distribution(df).first()
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high, box.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert [r.execution_time for r in RL.time_outliers(df).collect()] == [100.0]
    flat = runs(spark, [("a", i, "c", "q", float(i), 7) for i in range(3)])
    trend = RL.time_vs_rows_trend(flat).first()
    assert trend.points == 3 and trend.slope is None and trend.intercept is None


PAIRS = ("log_file string, test_name string, kv_time double, traditional_time double, kv_rows bigint, "
         "traditional_rows bigint, compared_at timestamp_ntz")


def test_summary_report_reads_back_from_json(spark, scratch):
    df = runs(spark, [("a", 0, "x", "q1", 0.25, 10), ("a", 0, "x", "q1", 0.25, 10), ("a", 1, "x", "q2", 0.75, None),
                      ("b", 0, "y", "q3", 0.5, 3), ("b", 1, "y", "q4", None, None), ("b", 2, None, "q5", 1.5, 0)])
    pairs = spark.createDataFrame([("l", "p", 0.5, 1.0, 2, 4, T0), ("l", "p", 3.0, 1.5, 4, 4, T0), ("l", "o", 0.25, 1.0, 7, 8, T0),
                                   ("l", "o", 0.25, 1.0, 7, 8, T0), ("l", "n", None, 1.0, None, 8, T0)], PAIRS)
    r = run_log_json.write_report(RL.summary_report(df, pairs), f"{scratch}/report").first()
    assert (r.summary.total_tests, r.summary.total_time, r.summary.average_time) == (4, 3.0, 0.75)
    assert tuple(r.summary.fastest_test)[:6] == ("a", 0, "x", "q1", 0.25, 10)
    assert (r.summary.slowest_test.test_name, r.summary.slowest_test.category) == ("q5", None)
    assert {k: (v.runs, v.mean_time, v.std_time) for k, v in r.category_analysis.items()} == {"x": (2, 0.5, 0.3536), "y": (1, 0.5, None)}
    assert [tuple(x) for x in r.comparison_results] == [
        ("n", 1, None, 1.0, None, 8.0, 0, 0, None), ("o", 1, 0.25, 1.0, 7.0, 8.0, 1, 0, 75.0), ("p", 2, 1.75, 1.25, 3.0, 4.0, 1, 1, 50.0)]


def test_summary_report_of_empty_logs(spark):
    r = RL.summary_report(runs(spark, []), spark.createDataFrame([], PAIRS)).first()
    assert (r.summary.total_tests, r.summary.total_time, r.summary.fastest_test) == (0, None, None)
    assert r.category_analysis == {} and r.comparison_results == []
