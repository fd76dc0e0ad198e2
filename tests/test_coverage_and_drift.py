"""Label coverage, language groups, delivery drift, monthly times, trend points, stored layout and JSON logs on made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from reelframe.operators import labels, quality, runlog
from reelframe.plans import jobs
from reelframe.sources import run_log_json
from reelframe.schema import CELL_COLUMNS

MOVIES = "movie_id int, title string, release_year int, vote_average decimal(3,1), budget bigint, revenue bigint, popularity decimal(10,3), runtime int"
LABELS = "movie_id bigint, key_name string, key_value string"


def movies(spark):
    return spark.createDataFrame([
        (1, "b", 2020, Decimal("7.0"), 10, 20, None, 90), (2, "A", 2020, None, 0, 5, None, 0), (None, "c", 2020, Decimal("5.0"), 1, 1, None, None),
        (3, "d", None, Decimal("8.0"), None, 1, None, 5), (None, None, None, None, None, None, None, None)], MOVIES)


def stored(spark):
    return spark.createDataFrame([
        (1, "rating_category", "good"), (1, "rating_category", "good"), (1, "language_group", "x"), (1, "language_group", "x"), (2, "language_group", "x"),
        (2, "language_group", None), (None, "language_group", "x"), (9, "other", "z"), (1 << 40, "rating_category", "far")], LABELS)


def test_coverage_has_every_year_and_attribute(spark):
    got = {(r.release_year, r.key_name): (r.movies, r.labelled, r.share) for r in labels.label_coverage(movies(spark), stored(spark)).collect()}
    assert got == {(2020, "rating_category"): (3, 1, 1 / 3), (2020, "language_group"): (3, 2, 2 / 3), (2020, "other"): (3, 0, 0.0),
                   (None, "rating_category"): (2, 0, 0.0), (None, "language_group"): (2, 0, 0.0), (None, "other"): (2, 0, 0.0)}


def test_language_groups(spark):
    got = {r.language_group: (r.movies, r.avg_rating, r.funded_share) for r in labels.language_group_summary(movies(spark), stored(spark)).collect()}
    assert got == {"x": (2, 7.0, 0.5), None: (1, None, 0.0)}


def test_labels_join_in_one_branch_and_keep_movies_without_key(spark):
    rows = labels.with_labels(movies(spark), stored(spark), ["rating_category", "language_group"]).collect()
    assert sorted((r.movie_id or 0, r.rating_category or "", r.language_group or "") for r in rows) == [
        (0, "", ""), (0, "", ""), (1, "good", "x"), (1, "good", "x"), (1, "good", "x"), (1, "good", "x"), (2, "", ""), (2, "", "x"), (3, "", "")]


def test_drift_is_measured_against_the_first_delivery(spark):
    rows = [("a", 0, "1", "7.95", "5", ""), ("a", 1, "1", "8.0", "5", ""), ("b", 0, "1", "6.0", "5", "3"), ("b", 1, "1", "8.0", "5", ""),
            ("b", 2, "2", "1.0", "", ""), ("c", 0, "", "1.0", "", ""), ("c", 1, "", "2.0", "", "")]
    cells = [(f, n, *[{"movie_id": k, "vote_average": v, "revenue": r, "vote_count": c}.get(x, "") for x in CELL_COLUMNS]) for f, n, k, v, r, c in rows]
    raw = spark.createDataFrame(cells, "source_file string, row_no bigint, " + ", ".join(f"{c} string" for c in CELL_COLUMNS))
    assert sorted(tuple(r) for r in quality.delivery_drift(raw).collect()) == [("a", 1, 0, 0, 0, 0), ("b", 1, 1, 0, 1, 1), ("c", 0, 0, 0, 0, 0)]
    twice = {r.movie_id: (r.deliveries, r.versions) for r in quality.duplicate_deliveries(raw).collect()}
    assert twice == {1: (4, 3)}


def test_monthly_medians_and_trend_points(spark):
    at = lambda month: dt.datetime(2026, month, 5, 1, 2, 3, 4)
    log = spark.createDataFrame([
        ("a", 0, None, "q", 1.0, 10, at(1)), ("a", 0, None, "q", 1.0, 10, at(1)), ("a", 1, "x", "q", 2.0, 20, at(1)), ("a", 2, "x", "q", 3.0, 30, at(3)),
        ("a", 3, "x", "q", None, None, at(4)), ("a", 4, '"é\n ', "", 0.1, None, at(4))], run_log_json.SCHEMA)
    got = {(r.test_name, r.month.month): (r.runs, r.median_time, r.previous_median, r.change_pct) for r in runlog.monthly_query_times(log).collect()}
    assert got == {("q", 1): (2, 1.5, None, None), ("q", 3): (1, 3.0, 1.5, 100.0), ("", 4): (1, 0.1, None, None)}
    assert {r.line_no: round(r.fitted_time, 9) for r in runlog.time_vs_rows_fitted(log).collect()} == {0: 1.0, 1: 2.0, 2: 3.0}


def test_json_log_reads_back_unchanged(spark, scratch):
    log = spark.createDataFrame([("a", 0, None, "", 0.1 + 0.2, None, dt.datetime(2026, 3, 29, 2, 30, 0, 123456)),
                                 ("a", 1, '"é\n ', "q", None, 1 << 60, dt.datetime(2026, 1, 1))], run_log_json.SCHEMA)
    path = os.path.join(scratch, "log")
    run_log_json.write(log, path)
    assert sorted(run_log_json.read(spark, path).collect()) == sorted(log.collect())


def test_inventory_of_the_stored_layout(spark, scratch):
    got = {r.release_year: r for r in jobs.inventory(jobs.write_clustered(movies(spark), os.path.join(scratch, "layout"))).collect()}
    assert (got[2020].movies, got[2020].first_title, got[2020].last_title, got[2020].min_runtime, got[2020].max_budget) == (3, "A", "c", 0, 10)
    assert (got[None].movies, got[None].first_title, got[None].min_budget) == (2, "d", None)


def test_exported_log_takes_less_space_than_its_values_as_text(spark, scratch):
    log = spark.range(20_000).selectExpr(
        "'suite.log' AS log_file", "id AS line_no", "'reports' AS category", "concat('query ', id % 50) AS test_name", "id / 1000 AS execution_time",
        "id AS row_count", "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS timestamp")
    run_log_json.write(log, f"{scratch}/log")
    on_disk = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/log/part-*"))
    values = log.selectExpr("sum(char_length(concat_ws('', *)))").first()[0]
    assert on_disk < values and run_log_json.read(spark, f"{scratch}/log").exceptAll(log).count() == 0
