"""Yearly totals after any order of deliveries, and after a delivery that ran twice, against the totals of all records."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import pytest

from reelframe.streaming import yearly_totals
from tests.test_streaming import land

RECORDS = "source_file string, row_no bigint, movie_id int, release_year int, vote_average decimal(3,1), budget bigint, revenue bigint"
FIRST = [("a", 1, 1, 2000, "7.0", 10, 30), ("a", 2, 2, 2000, None, 0, 50), ("a", 3, None, 2001, "5.0", 5, 4), ("a", 4, 1, 2000, "8.0", 10, 20)]
SECOND = [("b", 1, 1, 2002, "6.5", 10, 25), ("b", 2, 3, None, "4.0", None, None), ("b", 3, None, 2001, None, 1, 2)]
THIRD = [("c", 1, 2, 2000, "3.0", 20, 50), ("c", 2, 3, 2002, "4.5", 1, 1)]
#: Movie 1 ends in 2002, movie 2 in 2000 with both figures, movie 3 in 2002; the two records without a key stay.
TOTALS = {(2000, 1, 3.0, 1, 50, 30), (2001, 2, 5.0, 2, 6, 0), (2002, 2, 5.5, 2, 26, 15)}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_totals_follow_the_latest_figures_in_any_order(spark, scratch, order):
    path = os.path.join(scratch, "totals")
    for n in order:
        rows = [(*r[:4], None if r[4] is None else Decimal(r[4]), *r[5:]) for r in (FIRST, SECOND, THIRD)[n]]
        records = spark.createDataFrame(rows, RECORDS)
        yearly_totals.add_delivery(records, 0, n, path)
    yearly_totals.add_delivery(records, 0, n, path)  # as after a stop before the last delivery was noted as done
    assert {tuple(r) for r in yearly_totals.read_totals(spark, path).collect()} == TOTALS


def test_stream_stopped_between_files(spark, scratch):
    path, landing, staging = (os.path.join(scratch, x) for x in ("totals", "landing", "staging"))
    files = [("1.csv", "movie_id,release_year,vote_average,budget,revenue\n1,2000,7.0,10,30\n2,2000,,,\n"),
             ("2.csv", "movie_id,release_year,vote_average,budget,revenue\n1,2001,6.0,10,35\n")]
    for name, body in files:
        land(spark.createDataFrame([(name, body)], "file_name string, body string"), landing, staging, name, 1)
        yearly_totals.yearly_totals_stream(spark, landing, path, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert {tuple(r) for r in yearly_totals.read_totals(spark, path).collect()} == {(2000, 1, None, 0, 0, 0), (2001, 1, 6.0, 1, 35, 25)}


def test_files_that_wait_together_update_the_totals_at_once_and_each_by_itself(spark, scratch):
    path, landing, staging, checkpoint = (os.path.join(scratch, x) for x in ("totals", "landing", "staging", "checkpoint"))
    for n, year in enumerate((2000, 2001, 2001, 2002)):  # movie 1 moves on, and each file has a movie without a key
        body = f"movie_id,release_year,vote_average,budget,revenue\n1,{year},{n}.5,10,{20 + n}\n,1999,4.0,,\n"
        land(spark.createDataFrame([(f"{n}.csv", body)], "file_name string, body string"), landing, staging, f"f{n}", 1)
    yearly_totals.yearly_totals_stream(spark, landing, path, checkpoint).awaitTermination()
    assert {tuple(r) for r in yearly_totals.read_totals(spark, path).collect()} == {(1999, 4, 4.0, 0, 0, 0), (2002, 1, 3.5, 1, 23, 13)}
    moved = spark.read.parquet(path).where("release_year > 1999").select("source_file", "release_year", "movies").collect()
    assert {tuple(r) for r in moved} == {("0.csv", 2000, 1), ("1.csv", 2000, -1), ("1.csv", 2001, 1), ("2.csv", 2001, 0), ("3.csv", 2001, -1), ("3.csv", 2002, 1)}
    assert len(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*"))) == 1
