"""Tables stored along a curve through their measures: whole, and with files that one filter can skip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelframe.operators.layout import file_ranges, write_by_measures


@pytest.mark.parametrize("measure", ["a", "b", "c"])
def test_a_filter_on_any_measure_skips_most_files(spark, scratch, measure):
    df = spark.range(20_000).select(
        "id", F.exp(F.rand(1) * 9).alias("a"), (F.rand(2) * 100).cast("decimal(4,1)").alias("b"), (F.rand(3) * 1000).cast("int").alias("c"))
    stored = write_by_measures(df, ["a", "b", "c"], os.path.join(scratch, "t"), 64)
    middle = stored.agg(F.percentile_approx(measure, 0.6)).first()[0]
    ranges = file_ranges(stored, ["a", "b", "c"])
    hit = ranges.where(F.lit(middle).between(F.col(f"min_{measure}"), F.col(f"max_{measure}"))).count()
    assert ranges.agg(F.sum("rows")).first()[0] == 20_000
    assert hit <= 0.45 * ranges.count()


def test_nulls_and_constant_measures_are_stored_whole(spark, scratch):
    rows = [(None, 1.0), (2, None), (None, None), (2, 1.0), (2, 1.0)]
    df = spark.createDataFrame(rows, "a int, b double")
    stored = write_by_measures(df, ["a", "b"], os.path.join(scratch, "odd"), 3)
    assert sorted(map(str, stored.collect())) == sorted(map(str, df.collect()))
    empty = write_by_measures(df.where("a > 5"), ["a", "b"], os.path.join(scratch, "none"), 3)
    assert empty.count() == 0
