"""Distributed exact quantiles and positions against brute force, including one very large group."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from reelframe.operators.ranking import exact_quantiles, group_positions


def test_quantiles_match_numpy_with_a_hot_group_and_ties(spark):
    rng = random.Random(3)
    rows = [("hot", i, float(rng.choice([0.0, 0.0, 1.5, rng.random()]))) for i in range(3000)]
    rows += [(f"g{g}", i, float(rng.randint(0, 9))) for g in range(5) for i in range(rng.randint(1, 6))]
    rows += [("nulls", 0, None), ("nulls", 1, 4.0)]
    df = spark.createDataFrame(rows, "g string, k int, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, tie_cols=["k"]).collect()}
    groups = {}
    for g, _, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        q1, med, q3 = np.quantile(np.array(vs), [0.25, 0.5, 0.75], method="linear")
        assert got[g].n == len(vs)
        assert abs(got[g].q1 - q1) < 1e-12 and abs(got[g].med - med) < 1e-12 and abs(got[g].q3 - q3) < 1e-12


def test_median_of_everything(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 4, 2]], "v double")
    assert exact_quantiles(df, [], "v", {"m": 0.5}).first().m == 3.0
    assert exact_quantiles(df.where("v > 9"), [], "v", {"m": 0.5}).count() == 0


def test_quantiles_between_coarse_sketches(spark):
    """A coarse sketch leaves wide brackets, with long runs of equal values on their edges."""
    rng = np.random.default_rng(5)
    values = np.concatenate([np.zeros(9000), rng.exponential(size=20001), np.full(7000, 2.5)])
    df = spark.createDataFrame([(float(v),) for v in rng.permutation(values)], "v double").repartition(6)
    probs = {"least": 0.0, "few": 0.001, "q1": 0.25, "median": 0.5, "q9": 0.9, "most": 1.0}
    for accuracy in (20, 300):
        got = exact_quantiles(df, [], "v", probs, accuracy=accuracy).first()
        assert got.n == len(values)
        np.testing.assert_allclose([got[name] for name in probs], np.quantile(values, list(probs.values())), rtol=1e-12)


def test_positions_match_a_window_for_any_partitioning(spark):
    rng = random.Random(9)
    rows = [(f"f{rng.randint(0, 3)}", rng.choice(["a", "b"]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "f string, c string, line long")
    for parts in (1, 5, 16):
        got = {r.line: r.position for r in group_positions(df, ["f", "c"], ["line"], partitions=parts).collect()}
        expect = {}
        for key in {(f, c) for f, c, _ in rows}:
            lines = sorted(line for f, c, line in rows if (f, c) == key)
            expect.update({line: i for i, line in enumerate(lines)})
        assert got == expect
