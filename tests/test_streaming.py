"""Streaming jobs give the batch result after every record has arrived, across a stop and restart."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from reelframe.operators.runlog import category_stats
from reelframe.plans import jobs
from reelframe.streaming.catalog_stream import catalog_file_stream
from reelframe.streaming.runlog_stream import read_stats, run_log_stream_stats


def land(df, landing, staging, tag, files):
    """Write ``df`` as Parquet files and move them into the landing folder."""
    out = os.path.join(staging, tag)
    df.repartition(files).write.parquet(out)
    os.makedirs(landing, exist_ok=True)
    for i, part in enumerate(sorted(glob.glob(os.path.join(out, "part-*.parquet")))):
        os.replace(part, os.path.join(landing, f"{tag}-{i}.parquet"))


def test_run_log_stream_survives_a_restart(spark, sf001, scratch):
    runs = spark.read.parquet(os.path.join(sf001, "query_runs.parquet")).withColumn("_r", F.rand(1))
    landing, staging = os.path.join(scratch, "landing"), os.path.join(scratch, "staging")
    stats, ckpt = os.path.join(scratch, "stats"), os.path.join(scratch, "ckpt")
    land(runs.where("_r < 0.4").drop("_r"), landing, staging, "a", 2)
    run_log_stream_stats(spark, landing, stats, ckpt).awaitTermination()
    partial = read_stats(spark, stats).collect()
    land(runs.where("_r >= 0.4").drop("_r"), landing, staging, "b", 3)
    # Records already counted arrive again in a late file; they must not count twice.
    land(runs.where("_r < 0.1").drop("_r"), landing, staging, "c", 1)
    run_log_stream_stats(spark, landing, stats, ckpt).awaitTermination()
    final = read_stats(spark, stats).collect()
    expected = category_stats(spark.read.parquet(os.path.join(sf001, "query_runs.parquet"))).collect()
    assert partial != final
    assert [tuple(r) for r in final] == [tuple(r) for r in expected]


def test_catalog_stream_matches_the_batch_import(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "movie_raw.parquet"))
    files = spark.read.parquet(os.path.join(sf001, "catalog_csv.parquet")).select("file_name", "body")
    streamed, batch = os.path.join(scratch, "streamed"), os.path.join(scratch, "batch")
    jobs.load_catalog(spark, raw, streamed)
    jobs.load_catalog(spark, raw, batch)
    landing, staging = os.path.join(scratch, "landing"), os.path.join(scratch, "staging")
    land(files, landing, staging, "d", 1)
    catalog_file_stream(spark, landing, streamed, os.path.join(scratch, "ckpt")).awaitTermination()
    # A restart with nothing new changes nothing.
    catalog_file_stream(spark, landing, streamed, os.path.join(scratch, "ckpt")).awaitTermination()
    got = jobs.read_stored_catalog(spark, streamed).drop("id")
    want = jobs.import_catalog_files(spark, files, batch).drop("id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_files_that_wait_together_are_merged_together(spark, scratch):
    landing, staging, path, ckpt = (os.path.join(scratch, x) for x in ("landing", "staging", "catalog", "ckpt"))
    for n in range(4):  # every file repeats movie 0 and brings one of its own
        body = f"movie_id,title\n0,from file {n}\n{n + 1},own\n"
        land(spark.createDataFrame([(f"{n}.csv", body)], "file_name string, body string"), landing, staging, f"f{n}", 1)
    catalog_file_stream(spark, landing, path, ckpt).awaitTermination()
    got = {(r.movie_id, r.title) for r in jobs.read_stored_catalog(spark, path).collect()}
    assert got == {(0, "from file 0"), *((n, "own") for n in range(1, 5))}
    assert len(glob.glob(os.path.join(ckpt, "commits", "[0-9]*"))) == 1
