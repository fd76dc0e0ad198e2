"""Per-category run statistics kept up to date as run-log records arrive.

Records are de-duplicated on ``(log_file, line_no)`` in the stream's state, with no watermark, so a record
logged hours late still counts once. The running aggregation keeps count, sums, extremes and the moments
for the sample deviation per category; every micro-batch writes the complete small result as a new version,
and readers take the latest. Progress and state live in the checkpoint, so a restarted query resumes without loss or
double counting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelframe.operators.runlog import RECORD_KEY

RUN_LOG_SCHEMA = ("log_file string, line_no bigint, category string, test_name string, execution_time double, "
                  "row_count bigint, timestamp timestamp_ntz")


def running_category_stats(records: DataFrame) -> DataFrame:
    """Streaming aggregation: distinct timed, categorised runs per category, unrounded."""
    kept = (records.where(F.col("execution_time").isNotNull() & F.col("category").isNotNull())
            .dropDuplicates(RECORD_KEY))
    return kept.groupBy("category").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("execution_time").alias("mean_time"),
        F.stddev_samp("execution_time").alias("std_time"),
        F.min("execution_time").alias("min_time"),
        F.max("execution_time").alias("max_time"),
        F.sum("execution_time").alias("total_time"),
        F.avg("row_count").alias("mean_rows"),
        F.sum("row_count").alias("total_rows"))


def rounded(stats: DataFrame) -> DataFrame:
    """Published form: doubles rounded to 4 places, halves to even."""
    r4 = [F.bround(c, 4).alias(c) for c in ("mean_time", "std_time", "min_time", "max_time", "total_time", "mean_rows")]
    return stats.select("category", F.col("runs").cast("bigint").alias("runs"), *r4[:5], r4[5],
                        F.col("total_rows").cast("bigint").alias("total_rows"))


def run_log_stream_stats(spark: SparkSession, source_dir: str, stats_path: str, checkpoint_path: str,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the statistics stream over run-log Parquet files landing in ``source_dir``."""
    records = (spark.readStream.schema(RUN_LOG_SCHEMA)
               .option("maxFilesPerTrigger", files_per_batch)
               .parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure writes its version once more; the rows are the same.
        rounded(batch).coalesce(1).write.parquet(f"{stats_path}/version={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (running_category_stats(records).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """The latest version of the statistics."""
    versions = spark.read.parquet(stats_path)
    latest = versions.agg(F.max("version")).scalar()
    return (versions.where(F.col("version") == latest).dropDuplicates(["category"])
            .drop("version", "attempt").orderBy("category"))
