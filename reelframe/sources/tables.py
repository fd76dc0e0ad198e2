"""Readers for the stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelframe.session import work_dir


def table_path(base: str, name: str) -> str:
    """Location of a table: ``<base>/<name>.parquet`` when present, else ``<base>/<name>``."""
    file_like = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(file_like):
        return file_like
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a stored table; projections and filters applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(base, name))


def movie_raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_raw")


def movie_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_labels")


def catalog_csv(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_csv")


def query_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "query_runs")


def run_pairs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_pairs")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps and lost executors don't compute it again."""
    path = work_dir(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
