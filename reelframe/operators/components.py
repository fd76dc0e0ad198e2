"""Connected components of a graph whose edges and nodes stay distributed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.session import work_dir


def _written(edges: DataFrame) -> DataFrame:
    path = work_dir(edges.sparkSession, "edges", uuid.uuid4().hex)
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes but the roots.

    ``edges`` are pairs (a, b) of different nodes with b < a. Alternates two steps until nothing changes: larger
    neighbours move to a node's smallest neighbour, then smaller ones do. Only minima are aggregated, so a node with
    many links needs no list of them. Each step is written to the shared folder, so a lost executor costs one step.
    """
    def total(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = _written(edges)
    before = None
    while (now := total(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = _written(small.union(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
