"""Versions of every movie over all deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.schema import CELL_COLUMNS

PLACE = ["delivery", "source_file", "row_no"]


def movie_history(deliveries: list[DataFrame], block: int = 100_000) -> DataFrame:
    """One row per movie key and version; a version starts where a delivery differs from the one before it.

    ``deliveries`` are cleaned records, the earlier ones first; each is ordered by ``source_file`` and ``row_no``.
    Digests of the records are compared in blocks of a file, and then the ends of the blocks, so that a key that is
    delivered very often is spread over tasks. Records without a key are left out.
    """
    rows = None
    for n, records in enumerate(deliveries):
        numbered = records.withColumn("delivery", F.lit(n))
        rows = numbered if rows is None else rows.unionByName(numbered)
    rows = rows.where("movie_id IS NOT NULL")
    part = ["movie_id", "delivery", "source_file", "block"]
    digests = rows.select("movie_id", *PLACE, F.floor(F.col("row_no") / block).alias("block"),
                          F.sha2(F.to_json(F.struct(*CELL_COLUMNS)), 256).alias("digest"))
    inside = Window.partitionBy(*part).orderBy("row_no")
    before = F.lag("digest").over(inside)
    changed = digests.withColumn("first", before.isNull()).withColumn("change", (before.isNotNull() & (before != F.col("digest"))).cast("int"))
    place = F.col("row_no")
    ends = changed.groupBy(*part).agg(F.min_by("digest", place).alias("head"), F.max_by("digest", place).alias("tail"), F.sum("change").alias("changes"))
    along = Window.partitionBy("movie_id").orderBy("delivery", "source_file", "block")
    last = F.lag("tail").over(along)
    ends = ends.withColumn("starts", (last.isNull() | (last != F.col("head"))).cast("int"))
    upto = F.sum(F.col("starts") + F.col("changes")).over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = F.sum(F.col("starts") + F.col("changes")).over(Window.partitionBy("movie_id"))
    ends = ends.select(*part, "starts", (upto - F.col("changes")).alias("base"), whole.alias("versions"))
    found = (changed.withColumn("step", F.sum("change").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .where("first OR change = 1").join(ends, part).where("change = 1 OR starts = 1")
             .select(*PLACE, (F.col("base") + F.col("step")).cast("int").alias("version"), "versions"))
    return (rows.join(found, PLACE).dropDuplicates(PLACE)
            .select("movie_id", "version", "source_file", F.col("row_no").alias("record_no"),
                    (F.col("version") == F.col("versions")).alias("is_current"), *[c for c in CELL_COLUMNS if c != "movie_id"]))
