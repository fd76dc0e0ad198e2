"""Yearly catalogue totals kept current while deliveries arrive, with every movie counted by its latest figures.

Two tables grow with each delivery of one or more files. ``<path>_keys`` holds the figures of every movie that a file
changed, in the same folders as the catalogue's key table, so a delivery reads only the folders of its own keys.
``<path>`` holds what each file adds to each year and takes from it. The totals are the sum of these changes.

A delivery that runs again after a stop finds the same earlier figures and writes the same rows once more, and readers
count them once. A movie's latest figures are those that come last in delivery order, in whatever order files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelframe.operators.catalog import ORDER_COLUMNS, clean_records
from reelframe.plans.jobs import key_folder, listed_keys, table_exists
from reelframe.sources import csv_text
from reelframe.sources.tables import written
from reelframe.streaming.catalog_stream import landed_files

FIGURES = ["release_year", "vote_average", "budget", "revenue"]


def latest_figures(records: DataFrame, source: int) -> DataFrame:
    """``movie_id, place, figures`` of the last record of each key in each file, and of every record without a key."""
    place = F.struct(F.lit(source).alias("source"), *ORDER_COLUMNS)
    placed = records.select("movie_id", place.alias("place"), F.struct(*FIGURES).alias("figures"))
    own = F.when(F.col("movie_id").isNull(), F.col("place")).alias("own")
    return placed.groupBy("movie_id", "place.source_file", own).agg(F.max(F.struct("place", "figures")).alias("last")).select("movie_id", "last.*")


def yearly_changes(changed: DataFrame) -> DataFrame:
    """What each file's movies add to each year with their new ``figures`` and take from it with those they ``replaced``."""
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("figures").alias("f")), F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("f")))
    one = changed.select("place.source_file", F.inline(sides)).where("f IS NOT NULL").select("source_file", "sign", "f.*")
    funded = (F.col("budget") > 0) & (F.col("revenue") > 0)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return one.groupBy("source_file", "release_year").agg(
        F.sum("sign").alias("movies"),
        total(F.when(F.col("vote_average").isNotNull(), F.col("sign"))).alias("rated"),
        total(F.col("vote_average").cast("decimal(28,1)") * F.col("sign")).cast("decimal(38,1)").alias("ratings"),
        total(F.when(funded, F.col("sign"))).alias("funded_movies"),
        total(F.when(funded, F.col("revenue") * F.col("sign"))).alias("total_revenue"),
        total(F.when(funded, (F.col("revenue") - F.col("budget")) * F.col("sign"))).alias("total_profit"))


def add_delivery(records: DataFrame, source: int, delivery: int, path: str) -> None:
    """Bring the totals at ``path`` up to date with cleaned ``records``.

    ``delivery`` numbers the deliveries: a repeated call with the same number and records changes nothing. Records of
    a higher ``source`` count as later than all records of a lower one.
    """
    spark = records.sparkSession
    latest = written(latest_figures(records, source), "latest-figures")
    earlier = None
    if table_exists(spark, f"{path}_keys"):
        keys = latest.select("movie_id", "place.source_file").where("movie_id IS NOT NULL")
        earlier = (listed_keys(spark, path, keys).where(F.col("delivery") != delivery).join(keys, "movie_id", "left_semi")
                   .groupBy("movie_id").agg(F.max(F.struct("place", "figures")).alias("held")))
    changed, held = latest, F.lit(None)
    if earlier is not None:
        changed, held = latest.join(earlier, "movie_id", "left").where("held IS NULL OR place > held.place"), F.col("held.figures")
    # A movie in several files of the delivery replaces its figures from file to file.
    files = Window.partitionBy("movie_id", F.when(F.col("movie_id").isNull(), F.col("place"))).orderBy("place")
    changed = written(changed.select(*latest.columns, F.coalesce(F.lag("figures").over(files), held).alias("replaced")), "changed-figures")
    number = F.lit(delivery).cast("bigint").alias("delivery")
    folder = key_folder().alias("folder")
    (changed.select("*", "place.source_file").select(number, *latest.columns, folder).repartitionByRange("folder", "movie_id")
     .write.mode("append").partitionBy("folder").parquet(f"{path}_keys"))
    # One small file a delivery, so that readers see all of its changes or none.
    yearly_changes(changed).select(number, "*").repartition(1).write.mode("append").parquet(path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per release year: movies, their mean rating, and the number, revenue and profit of those with known money figures."""
    sums = spark.read.parquet(path).dropDuplicates(["delivery", "source_file", "release_year"]).groupBy("release_year").agg(
        *[F.sum(c).alias(c) for c in ("movies", "rated", "ratings", "funded_movies", "total_revenue", "total_profit")])
    return sums.where("movies > 0").select(
        "release_year", "movies", F.when(F.col("rated") > 0, F.col("ratings").cast("double") / F.col("rated")).alias("avg_rating"),
        "funded_movies", "total_revenue", "total_profit")


def yearly_totals_stream(spark: SparkSession, landing_dir: str, path: str, checkpoint_path: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds CSV files landing in ``landing_dir`` to the totals at ``path``.

    Records loaded beforehand with :func:`add_delivery` take negative delivery numbers and a lower source than 1.
    """
    landed = landed_files(spark, landing_dir, files_per_batch)

    def add(batch: DataFrame, batch_id: int) -> None:
        add_delivery(clean_records(csv_text.parse_records(batch)), 1, batch_id, path)

    writer = landed.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
