"""Load jobs that write the catalogue and label tables.

The stored catalogue keeps, beside the typed columns, the ``source_file`` and ``row_no`` each movie came
from, and is partitioned by ``release_year`` so year filters skip whole folders. Labels keep the catalogue
row ``movie_row_id`` they were derived from. These columns make every job safe to rerun: each record and each
label is looked up on its own and added only if it is missing, so a job stopped part-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.catalog import clean_records, conform, first_per_key, first_positions
from reelframe.operators.history import movie_history
from reelframe.operators.labels import derive_labels
from reelframe.schema import CELL_COLUMNS, DERIVED_ATTRIBUTES, LABEL_COLUMNS
from reelframe.sources import csv_blocks, csv_text
from reelframe.sources.tables import written

LINEAGE = ["source_file", "row_no"]
#: Keys of one folder of the key table, folders for the files of records without a key, and folders that one filter names.
KEYS_PER_FOLDER, FILE_FOLDERS, NAMED_FOLDERS = 1 << 16, 256, 2000
MEASURES = ["vote_average", "revenue", "budget", "popularity", "runtime"]
LABEL_TYPES = "id bigint, movie_id int, key_name string, key_value string, key_type string, created_at timestamp_ntz"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been committed at ``path``."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def _next_id(stored: DataFrame | None) -> int:
    if stored is None:
        return 0
    top = stored.agg(F.max("id")).first()[0]
    return 0 if top is None else int(top) + 1


def key_folder() -> Column:
    """Folder of the key table that would hold a record: by ranges of keys, or by delivery file for a record without a key.

    Deliveries number their records, so the keys of one lie in few ranges.
    """
    file = F.pmod(F.xxhash64("source_file"), F.lit(FILE_FOLDERS))
    return F.when(F.col("movie_id").isNull(), F.concat(F.lit("file-"), file)).otherwise(
        F.concat(F.lit("keys-"), F.floor(F.col("movie_id") / KEYS_PER_FOLDER)))


def index_keys(spark: SparkSession, path: str) -> int:
    """Bring the key table of the catalogue at ``path`` up to date; return the first free id.

    A small table beside it tells up to which id the keys are listed. Only later movies are read, which are those of the
    last merge, also if that stopped part-way. Listing a key twice does no harm, so this can stop and run again.
    """
    keys, progress = f"{path}_keys", f"{path}_listed"
    free = spark.read.parquet(progress).agg(F.max("free_id")).first()[0] if table_exists(spark, progress) else 0
    late = spark.read.parquet(path).where(F.col("id") >= free)
    top = late.agg(F.max("id")).first()[0]
    if top is None:
        return free
    (late.select("movie_id", *LINEAGE, key_folder().alias("folder")).repartitionByRange("folder", *LINEAGE)
     .write.mode("append").partitionBy("folder").parquet(keys))
    spark.createDataFrame([(top + 1,)], "free_id bigint").write.mode("append").parquet(progress)
    return top + 1


def listed_keys(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The key table's folders that could hold any of ``places``."""
    keys = spark.read.parquet(f"{path}_keys")
    folders = [r[0] for r in places.select(key_folder()).distinct().limit(NAMED_FOLDERS + 1).collect()]
    return keys if len(folders) > NAMED_FOLDERS else keys.where(F.col("folder").isin(folders))


def merge_records(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Insert-if-absent of cleaned delivery records into the stored catalogue at ``path``.

    The first record of each key that is not stored yet is inserted, and every record without a key whose
    place in its delivery file is not stored yet. Stored rows never change, and nothing is skipped because its
    file was seen: after a load that stopped part-way, the same call adds exactly what is missing. New rows
    get ids above every stored id. Returns the stored catalogue after the merge.

    Known keys are looked up in a key table beside the catalogue, of which only the folders that the delivery's keys
    fall into are read. A merge thus costs as much as the delivery, not as the catalogue.
    """
    if table_exists(spark, path):
        start = index_keys(spark, path)
        places = written(first_positions(records), "first-positions")
        known = listed_keys(spark, path, places)
        keyed, keyless = F.col("movie_id").isNotNull(), F.col("movie_id").isNull()
        new = places.where(keyed).join(known.where(keyed).select("movie_id"), "movie_id", "left_anti").select(*LINEAGE)
        new = new.union(places.where(keyless).join(known.where(keyless).select(*LINEAGE), LINEAGE, "left_anti").select(*LINEAGE))
        firsts = records.join(new, LINEAGE, "left_semi")
    else:
        start, firsts = 0, first_per_key(records)
    # Range partitioning on the year and a unique record position spreads a large year over several
    # writers while keeping each writer to a few year folders. Ids are given in the writing stage itself, so
    # a task that runs again writes the same range of them.
    dealt = firsts.select(*CELL_COLUMNS, *LINEAGE).repartitionByRange("release_year", "source_file", "row_no")
    (dealt.select((F.lit(start) + F.monotonically_increasing_id()).alias("id"), *CELL_COLUMNS, *LINEAGE)
     .write.mode("append").partitionBy("release_year").parquet(path))
    return read_stored_catalog(spark, path)


def read_stored_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The stored catalogue in table column order and types; empty if no movie was ever stored."""
    if not table_exists(spark, path):
        return conform(spark.createDataFrame([], "id bigint"))
    return conform(spark.read.parquet(path))


def load_catalog(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Create the catalogue at ``path`` if absent and insert the first delivery of every new key."""
    return merge_records(spark, clean_records(raw), path)


def import_catalog_files(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Parse delivered CSV files and insert their movies whose keys are not stored yet."""
    records = written(csv_text.parse_records(files), "parsed-records")
    return merge_records(spark, clean_records(records), path)


def import_csv_folder(spark: SparkSession, folder: str, path: str, labels_path: str) -> DataFrame:
    """Import every CSV file in ``folder``, of any size, derive the catalogue's labels, and return the catalogue."""
    merge_records(spark, clean_records(csv_blocks.read_records(spark, folder)), path)
    derive_attributes(spark, path, labels_path)
    return read_stored_catalog(spark, path)


def derive_attributes(spark: SparkSession, catalog_path: str, labels_path: str) -> DataFrame:
    """Derive labels for the stored catalogue and append those not stored yet; return the label table."""
    movies = spark.read.parquet(catalog_path).select("id", "movie_id", "vote_average", "runtime", "budget")
    labelled = derive_labels(movies.withColumnRenamed("id", "movie_row_id"), keep=["movie_id", "movie_row_id"])
    start = 0
    if table_exists(spark, labels_path):
        stored = spark.read.parquet(labels_path)
        labelled = labelled.join(stored.select("movie_row_id", "key_name"), ["movie_row_id", "key_name"], "left_anti")
        start = _next_id(stored)
    rows = labelled.select(
        (F.lit(start) + F.monotonically_increasing_id()).alias("id"),
        F.col("movie_id").cast("int").alias("movie_id"), "key_name", "key_value",
        F.lit("string").alias("key_type"), F.localtimestamp().cast("timestamp_ntz").alias("created_at"),
        "movie_row_id")
    rows.write.mode("append").partitionBy("key_name").parquet(labels_path)
    return read_stored_labels(spark, labels_path)


def read_stored_labels(spark: SparkSession, path: str) -> DataFrame:
    """The stored labels; empty if none was ever stored."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], LABEL_TYPES).select(*LABEL_COLUMNS)
    return spark.read.parquet(path).select(*LABEL_COLUMNS)


def refresh_labels(catalog: DataFrame, stored: DataFrame, path: str, orphans_path: str) -> DataFrame:
    """Write ``stored`` brought up to date with ``catalog`` into the new folder ``path``; return it.

    Every derived label of a movie with a key gets exactly one row: the stored one with the smallest id, or a new
    one. Other rows of the derived attributes go, and so do all labels of keys that the catalogue lacks; the latter
    are written to ``orphans_path``. Labels without a movie key stay. The input is not changed, so a run that
    stopped is repeated into new folders.
    """
    keyed = F.col("movie_id").isNotNull()
    derived = keyed & F.coalesce(F.col("key_name").isin(DERIVED_ATTRIBUTES), F.lit(False))
    known = catalog.where(keyed).select(F.col("movie_id").cast("bigint").alias("movie_id"))
    write_quarantine(stored.where(keyed).join(known, "movie_id", "left_anti").select(*LABEL_COLUMNS), orphans_path)
    label = ["movie_id", "key_name", "key_value"]
    held = stored.where(derived).groupBy(*label).agg(F.min(F.struct("id", "key_type", "created_at")).alias("held"))
    current = derive_labels(catalog.where(keyed)).withColumn("movie_id", F.col("movie_id").cast("bigint")).join(held, label, "left")
    new = F.struct((F.lit(_next_id(stored)) + F.monotonically_increasing_id()).alias("id"), F.lit("string").alias("key_type"),
                   F.localtimestamp().alias("created_at"))
    current = current.select(*label, F.coalesce("held", new).alias("row")).select("row.*", *label)
    others = stored.where(keyed & ~derived).join(known, "movie_id", "left_semi")
    refreshed = current.select(*LABEL_COLUMNS).union(others.select(*LABEL_COLUMNS)).union(stored.where(~keyed).select(*LABEL_COLUMNS))
    refreshed.write.parquet(path)
    return stored.sparkSession.read.schema(refreshed.schema).parquet(path)


def write_history(raw: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Write every movie's versions over the delivered records and then the CSV files into the new folder ``path``."""
    history = movie_history([clean_records(raw), clean_records(csv_text.parse_records(files))])
    history.write.parquet(path)
    return raw.sparkSession.read.schema(history.schema).parquet(path)


def write_clustered(movies: DataFrame, path: str) -> DataFrame:
    """Write a catalogue copy into the new folder ``path``: a folder per year, files sorted by title.

    Years are cut into title ranges, so a filter on year and title opens few files, and each file's row groups
    carry narrow title bounds.
    """
    (movies.repartitionByRange("release_year", "title", "movie_id")
     .sortWithinPartitions("release_year", "title", "vote_average").write.partitionBy("release_year").parquet(path))
    return movies.sparkSession.read.schema(movies.schema).parquet(path)


def inventory(movies: DataFrame) -> DataFrame:
    """Per release year: movies, first and last title, and the range of each measure."""
    return movies.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("movies"), F.min("title").alias("first_title"), F.max("title").alias("last_title"),
        *[f(c).alias(f"{name}_{c}") for c in MEASURES for name, f in (("min", F.min), ("max", F.max))])


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write a rule-violation list into the new folder ``path`` and return it."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
