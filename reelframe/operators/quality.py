"""Data-quality checks on deliveries and on the loaded tables.

The checks read delivered text records (``movie_raw`` layout), the typed catalogue and the stored labels,
and report rule violations as rows or counts. All are scans with aggregations and joins on the movie key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.cleaning import blank_to_null, lenient_date, parse_number
from reelframe.operators.catalog import clean_records
from reelframe.operators.labels import spread_key
from reelframe.schema import CELL_COLUMNS, CATALOG_COLUMNS, LONG_TEXT_COLUMNS, MEASURE_COLUMNS
from reelframe.sources.csv_text import header_column

RULES = ["null_key", "repeated_key", "bad_date", "infinite_number", "long_text", "year_mismatch"]
ORDER = ["source_file", "row_no"]


def _infinite(c: Column) -> Column:
    return F.coalesce(F.lower(c).isin("inf", "-inf"), F.lit(False))


def flag_rules(raw: DataFrame) -> DataFrame:
    """Each delivered record with one boolean column per load rule it may break.

    ``repeated_key``: an earlier record (by file and position) carries the same integer key. The earliest
    position per key comes from a partially aggregated shuffle, then joins back on the key.
    """
    key_cell = F.col("movie_id")
    records = raw.select(*ORDER, F.col("movie_id").alias("movie_key"),
                         parse_number(key_cell, "int").alias("_key"),
                         spread_key(parse_number(key_cell, "int"), *ORDER).alias("_join_key"),
                         blank_to_null(F.col("release_date")).alias("_date_cell"),
                         lenient_date(F.col("release_date")).alias("_date"),
                         parse_number(F.col("release_year"), "int").alias("_year"),
                         *[F.col(c) for c in MEASURE_COLUMNS if c != "release_year"],
                         F.col("release_year").alias("_year_cell"),
                         *[F.length(F.col(c)).alias(f"_len_{c}") for c in LONG_TEXT_COLUMNS])
    first = (records.where(F.col("_key").isNotNull())
             .groupBy("_join_key").agg(F.min(F.struct(*ORDER)).alias("_first")))
    keyed = records.join(first, "_join_key", "left")
    earlier = F.col("_key").isNotNull() & (F.struct(*ORDER) != F.col("_first"))
    measures = [F.col(c) for c in MEASURE_COLUMNS if c != "release_year"] + [F.col("_year_cell")]
    infinite = F.lit(False)
    for c in measures:
        infinite = infinite | _infinite(c)
    long_text = F.lit(False)
    for c in LONG_TEXT_COLUMNS:
        long_text = long_text | F.coalesce(F.col(f"_len_{c}") > 1000, F.lit(False))
    return keyed.select(
        *ORDER, "movie_key",
        blank_to_null(F.col("movie_key")).isNull().alias("null_key"),
        F.coalesce(earlier, F.lit(False)).alias("repeated_key"),
        (F.col("_date_cell").isNotNull() & F.col("_date").isNull()).alias("bad_date"),
        infinite.alias("infinite_number"),
        long_text.alias("long_text"),
        F.coalesce(F.year("_date") != F.col("_year"), F.lit(False)).alias("year_mismatch"),
    )


def validate_catalog_rows(raw: DataFrame) -> DataFrame:
    """Quarantine list: one row per delivered record and load rule it breaks."""
    flags = flag_rules(raw)
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return flags.select(*ORDER, "movie_key", F.explode(broken).alias("rule"))


def delivery_quality(raw: DataFrame) -> DataFrame:
    """Per delivery file: records, and how many break each load rule (0 when none)."""
    return (flag_rules(raw).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("records"), *[F.count_if(F.col(r)).alias(r) for r in RULES])
            .orderBy("source_file"))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Movie keys delivered more than once: deliveries, distinct versions, and first and last file.

    Versions are told apart by a digest of all cells, so the cells themselves are not shuffled.
    """
    cells = [F.col(c) for c in CELL_COLUMNS]
    keyed = raw.select(parse_number(F.col("movie_id"), "int").alias("movie_id"), *ORDER,
                       F.sha2(F.to_json(F.struct(*cells)), 256).alias("_version")).where(F.col("movie_id").isNotNull())
    return (keyed.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("_version").alias("versions"),
                 F.min(F.struct(*ORDER)).alias("_first"),
                 F.max(F.struct(*ORDER)).alias("_last"))
            .where(F.col("deliveries") >= 2)
            .select("movie_id", "deliveries", "versions",
                    F.col("_first.source_file").alias("first_file"), F.col("_last.source_file").alias("last_file")))


def delivery_drift(raw: DataFrame) -> DataFrame:
    """Per delivery file: keys delivered again, and how many differ from their first delivery in three figures.

    A key counts once per file. A NULL figure differs from a value, and two NULLs are equal.
    """
    figures = {"vote_average": "rating_changed", "revenue": "revenue_changed", "vote_count": "votes_changed"}
    records = (clean_records(raw).where(F.col("movie_id").isNotNull())
               .select("movie_id", *ORDER, F.struct(*figures).alias("_now")))
    # A file's deliveries of one key with equal figures become one row before the join.
    versions = records.groupBy("movie_id", "source_file", "_now").agg(F.max("row_no").alias("row_no"))
    first = records.groupBy("movie_id").agg(F.min(F.struct(*ORDER)).alias("_at"), F.min_by("_now", F.struct(*ORDER)).alias("_then"))
    changed = [(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_then.{c}"))).alias(name) for c, name in figures.items()]
    keys = (versions.join(first, "movie_id").where(F.struct(*ORDER) != F.col("_at"))
            .select("movie_id", "source_file", *changed)
            .groupBy("movie_id", "source_file").agg(*[F.max(n).alias(n) for n in figures.values()]))
    counts = keys.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("redelivered_keys"), *[F.count_if(n).alias(n) for n in figures.values()],
        F.count_if(F.greatest(*figures.values())).alias("any_changed"))
    return raw.select("source_file").distinct().join(counts, "source_file", "left").fillna(0)


def check_constraints(movies: DataFrame, labels: DataFrame) -> DataFrame:
    """One row of integrity-violation counts for the catalogue (with ``id``) and the stored labels."""
    movie_key = F.col("movie_id")

    def metric(name: str, df: DataFrame, value: Column) -> DataFrame:
        return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")

    dup_keys = movies.where(movie_key.isNotNull()).groupBy("movie_id").count().where(F.col("count") > 1)
    dup_ids = movies.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
    keys = movies.where(movie_key.isNotNull()).select(movie_key.cast("bigint").alias("_k")).distinct()
    orphans = (labels.where(movie_key.isNotNull()).select(movie_key.cast("bigint").alias("_k"))
               .join(keys, "_k", "left_anti"))
    dup_labels = (labels.where(movie_key.isNotNull()).groupBy("movie_id", "key_name").count()
                  .where(F.col("count") > 1))
    parts = [
        metric("null_movie_ids", movies, F.count_if(movie_key.isNull())),
        metric("duplicate_movie_ids", dup_keys, F.count(F.lit(1))),
        metric("duplicate_ids", dup_ids, F.count(F.lit(1))),
        metric("orphan_labels", orphans, F.count(F.lit(1))),
        metric("null_label_movie_ids", labels, F.count_if(movie_key.isNull())),
        metric("null_key_names", labels, F.count_if(F.col("key_name").isNull())),
        metric("duplicate_labels", dup_labels, F.count(F.lit(1))),
    ]
    names = [p for p in ["null_movie_ids", "duplicate_movie_ids", "duplicate_ids", "orphan_labels",
                         "null_label_movie_ids", "null_key_names", "duplicate_labels"]]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long.agg(*[F.coalesce(F.max(F.when(F.col("metric") == n, F.col("value"))), F.lit(0)).cast("bigint")
                      .alias(n) for n in names])


def load_profile(headers: DataFrame) -> DataFrame:
    """Per delivery file: records, headers seen, headers the catalogue uses, and catalogue columns it lacks.

    ``headers`` holds ``file_name``, ``records`` and the header line as ``headers`` (see
    :func:`reelframe.sources.csv_text.parse_headers`).
    """
    mapped = F.transform("headers", header_column)
    catalogue = F.array(*[F.lit(c) for c in CATALOG_COLUMNS if c != "id"])
    return headers.select(
        "file_name",
        F.col("records").cast("bigint").alias("records"),
        F.size("headers").alias("columns_seen"),
        F.size(F.filter(mapped, lambda x: x.isNotNull())).alias("columns_used"),
        F.array_sort(F.array_except(catalogue, F.filter(mapped, lambda x: x.isNotNull()))).alias("columns_missing"),
    )
