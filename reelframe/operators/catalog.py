"""From delivered text records to the typed movie catalogue.

Cleaning is a single projection of built-in expressions. Keeping the first delivery of each movie key is
an aggregation of the key's earliest position (partially aggregated before the shuffle, so a key delivered
millions of times costs one row per task) followed by a semi join on the position, which spreads evenly. A
record without a key is a movie of its own: its position takes the place of the key.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.cleaning import blank_to_null, clean_value, missing_tokens
from reelframe.schema import CATALOG_COLUMNS, CATALOG_TYPES, CELL_COLUMNS

ORDER_COLUMNS = ["source_file", "row_no"]


def _cell(columns: frozenset[str], name: str) -> Column:
    if name in columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


@lru_cache(maxsize=16)
def _cleaning(application: str, columns: frozenset[str]) -> tuple[list[Column], list[Column]]:
    """The two projections of :func:`clean_records`. They depend on column names only, and making them takes longer than using them.

    Expressions live in the JVM of one Spark application, so each application has its own.
    """
    tokens = missing_tokens()
    return ([blank_to_null(_cell(columns, c), tokens).alias(c) for c in CELL_COLUMNS], [clean_value(c, F.col(c)) for c in CELL_COLUMNS])


def clean_records(raw: DataFrame) -> DataFrame:
    """Typed catalogue values of every delivered record, with its ``source_file`` and ``row_no``.

    Columns the delivery lacks are NULL (flags false), unknown columns are dropped.
    """
    present, typed = _cleaning(raw.sparkSession.sparkContext.applicationId, frozenset(raw.columns))
    return raw.select(*ORDER_COLUMNS, *present).select(*ORDER_COLUMNS, *typed)


def first_positions(records: DataFrame, key: str = "movie_id", order: list[str] = ORDER_COLUMNS) -> DataFrame:
    """``key`` and position of the first record (by ``order``) of every key, and of every record without a key.

    ``order`` must identify a record. The aggregation combines partially before its shuffle.
    """
    own = F.when(F.col(key).isNull(), F.struct(*order)).alias("_own")
    return records.select(key, own, *order).groupBy(key, "_own").agg(F.min(F.struct(*order)).alias("_first")).select(key, "_first.*")


def first_per_key(records: DataFrame, key: str = "movie_id", order: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The first record (by ``order``) of every non-NULL key, plus every record whose key is NULL.

    The semi join with the first positions keeps exactly those records, and lets the optimizer prune whatever
    columns later steps do not read.
    """
    return records.join(first_positions(records, key, order).select(*order), order, "left_semi")


def catalog_from_records(records: DataFrame, with_id: bool = True) -> DataFrame:
    """Catalogue rows (first delivery per key) from cleaned records; ``id`` is a unique row id."""
    movies = first_per_key(records)
    if not with_id:
        return movies.select(*CELL_COLUMNS)
    return movies.select(F.monotonically_increasing_id().alias("id"), *CELL_COLUMNS)


def catalog_from_raw(raw: DataFrame, with_id: bool = False) -> DataFrame:
    """Typed catalogue of a table of delivered text records (``movie_raw`` layout)."""
    return catalog_from_records(clean_records(raw), with_id=with_id)


def conform(df: DataFrame) -> DataFrame:
    """Catalogue columns in table order and types; absent columns become NULL."""
    cols = []
    for name in CATALOG_COLUMNS:
        sql_type = "bigint" if name == "id" else CATALOG_TYPES[name]
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(sql_type).alias(name))
    return df.select(*cols)
