"""Table layouts of the movie catalogue, its key-value labels and the query-run logs.

The catalogue is one wide table with a row per movie. Its columns carry the names the importer derives
from delivery headers (see :func:`catalog_column_for_header`). Labels live in a long key-value table so
that a new attribute is just a new ``key_name``.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Catalogue columns after ``id``, in table order, with their Spark SQL types.
CATALOG_FIELDS: list[tuple[str, str]] = [
    ("movie_id", "int"),
    ("title", "string"),
    ("vote_average", "decimal(3,1)"),
    ("vote_count", "int"),
    ("status", "string"),
    ("release_date", "date"),
    ("revenue", "bigint"),
    ("runtime", "int"),
    ("adult", "boolean"),
    ("genres", "string"),
    ("overview_sentiment", "string"),
    ("cast_members", "string"),
    ("crew_members", "string"),
    ("genres_list", "string"),
    ("keywords", "string"),
    ("director_of_photography", "string"),
    ("producers", "string"),
    ("music_composer", "string"),
    ("star1", "string"),
    ("star2", "string"),
    ("star3", "string"),
    ("star4", "string"),
    ("writer", "string"),
    ("original_language", "string"),
    ("original_title", "string"),
    ("popularity", "decimal(10,3)"),
    ("budget", "bigint"),
    ("tagline", "string"),
    ("production_companies", "string"),
    ("production_countries", "string"),
    ("spoken_languages", "string"),
    ("homepage", "string"),
    ("imdb_id", "string"),
    ("tmdb_id", "string"),
    ("video", "boolean"),
    ("poster_path", "string"),
    ("backdrop_path", "string"),
    ("release_year", "int"),
    ("collection_name", "string"),
    ("collection_id", "string"),
    ("genres_id", "string"),
    ("original_language_code", "string"),
    ("overview", "string"),
    ("all_combined_keywords", "string"),
]

CELL_COLUMNS: list[str] = [name for name, _ in CATALOG_FIELDS]
CATALOG_TYPES: dict[str, str] = dict(CATALOG_FIELDS)
CATALOG_COLUMNS: list[str] = ["id", *CELL_COLUMNS]

# Free-text columns cut to a maximum length on load.
LONG_TEXT_COLUMNS: list[str] = ["title", "original_title", "tagline", "overview"]
# Numeric columns parsed from text on load.
NUMERIC_COLUMNS: list[str] = [
    "movie_id", "vote_average", "vote_count", "revenue", "runtime", "popularity", "budget", "release_year",
]
# Numeric measures whose infinite values are a load-rule violation.
MEASURE_COLUMNS: list[str] = [
    "vote_average", "vote_count", "revenue", "runtime", "popularity", "budget", "release_year",
]
FLAG_COLUMNS: list[str] = ["adult", "video"]

# Cells read as missing: the empty string and these spellings of "not available", as common CSV readers treat them.
NA_TOKENS: list[str] = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

LABEL_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("movie_id", "int"),
    ("key_name", "string"),
    ("key_value", "string"),
    ("key_type", "string"),
    ("created_at", "timestamp_ntz"),
]
LABEL_COLUMNS: list[str] = [name for name, _ in LABEL_FIELDS]

# The three attributes derived from a movie's figures.
RATING, RUNTIME, BUDGET = "rating_category", "runtime_category", "budget_category"
DERIVED_ATTRIBUTES: list[str] = [RATING, RUNTIME, BUDGET]

RUN_LOG_COLUMNS: list[str] = [
    "log_file", "line_no", "category", "test_name", "execution_time", "row_count", "timestamp",
]
RUN_PAIR_COLUMNS: list[str] = [
    "log_file", "test_name", "kv_time", "traditional_time", "kv_rows", "traditional_rows", "compared_at",
]

# Delivery headers whose catalogue column is not the plain normalised name.
_SPECIAL_HEADERS = {"": "movie_id", "unnamed: 0": "movie_id", "cast": "cast_members", "crew": "crew_members",
                    "id": "tmdb_id"}


def catalog_column_for_header(header: str) -> str | None:
    """Catalogue column that a delivery header maps to, or None for an unknown header.

    The unnamed key column (an empty header or ``Unnamed: 0``) is ``movie_id``; ``cast``, ``crew`` and ``id``
    become ``cast_members``, ``crew_members`` and ``tmdb_id``; any other header is lower-cased with spaces
    turned into underscores (``Release Year`` is ``release_year``).
    """
    key = header.strip().lower()
    if key in _SPECIAL_HEADERS:
        return _SPECIAL_HEADERS[key]
    name = re.sub(r"\s+", "_", key)
    return name if name in CATALOG_TYPES else None


_SIMPLE_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(), "date": T.DateType(),
    "boolean": T.BooleanType(), "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """DataType for a SQL type name used in this module."""
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported type {name}")


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


def catalog_schema() -> T.StructType:
    return struct_of([("id", "bigint"), *CATALOG_FIELDS])


def label_schema() -> T.StructType:
    return struct_of(LABEL_FIELDS)


def raw_cell_schema() -> T.StructType:
    """Delivered records as text: file, position, then the 44 catalogue cells."""
    return struct_of([("source_file", "string"), ("row_no", "bigint"), *[(c, "string") for c in CELL_COLUMNS]])
