"""Column expressions that turn delivered text cells into typed catalogue values.

Each function takes and returns a ``Column`` and stays a built-in Spark expression, so the whole
cleaning step runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.schema import CATALOG_TYPES, FLAG_COLUMNS, LONG_TEXT_COLUMNS, NA_TOKENS, NUMERIC_COLUMNS

MAX_TEXT = 1000


def missing_tokens(na_tokens: list[str] = NA_TOKENS) -> Column:
    """The spellings of a missing cell as one constant array ('' included), to share across columns."""
    return F.array(*[F.lit(t) for t in ["", *na_tokens]])


def blank_to_null(c: Column, tokens: Column | None = None) -> Column:
    """NULL for a missing cell: NULL, '' or exactly one of the not-available tokens. Spaces are kept.

    ``tokens`` is the array from :func:`missing_tokens`; pass one array when cleaning many columns.
    """
    spellings = tokens if tokens is not None else missing_tokens()
    return F.when(~F.array_contains(spellings, c), c)


def is_infinite_text(c: Column) -> Column:
    """True when the text spells positive or negative infinity, in any case."""
    return F.lower(F.trim(c)).isin("inf", "-inf", "+inf", "infinity", "-infinity", "+infinity")


def finite_or_null(c: Column) -> Column:
    """NULL for an infinite value, the cell otherwise."""
    return F.when(~is_infinite_text(c), c)


def parse_number(c: Column, sql_type: str) -> Column:
    """Read numeric text as an exact decimal, round it half away from zero to the type's scale, then cast.

    ``2015.0`` becomes 2015, ``7.95`` becomes 8.0 for ``decimal(3,1)``. Text that is not a number raises,
    as a load must not silently lose figures.
    """
    cell = finite_or_null(blank_to_null(c))
    if sql_type.startswith("decimal"):
        scale = int(sql_type.split(",")[1].rstrip(")"))
        return F.round(cell.cast("decimal(38,10)"), scale).cast(sql_type)
    return F.round(cell.cast("decimal(38,10)"), 0).cast(sql_type)


def lenient_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """The date in the first ten characters when it is a real calendar date, else NULL."""
    return F.try_to_date(F.substring(blank_to_null(c), 1, 10), fmt)


def text_flag(c: Column) -> Column:
    """True only when the lower-cased cell is 'true'; missing and anything else is false, never NULL."""
    return F.coalesce(F.lower(blank_to_null(c)) == F.lit("true"), F.lit(False))


def truncate_text(c: Column, n: int = MAX_TEXT) -> Column:
    """The first ``n`` characters of the text."""
    return F.substring(c, 1, n)


def clean_value(name: str, c: Column) -> Column:
    """Typed catalogue value of the named column from a cell whose missing spellings are already NULL."""
    if name in FLAG_COLUMNS:
        out = F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))
    elif name in NUMERIC_COLUMNS:
        sql_type = CATALOG_TYPES[name]
        scale = int(sql_type.split(",")[1].rstrip(")")) if sql_type.startswith("decimal") else 0
        out = F.when(~is_infinite_text(c), F.round(c.cast("decimal(38,10)"), scale).cast(sql_type))
    elif name == "release_date":
        out = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    elif name in LONG_TEXT_COLUMNS:
        out = truncate_text(c)
    else:
        out = c
    return out.alias(name)


def clean_cell(name: str, c: Column) -> Column:
    """Typed catalogue value of the named column from its raw text cell."""
    return clean_value(name, blank_to_null(c))
