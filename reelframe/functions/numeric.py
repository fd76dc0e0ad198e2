"""Exact aggregate arithmetic, rounding and list splitting.

Money and ratings are summed as decimals, so sums are exact at any row count. Rounded figures are computed
from the exact sum and count with integer arithmetic, so a mean is rounded once, half away from zero, and
never through an intermediate binary fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000


def _int(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Both arguments must hold integer values. NULL when ``den`` is 0 or NULL.
    """
    n, d = _int(num), _int(den)
    two_d = d * F.lit(2)
    q = F.abs(n) * F.lit(2 * 10**places) + d
    k = _int((q - q % two_d) / two_d)
    signed = F.when(n < 0, -k).otherwise(k)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def exact_sum(c: Column, scale: int = 0) -> Column:
    """Aggregate: exact sum of a numeric column with ``scale`` decimals (wide enough for any row count)."""
    return F.sum(c.cast(f"decimal(28,{scale})"))


def _scaled_sum(c: Column, scale: int) -> Column:
    return _int(exact_sum(c, scale) * F.lit(10**scale))


def mean_round(c: Column, scale: int = 0, per: int = 1, places: int = 2) -> Column:
    """Aggregate: mean of ``c`` (skipping NULLs) divided by ``per``, rounded once to ``places``.

    ``scale`` is the number of decimals ``c`` holds. NULL when every value is NULL.
    """
    return round_ratio(_scaled_sum(c, scale), _int(F.count(c)) * F.lit(10**scale * per), places)


def sum_round(c: Column, scale: int = 0, per: int = 1, places: int = 2) -> Column:
    """Aggregate: sum of ``c`` divided by ``per``, rounded once to ``places``; NULL when every value is NULL."""
    return F.when(F.count(c) > 0, round_ratio(_scaled_sum(c, scale), F.lit(10**scale * per), places))


def mean_double(c: Column, scale: int = 0) -> Column:
    """Aggregate: unrounded mean as a double, from the exact sum; NULL when every value is NULL."""
    return (exact_sum(c, scale).cast("double") / F.count(c)).cast("double")


def sum_long(c: Column) -> Column:
    """Aggregate: exact integer sum returned as bigint (raises if it leaves the bigint range)."""
    return exact_sum(c, 0).cast("bigint")


def money(c: Column) -> Column:
    """Money widened so products and quotients never overflow or truncate."""
    return c.cast("decimal(19,0)")


RATIO_PLACES = 14


def ratio_units(num: Column, den: Column, places: int = RATIO_PLACES) -> Column:
    """``num / den`` as an integer count of ``10**-places`` units, rounded half away from zero.

    Both arguments hold integer values; NULL for a zero or NULL divisor.
    """
    n, d = _int(num), _int(den)
    two_d = F.abs(d) * F.lit(2)
    q = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    k = _int((q - q % two_d) / two_d)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -k).otherwise(k))


def mean_ratio_round(num: Column, den: Column, places: int = 2) -> Column:
    """Aggregate: mean of per-row ``num / den`` ratios (not a ratio of sums), rounded once to ``places``.

    Each ratio is carried to 14 decimals, so the mean is exact to far below the rounding step.
    """
    units = ratio_units(num, den)
    return round_ratio(F.sum(units), _int(F.count(units)) * F.lit(10**RATIO_PLACES), places)


def split_items(text: Column, sep: str = ",") -> Column:
    """Items of a separated list: '' gives no items, NULL gives NULL; empty items and repeats stay."""
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(text, sep, -1))


def trim_spaces(c: Column) -> Column:
    """Strip spaces (not tabs or other white space) at both ends."""
    return F.trim(c)
