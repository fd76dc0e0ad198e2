"""Category labels computed from a movie's figures.

A band list is ordered from the highest threshold down; the first threshold the value reaches wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating bands stored as ``rating_category``: (minimum vote_average, label), then the label below all.
RATING_BANDS = [(8.0, "excellent"), (7.0, "good"), (6.0, "average"), (5.0, "below_average")]
RATING_FLOOR = "poor"
# Runtime bands stored as ``runtime_category`` (minutes).
RUNTIME_BANDS = [(180, "very_long"), (120, "long"), (90, "standard"), (60, "short")]
RUNTIME_FLOOR = "very_short"
# Budget bands stored as ``budget_category``.
BUDGET_BANDS = [(100_000_000, "blockbuster"), (50_000_000, "big_budget"), (10_000_000, "medium_budget"),
                (1_000_000, "low_budget")]
BUDGET_FLOOR = "micro_budget"
# Coarse three-band labels used by inline reports.
COARSE_RATING_BANDS = [(8.0, "excellent"), (7.0, "good")]
COARSE_RATING_FLOOR = "average"
COARSE_BUDGET_BANDS = [(100_000_000, "blockbuster"), (50_000_000, "big_budget")]
COARSE_BUDGET_FLOOR = "low_budget"


def band(c: Column, thresholds: list[tuple[float, str]], default: str) -> Column:
    """First label whose threshold ``c`` reaches (``>=``); ``default`` below all thresholds and for NULL."""
    out = None
    for limit, label in thresholds:
        out = (F.when(c >= F.lit(limit), label) if out is None else out.when(c >= F.lit(limit), label))
    return out.otherwise(default)


def rating_category(vote_average: Column) -> Column:
    """Five-band rating label; a NULL rating is ``poor``."""
    return band(vote_average, RATING_BANDS, RATING_FLOOR)


def runtime_category(runtime: Column) -> Column:
    return band(runtime, RUNTIME_BANDS, RUNTIME_FLOOR)


def budget_category(budget: Column) -> Column:
    return band(budget, BUDGET_BANDS, BUDGET_FLOOR)


def coarse_rating(vote_average: Column) -> Column:
    """Three-band rating label; NULL falls in the lowest band."""
    return band(vote_average, COARSE_RATING_BANDS, COARSE_RATING_FLOOR)


def coarse_budget(budget: Column) -> Column:
    """Three-band budget label; 0 and NULL fall in the lowest band."""
    return band(budget, COARSE_BUDGET_BANDS, COARSE_BUDGET_FLOOR)


# Rules that decide which movies carry a stored label: attribute name -> (applies, label).
def attribute_rules() -> dict[str, tuple[Column, Column]]:
    vote, runtime, budget = F.col("vote_average"), F.col("runtime"), F.col("budget")
    return {
        "rating_category": (vote.isNotNull(), rating_category(vote)),
        "runtime_category": (runtime.isNotNull(), runtime_category(runtime)),
        "budget_category": (budget > 0, budget_category(budget)),
    }


def profitability(revenue: Column, budget: Column) -> Column:
    """Revenue over twice the budget is highly profitable, over the budget profitable (strict)."""
    return (F.when(revenue > budget * 2, "highly_profitable")
            .when(revenue > budget, "profitable")
            .otherwise("not_profitable"))


def success_category(revenue: Column, budget: Column) -> Column:
    """Revenue over three, two and one budgets (strict)."""
    return (F.when(revenue > budget * 3, "blockbuster")
            .when(revenue > budget * 2, "very_successful")
            .when(revenue > budget, "successful")
            .otherwise("unsuccessful"))
