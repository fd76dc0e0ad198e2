"""Reference SQL for the queries whose result plain SQL states exactly, for checking the Spark plans.

The statements run in DuckDB over views named after the stored tables. Catalogue reports read ``m``, the
typed catalogue of ``catalogue.sql``; the others read the stored tables directly. Each query's SQL is its
own file in the ``sql`` folder beside this module.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries that read the tables directly rather than the typed catalogue.
DIRECT = {
    "run_totals", "category_stats", "test_time_stats", "time_distribution", "run_positions", "category_shares",
    "compare_runs", "winner_tally", "duplicate_deliveries", "delivery_quality", "validate_catalog_rows",
    "run_extremes", "category_extremes", "time_vs_rows_trend",
}


def catalogue_sql() -> str:
    return (SQL_DIR / "catalogue.sql").read_text()


def statement(name: str) -> str:
    """The complete statement for one query."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if name in DIRECT:
        return body
    return f"WITH m AS (\n{catalogue_sql()}\n)\nSELECT * FROM (\n{body}\n)"


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != "catalogue"}
