"""Each query with reference SQL returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from reelframe.plans import catalog_queries, ingest_queries, reference_sql, runlog_queries
from tests.compare import same_rows

TABLES = ["movie_raw", "movie_labels", "query_runs", "run_pairs", "catalog_csv"]
NAMES = sorted(reference_sql.statements())


def spark_query(name):
    for module in (catalog_queries, ingest_queries, runlog_queries):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    got = [tuple(r) for r in spark_query(name)(spark, base).collect()]
    con = duck(base)
    want = con.sql(reference_sql.statement(name)).fetchall()
    assert got or not want
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {folder}: {why}"


def test_reports_are_not_empty(spark, sf001):
    for name in ["attribute_summary", "stored_rating_distribution", "category_crosstab", "genre_report_all"]:
        assert spark_query(name)(spark, sf001).count() > 0, name
