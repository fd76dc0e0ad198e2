"""Physical plans: filters and column pruning reach the Parquet scan, top-k stays a per-partition top-k,
and no report runs Python row by row."""

from __future__ import annotations

import contextlib
import io
import os

from reelframe.plans import catalog_queries as Q
from reelframe.plans import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_reports_on_a_stored_catalogue_push_filters_and_prune(spark, sf001, scratch):
    catalog = os.path.join(scratch, "catalog")
    jobs.load_catalog(spark, spark.read.parquet(os.path.join(sf001, "movie_raw.parquet")), catalog)
    from reelframe.plans import reports as R
    m = jobs.read_stored_catalog(spark, catalog)
    text = plan(R.best_of_year(m))
    assert "TakeOrderedAndProject" in text
    assert "PartitionFilters: [isnotnull(release_year" in text and "= 2020" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "overview" not in scan and "genres" not in scan


def test_raw_reports_read_only_needed_columns(spark, sf001):
    text = plan(Q.top_rated(spark, sf001))
    assert "TakeOrderedAndProject" in text
    for line in (ln for ln in text.splitlines() if "FileScan parquet" in ln):
        assert "overview" not in line and "production_companies" not in line


def test_no_python_in_report_plans(spark, sf001):
    for name in ["industry_trend", "genre_report_detailed", "company_report", "actor_report", "attach_attributes"]:
        text = plan(getattr(Q, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
