"""First delivery per key, reruns of the load jobs, and CSV files with awkward content."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelframe.operators.catalog import catalog_from_raw
from reelframe.operators.quality import check_constraints, load_profile
from reelframe.plans import catalog_queries, jobs
from reelframe.schema import CELL_COLUMNS
from reelframe.sources import csv_text
from tests.test_plans import plan


def raw_rows(spark, rows):
    """Delivered records with only key, title and rating set; other cells empty."""
    full = []
    for source_file, row_no, key, title, rating in rows:
        cells = {c: "" for c in CELL_COLUMNS}
        cells.update(movie_id=key, title=title, vote_average=rating)
        full.append((source_file, row_no, *[cells[c] for c in CELL_COLUMNS]))
    cols = ["source_file", "row_no", *CELL_COLUMNS]
    return spark.createDataFrame(full, ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in cols))


def test_first_delivery_wins_and_keyless_records_all_stay(spark):
    raw = raw_rows(spark, [
        ("b.csv", 0, "7", "later file", "5.0"),
        ("a.csv", 3, "7", "first", "6.0"),
        ("a.csv", 5, "7", "second", "7.0"),
        ("a.csv", 1, "", "no key one", "1.0"),
        ("a.csv", 2, "NA", "no key two", "2.0"),
        ("a.csv", 4, "8.0", "eight", "inf"),
    ])
    got = sorted((r.movie_id is None, r.movie_id or 0, r.title) for r in catalog_from_raw(raw).collect())
    assert got == [(False, 7, "first"), (False, 8, "eight"), (True, 0, "no key one"), (True, 0, "no key two")]


def test_result_does_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "movie_raw.parquet"))
    one = catalog_from_raw(raw.coalesce(1)).select("movie_id", "title", "vote_average")
    many = catalog_from_raw(raw.repartition(13)).select("movie_id", "title", "vote_average")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_load_and_label_jobs_are_safe_to_rerun(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "movie_raw.parquet"))
    catalog, labels = os.path.join(scratch, "catalog"), os.path.join(scratch, "labels")
    first = jobs.load_catalog(spark, raw, catalog).collect()
    second = jobs.load_catalog(spark, raw, catalog).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    n_labels = jobs.derive_attributes(spark, catalog, labels).count()
    assert jobs.derive_attributes(spark, catalog, labels).count() == n_labels
    counts = check_constraints(jobs.read_stored_catalog(spark, catalog), jobs.read_stored_labels(spark, labels)).first()
    assert counts.duplicate_movie_ids == 0 and counts.duplicate_ids == 0 and counts.orphan_labels == 0
    assert counts.duplicate_labels == 0


def test_loads_that_stopped_part_way_are_completed(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "movie_raw.parquet")).where("row_no < 60")
    whole, half = os.path.join(scratch, "whole"), os.path.join(scratch, "half")
    want = jobs.load_catalog(spark, raw, whole).drop("id")
    jobs.load_catalog(spark, raw.where("row_no % 2 = 0 AND movie_id = ''"), half)
    jobs.load_catalog(spark, raw.where("row_no < 20"), half)
    got = jobs.load_catalog(spark, raw, half).drop("id")
    assert got.count() == want.count()
    assert got.select("movie_id", "title").exceptAll(want.select("movie_id", "title")).count() == 0
    labels, partial = os.path.join(scratch, "labels"), os.path.join(scratch, "partial")
    n = jobs.derive_attributes(spark, whole, labels).count()
    spark.read.parquet(labels).where("key_name = 'rating_category'").write.partitionBy("key_name").parquet(partial)
    assert jobs.derive_attributes(spark, whole, partial).count() == n


def test_merges_read_only_the_folders_of_their_keys(spark, scratch):
    catalog = os.path.join(scratch, "catalog")
    at = lambda file, keys: raw_rows(spark, [(file, n, str(k), f"{file} {k}", "5.0") for n, k in enumerate(keys)])
    jobs.load_catalog(spark, at("a.csv", [*range(0, 900_000, 30_000), ""]), catalog)
    again = at("b.csv", [30_000, 30_001, 60_000, ""])
    got = {r.title for r in jobs.load_catalog(spark, again, catalog).where("title LIKE 'b%'").collect()}
    assert got == {"b.csv 30001", "b.csv "}
    assert jobs.load_catalog(spark, again, catalog).count() == 33  # what a merge added is known to the next one
    known = jobs.listed_keys(spark, catalog, again.selectExpr("cast(nullif(movie_id, '') AS int) AS movie_id", "source_file", "row_no"))
    assert "PartitionFilters: [folder" in plan(known) and known.count() < spark.read.parquet(f"{catalog}_keys").count() / 4
    ids = [r.id for r in spark.read.parquet(catalog).select("id").collect()]
    assert len(set(ids)) == len(ids)


def test_merge_after_one_that_stopped_before_listing_its_keys(spark, scratch):
    catalog = os.path.join(scratch, "catalog")
    rows = raw_rows(spark, [("a.csv", n, str(n), "t", "5.0") for n in range(20)])
    jobs.load_catalog(spark, rows.where("row_no < 5"), catalog)
    assert jobs.index_keys(spark, catalog) == jobs.index_keys(spark, catalog)
    jobs.load_catalog(spark, rows.where("row_no < 12"), catalog)  # its keys are not listed yet
    assert sorted(r.movie_id for r in jobs.load_catalog(spark, rows, catalog).collect()) == list(range(20))


def test_catalogue_queries_see_new_deliveries(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "movie_raw.parquet"))
    path = os.path.join(scratch, "movie_raw.parquet")
    raw.where("row_no < 5").write.parquet(path)
    before = catalog_queries.catalogue(spark, scratch).count()
    raw.where("row_no >= 5").write.mode("append").parquet(path)
    assert catalog_queries.catalogue(spark, scratch).count() > before


# Made-up delivery text for the test: quoted commas, doubled quotes, a newline inside a cell, a blank key
# header, an unknown column and a missing column.
CSV_BODY = (
    ',title,vote_average,Release Year,Notes,cast\n'
    '1,"Comma, in title",7.95,2020.0,x,"A, B"\n'
    '2,"He said ""hi""",inf,2019,y,\n'
    ',"Two\nlines",5.0,NA,z,C\n'
    '1,duplicate key,9.0,2021,w,D\n'
)


def test_csv_cells_keep_quotes_commas_and_newlines(spark):
    files = spark.createDataFrame([("f1.csv", CSV_BODY)], "file_name string, body string")
    cells = {(r.record_no, r.header): r.cell for r in csv_text.parse_cells(files).collect()}
    assert cells[(0, "title")] == "Comma, in title"
    assert cells[(1, "title")] == 'He said "hi"'
    assert cells[(2, "title")] == "Two\nlines"
    assert cells[(1, "cast")] == ""
    assert cells[(2, "")] == ""
    assert len(cells) == 4 * 6


def test_imported_records_map_headers_and_merge(spark, scratch):
    files = spark.createDataFrame([("f1.csv", CSV_BODY)], "file_name string, body string")
    catalog = os.path.join(scratch, "catalog")
    merged = jobs.import_catalog_files(spark, files, catalog)
    rows = {r.title: r for r in merged.collect()}
    assert set(rows) == {"Comma, in title", 'He said "hi"', "Two\nlines"}
    assert str(rows["Comma, in title"].vote_average) == "8.0" and rows["Comma, in title"].release_year == 2020
    assert rows["Comma, in title"].cast_members == "A, B" and rows["Comma, in title"].runtime is None
    assert rows['He said "hi"'].vote_average is None and rows["Two\nlines"].movie_id is None
    again = jobs.import_catalog_files(spark, files, catalog)
    assert again.count() == 3


def test_folder_of_files_gives_the_same_catalogue(spark, scratch):
    folder = os.path.join(scratch, "files")
    spark.createDataFrame([("f1.csv", CSV_BODY.rstrip("\n")), ("f2.csv", "title,Unnamed: 0\nother order,9")], "file_name string, body string").write.partitionBy("file_name").text(folder)
    paths = [os.path.join(scratch, p) for p in ("catalog", "labels")]
    for _ in range(2):  # a second import of the same folder adds nothing
        got = {r.title: r.movie_id for r in jobs.import_csv_folder(spark, folder, *paths).collect()}
        assert got == {"Comma, in title": 1, 'He said "hi"': 2, "Two\nlines": None, "other order": 9}


def test_load_profile_counts_records_and_headers(spark):
    files = spark.createDataFrame([("f1.csv", CSV_BODY)], "file_name string, body string")
    row = load_profile(csv_text.parse_headers(files)).first()
    assert row.records == 4 and row.columns_seen == 6 and row.columns_used == 5
    assert "runtime" in row.columns_missing and "movie_id" not in row.columns_missing
    assert row.columns_missing == sorted(row.columns_missing) and len(row.columns_missing) == 44 - 5
