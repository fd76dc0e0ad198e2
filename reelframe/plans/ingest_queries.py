"""Load, import and data-quality queries over a folder of stored tables, each a function of ``(spark, base_dir)``.

Jobs that write tables keep them in a workspace under the session's shared folder
(``spark.checkpoint.dir``), one per input folder and job, so reruns find and extend their own tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import films, layout, quality, text_index
from reelframe.plans import jobs, reports
from reelframe.plans.catalog_queries import catalogue, stored_labels
from reelframe.session import input_tag, work_dir
from reelframe.sources import csv_text, tables
from reelframe.sources.tables import written

LAYOUT_VERSION = "v2"
#: Files of the layout by measures: enough to cut each of five measures, and no larger than this many movies each.
MIN_LAYOUT_FILES, MOVIES_PER_FILE = 32, 200_000


def job_dir(spark: SparkSession, base: str, job: str, table: str) -> str:
    """Where ``job`` keeps ``table`` for the files now in ``base``; another session finds the same place."""
    files = sorted(tables.movie_raw(spark, base).inputFiles() + tables.catalog_csv(spark, base).inputFiles())
    return work_dir(spark, LAYOUT_VERSION, input_tag("\n".join([base, *files])), job, table)


def load_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Clean the delivered records and write the typed catalogue (first delivery per key)."""
    return jobs.load_catalog(spark, tables.movie_raw(spark, base), job_dir(spark, base, "load_catalog", "catalog"))


def derive_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Write and return rating, runtime and budget labels for the loaded catalogue."""
    catalog = job_dir(spark, base, "derive_attributes", "catalog")
    jobs.load_catalog(spark, tables.movie_raw(spark, base), catalog)
    return jobs.derive_attributes(spark, catalog, job_dir(spark, base, "derive_attributes", "labels"))


def import_catalog_files(spark: SparkSession, base: str) -> DataFrame:
    """Load the catalogue, then merge the movies of the delivered CSV files into it; return the catalogue."""
    catalog = job_dir(spark, base, "import_catalog_files", "catalog")
    jobs.load_catalog(spark, tables.movie_raw(spark, base), catalog)
    return jobs.import_catalog_files(spark, tables.catalog_csv(spark, base), catalog)


def catalog_import_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole import: load, merge delivered files, then derive labels for the merged catalogue."""
    catalog = job_dir(spark, base, "catalog_import_job", "catalog")
    jobs.load_catalog(spark, tables.movie_raw(spark, base), catalog)
    jobs.import_catalog_files(spark, tables.catalog_csv(spark, base), catalog)
    return jobs.derive_attributes(spark, catalog, job_dir(spark, base, "catalog_import_job", "labels"))


def parse_catalog_csv(spark: SparkSession, base: str) -> DataFrame:
    return csv_text.parse_cells(tables.catalog_csv(spark, base))


def load_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.load_profile(csv_text.parse_headers(tables.catalog_csv(spark, base)))


def validate_catalog_rows(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine list of rule-breaking delivered records beside the load and return it."""
    found = quality.validate_catalog_rows(tables.movie_raw(spark, base))
    return jobs.write_quarantine(found, job_dir(spark, base, "quarantine", uuid.uuid4().hex))


def delivery_quality(spark: SparkSession, base: str) -> DataFrame:
    return quality.delivery_quality(tables.movie_raw(spark, base))


def delivery_drift(spark: SparkSession, base: str) -> DataFrame:
    return quality.delivery_drift(tables.movie_raw(spark, base))


def catalog_layout(spark: SparkSession, base: str) -> DataFrame:
    """Write the catalogue by year, sorted by title, into a new folder; return the value ranges per year."""
    path = job_dir(spark, base, "catalog_layout", uuid.uuid4().hex)
    return jobs.inventory(jobs.write_clustered(catalogue(spark, base), path))


def measure_layout(spark: SparkSession, base: str) -> DataFrame:
    """Write the catalogue in files that are narrow in all five measures at once; return each file's value ranges."""
    movies = written(catalogue(spark, base), "movies")
    files = max(MIN_LAYOUT_FILES, movies.count() // MOVIES_PER_FILE)
    stored = layout.write_by_measures(movies, jobs.MEASURES, job_dir(spark, base, "measure_layout", uuid.uuid4().hex), files)
    return layout.file_ranges(stored, jobs.MEASURES)


def indexed_text_search(spark: SparkSession, base: str) -> DataFrame:
    """The text search over the loaded catalogue, by way of a stored index of its titles and overviews."""
    movies = jobs.load_catalog(spark, tables.movie_raw(spark, base), job_dir(spark, base, "indexed_text_search", "catalog"))
    index = text_index.add_to_index(movies, "id", ["title", "overview"], job_dir(spark, base, "indexed_text_search", f"index-{uuid.uuid4().hex}"))
    return reports.text_search(text_index.possible_rows(movies, "id", index, ["action"]), ["action"])


def refresh_labels(spark: SparkSession, base: str) -> DataFrame:
    """Write the stored labels brought up to date with the catalogue, and those of unknown movies to a quarantine."""
    catalog = job_dir(spark, base, "refresh_labels", "catalog")
    jobs.load_catalog(spark, tables.movie_raw(spark, base), catalog)
    run = uuid.uuid4().hex
    return jobs.refresh_labels(jobs.read_stored_catalog(spark, catalog), stored_labels(spark, base),
                               job_dir(spark, base, "refresh_labels", f"labels-{run}"), job_dir(spark, base, "refresh_labels", f"orphans-{run}"))


def movie_history(spark: SparkSession, base: str) -> DataFrame:
    """Write every movie's versions over all deliveries and return them."""
    path = job_dir(spark, base, "movie_history", uuid.uuid4().hex)
    return jobs.write_history(tables.movie_raw(spark, base), tables.catalog_csv(spark, base), path)


def resolve_films(spark: SparkSession, base: str) -> DataFrame:
    """Films that the loaded catalogue holds more than once."""
    return films.resolve_films(jobs.load_catalog(spark, tables.movie_raw(spark, base), job_dir(spark, base, "resolve_films", "catalog")))


def estimate_revenue(spark: SparkSession, base: str) -> DataFrame:
    return films.estimate_revenue(catalogue(spark, base))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_deliveries(tables.movie_raw(spark, base))


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Violations in the written catalogue and the stored labels."""
    path = job_dir(spark, base, "check_constraints", "catalog")
    movies = jobs.load_catalog(spark, tables.movie_raw(spark, base), path).select("id", "movie_id")
    return quality.check_constraints(movies, stored_labels(spark, base).select("movie_id", "key_name"))
