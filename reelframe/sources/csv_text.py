"""Delivered CSV files held as text in a table (``file_name``, ``body``), parsed on the executors.

A body is one UTF-8 file: a header line, then records separated by newlines outside double quotes; a
quoted cell may hold commas, newlines and doubled quotes. Each file is parsed by the standard ``csv``
module inside ``mapInPandas``. Files are dealt over tasks by name, and rows leave each task in bounded batches.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.schema import CELL_COLUMNS, catalog_column_for_header

BATCH_ROWS = 20_000

CELL_SCHEMA = "file_name string, record_no bigint, column_no int, header string, cell string"
RECORD_SCHEMA = ", ".join(["source_file string", "row_no bigint", *[f"{c} string" for c in CELL_COLUMNS]])
HEADER_SCHEMA = "file_name string, records bigint, headers array<string>"


def split_records(body: str | None) -> Iterator[list[str]]:
    """Header and data records of one CSV text in turn; a blank line is a record with one empty cell."""
    csv.field_size_limit(sys.maxsize)
    return (rec or [""] for rec in csv.reader(io.StringIO(body or "", newline="")))


def _dealt(files: DataFrame) -> DataFrame:
    """Files dealt over tasks by name, since a stored table may hold many of them in one row group."""
    return files.select("file_name", "body").repartition("file_name")


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for batch in batches:
        for name, body in zip(batch["file_name"], batch["body"]):
            records = split_records(body)
            header = next(records, [])
            for record_no, rec in enumerate(records):
                for column_no, head in enumerate(header):
                    out.append((name, record_no, column_no, head, rec[column_no] if column_no < len(rec) else ""))
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=["file_name", "record_no", "column_no", "header", "cell"])
                    out = []
    if out:
        yield pd.DataFrame(out, columns=["file_name", "record_no", "column_no", "header", "cell"])


def parse_cells(files: DataFrame) -> DataFrame:
    """One row per file, data record and header position, with the cell's text ('' when empty)."""
    return _dealt(files).mapInPandas(_cells, CELL_SCHEMA)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["source_file", "row_no", *CELL_COLUMNS]
    out: list[list] = []
    for batch in batches:
        for name, body in zip(batch["file_name"], batch["body"]):
            records = split_records(body)
            slots: dict[str, int] = {}
            for pos, head in enumerate(next(records, [])):
                col = catalog_column_for_header(head)
                if col is not None and col not in slots:
                    slots[col] = pos
            for row_no, rec in enumerate(records):
                row = [name, row_no]
                for col in CELL_COLUMNS:
                    pos = slots.get(col)
                    row.append(None if pos is None else (rec[pos] if pos < len(rec) else ""))
                out.append(row)
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def parse_records(files: DataFrame) -> DataFrame:
    """Delivered records in the ``movie_raw`` layout: ``source_file``, ``row_no`` and 44 text cells.

    Headers map to catalogue columns by the importer's header rule; a column the file lacks is NULL and an
    unknown header is dropped.
    """
    return _dealt(files).mapInPandas(_records, RECORD_SCHEMA)


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for name, body in zip(batch["file_name"], batch["body"]):
            records = split_records(body)
            headers = next(records, [])
            rows.append((name, sum(1 for _ in records), headers))
        yield pd.DataFrame(rows, columns=["file_name", "records", "headers"])


def parse_headers(files: DataFrame) -> DataFrame:
    """Per file: the number of data records and the header line's cells."""
    return _dealt(files).mapInPandas(_headers, HEADER_SCHEMA)


def header_column(header) -> F.Column:
    """Catalogue column a header maps to as a Spark expression (NULL for an unknown header)."""
    key = F.lower(F.trim(header))
    name = F.regexp_replace(key, r"\s+", "_")
    mapped = (F.when(key.isin("", "unnamed: 0"), F.lit("movie_id"))
              .when(key == "cast", F.lit("cast_members"))
              .when(key == "crew", F.lit("crew_members"))
              .when(key == "id", F.lit("tmdb_id"))
              .otherwise(name))
    return F.when(mapped.isin(CELL_COLUMNS), mapped)
