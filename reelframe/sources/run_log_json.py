"""Run logs and reports on them as JSON files for other tools: an object per record, times as ISO 8601 text with microseconds.

Run logs are compressed with gzip, since every object repeats the names of its members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("log_file string, line_no bigint, category string, test_name string, execution_time double, "
          "row_count bigint, timestamp timestamp_ntz")
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
#: A compressed file is read by one task.
ROWS_PER_FILE = 2_000_000


def write(runs: DataFrame, path: str) -> None:
    """Write ``runs`` into the new folder ``path``; NULLs are written too, so every object has all members."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    runs.select(*names).write.options(ignoreNullFields="false", compression="gzip", maxRecordsPerFile=ROWS_PER_FILE, **TIMES).json(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The records in ``path``; a malformed one is an error."""
    return spark.read.schema(SCHEMA).options(mode="FAILFAST", **TIMES).json(path)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report's nested records into the new folder ``path`` with all members, and return them as read back."""
    report.write.options(ignoreNullFields="false", **TIMES).json(path)
    return report.sparkSession.read.schema(report.schema).options(mode="FAILFAST", **TIMES).json(path)
