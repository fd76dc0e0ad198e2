"""Continuous import of delivered CSV files as they land in a folder.

Each micro-batch holds the files that landed since the last one (Parquet files with ``file_name`` and ``body``) and
merges them into the stored catalogue with the batch import's rules. A merge takes seconds however little it adds, so
files that wait together are merged together. The stream's checkpoint records which landed files were processed; the
merge itself skips keys and records already stored, so a micro-batch replayed after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelframe.plans import jobs

LANDED_SCHEMA = "file_name string, body string"
#: Size on disk up to which landed files share a micro-batch.
BATCH_BYTES = 64 << 20


def landed_files(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the files landing in ``landing_dir``, oldest first: ``files_per_batch`` at a time, or all that wait up to ``BATCH_BYTES``."""
    limit = {"maxBytesPerTrigger": BATCH_BYTES} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(LANDED_SCHEMA).options(**limit).parquet(landing_dir)


def catalog_file_stream(spark: SparkSession, landing_dir: str, catalog_path: str, checkpoint_path: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the import stream. Files of one micro-batch count in the order of their names.

    With ``available_now`` the query processes what has landed and stops; otherwise it keeps running.
    """
    landed = landed_files(spark, landing_dir, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        jobs.import_catalog_files(batch.sparkSession, batch, catalog_path)

    writer = landed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
