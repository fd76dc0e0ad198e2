"""Session settings and the shared folder for written intermediate tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution re-plans joins from runtime sizes and splits skewed
# partitions; ANSI mode stays on so bad casts and overflows fail loudly.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "reelframe",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir``. A local-mode session without one gets a fresh private folder,
    because there the driver's disk is the only disk; a cluster session without one is an error, since a
    machine-local folder would not be visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="reelframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", local)
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir() or local
    raise ValueError("set spark.checkpoint.dir to a folder all executors can reach")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for tables a job writes on behalf of its inputs."""
    session_dir = shared_dir(spark)
    # The session's own checkpoint folder has a random name; tables lie beside it, where later sessions find them.
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or session_dir, "reelframe", *parts)


def input_tag(path: str) -> str:
    """Short stable tag of an input location, to keep tables derived from different inputs apart."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]
