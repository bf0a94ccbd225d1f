"""Spark session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions; the session time zone is
    pinned to UTC because timestamps in the tables are zone-less microseconds.

    On a large cluster set ``shuffle_partitions`` to roughly the largest
    shuffle's bytes over 128 MB (adaptive execution merges what turns out
    smaller), so that the raw-delivery deduplication, the widest shuffle, fits
    in executor memory per task; file splits stay at 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh temporary folder,
    which is then registered as its checkpoint folder too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs "
                           "that write intermediate tables")
    path = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the work folder for one run of one job."""
    base = work_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cpu_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy grouped Python work.

    Adaptive execution merges small shuffle partitions by bytes, which would
    pack many small but expensive groups (one symbol's forest, one portfolio's
    optimisation) into a few tasks. A repartition to an explicit count keeps
    one task per core at least; it still hashes by the group key, so the
    grouping that follows needs no further shuffle.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)
