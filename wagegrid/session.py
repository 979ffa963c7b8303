"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import json
import logging
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for month and day keys, adaptive execution for
# shuffle sizing and skewed joins, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Shuffle partitions are coalesced at run time towards this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (one entry per job_id, or per day and job_id) lives in RocksDB on
    # local disk, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove a lineage checkpoint's files once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_DIR_CONF = "wagegrid.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "wagegrid",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, taken from the session.

    ``spark.checkpoint.dir`` wins; it is also registered with the SparkContext when the
    context was started without it, so ``DataFrame.checkpoint`` writes there. Only when the
    session names no folder at all is a private one created, and only in local mode: on a cluster
    every machine would write to its own disk.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = context.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not re.fullmatch(r"local(\[[^,]*(,[^,]*)?\])?", context.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="wagegrid-checkpoints-")
    context.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_root(spark: SparkSession) -> str:
    """Where named jobs write their tables and files.

    ``wagegrid.output.dir`` wins when set; otherwise a ``wagegrid-output`` folder inside the
    shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/wagegrid-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the output root; the same name on a rerun, so reruns replace it."""
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared folder (for lineage cuts and stream state)."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a Spark-written local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def table_path(data_dir: str, name: str) -> str:
    """Location of one parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if is_local_path(data_dir) else f"{data_dir.rstrip('/')}/{name}.parquet"


def record_counts(spark: SparkSession, job: str, counts: dict[str, int | float | str | None]) -> None:
    """Log a job's row counts and keep them as one JSON line in ``<job>/counts`` under the
    output root, replacing the previous run's."""
    logging.getLogger(f"wagegrid.{job}").info("%s: %s", job, counts)
    # Written as text: a count may be NULL, which has no type of its own.
    line = spark.createDataFrame([(json.dumps(counts),)], "value string")
    line.coalesce(1).write.mode("overwrite").text(output_path(spark, job, "counts"))
