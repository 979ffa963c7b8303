"""Streaming sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wagegrid.session import is_local_path, local_path, table_path


def stream_parquet_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its parquet files.

    A table stored as a folder is watched as that folder; a table stored as a single file
    is watched through its parent folder with a file-name filter. New files become new
    micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_local_path(path) and os.path.isfile(local_path(path)):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
