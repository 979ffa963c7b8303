"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.session import fresh_path


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    What follows starts from the files: it reads only the columns it needs, and a lost executor
    costs no more than its own tasks.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def remove_written(frame: DataFrame) -> None:
    """Delete the files behind a frame that ``written`` gave earlier in this run, once nothing
    needs them any more."""
    spark = frame.sparkSession
    files = frame.inputFiles()
    if files:
        folder = spark._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


# A side of a join is sent to every task only if it is at most this large.
BROADCAST_ROWS = 2_000_000


def small_enough(ids: DataFrame) -> DataFrame:
    """Mark a frame of plain ids for broadcasting if it has few rows, counted here. A larger one
    is joined by shuffling both sides."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids.hint("merge")


# A key with more than one row in this many is joined apart from the others.
HEAVY_SHARE = 1_000


def join_repeated(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Inner join of rows with a table that has one row for each key and, in ``n``, how many rows share
    it. Keys that very many rows share never meet in one task: there are at most ``HEAVY_SHARE`` of
    them, so they go to the rows instead."""
    if keys.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), key)
    limit = rows.count() / HEAVY_SHARE
    heavy = F.broadcast(keys.filter(F.col("n") > limit))
    light = rows.join(heavy, key, "left_anti").join(keys.filter(F.col("n") <= limit).hint("merge"), key)
    return rows.join(heavy, key).unionByName(light)
