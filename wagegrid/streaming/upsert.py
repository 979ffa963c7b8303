"""A keyed table fed by a streaming aggregation, merged as it is written.

The table's keys are dealt over buckets by their hash. Each micro-batch brings the current values of
the keys it changed. Only the buckets of those keys are written anew, each with one row per key, into
a folder of their own. A version file then lists the folder of every bucket and switches readers over
at once: they see the table before the batch or after it, never in between. A batch that is replayed
after its version file was written changes nothing; one that failed earlier starts from the version
before it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BUCKET = "__bucket"
# Buckets of a new table; each is rewritten by one task.
BUCKETS = 64


def _hadoop_path(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def current_version(spark: SparkSession, path: str) -> dict | None:
    """The latest version: ``batch_id``, number of ``buckets`` and the ``folders`` of those with rows.
    None for a table that no batch has reached yet."""
    files, folder = _hadoop_path(spark, f"{path}/versions")
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    names = [name for name in names if name.endswith(".json")]
    if not names:
        return None
    return json.loads(spark.read.text(f"{path}/versions/{max(names)}", wholetext=True).first()[0])


def _write_version(spark: SparkSession, path: str, version: dict) -> None:
    """Write the version under another name and rename it, so it is there whole or not at all."""
    name = f"{version['batch_id']:020d}.json"
    files, unfinished = _hadoop_path(spark, f"{path}/versions/{name}.{uuid.uuid4().hex}")
    stream = files.create(unfinished)
    stream.write(bytearray(json.dumps(version).encode()))
    stream.close()
    _, final = _hadoop_path(spark, f"{path}/versions/{name}")
    if not files.rename(unfinished, final):
        raise OSError(f"could not write version {version['batch_id']} of {path}")


def _read_folders(spark: SparkSession, path: str, folders: Sequence[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{folder}" for folder in folders))


def merge_batch(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Put the batch's rows in the place of those with the same keys (NULL equals NULL)."""
    spark = batch.sparkSession
    version = current_version(spark, path) or {"batch_id": -1, "buckets": buckets, "folders": {}}
    if version["batch_id"] >= batch_id:
        return
    # A table keeps the number of buckets that it began with.
    bucket = F.pmod(F.hash(*keys), F.lit(version["buckets"])).alias(BUCKET)
    rows = batch.persist()
    touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]
    if touched:
        old = _read_folders(spark, path, [version["folders"][b] for b in touched if b in version["folders"]], batch.schema)
        values = [c for c in batch.columns if c not in keys]
        both = old.withColumn("__new", F.lit(False)).unionByName(rows.withColumn("__new", F.lit(True)))
        # Dealt by bucket, every key's rows already meet in one task.
        dealt = both.select(bucket, "*").repartition(len(touched), BUCKET)
        merged = dealt.groupBy(BUCKET, *keys).agg(F.max_by(F.struct(*values), "__new").alias("__v"))
        folder = f"data/{batch_id:020d}-{uuid.uuid4().hex}"
        merged.select(BUCKET, *(F.col(c) if c in keys else F.col(f"__v.{c}").alias(c) for c in batch.columns)) \
            .write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
        version["folders"].update({b: f"{folder}/{BUCKET}={b}" for b in touched})
    _write_version(spark, path, {**version, "batch_id": batch_id})
    rows.unpersist()


def start_upsert(aggregated: DataFrame, path: str, checkpoint: str, keys: Sequence[str], available_now: bool = True,
                 query_name: str | None = None) -> StreamingQuery:
    """Start merging a streaming aggregation's updates into the keyed table at ``path``."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, path, keys)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The table as of its latest version, with one row per key; empty before the first batch."""
    version = current_version(spark, path)
    return _read_folders(spark, path, [*version["folders"].values()] if version else [], schema_ddl)
