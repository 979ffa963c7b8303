"""Named streaming jobs: each reads postings as a stream, runs to the end of the
available input, and returns the final table.

Outputs and checkpoints live under the session's output root, in a folder per job and per
input folder. Running a job again resumes from its checkpoint and leaves the tables as
they were; a new input folder starts a new stream.

With ``available_now=False`` a job starts its streaming queries with the default
micro-batch trigger and returns them (a ``StreamingQuery`` or a list of them) instead of a
table, for long-running use; stopping and calling the job again resumes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wagegrid.session import output_path
from wagegrid.sources.tables import POSTINGS_SCHEMA
from wagegrid.streaming import jobs
from wagegrid.streaming.sources import stream_parquet_table
from wagegrid.streaming.upsert import read_current, start_upsert


def _folder(spark: SparkSession, job: str, data_dir: str, stream: DataFrame | None = None) -> str:
    """Output folder of one stream: per job, per input folder, and per shape of the streamed
    rows and state store, so a changed query starts a new checkpoint instead of failing to
    resume an incompatible one."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    if stream is None:
        stream = stream_parquet_table(spark, data_dir, "postings", POSTINGS_SCHEMA)
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") or ""
    shape = hashlib.sha1((stream.schema.json() + provider).encode()).hexdigest()[:8]
    return output_path(spark, job, f"{source}-{shape}")


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_ingest_postings(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> DataFrame:
    """Validate streamed postings; valid rows go to a table, invalid ones to a quarantine."""
    postings = stream_parquet_table(spark, data_dir, "postings", POSTINGS_SCHEMA, max_files_per_trigger)
    root = _folder(spark, "stream_ingest_postings", data_dir, postings)
    queries = jobs.start_ingest(postings, f"{root}/valid", f"{root}/quarantine", f"{root}/_checkpoints",
                                available_now)
    if not available_now:
        return queries
    _await(queries)
    return spark.read.schema(POSTINGS_SCHEMA).parquet(f"{root}/valid")


def _keyed_job(spark: SparkSession, data_dir: str, job: str, build, keys, ddl: str,
               max_files_per_trigger: int | None, available_now: bool):
    postings = stream_parquet_table(spark, data_dir, "postings", POSTINGS_SCHEMA, max_files_per_trigger)
    aggregated = build(postings)
    root = _folder(spark, job, data_dir, aggregated)
    query = start_upsert(aggregated, f"{root}/merged", f"{root}/_merge_checkpoint", keys, available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return read_current(spark, f"{root}/merged", ddl)


def stream_salary_by_experience(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> DataFrame:
    """Per-level posting counts and average salary, kept current as postings stream in."""
    return _keyed_job(spark, data_dir, "stream_salary_by_experience", jobs.level_counts, ["experience_level"],
                      "experience_level string, job_count bigint, salaried bigint, avg_salary double",
                      max_files_per_trigger, available_now)


def stream_daily_listings(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> DataFrame:
    """Postings, distinct jobs and remote postings per UTC listing day, late rows included."""
    pairs = _keyed_job(spark, data_dir, "stream_daily_listings", jobs.day_job_counts, ["day", "job_id"],
                       "day date, job_id bigint, rows bigint, remote bigint", max_files_per_trigger, available_now)
    if not available_now:
        return pairs
    return jobs.daily_listings(pairs)


def upsert_posting_counters(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> DataFrame:
    """One current row per job_id with the greatest views, applies and closing time."""
    return _keyed_job(spark, data_dir, "upsert_posting_counters", jobs.posting_counters, ["job_id"],
                      "job_id bigint, views double, applies double, closed_time double, scrapes bigint, "
                      "first_listed double", max_files_per_trigger, available_now)


# SQL restatements of the final tables over a ``postings`` view (the stream's input read
# at once).
STREAM_INGEST_POSTINGS_SQL = """
SELECT * FROM postings
WHERE job_id IS NOT NULL AND title IS NOT NULL AND location IS NOT NULL
  AND listed_time IS NOT NULL AND isfinite(listed_time)
"""

STREAM_SALARY_BY_EXPERIENCE_SQL = """
SELECT formatted_experience_level AS experience_level, count(*) AS job_count,
       count(normalized_salary) AS salaried, avg(normalized_salary) AS avg_salary
FROM postings GROUP BY 1
"""

STREAM_DAILY_LISTINGS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(listed_time / 86400000) AS INTEGER) AS day,
       count(*) AS postings, count(DISTINCT job_id) AS distinct_jobs,
       count(*) FILTER (WHERE remote_allowed = 1.0) AS remote
FROM postings WHERE listed_time IS NOT NULL AND NOT isnan(listed_time) GROUP BY 1
"""

UPSERT_POSTING_COUNTERS_SQL = """
SELECT job_id, max(views) AS views, max(applies) AS applies, max(closed_time) AS closed_time,
       count(*) AS scrapes, min(listed_time) AS first_listed
FROM postings GROUP BY 1
"""
