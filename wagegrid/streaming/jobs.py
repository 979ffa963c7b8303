"""Streaming jobs over a stream of postings rows.

Every job takes a streaming DataFrame of postings and the folders for its output and
checkpoints. Stopping a job and starting it again with the same folders resumes from the
checkpoint: file sinks commit each micro-batch once, and keyed tables merge it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagegrid.functions import epoch_ms_to_utc_date

LEVEL = "formatted_experience_level"


def valid_posting() -> Column:
    """A row is valid with job_id, title, location and a finite listed_time."""
    t = F.col("listed_time")
    finite = t.isNotNull() & ~F.isnan(t) & (F.abs(t) != F.lit(float("inf")))
    return (F.col("job_id").isNotNull() & F.col("title").isNotNull() & F.col("location").isNotNull()
            & finite)


def start_ingest(postings: DataFrame, valid_path: str, quarantine_path: str, checkpoint_root: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Append valid rows to a parquet table and invalid rows to a quarantine table.

    Two file-sink queries, each with its own checkpoint: the file sink's commit log makes
    every micro-batch appear exactly once, across restarts.
    """
    ok = F.coalesce(valid_posting(), F.lit(False))
    queries = []
    for name, rows, path in (("valid", postings.where(ok), valid_path),
                             ("quarantine", postings.where(~ok), quarantine_path)):
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("path", path)
                  .option("checkpointLocation", f"{checkpoint_root}/{name}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def level_counts(postings: DataFrame) -> DataFrame:
    """Running job_count, salaried and avg_salary per experience level (NULL a level)."""
    return postings.groupBy(F.col(LEVEL).alias("experience_level")).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count("normalized_salary").alias("salaried"),
        F.avg("normalized_salary").alias("avg_salary"),
    )


def day_job_counts(postings: DataFrame) -> DataFrame:
    """Running rows and remote rows per (UTC listing day, job_id); late rows update the
    day they belong to."""
    day = epoch_ms_to_utc_date("listed_time")
    return (postings.where(day.isNotNull())
                    .groupBy(day.alias("day"), "job_id")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("remote_allowed") == F.lit(1.0)).alias("remote")))


def posting_counters(postings: DataFrame) -> DataFrame:
    """Running per job_id: greatest views, applies and closed_time, scrapes, first listing."""
    return postings.groupBy("job_id").agg(
        F.max("views").alias("views"),
        F.max("applies").alias("applies"),
        F.max("closed_time").alias("closed_time"),
        F.count(F.lit(1)).alias("scrapes"),
        F.min("listed_time").alias("first_listed"),
    )


def daily_listings(current_pairs: DataFrame) -> DataFrame:
    """Per day, from the current (day, job_id) table: postings, distinct jobs, remote."""
    return current_pairs.groupBy("day").agg(
        F.sum("rows").cast("long").alias("postings"),
        F.count(F.lit(1)).alias("distinct_jobs"),
        F.sum("remote").cast("long").alias("remote"),
    )
