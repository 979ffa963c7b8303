"""Named jobs over the CSV line exports: loading, checking and reporting.

Loaders write their typed tables and quarantines under the session's output root, in a
folder named after the job; a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagegrid.operators import exports
from wagegrid.session import output_path, record_counts
from wagegrid.sources.files import write_key_amount_lines, write_parquet
from wagegrid.sources.tables import read_job_lines, read_posting_lines


def ingest_posting_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw-postings CSV export into the 31-column typed table; malformed records
    go to a quarantine table with file name, first line number and raw text."""
    records = exports.ingest_postings(read_posting_lines(spark, data_dir))
    # One pass writes both outcomes, partitioned by status; the typed table and the
    # quarantine are the two partitions.
    path = output_path(spark, "ingest_posting_csv", "records")
    records.write.mode("overwrite").partitionBy("status").parquet(path)
    good, bad = exports.split_ingested(spark.read.schema(records.schema).parquet(path))
    record_counts(spark, "ingest_posting_csv", {"quarantined": bad.count()})
    return good


def parse_job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cleaned-jobs export into typed rows, binding columns by each file's
    header; lines with more fields than their header go to a quarantine table."""
    good, bad = exports.parse_job_lines(read_job_lines(spark, data_dir))
    table = write_parquet(good, output_path(spark, "parse_job_lines", "jobs"))
    quarantine = write_parquet(bad, output_path(spark, "parse_job_lines", "quarantine"))
    record_counts(spark, "parse_job_lines", {"quarantined": spark.read.parquet(quarantine).count()})
    return spark.read.parquet(table)


def repair_shifted_job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-long lines of the cleaned-jobs export and what could be recovered of them.

    Good and repaired lines go into one typed table, the others to a quarantine with file name and line
    number.
    """
    lines = read_job_lines(spark, data_dir)
    path = write_parquet(exports.repair_shifted_lines(lines), output_path(spark, "repair_shifted_job_lines", "long_lines"))
    found = spark.read.parquet(path)
    good, _ = exports.parse_job_lines(lines)
    write_parquet(good.unionByName(found.where("repaired").select(*good.columns)),
                  output_path(spark, "repair_shifted_job_lines", "jobs"))
    write_parquet(found.where("NOT repaired").select("file_name", "line_no", "extra_fields"),
                  output_path(spark, "repair_shifted_job_lines", "quarantine"))
    return found.select("file_name", "line_no", "extra_fields", "repaired", "title", "formatted_experience_level",
                        "normalized_salary", "salary_source", "state")


def export_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote jobs, salary tiers, titles and top salary per experience level of the cleaned-jobs export."""
    return exports.level_report(read_job_lines(spark, data_dir))


def job_lines_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, repeated headers, empty, data, over-long and short lines."""
    return exports.file_summary(read_job_lines(spark, data_dir))


def export_state_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary per state from the cleaned-jobs export, written as headerless
    ``state,avg`` lines twice: in any order, and highest average first."""
    ranked = exports.state_salaries(read_job_lines(spark, data_dir))
    table = write_parquet(ranked, output_path(spark, "export_state_salaries", "table"))
    result = spark.read.parquet(table)
    write_key_amount_lines(result, "state", "avg_salary", output_path(spark, "export_state_salaries", "by_state"))
    write_key_amount_lines(result, "state", "avg_salary", output_path(spark, "export_state_salaries", "ranked"),
                           rank_col="rank")
    return result


def experience_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary and count per experience level over the cleaned-jobs export, levels
    with more than 100 lines, highest average first."""
    return exports.experience_salary(read_job_lines(spark, data_dir), min_count=100)
