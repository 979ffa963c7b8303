"""Readers for the posting tables and their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wagegrid.session import table_path

# The raw postings table: 31 columns in table order, all nullable.
POSTINGS_FIELDS: list[tuple[str, T.DataType]] = [
    ("job_id", T.LongType()),
    ("company_name", T.StringType()),
    ("title", T.StringType()),
    ("description", T.StringType()),
    ("max_salary", T.DoubleType()),
    ("pay_period", T.StringType()),
    ("location", T.StringType()),
    ("company_id", T.DoubleType()),
    ("views", T.DoubleType()),
    ("med_salary", T.DoubleType()),
    ("min_salary", T.DoubleType()),
    ("formatted_work_type", T.StringType()),
    ("applies", T.DoubleType()),
    ("original_listed_time", T.DoubleType()),
    ("remote_allowed", T.DoubleType()),
    ("job_posting_url", T.StringType()),
    ("application_url", T.StringType()),
    ("application_type", T.StringType()),
    ("expiry", T.DoubleType()),
    ("closed_time", T.DoubleType()),
    ("formatted_experience_level", T.StringType()),
    ("skills_desc", T.StringType()),
    ("listed_time", T.DoubleType()),
    ("posting_domain", T.StringType()),
    ("sponsored", T.IntegerType()),
    ("work_type", T.StringType()),
    ("currency", T.StringType()),
    ("compensation_type", T.StringType()),
    ("normalized_salary", T.DoubleType()),
    ("zip_code", T.DoubleType()),
    ("fips", T.DoubleType()),
]
POSTINGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POSTINGS_FIELDS])
POSTINGS_COLUMNS = [n for n, _ in POSTINGS_FIELDS]

# The cleaned jobs table, as written by prepare_jobs and found in the CSV export.
JOB_TEXT_COLUMNS = ["title", "formatted_work_type", "formatted_experience_level", "salary_source", "state"]
JOB_NUMERIC_COLUMNS = [
    "remote_allowed",
    "normalized_salary",
    "title_idx_num",
    "state_idx_num",
    "formatted_work_type_idx_num",
    "formatted_experience_level_idx_num",
    "salary_source_idx_num",
]
JOB_COLUMNS = [
    "title",
    "formatted_work_type",
    "remote_allowed",
    "formatted_experience_level",
    "normalized_salary",
    "salary_source",
    "state",
    "title_idx_num",
    "state_idx_num",
    "formatted_work_type_idx_num",
    "formatted_experience_level_idx_num",
    "salary_source_idx_num",
]

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings, columns in table order. Unused columns are pruned at the scan."""
    return read_table(spark, data_dir, "postings").select(*POSTINGS_COLUMNS)


def read_job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned-jobs CSV export, one row per text line (file_name, line_no, line)."""
    return read_table(spark, data_dir, "job_lines").select("file_name", "line_no", "line")


def read_posting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-postings CSV export, one row per text line (file_name, line_no, line)."""
    return read_table(spark, data_dir, "posting_lines").select("file_name", "line_no", "line")
