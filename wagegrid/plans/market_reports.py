"""Named jobs about titles, skills and days: what is in demand, under which names, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagegrid.operators import skills, summaries, titles
from wagegrid.session import output_path
from wagegrid.sources.files import write_parquet
from wagegrid.sources.tables import read_postings


def group_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The family of every job title, so that rare titles share a code with what they mean."""
    return titles.group_similar_titles(read_postings(spark, data_dir))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings that list or mention each skill, and what they pay."""
    return skills.skill_demand(read_postings(spark, data_dir))


def rolling_week_profile(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Views, applies and titles over the week up to each day, from stored daily summaries."""
    daily = summaries.daily_summaries(read_postings(spark, data_dir))
    stored = spark.read.parquet(write_parquet(daily, output_path(spark, "rolling_week_profile", "days")))
    return summaries.rolling_profile(stored, days)
