"""Listing-time analytics: how long postings stay open and how often they are reposted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.operators.stats import nearest_rank_quantiles

DAY_MS = 86400000.0


def days_open_by_work_type(postings: DataFrame) -> DataFrame:
    """Per work type (NULL a group), over rows with both listing and expiry times:
    postings, mean, exact lower median and maximum of days open."""
    days = postings.select("formatted_work_type",
                           ((F.col("expiry") - F.col("listed_time")) / F.lit(DAY_MS)).alias("days_open"))
    stats = nearest_rank_quantiles(days, ["formatted_work_type"], "days_open", [0.5], ["median_days_open"],
                                   extra_stats=True)
    return stats.select("formatted_work_type", F.col("rows").alias("postings"),
                        F.col("mean").alias("avg_days_open"), "median_days_open",
                        F.col("max").alias("max_days_open"))


def repost_lag_by_company(postings: DataFrame) -> DataFrame:
    """Per company (NULL names left out): postings, reposts (first listed before the
    current listing) and the mean repost lag in days over the reposts."""
    lag = (F.col("listed_time") - F.col("original_listed_time")) / F.lit(DAY_MS)
    repost = F.col("original_listed_time") < F.col("listed_time")
    return (postings.where(F.col("company_name").isNotNull())
                    .groupBy(F.col("company_name").alias("company"))
                    .agg(F.count(F.lit(1)).alias("postings"),
                         F.count_if(repost).alias("reposts"),
                         F.avg(F.when(repost, lag)).alias("avg_repost_days")))
