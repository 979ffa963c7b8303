"""Daily summaries of postings that can be merged, so any span of days is answered without them.

A summary holds exact counts, a sketch of distinct titles and quantile sketches of views and applies.
Its size doesn't grow with the day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.functions import epoch_ms_to_utc_date

MEASURES = ("views", "applies")
PERCENTILES = (50, 90, 99)
# Ranks from the quantile sketches are off by about 0.3%, distinct counts by about 0.8%.
QUANTILE_ACCURACY = 1000
DISTINCT_LOG_SIZE = 14


def daily_summaries(postings: DataFrame) -> DataFrame:
    """day (UTC date of listing), postings, and the sketches titles, views and applies. Rows without a
    valid listing time are left out."""
    return postings.withColumn("day", epoch_ms_to_utc_date("listed_time")).where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("postings"), F.hll_sketch_agg("title", DISTINCT_LOG_SIZE).alias("titles"),
        *(F.kll_sketch_agg_double(c, QUANTILE_ACCURACY).alias(c) for c in MEASURES))


def merge_days(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of daily summaries: postings, n_titles, and percentiles of views and applies (NULL
    without values)."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("postings").alias("postings"), F.hll_union_agg("titles").alias("titles"),
        *(F.kll_merge_agg_double(c).alias(c) for c in MEASURES))
    percentiles = [
        F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, F.lit(p / 100))).alias(f"{c}_p{p}")
        for c in MEASURES for p in PERCENTILES]
    return merged.select(*keys, "postings", F.hll_sketch_estimate("titles").alias("n_titles"), *percentiles)


def rolling_profile(summaries: DataFrame, days: int = 7) -> DataFrame:
    """One row per summarised day about the ``days`` days that end on it."""
    own = summaries.select(F.col("day").alias("__own"))
    spread = summaries.withColumn("__end", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    # There is one row per day on either side.
    return merge_days(spread.join(own, F.col("__end") == F.col("__own"), "left_semi").drop("day")
                      .withColumnRenamed("__end", "day"), ["day"])
