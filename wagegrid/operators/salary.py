"""Salary analytics over postings: per-group averages, rankings, tiers and top-k reports.

Each function takes a postings-shaped DataFrame and returns a lazy DataFrame. Groupings
with NULL keys keep NULL as its own group unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.functions import (
    default_if_blank,
    double_or_zero,
    epoch_ms_to_utc_date,
    extract_state,
    jvm_trim,
    month_key,
    percent_of,
    preview_list,
    round_money,
    salary_tier,
)
from wagegrid.operators.stats import (
    global_row_number,
    salaried_stats,
    top_k,
    top_k_per_group,
)

SALARY = "normalized_salary"
LEVEL = "formatted_experience_level"


def with_state(df: DataFrame, location: str = "location", name: str = "state") -> DataFrame:
    return df.withColumn(name, extract_state(location))


def _salary_mean_and_counts(salary: str = SALARY) -> list:
    return [
        F.count(F.lit(1)).alias("postings"),
        F.count(salary).alias("salaried"),
        F.avg(salary).alias("avg_salary"),
    ]


def avg_salary_by_state(postings: DataFrame) -> DataFrame:
    """state, postings, salaried, avg_salary (mean of non-NULL salaries; outliers count)."""
    return (with_state(postings)
            .groupBy("state")
            .agg(*_salary_mean_and_counts()))


def state_averages(postings: DataFrame) -> DataFrame:
    """(state, avg_salary) for states with at least one salary."""
    return (with_state(postings)
            .groupBy("state")
            .agg(F.avg(SALARY).alias("avg_salary"))
            .where(F.col("avg_salary").isNotNull()))


def rank_states(postings: DataFrame) -> DataFrame:
    """state, avg_salary, rank: 1 = highest unrounded average, ties by state."""
    ranked = global_row_number(state_averages(postings), [F.desc("avg_salary"), F.asc("state")], "rank",
                               bucket_by="avg_salary", descending=True)
    return ranked.select("state", "avg_salary", "rank")


def top_states(postings: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the highest average salary, ranked 1..k."""
    return top_k(state_averages(postings), [F.desc("avg_salary"), F.asc("state")], k).select(
        "state", "avg_salary", "rank")


def avg_salary_by_experience(postings: DataFrame, min_count: int = 100) -> DataFrame:
    """experience_level, rounded avg_salary, job_count for levels with more than
    ``min_count`` rows; NULL level is a group. Sorted by average (NULLs last), then level."""
    return (postings
            .groupBy(F.col(LEVEL).alias("experience_level"))
            .agg(round_money(F.avg(SALARY)).alias("avg_salary"),
                 F.count(F.lit(1)).alias("job_count"))
            .where(F.col("job_count") > min_count)
            .orderBy(F.desc_nulls_last("avg_salary"), F.asc("experience_level")))


def salary_by_level_and_work_type(postings: DataFrame) -> DataFrame:
    """Per (experience level, work type): postings, salaried, avg_salary, max_salary."""
    return (postings
            .groupBy(F.col(LEVEL).alias("experience_level"), F.col("formatted_work_type").alias("work_type"))
            .agg(*_salary_mean_and_counts(), F.max(SALARY).alias("max_salary")))


def remote_salary_by_experience(postings: DataFrame) -> DataFrame:
    """Per (experience level, remote flag): job_count, salaried, rounded avg_salary."""
    remote = F.coalesce(F.col("remote_allowed") == F.lit(1.0), F.lit(False))
    return (postings
            .groupBy(F.col(LEVEL).alias("experience_level"), remote.alias("remote"))
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.count(SALARY).alias("salaried"),
                 round_money(F.avg(SALARY)).alias("avg_salary")))


def monthly_salary_by_experience(postings: DataFrame) -> DataFrame:
    """Per (listing month in UTC, experience level): postings and avg_salary."""
    return (postings
            .groupBy(month_key("listed_time").alias("month"), F.col(LEVEL).alias("experience_level"))
            .agg(F.count(F.lit(1)).alias("postings"), F.avg(SALARY).alias("avg_salary")))


def weekly_salary_by_experience(postings: DataFrame) -> DataFrame:
    """Per (Monday of the ISO week of listing in UTC, experience level): postings and avg_salary."""
    week = F.date_trunc("week", epoch_ms_to_utc_date("listed_time")).cast("date")
    return (postings
            .groupBy(week.alias("week"), F.col(LEVEL).alias("experience_level"))
            .agg(F.count(F.lit(1)).alias("postings"), F.avg(SALARY).alias("avg_salary")))


def leaderboard(postings: DataFrame, key: str, key_expr=None, min_rows: int = 20, k: int = 20,
                drop_null_key: bool = False) -> DataFrame:
    """Top-k groups by average salary among groups with at least ``min_rows`` salaried rows.

    Columns: key, rows, avg_salary, median_salary (exact lower median), rank.
    """
    df = postings.select((key_expr if key_expr is not None else F.col(key)).alias(key), SALARY)
    if drop_null_key:
        df = df.where(F.col(key).isNotNull())
    stats = salaried_stats(df, [key]).where(F.col("rows") >= min_rows)
    return top_k(stats, [F.desc("avg_salary"), F.asc(key)], k).select(
        key, "rows", "avg_salary", "median_salary", "rank")


def company_salary_leaderboard(postings: DataFrame, min_rows: int = 20, k: int = 20) -> DataFrame:
    return leaderboard(postings, "company", F.col("company_name"), min_rows, k, drop_null_key=True)


def top_titles_by_salary(postings: DataFrame, min_rows: int = 20, k: int = 20) -> DataFrame:
    """Titles (JVM-trimmed, case kept) ranked by average salary."""
    return leaderboard(postings, "title", jvm_trim("title"), min_rows, k)


def top_locations_by_salary(postings: DataFrame, min_rows: int = 200, k: int = 20) -> DataFrame:
    """Exact locations ranked by average salary."""
    return leaderboard(postings, "location", None, min_rows, k)


def salary_by_work_type(postings: DataFrame) -> DataFrame:
    """Per work type over salaried rows: rows, avg, lower median and max salary;
    largest group first."""
    stats = salaried_stats(postings.select("formatted_work_type", SALARY), ["formatted_work_type"])
    return stats.orderBy(F.desc("rows"), F.asc("formatted_work_type"))


def salary_tiers(postings: DataFrame) -> DataFrame:
    """Every row with its state, work type (blank -> Unknown), salary (NULL -> 0.0) and tier."""
    salary = double_or_zero(SALARY)
    return postings.select(
        "job_id",
        jvm_trim(extract_state("location")).alias("state"),
        salary_tier(salary).alias("tier"),
        default_if_blank("formatted_work_type").alias("work_type"),
        salary.alias("salary"),
    )


def tier_counts_by_state(postings: DataFrame) -> DataFrame:
    """Per (state, tier): postings and share of the state's postings in percent."""
    counts = (postings
              .select(jvm_trim(extract_state("location")).alias("state"),
                      salary_tier(double_or_zero(SALARY)).alias("tier"))
              .groupBy("state", "tier")
              .agg(F.count(F.lit(1)).alias("postings")))
    state_total = F.sum("postings").over(Window.partitionBy("state"))
    return counts.withColumn("share", F.col("postings") / state_total * F.lit(100.0))


def _level_title_pairs(postings: DataFrame) -> DataFrame:
    """Distinct (experience, title) after trimming and defaulting both."""
    return postings.select(
        default_if_blank(LEVEL).alias("experience"),
        default_if_blank("title").alias("title"),
    ).distinct()


def titles_by_experience(postings: DataFrame) -> DataFrame:
    """Per experience level, its distinct titles sorted by code point.

    Titles are deduplicated across the cluster first, so only distinct titles reach the
    per-level list.
    """
    return (_level_title_pairs(postings)
            .groupBy("experience")
            .agg(F.sort_array(F.collect_list("title")).alias("titles")))


def title_summary(postings: DataFrame, n: int = 3, width: int = 25) -> DataFrame:
    """Per level: number of distinct titles, and the first ``n`` (cut to ``width``) joined
    by ' | '. Never builds a level's full title list."""
    pairs = _level_title_pairs(postings)
    counts = pairs.groupBy("experience").agg(F.count(F.lit(1)).alias("n_titles"))
    firsts = (top_k_per_group(pairs, ["experience"], [F.asc("title")], n, "__rn")
              .groupBy("experience")
              .agg(F.sort_array(F.collect_list(F.struct("__rn", "title"))).alias("__firsts")))
    sample = preview_list(F.transform("__firsts", lambda s: s["title"]), n, width)
    return (counts.join(firsts, "experience")
                  .select("experience", "n_titles", sample.alias("sample")))


def salary_records(postings: DataFrame) -> DataFrame:
    """The lenient per-row projection: salary (NULL -> 0.0), trimmed text with defaults."""
    return postings.select(
        "job_id",
        double_or_zero(SALARY).alias("salary"),
        default_if_blank("title").alias("title"),
        extract_state("location").alias("state"),
        default_if_blank(LEVEL).alias("experience"),
        default_if_blank("formatted_work_type").alias("work_type"),
    )


def max_salary_record(postings: DataFrame) -> DataFrame:
    """The row with the greatest salary (NaN highest); ties to the smallest job_id, then
    title, state, experience and work type. No row for empty input."""
    order = [F.desc("salary"), F.asc("job_id"), F.asc("title"), F.asc("state"),
             F.asc("experience"), F.asc("work_type")]
    return top_k(salary_records(postings), order, 1, "__rank").drop("__rank")


def remote_share(postings: DataFrame) -> DataFrame:
    """total rows, remote rows (flag equal to 1.0) and remote percentage, in one pass."""
    agg = postings.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.col("remote_allowed") == F.lit(1.0)).alias("remote"))
    return agg.select("total", "remote", percent_of("remote", "total").alias("pct"))


FIRST_REMOTE_COLUMNS = ["job_id", "title", "company_name", "location", "formatted_work_type",
                        LEVEL, SALARY]


def first_remote_job(postings: DataFrame) -> DataFrame:
    """The remote posting with the smallest job_id (then most views, then most applies),
    as (column, value) text pairs."""
    remote = postings.where(F.col("remote_allowed") == F.lit(1.0))
    first = top_k(remote, [F.asc("job_id"), F.desc_nulls_last("views"), F.desc_nulls_last("applies")],
                  1, "__rank")
    as_text = first.select(*[F.col(c).cast("string").alias(c) for c in FIRST_REMOTE_COLUMNS])
    return as_text.unpivot([], FIRST_REMOTE_COLUMNS, "column", "value")



def outliers_by_pay_period(postings: DataFrame, lo: float = 10000.0, hi: float = 160000.0) -> DataFrame:
    """Per pay period (NULL a group) over salaried rows: salaried, below ``lo``, above
    ``hi`` (NaN counts as above). Salaries given in the wrong unit show up here."""
    s = F.col(SALARY)
    return (postings.where(s.isNotNull())
                    .groupBy("pay_period")
                    .agg(F.count(F.lit(1)).alias("salaried"),
                         F.count_if(s < F.lit(lo)).alias("below"),
                         F.count_if((s > F.lit(hi)) | F.isnan(s)).alias("above")))


def remote_share_by_state(postings: DataFrame) -> DataFrame:
    """Per state: postings, remote postings (flag equal to 1.0) and remote percentage."""
    counts = (with_state(postings)
              .groupBy("state")
              .agg(F.count(F.lit(1)).alias("postings"),
                   F.count_if(F.col("remote_allowed") == F.lit(1.0)).alias("remote")))
    return counts.withColumn("pct", percent_of("remote", "postings"))


# Company size buckets by number of postings: (label, smallest size), smallest first.
COMPANY_SIZE_BUCKETS = [("1", 1), ("2-9", 2), ("10-99", 10), ("100+", 100)]


def salary_by_company_size(postings: DataFrame) -> DataFrame:
    """Average salary by how many postings a company has, bucketed by COMPANY_SIZE_BUCKETS.

    Postings are counted per company (NULL names left out) with a map-side combine, and
    companies are then summed per size bucket: size_bucket, companies, postings, salaried,
    avg_salary (mean of the non-NULL salaries of all postings in the bucket).
    """
    per_company = (postings.where(F.col("company_name").isNotNull())
                           .groupBy("company_name")
                           .agg(F.count(F.lit(1)).alias("postings"),
                                F.count(SALARY).alias("salaried"),
                                F.sum(SALARY).alias("salary_sum")))
    bucket = None
    for label, smallest in reversed(COMPANY_SIZE_BUCKETS):
        bucket = (F.when(F.col("postings") >= smallest, F.lit(label)) if bucket is None
                  else bucket.when(F.col("postings") >= smallest, F.lit(label)))
    return (per_company.groupBy(bucket.alias("size_bucket"))
                       .agg(F.count(F.lit(1)).alias("companies"),
                            F.sum("postings").alias("postings"),
                            F.sum("salaried").alias("salaried"),
                            (F.sum("salary_sum") / F.sum("salaried")).alias("avg_salary")))
