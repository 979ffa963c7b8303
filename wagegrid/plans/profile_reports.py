"""Named data-quality checks and profile reports over the raw postings table.

``profile_postings`` runs the whole profile; the other jobs are its sections, usable on
their own. ``*_SQL`` constants restate results in SQL over a ``postings`` view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators import profile, salary
from wagegrid.plans.postings_reports import MONTH_SQL, jvm_trim_sql
from wagegrid.sources.tables import POSTINGS_COLUMNS, POSTINGS_SCHEMA, read_postings


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and sorted column names of the raw postings."""
    return profile.table_overview(read_postings(spark, data_dir))


TABLE_OVERVIEW_SQL = f"""
SELECT count(*) AS rows, CAST({len(POSTINGS_COLUMNS)} AS INTEGER) AS n_columns,
       {'[' + ', '.join(f"'{c}'" for c in sorted(POSTINGS_COLUMNS)) + ']'} AS names
FROM postings
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of the raw postings with each column's non-NULL count."""
    return profile.column_profile(read_postings(spark, data_dir))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column, CAST({i + 1} AS INTEGER) AS position, '{f.dataType.simpleString()}' AS type, "
    f"true AS nullable, count({f.name}) AS non_null FROM postings"
    for i, f in enumerate(POSTINGS_SCHEMA.fields)
)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage of every column (NULL only)."""
    return profile.missing_values(read_postings(spark, data_dir), blank_is_missing=False)


MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"coalesce(count(*) FILTER (WHERE {c} IS NULL) * 100.0 / nullif(count(*), 0), 0.0) AS pct FROM postings"
    for c in POSTINGS_COLUMNS
)


def duplicate_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct job ids, rows repeating one, and exact whole-row copies."""
    return profile.duplicate_keys(read_postings(spark, data_dir), "job_id")


DUPLICATE_JOB_IDS_SQL = """
SELECT count(*) AS rows, count(DISTINCT job_id) AS distinct_keys,
       count(*) - count(DISTINCT job_id) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS exact_copies
FROM postings
"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent values of the categorical columns, NULL counted as a value."""
    return profile.top_values(read_postings(spark, data_dir))


def _top_values_sql(columns: dict[str, int]) -> str:
    parts = []
    for c, k in columns.items():
        parts.append(f"""
SELECT * FROM (
  SELECT '{c}' AS column,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS VARCHAR) ASC NULLS FIRST) AS INTEGER) AS rank,
         CAST({c} AS VARCHAR) AS value, count(*) AS count
  FROM postings GROUP BY {c}
) WHERE rank <= {k}""")
    return "\nUNION ALL\n".join(parts)


TOP_VALUES_SQL = _top_values_sql(profile.TOP_VALUE_COLUMNS)


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most common locations, companies and titles."""
    return profile.top_entities(read_postings(spark, data_dir), profile.ENTITY_COLUMNS, k=20)


TOP_ENTITIES_SQL = _top_values_sql({c: 20 for c in profile.ENTITY_COLUMNS})


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the salary and engagement columns."""
    return profile.numeric_summary(read_postings(spark, data_dir))


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM postings"
    for c in profile.NUMERIC_COLUMNS
)


def salary_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose minimum salary exceeds the maximum."""
    return profile.range_violations(read_postings(spark, data_dir))


SALARY_RANGE_VIOLATIONS_SQL = "SELECT count(*) FILTER (WHERE min_salary > max_salary) AS violations FROM postings"


def pay_periods_with_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay periods of the postings that carry an annual salary."""
    return profile.counts_where_present(read_postings(spark, data_dir), "pay_period", "normalized_salary")


PAY_PERIODS_WITH_SALARY_SQL = """
SELECT pay_period, count(*) AS count FROM postings WHERE normalized_salary IS NOT NULL GROUP BY 1
"""


def view_apply_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank 50th, 90th and 99th percentiles of views and applies."""
    return profile.percentiles(read_postings(spark, data_dir), profile.ENGAGEMENT_COLUMNS, profile.PERCENTILE_PROBS)


def _percentile_sql(columns, probs) -> str:
    parts = []
    for c in columns:
        for p in probs:
            parts.append(f"""
SELECT '{c}' AS column, {p} AS prob, (
  SELECT min(v) FROM (
    SELECT v, sum(n) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(n) OVER () AS total
    FROM (SELECT {c} AS v, count(*) AS n FROM postings WHERE {c} IS NOT NULL GROUP BY 1)
  ) WHERE cum >= CAST({p} AS DECIMAL(10, 4)) * total
) AS value""")
    return "\nUNION ALL\n".join(parts)


VIEW_APPLY_PERCENTILES_SQL = _percentile_sql(profile.ENGAGEMENT_COLUMNS, profile.PERCENTILE_PROBS)


def posts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per calendar month of listing (UTC)."""
    return profile.posts_by_month(read_postings(spark, data_dir))


POSTS_BY_MONTH_SQL = f"SELECT {MONTH_SQL} AS listed_month, count(*) AS count FROM postings GROUP BY 1 ORDER BY 1"


def remote_flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full distribution of the remote flag, NULL included."""
    return profile.flag_distribution(read_postings(spark, data_dir), "remote_allowed")


REMOTE_FLAG_DISTRIBUTION_SQL = "SELECT remote_allowed, count(*) AS count FROM postings GROUP BY 1"


def skills_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often skills text is present and how long it is."""
    return profile.text_length_stats(read_postings(spark, data_dir), "skills_desc")


SKILLS_TEXT_STATS_SQL = """
SELECT count(skills_desc) AS non_null, avg(length(skills_desc)) AS avg_length,
       CAST(max(length(skills_desc)) AS INTEGER) AS max_length
FROM postings
"""


def top_skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty most frequent skill phrases."""
    return profile.top_tokens(read_postings(spark, data_dir), "skills_desc", k=30)


TOP_SKILL_TOKENS_SQL = f"""
WITH t AS (
  SELECT {jvm_trim_sql('tok')} AS skill_token
  FROM (SELECT unnest(string_split(lower(skills_desc), ',')) AS tok FROM postings WHERE skills_desc IS NOT NULL)
), c AS (SELECT skill_token, count(*) AS count FROM t WHERE skill_token <> '' GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, skill_token) AS INTEGER) AS rank, skill_token, count FROM c
) WHERE rank <= 30
"""


def preview_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of chosen columns, smallest job ids first, one row per job id."""
    return profile.preview_rows(read_postings(spark, data_dir), "job_id", profile.PREVIEW_COLUMNS, n=10)


def check_work_type_twin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose work_type is not the upper-case twin of formatted_work_type."""
    return profile.work_type_twin_mismatches(read_postings(spark, data_dir))


CHECK_WORK_TYPE_TWIN_SQL = """
SELECT job_id, formatted_work_type, work_type FROM postings
WHERE work_type IS DISTINCT FROM upper(replace(formatted_work_type, '-', '_'))
"""


def check_normalized_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose stored annual salary disagrees with pay range times period factor."""
    return profile.salary_mismatches(read_postings(spark, data_dir))


CHECK_NORMALIZED_SALARY_SQL = """
WITH e AS (
  SELECT job_id, pay_period, normalized_salary,
         CASE WHEN min_salary IS NOT NULL AND max_salary IS NOT NULL THEN (min_salary + max_salary) / 2.0
              ELSE med_salary END
         * CASE pay_period WHEN 'YEARLY' THEN 1.0 WHEN 'MONTHLY' THEN 12.0 WHEN 'BIWEEKLY' THEN 26.0
                           WHEN 'WEEKLY' THEN 52.0 WHEN 'HOURLY' THEN 2080.0 END AS expected
  FROM postings
)
SELECT * FROM e
WHERE (normalized_salary IS NOT NULL AND expected IS NULL)
   OR (expected IS NOT NULL AND (normalized_salary IS NULL
                                 OR abs(normalized_salary - expected) > 0.01 * abs(expected)))
"""


def approx_salary_median_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median salary per work type (rank error within 1% of the group)."""
    return profile.approx_median_by(read_postings(spark, data_dir), "formatted_work_type", "normalized_salary")


def approx_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of views and applies."""
    return profile.approx_percentiles(read_postings(spark, data_dir))


def approx_distinct_titles_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct titles per experience level."""
    return profile.approx_distinct_by(read_postings(spark, data_dir), "formatted_experience_level", "title")


def profile_sections(postings: DataFrame) -> dict[str, DataFrame]:
    """The profile sections that need their own pass, by name. The single-row measures and
    the value frequencies come from ``profile.scalar_profile`` and
    ``profile.frequency_profile``, one pass each."""
    return {
        "duplicate_keys": profile.duplicate_keys(postings, "job_id"),
        "duplicate_company_names": profile.duplicate_keys(postings.select("company_name"), "company_name"),
        "sample_rows": profile.preview_rows(postings),
        "salary_by_work_type": salary.salary_by_work_type(postings),
        "top_locations_by_salary": salary.top_locations_by_salary(postings, min_rows=200, k=20),
        "percentiles": profile.percentiles(postings),
    }


def profile_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole data-quality profile as one long table: section, item, metric, value.

    ``item`` names the row within a section (a column name, a value, a month, a rank),
    ``metric`` the measure; values are text. The table is read in seven passes: one for all
    single-row measures, one for all value frequencies, and one per remaining section.
    """
    postings = read_postings(spark, data_dir)
    frames = [profile.scalar_profile(postings), profile.frequency_profile(postings)]
    for section, df in profile_sections(postings).items():
        frames.append(_flatten_section(section, df))
    return reduce(DataFrame.unionByName, frames)


# Per section, the columns that identify a row; the remaining columns become metrics.
_SECTION_ITEM_COLUMNS = {
    "schema": ["column"],
    "missing_values": ["column"],
    "sample_rows": ["job_id"],
    "top_locations_by_salary": ["rank"],
    "top_values": ["column", "rank"],
    "top_entities": ["column", "rank"],
    "numeric_summary": ["column"],
    "pay_periods_with_salary": ["pay_period"],
    "salary_by_work_type": ["formatted_work_type"],
    "percentiles": ["column", "prob"],
    "posts_by_month": ["listed_month"],
    "remote_flag": ["remote_allowed"],
    "skill_tokens": ["rank"],
}


def _flatten_section(section: str, df: DataFrame) -> DataFrame:
    item_cols = _SECTION_ITEM_COLUMNS.get(section, [])
    if item_cols:
        item = F.concat_ws(" / ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in item_cols])
    else:
        item = F.lit("")
    metrics = [c for c in df.columns if c not in item_cols]
    as_text = df.select(item.alias("item"), *[F.to_json(F.struct(F.col(c))).alias(c) if
                                               dict(df.dtypes)[c].startswith("array") else
                                               F.col(c).cast("string").alias(c) for c in metrics])
    long = as_text.unpivot(["item"], metrics, "metric", "value")
    return long.select(F.lit(section).alias("section"), "item", "metric", "value")
