"""Named salary reports over the raw postings table.

Every job takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over a view named
``postings``; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagegrid.operators import listings, salary
from wagegrid.sources.tables import read_postings

# Shared SQL fragments (DuckDB dialect): the state key and the JVM-style trim.
_STATE_EXPR = ("trim(CASE WHEN strpos(location, ',') > 0 THEN split_part(location, ',', 2) "
               "ELSE location END, ' ')")


def jvm_trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def avg_salary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average annual salary per state over postings that state a salary."""
    return salary.avg_salary_by_state(read_postings(spark, data_dir))


AVG_SALARY_BY_STATE_SQL = f"""
SELECT {_STATE_EXPR} AS state, count(*) AS postings, count(normalized_salary) AS salaried,
       avg(normalized_salary) AS avg_salary
FROM postings GROUP BY 1
"""


def rank_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by average annual salary, highest first."""
    return salary.rank_states(read_postings(spark, data_dir))


RANK_STATES_SQL = f"""
WITH s AS (SELECT {_STATE_EXPR} AS state, avg(normalized_salary) AS avg_salary FROM postings GROUP BY 1)
SELECT state, avg_salary,
       CAST(row_number() OVER (ORDER BY avg_salary DESC, state ASC) AS INTEGER) AS rank
FROM s WHERE avg_salary IS NOT NULL
"""


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the highest average annual salary."""
    return salary.top_states(read_postings(spark, data_dir), k=10)


TOP_STATES_SQL = f"SELECT * FROM ({RANK_STATES_SQL}) WHERE rank <= 10"


def avg_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary and posting count per experience level, levels with > 100 postings."""
    return salary.avg_salary_by_experience(read_postings(spark, data_dir), min_count=100)


AVG_SALARY_BY_EXPERIENCE_SQL = """
SELECT formatted_experience_level AS experience_level, round(avg(normalized_salary), 2) AS avg_salary,
       count(*) AS job_count
FROM postings GROUP BY 1 HAVING count(*) > 100
ORDER BY avg_salary DESC NULLS LAST, experience_level
"""


def salary_by_level_and_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary and counts per experience level and work type."""
    return salary.salary_by_level_and_work_type(read_postings(spark, data_dir))


SALARY_BY_LEVEL_AND_WORK_TYPE_SQL = """
SELECT formatted_experience_level AS experience_level, formatted_work_type AS work_type,
       count(*) AS postings, count(normalized_salary) AS salaried,
       avg(normalized_salary) AS avg_salary, max(normalized_salary) AS max_salary
FROM postings GROUP BY 1, 2
"""


def remote_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary of remote versus on-site postings per experience level."""
    return salary.remote_salary_by_experience(read_postings(spark, data_dir))


REMOTE_SALARY_BY_EXPERIENCE_SQL = """
SELECT formatted_experience_level AS experience_level, coalesce(remote_allowed = 1.0, false) AS remote,
       count(*) AS job_count, count(normalized_salary) AS salaried,
       round(avg(normalized_salary), 2) AS avg_salary
FROM postings GROUP BY 1, 2
"""


def company_salary_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with the highest average salary among those with >= 20 salaried postings."""
    return salary.company_salary_leaderboard(read_postings(spark, data_dir), min_rows=20, k=20)


def _leaderboard_sql(key_expr: str, key: str, min_rows: int, k: int, where: str = "") -> str:
    return f"""
WITH v AS (
  SELECT {key_expr} AS {key}, normalized_salary AS s FROM postings
  WHERE normalized_salary IS NOT NULL {where}
), c AS (
  SELECT {key}, s, count(*) AS n FROM v GROUP BY {key}, s
), r AS (
  SELECT {key}, s, n,
         sum(n) OVER (PARTITION BY {key} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY {key}) AS total
  FROM c
), g AS (
  SELECT {key}, sum(n) AS rows, sum(s * n) / sum(n) AS avg_salary,
         min(CASE WHEN 2 * cum >= total THEN s END) AS median_salary
  FROM r GROUP BY {key}
  HAVING sum(n) >= {min_rows}
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY avg_salary DESC, {key} ASC) AS INTEGER) AS rank FROM g
)
SELECT * FROM ranked WHERE rank <= {k}
"""


COMPANY_SALARY_LEADERBOARD_SQL = _leaderboard_sql("company_name", "company", 20, 20,
                                                  "AND company_name IS NOT NULL")


def top_titles_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with the highest average salary among those with >= 20 salaried postings."""
    return salary.top_titles_by_salary(read_postings(spark, data_dir), min_rows=20, k=20)


TOP_TITLES_BY_SALARY_SQL = _leaderboard_sql(jvm_trim_sql("title"), "title", 20, 20)


def top_locations_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with the highest average salary among those with >= 200 salaried postings."""
    return salary.top_locations_by_salary(read_postings(spark, data_dir), min_rows=200, k=20)


TOP_LOCATIONS_BY_SALARY_SQL = _leaderboard_sql("location", "location", 200, 20)


def monthly_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and average salary per listing month and experience level."""
    return salary.monthly_salary_by_experience(read_postings(spark, data_dir))


MONTH_SQL = "strftime(epoch_ms(CAST(floor(listed_time) AS BIGINT)), '%Y-%m')"

MONTHLY_SALARY_BY_EXPERIENCE_SQL = f"""
SELECT {MONTH_SQL} AS month, formatted_experience_level AS experience_level,
       count(*) AS postings, avg(normalized_salary) AS avg_salary
FROM postings GROUP BY 1, 2
"""


def weekly_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and average salary per week of listing and experience level."""
    return salary.weekly_salary_by_experience(read_postings(spark, data_dir))


WEEKLY_SALARY_BY_EXPERIENCE_SQL = """
SELECT CAST(date_trunc('week', epoch_ms(CAST(floor(listed_time) AS BIGINT))) AS DATE) AS week,
       formatted_experience_level AS experience_level,
       count(*) AS postings, avg(normalized_salary) AS avg_salary
FROM postings GROUP BY 1, 2
"""


def salary_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean, lower median and maximum salary per work type over salaried postings."""
    return salary.salary_by_work_type(read_postings(spark, data_dir))


SALARY_BY_WORK_TYPE_SQL = """
WITH c AS (
  SELECT formatted_work_type, normalized_salary AS s, count(*) AS n FROM postings
  WHERE normalized_salary IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY formatted_work_type ORDER BY s
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
            sum(n) OVER (PARTITION BY formatted_work_type) AS total
  FROM c
)
SELECT formatted_work_type, sum(n) AS rows, sum(s * n) / sum(n) AS avg_salary,
       min(CASE WHEN 2 * cum >= total THEN s END) AS median_salary, max(s) AS max_salary
FROM r GROUP BY 1 ORDER BY rows DESC, formatted_work_type
"""


def salary_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting labelled Low / Mid / High by annual salary, with state and work type."""
    return salary.salary_tiers(read_postings(spark, data_dir))


def _tier_sql(salary_expr: str) -> str:
    return (f"CASE WHEN {salary_expr} < 60000 THEN 'Low' WHEN {salary_expr} < 100000 THEN 'Mid' "
            f"ELSE 'High' END")


SALARY_TIERS_SQL = f"""
SELECT job_id, {_STATE_EXPR} AS state, {_tier_sql('coalesce(normalized_salary, 0.0)')} AS tier,
       coalesce(nullif({jvm_trim_sql('formatted_work_type')}, ''), 'Unknown') AS work_type,
       coalesce(normalized_salary, 0.0) AS salary
FROM postings
"""


def tier_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per state and salary tier, with each tier's share of the state."""
    return salary.tier_counts_by_state(read_postings(spark, data_dir))


TIER_COUNTS_BY_STATE_SQL = f"""
WITH t AS (
  SELECT {_STATE_EXPR} AS state, {_tier_sql('coalesce(normalized_salary, 0.0)')} AS tier FROM postings
), c AS (SELECT state, tier, count(*) AS postings FROM t GROUP BY 1, 2)
SELECT state, tier, postings, postings / sum(postings) OVER (PARTITION BY state) * 100.0 AS share FROM c
"""


def titles_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct titles of each experience level, sorted."""
    return salary.titles_by_experience(read_postings(spark, data_dir))


_LEVEL_TITLE_SQL = f"""
SELECT DISTINCT coalesce(nullif({jvm_trim_sql('formatted_experience_level')}, ''), 'Unknown') AS experience,
       coalesce(nullif({jvm_trim_sql('title')}, ''), 'Unknown') AS title
FROM postings
"""

TITLES_BY_EXPERIENCE_SQL = f"""
SELECT experience, list(title ORDER BY title) AS titles FROM ({_LEVEL_TITLE_SQL}) GROUP BY 1
"""


def title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experience level, the number of distinct titles and a preview of the first three."""
    return salary.title_summary(read_postings(spark, data_dir))


TITLE_SUMMARY_SQL = f"""
WITH p AS ({_LEVEL_TITLE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY experience ORDER BY title) AS rn FROM p)
SELECT experience, count(*) AS n_titles,
       string_agg(CASE WHEN rn <= 3 THEN substring(title, 1, 25) END, ' | ' ORDER BY rn) AS sample
FROM r GROUP BY 1
"""


def max_salary_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting with the highest annual salary."""
    return salary.max_salary_record(read_postings(spark, data_dir))


MAX_SALARY_RECORD_SQL = f"""
SELECT job_id, coalesce(normalized_salary, 0.0) AS salary,
       coalesce(nullif({jvm_trim_sql('title')}, ''), 'Unknown') AS title,
       {_STATE_EXPR} AS state,
       coalesce(nullif({jvm_trim_sql('formatted_experience_level')}, ''), 'Unknown') AS experience,
       coalesce(nullif({jvm_trim_sql('formatted_work_type')}, ''), 'Unknown') AS work_type
FROM postings
ORDER BY salary DESC, job_id, title, state, experience,
         work_type
LIMIT 1
"""


def remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """All postings, remote postings and the remote percentage."""
    return salary.remote_share(read_postings(spark, data_dir))


REMOTE_SHARE_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE remote_allowed = 1.0) AS remote,
       coalesce(count(*) FILTER (WHERE remote_allowed = 1.0) * 100.0 / nullif(count(*), 0), 0.0) AS pct
FROM postings
"""


def first_remote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first remote posting as (column, value) pairs, to check the remote filter."""
    return salary.first_remote_job(read_postings(spark, data_dir))


def outliers_by_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaried postings per pay period with how many fall below 10,000 or above 160,000."""
    return salary.outliers_by_pay_period(read_postings(spark, data_dir), 10000.0, 160000.0)


OUTLIERS_BY_PAY_PERIOD_SQL = """
SELECT pay_period, count(*) AS salaried,
       count(*) FILTER (WHERE normalized_salary < 10000) AS below,
       count(*) FILTER (WHERE normalized_salary > 160000 OR isnan(normalized_salary)) AS above
FROM postings WHERE normalized_salary IS NOT NULL GROUP BY 1
"""


def remote_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, remote postings and remote percentage per state."""
    return salary.remote_share_by_state(read_postings(spark, data_dir))


REMOTE_SHARE_BY_STATE_SQL = f"""
SELECT {_STATE_EXPR} AS state, count(*) AS postings, count(*) FILTER (WHERE remote_allowed = 1.0) AS remote,
       count(*) FILTER (WHERE remote_allowed = 1.0) * 100.0 / count(*) AS pct
FROM postings GROUP BY 1
"""


def days_open_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long postings stay open, per work type: mean, lower median and maximum days."""
    return listings.days_open_by_work_type(read_postings(spark, data_dir))


DAYS_OPEN_BY_WORK_TYPE_SQL = """
WITH d AS (SELECT formatted_work_type, (expiry - listed_time) / 86400000.0 AS v FROM postings
           WHERE expiry IS NOT NULL AND listed_time IS NOT NULL),
c AS (SELECT formatted_work_type, v, count(*) AS n FROM d GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY formatted_work_type ORDER BY v
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                sum(n) OVER (PARTITION BY formatted_work_type) AS total FROM c)
SELECT formatted_work_type, sum(n) AS postings, sum(v * n) / sum(n) AS avg_days_open,
       min(CASE WHEN 2 * cum >= total THEN v END) AS median_days_open, max(v) AS max_days_open
FROM r GROUP BY 1
"""


def repost_lag_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: postings, reposts and the mean days between first and current listing."""
    return listings.repost_lag_by_company(read_postings(spark, data_dir))


REPOST_LAG_BY_COMPANY_SQL = """
SELECT company_name AS company, count(*) AS postings,
       count(*) FILTER (WHERE original_listed_time < listed_time) AS reposts,
       avg(CASE WHEN original_listed_time < listed_time
                THEN (listed_time - original_listed_time) / 86400000.0 END) AS avg_repost_days
FROM postings WHERE company_name IS NOT NULL GROUP BY 1
"""


def salary_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary of postings by the size of their company (1, 2-9, 10-99, 100+ postings)."""
    return salary.salary_by_company_size(read_postings(spark, data_dir))


SALARY_BY_COMPANY_SIZE_SQL = """
WITH c AS (
  SELECT company_name, count(*) AS postings, count(normalized_salary) AS salaried,
         sum(normalized_salary) AS salary_sum
  FROM postings WHERE company_name IS NOT NULL GROUP BY 1
)
SELECT CASE WHEN postings >= 100 THEN '100+' WHEN postings >= 10 THEN '10-99'
            WHEN postings >= 2 THEN '2-9' ELSE '1' END AS size_bucket,
       count(*) AS companies, sum(postings) AS postings, sum(salaried) AS salaried,
       sum(salary_sum) / sum(salaried) AS avg_salary
FROM c GROUP BY 1
"""
