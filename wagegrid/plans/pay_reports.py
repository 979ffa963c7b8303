"""Named jobs that compare, repair and fill in pay, with their SQL restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagegrid.functions import PAY_PERIOD_FACTORS
from wagegrid.operators import peers, places
from wagegrid.sources.tables import read_postings


def pay_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each posting with a salary pays among those of the same title and experience level."""
    return peers.pay_against_peers(read_postings(spark, data_dir))


# A title without its outer control characters and spaces, in lower case.
_TITLE = r"lower(regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"

PAY_AGAINST_PEERS_SQL = f"""
WITH r AS (SELECT DISTINCT job_id, {_TITLE} AS title, formatted_experience_level AS experience_level,
                  normalized_salary AS salary
           FROM postings WHERE normalized_salary IS NOT NULL AND NOT isnan(normalized_salary)),
c AS (SELECT *, count(*) OVER g AS peers,
             count(*) OVER (PARTITION BY title, experience_level ORDER BY salary) AS cum
      FROM r WINDOW g AS (PARTITION BY title, experience_level))
SELECT job_id, title, experience_level, salary, peers,
       min(CASE WHEN 2 * cum >= peers THEN salary END) OVER (PARTITION BY title, experience_level) AS peer_median,
       cum / peers * 100 AS percentile
FROM c
"""


def repair_salary_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual salaries corrected where they rest on a wrong pay period or factor."""
    return peers.repair_salary_units(read_postings(spark, data_dir))


REPAIR_SALARY_UNITS_SQL = f"""
WITH p AS (
  SELECT job_id, normalized_salary, pay_period, coalesce((min_salary + max_salary) / 2, med_salary) AS pay,
         CASE pay_period {' '.join(f"WHEN '{n}' THEN {f}" for n, f in PAY_PERIOD_FACTORS.items())} END AS factor
  FROM postings WHERE normalized_salary IS NOT NULL
), f AS (
  SELECT *, list_filter([{', '.join(f"{{'name': '{n}', 'annual': pay * {f}}}" for n, f in PAY_PERIOD_FACTORS.items())}],
                        lambda x: x.annual BETWEEN 10000 AND 160000) AS fits FROM p
), s AS (
  SELECT *, CASE WHEN normalized_salary BETWEEN 10000 AND 160000 THEN 'kept'
                 WHEN pay * factor BETWEEN 10000 AND 160000 THEN 'recomputed'
                 WHEN len(fits) = 1 THEN 'corrected' ELSE 'unresolved' END AS status FROM f
)
SELECT job_id, normalized_salary,
       CASE status WHEN 'recomputed' THEN pay * factor WHEN 'corrected' THEN fits[1].annual
                   ELSE normalized_salary END AS salary,
       CASE status WHEN 'corrected' THEN fits[1].name ELSE pay_period END AS period, status
FROM s
"""


def impute_salary_by_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing annual salaries filled from the most similar postings that state one."""
    return peers.impute_salary_by_peers(read_postings(spark, data_dir))


def unify_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The US state code of every location, however its state is written."""
    return places.location_states(read_postings(spark, data_dir))


_STATES = ", ".join(f"('{name.lower()}', '{code}')" for code, full in places.US_STATES.items() for name in (code, full))
_REGION = r"""
  SELECT *, CASE WHEN items[-1] = 'united states' THEN items[-2] ELSE items[-1] END AS region FROM (
    SELECT *, list_filter(list_transform(string_split(lower(location), ','), lambda x: regexp_replace(
      x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '') AS items FROM postings)
"""
UNIFY_STATE_NAMES_SQL = f"""
SELECT location, any_value(code) AS us_state, count(*) AS postings
FROM ({_REGION}) LEFT JOIN (VALUES {_STATES}) AS s(name, code) ON region = name
GROUP BY location
"""


def state_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay between US states for the same jobs, ranked."""
    return peers.state_pay_index(read_postings(spark, data_dir))


STATE_PAY_INDEX_SQL = f"""
WITH r AS (SELECT code AS us_state, {_TITLE} AS job, formatted_experience_level AS level, normalized_salary AS s
           FROM ({_REGION}) JOIN (VALUES {_STATES}) AS s(name, code) ON region = name
           WHERE normalized_salary BETWEEN 10000 AND 160000),
j AS (SELECT *, avg(s) OVER (PARTITION BY job, level) AS usual,
             min(us_state) OVER (PARTITION BY job, level) <> max(us_state) OVER (PARTITION BY job, level) AS several
      FROM r),
t AS (SELECT us_state, count(*) AS postings, avg(s) AS avg_salary, avg(usual) AS expected_salary,
             avg(s) / avg(usual) * 100 AS pay_index FROM j WHERE several GROUP BY 1)
SELECT *, CASE WHEN postings >= 20 THEN
         CAST(row_number() OVER (PARTITION BY postings >= 20 ORDER BY pay_index DESC, us_state) AS INTEGER) END AS rank
FROM t
"""
