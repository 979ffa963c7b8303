"""Named cleaning jobs: raw postings -> cleaned jobs, and the reports built on them.

Jobs that write files put them under the session's output root (see
``wagegrid.session.output_root``) in a folder named after the job, replacing any earlier
run. They return the typed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.operators import prepare, salary
from wagegrid.operators.stats import global_row_number, top_k
from wagegrid.session import output_path, record_counts, shared_dir
from wagegrid.sources.files import write_csv, write_key_amount_lines, write_parquet
from wagegrid.sources.tables import POSTINGS_COLUMNS, POSTINGS_SCHEMA, read_postings

SALARY = "normalized_salary"
LEVEL = "formatted_experience_level"
CLEAN_JOBS_DDL = ("job_id bigint, title string, formatted_work_type string, remote_allowed double, "
                  "formatted_experience_level string, normalized_salary double, salary_source string, "
                  "state string, title_idx_num double, state_idx_num double, formatted_work_type_idx_num double, "
                  "formatted_experience_level_idx_num double, salary_source_idx_num double")
SNAPSHOT_COLUMNS = ["title", "formatted_work_type", "remote_allowed", LEVEL, SALARY, "state",
                    "title_idx_num", "state_idx_num", "formatted_work_type_idx_num",
                    "formatted_experience_level_idx_num"]


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing remote flag -> 0.0 and missing experience level -> 'Unknown', per row."""
    return prepare.fill_defaults(read_postings(spark, data_dir)).select("job_id", "remote_allowed", LEVEL)


FILL_DEFAULTS_SQL = """
SELECT job_id, coalesce(remote_allowed, 0.0) AS remote_allowed,
       coalesce(formatted_experience_level, 'Unknown') AS formatted_experience_level
FROM postings
"""


def extract_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state key of each posting's location."""
    return prepare.add_state(read_postings(spark, data_dir)).select("job_id", "location", "state")


EXTRACT_STATE_SQL = """
SELECT job_id, location,
       trim(CASE WHEN strpos(location, ',') > 0 THEN split_part(location, ',', 2) ELSE location END, ' ') AS state
FROM postings
"""


def drop_salary_outliers(spark: SparkSession, data_dir: str, lo: float = 10000.0,
                         hi: float = 160000.0) -> DataFrame:
    """Postings without a salary or with one inside [lo, hi]; logs how many rows were dropped."""
    postings = read_postings(spark, data_dir)
    counts = postings.agg(F.count_if(~prepare.salary_outlier_condition(lo, hi)).alias("dropped")).first()
    record_counts(spark, "drop_salary_outliers", {"dropped": counts["dropped"]})
    return prepare.drop_salary_outliers(postings, lo, hi)


DROP_SALARY_OUTLIERS_SQL = """
SELECT * FROM postings
WHERE normalized_salary IS NULL OR (normalized_salary >= 10000 AND normalized_salary <= 160000
                                    AND NOT isnan(normalized_salary))
"""


def impute_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing salaries filled with the global lower median, flagged Original / Imputed."""
    return prepare.impute_salary(read_postings(spark, data_dir)).select("job_id", SALARY, "salary_source")


IMPUTE_SALARY_SQL = """
WITH c AS (SELECT normalized_salary AS s, count(*) AS n FROM postings WHERE normalized_salary IS NOT NULL GROUP BY 1),
r AS (SELECT s, sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(n) OVER () AS total FROM c),
m AS (SELECT min(s) AS median FROM r WHERE 2 * cum >= total)
SELECT job_id, coalesce(normalized_salary, (SELECT median FROM m)) AS normalized_salary,
       CASE WHEN normalized_salary IS NULL THEN 'Imputed' ELSE 'Original' END AS salary_source
FROM postings
"""


def bucket_rare_titles(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    """Codes 1..top_n for the most common titles, 0 for all rarer ones."""
    return prepare.bucket_rare(read_postings(spark, data_dir).select("job_id", "title"), "title",
                               "title_code", top_n).select("job_id", "title", "title_code")


BUCKET_RARE_TITLES_SQL = """
WITH t AS (
  SELECT title, row_number() OVER (ORDER BY count(*) DESC, title) AS code
  FROM postings WHERE title IS NOT NULL GROUP BY title
)
SELECT p.job_id, p.title, CAST(coalesce(t.code, 0) AS DOUBLE) AS title_code
FROM postings p LEFT JOIN (SELECT * FROM t WHERE code <= 50) t ON p.title = t.title
"""


INDEXED_POSTING_COLUMNS = ["formatted_work_type", LEVEL, "location", "pay_period"]


def index_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based frequency codes for four categorical columns."""
    postings = read_postings(spark, data_dir).select("job_id", *INDEXED_POSTING_COLUMNS)
    coded = prepare.index_by_frequency(postings, INDEXED_POSTING_COLUMNS, "_idx")
    return coded.select("job_id", *[f"{c}_idx" for c in INDEXED_POSTING_COLUMNS])


def _index_sql(columns: list[str]) -> str:
    ctes = ",\n".join(
        f"c_{c} AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS code "
        f"FROM postings WHERE {c} IS NOT NULL GROUP BY {c})"
        for c in columns)
    sel = ", ".join(f"c_{c}.code AS {c}_idx" for c in columns)
    joins = " ".join(f"LEFT JOIN c_{c} ON p.{c} = c_{c}.v" for c in columns)
    return f"WITH {ctes}\nSELECT p.job_id, {sel} FROM postings p {joins}"


INDEX_BY_FREQUENCY_SQL = _index_sql(INDEXED_POSTING_COLUMNS)


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per job_id, written as a parquet table (a rerun replaces it)."""
    current = prepare.dedupe_latest(read_postings(spark, data_dir))
    path = write_parquet(current, output_path(spark, "dedupe_postings"))
    return spark.read.schema(POSTINGS_SCHEMA).parquet(path)


def listing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch-millisecond time columns as timestamps, and days open."""
    return prepare.listing_timestamps(read_postings(spark, data_dir))


def _epoch_ts_sql(col: str) -> str:
    return (f"CASE WHEN isfinite({col}) AND {col} BETWEEN -62135596800000 AND 253402300799999 "
            f"THEN make_timestamp(CAST(trunc({col}) AS BIGINT) * 1000) END")


LISTING_TIMESTAMPS_SQL = f"""
SELECT job_id, {_epoch_ts_sql('listed_time')} AS listed_ts,
       {_epoch_ts_sql('original_listed_time')} AS original_listed_ts,
       {_epoch_ts_sql('expiry')} AS expiry_ts, {_epoch_ts_sql('closed_time')} AS closed_ts,
       (expiry - listed_time) / 86400000.0 AS days_open
FROM postings
"""

# Rows tied on the four ordering columns may return any of them; ordering the remaining
# columns the same way as the job does makes the restatement pick the same row.
_DEDUPE_ORDER = prepare.CURRENCY_ORDER + [c for c in POSTINGS_COLUMNS
                                          if c != "job_id" and c not in prepare.CURRENCY_ORDER]
DEDUPE_POSTINGS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id
                               ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in _DEDUPE_ORDER)}) AS rn
  FROM postings)
WHERE rn = 1
"""


def cleaned_rows(spark: SparkSession, data_dir: str, lo: float = 10000.0, hi: float = 160000.0,
                 report: bool = False) -> DataFrame:
    """Deduplicated, outlier-free, imputed and defaulted rows.

    The deduplicated rows are checkpointed to the shared folder, so the median, the row
    counts, the code tables and the final join all start from them without repeating the
    deduplication. The median is one number and enters the plan as a literal. With
    ``report`` the kept, dropped and imputed counts are logged (one pass).
    """
    shared_dir(spark)
    current = prepare.current_rows(read_postings(spark, data_dir)).checkpoint(eager=True)
    kept = prepare.drop_salary_outliers(current, lo, hi)
    median = prepare.salary_median(kept).first()["median"]
    if report:
        keep = prepare.salary_outlier_condition(lo, hi)
        counts = current.agg(F.count_if(keep).alias("kept"), F.count_if(~keep).alias("dropped"),
                             F.count_if(keep & F.col(SALARY).isNull()).alias("imputed")).first()
        record_counts(spark, "prepare_jobs", {"kept": counts["kept"], "dropped": counts["dropped"],
                                              "imputed": counts["imputed"], "median": median})
    return prepare.clean_rows(None, lo, hi, current=current, median=median)


def build_jobs(spark: SparkSession, data_dir: str, lo: float = 10000.0, hi: float = 160000.0,
               top_n: int = 50, report: bool = False) -> DataFrame:
    """The cleaned jobs table (job_id plus the 12 cleaned columns), not yet written."""
    return prepare.assign_codes(cleaned_rows(spark, data_dir, lo, hi, report), top_n)


def prepare_jobs(spark: SparkSession, data_dir: str, lo: float = 10000.0, hi: float = 160000.0,
                 top_n: int = 50) -> DataFrame:
    """Clean, impute and index raw postings, write the jobs table as CSV with a header.

    Logs the kept, dropped and imputed row counts. The CSV is written from a typed copy of the
    table, which is returned: read back from CSV, an empty title would be a missing one.
    """
    jobs = build_jobs(spark, data_dir, lo, hi, top_n, report=True)
    schema = T.StructType.fromDDL(CLEAN_JOBS_DDL)
    typed = jobs.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))
    table = spark.read.parquet(write_parquet(typed, output_path(spark, "prepare_jobs", "jobs_table")))
    write_csv(table, output_path(spark, "prepare_jobs", "jobs_csv"), header=True)
    return table


def jobs_snapshot_csv(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 cleaned jobs with the smallest job_id, written as one fully quoted CSV file."""
    jobs = build_jobs(spark, data_dir)
    first = top_k(jobs, [F.asc("job_id")], n, "__rank")
    ordered = first.repartition(1).sortWithinPartitions("__rank")
    write_csv(ordered.select(*SNAPSHOT_COLUMNS), output_path(spark, "jobs_snapshot_csv"), header=True,
              quote_all=True, single_file=True)
    return first.orderBy("__rank").select("job_id", *SNAPSHOT_COLUMNS)


def prepared_experience_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: clean and impute, then average salary per experience level for
    levels with more than 100 jobs, highest average first."""
    clean = cleaned_rows(spark, data_dir)
    return salary.avg_salary_by_experience(clean, min_count=100)


def prepared_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and impute, rank states by average salary (imputed included), and write the
    ranked ``state,avg`` lines, highest first."""
    clean = cleaned_rows(spark, data_dir)
    per_state = clean.groupBy("state").agg(F.avg(SALARY).alias("avg_salary"),
                                           F.count(F.lit(1)).alias("jobs"))
    ranked = global_row_number(per_state, [F.desc("avg_salary"), F.asc("state")], "rank",
                               bucket_by="avg_salary", descending=True)
    path = output_path(spark, "prepared_state_ranking")
    path = write_parquet(ranked.select("state", "avg_salary", "jobs", "rank"), path + "/table")
    table = spark.read.parquet(path)
    write_key_amount_lines(table, "state", "avg_salary", output_path(spark, "prepared_state_ranking", "ranked"),
                           rank_col="rank")
    return table


_CLEAN_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY listed_time DESC NULLS LAST, views DESC NULLS LAST,
                                 applies DESC NULLS LAST, closed_time DESC NULLS LAST) AS rn
    FROM postings) WHERE rn = 1
), k AS (
  SELECT * FROM d WHERE normalized_salary IS NULL
     OR (normalized_salary >= 10000 AND normalized_salary <= 160000 AND NOT isnan(normalized_salary))
), c AS (SELECT normalized_salary AS s, count(*) AS n FROM k WHERE normalized_salary IS NOT NULL GROUP BY 1),
r AS (SELECT s, sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(n) OVER () AS total FROM c),
m AS (SELECT min(s) AS median FROM r WHERE 2 * cum >= total),
clean AS (
  SELECT job_id, title, formatted_work_type, coalesce(remote_allowed, 0.0) AS remote_allowed,
         coalesce(formatted_experience_level, 'Unknown') AS formatted_experience_level,
         coalesce(normalized_salary, (SELECT median FROM m)) AS normalized_salary,
         CASE WHEN normalized_salary IS NULL THEN 'Imputed' ELSE 'Original' END AS salary_source,
         trim(CASE WHEN strpos(location, ',') > 0 THEN split_part(location, ',', 2) ELSE location END, ' ') AS state
  FROM k
)"""

PREPARED_EXPERIENCE_SALARY_SQL = _CLEAN_SQL + """
SELECT formatted_experience_level AS experience_level, round(avg(normalized_salary), 2) AS avg_salary,
       count(*) AS job_count
FROM clean GROUP BY 1 HAVING count(*) > 100 ORDER BY avg_salary DESC NULLS LAST, experience_level
"""

PREPARED_STATE_RANKING_SQL = _CLEAN_SQL + """
, s AS (SELECT state, avg(normalized_salary) AS avg_salary, count(*) AS jobs FROM clean GROUP BY 1)
SELECT state, avg_salary, jobs, CAST(row_number() OVER (ORDER BY avg_salary DESC, state) AS INTEGER) AS rank FROM s
"""


def _codes_sql(column: str) -> str:
    return (f"(SELECT {column} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS DOUBLE) "
            f"AS code FROM clean WHERE {column} IS NOT NULL GROUP BY {column})")


PREPARE_JOBS_SQL = _CLEAN_SQL + f"""
, t AS (SELECT title, row_number() OVER (ORDER BY count(*) DESC, title) AS code
        FROM clean WHERE title IS NOT NULL GROUP BY title)
SELECT clean.job_id, clean.title, clean.formatted_work_type, clean.remote_allowed,
       clean.formatted_experience_level, clean.normalized_salary, clean.salary_source, clean.state,
       CAST(coalesce(CASE WHEN t.code <= 50 THEN t.code END, 0) AS DOUBLE) AS title_idx_num,
       cs.code AS state_idx_num, cw.code AS formatted_work_type_idx_num,
       ce.code AS formatted_experience_level_idx_num, cx.code AS salary_source_idx_num
FROM clean
LEFT JOIN t ON clean.title = t.title
LEFT JOIN {_codes_sql('state')} cs ON clean.state = cs.v
LEFT JOIN {_codes_sql('formatted_work_type')} cw ON clean.formatted_work_type = cw.v
LEFT JOIN {_codes_sql('formatted_experience_level')} ce ON clean.formatted_experience_level = ce.v
LEFT JOIN {_codes_sql('salary_source')} cx ON clean.salary_source = cx.v
"""

JOBS_SNAPSHOT_CSV_SQL = f"""
SELECT job_id, {', '.join(SNAPSHOT_COLUMNS)} FROM ({PREPARE_JOBS_SQL}) ORDER BY job_id LIMIT 20
"""
