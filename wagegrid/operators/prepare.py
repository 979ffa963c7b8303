"""Cleaning, imputation and indexing: raw postings -> the cleaned jobs table.

Each step is a DataFrame -> DataFrame function so it can be chained with
``DataFrame.transform`` and fitted on any subset (for example only training rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.functions import UNKNOWN, epoch_ms_to_timestamp, extract_state
from wagegrid.operators.stats import frequency_codes_by_column, global_nearest_rank, global_row_number, top_k

SALARY = "normalized_salary"
LEVEL = "formatted_experience_level"

# Plausible annual salary bounds (inclusive) and the number of titles that keep a code.
SALARY_BOUNDS = (10000.0, 160000.0)
TOP_TITLES = 50

# Rows repeating a job_id are ordered by these columns (NULLs lowest); the greatest wins.
CURRENCY_ORDER = ["listed_time", "views", "applies", "closed_time"]

# Columns of the cleaned jobs table, in export order.
CLEAN_JOB_COLUMNS = [
    "title",
    "formatted_work_type",
    "remote_allowed",
    LEVEL,
    SALARY,
    "salary_source",
    "state",
    "title_idx_num",
    "state_idx_num",
    "formatted_work_type_idx_num",
    "formatted_experience_level_idx_num",
    "salary_source_idx_num",
]
INDEXED_COLUMNS = ["state", "formatted_work_type", LEVEL, "salary_source"]


def fill_defaults(df: DataFrame, remote_default: float = 0.0, level_default: str = UNKNOWN) -> DataFrame:
    """NULL remote flag -> 0.0, NULL experience level -> 'Unknown'; other values kept."""
    return df.withColumns({
        "remote_allowed": F.coalesce(F.col("remote_allowed"), F.lit(remote_default)),
        LEVEL: F.coalesce(F.col(LEVEL), F.lit(level_default)),
    })


def add_state(df: DataFrame) -> DataFrame:
    return df.withColumn("state", extract_state("location"))


def dedupe_latest(df: DataFrame, key: str = "job_id", order: Sequence[str] = CURRENCY_ORDER) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (NULLs lowest, NaN highest).

    Expressed as ``max(struct(order..., rest...))`` per key, an aggregate that combines
    map-side, so a key repeated across many rows never gathers them in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in df.columns])


def salary_outlier_condition(lo: float, hi: float, salary: str = SALARY):
    """True for rows to keep: no salary, or a salary inside [lo, hi] (NaN is outside)."""
    s = F.col(salary)
    return s.isNull() | ((s >= F.lit(lo)) & (s <= F.lit(hi)) & ~F.isnan(s))


def drop_salary_outliers(df: DataFrame, lo: float = SALARY_BOUNDS[0], hi: float = SALARY_BOUNDS[1],
                         salary: str = SALARY) -> DataFrame:
    return df.where(salary_outlier_condition(lo, hi, salary))


def salary_median(df: DataFrame, salary: str = SALARY) -> DataFrame:
    """One row, ``median``: lower median of the non-NULL salaries (NULL when none)."""
    return global_nearest_rank(df.select(salary), salary, [0.5], ["median"])


def impute_salary(df: DataFrame, median: float | None = None, salary: str = SALARY) -> DataFrame:
    """Flag salary_source ('Original' / 'Imputed') and fill NULL salaries with one constant.

    ``median`` defaults to the lower median of ``df`` itself, computed first (one small
    job) and then written into the plan as a literal. Passing one fitted elsewhere
    (training rows) avoids leakage.
    """
    if median is None:
        median = salary_median(df, salary).first()["median"]
    return df.withColumns({
        "salary_source": F.when(F.col(salary).isNull(), F.lit("Imputed")).otherwise(F.lit("Original")),
        salary: F.coalesce(F.col(salary), F.lit(median).cast("double")),
    })


def bucket_rare(df: DataFrame, column: str = "title", code_col: str = "title_idx_num",
                top_n: int | None = TOP_TITLES, min_count: int | None = None) -> DataFrame:
    """Codes 1, 2, ... for frequent values (by count, ties by value), 0 for all others.

    ``top_n`` keeps the most frequent values; ``min_count`` keeps values seen at least that
    often; with both, a value must pass both. NULL values always get 0. With ``top_n`` the
    code table has at most ``top_n`` rows and is broadcast; without it the table can be
    large and is ranked over value buckets and joined by a regular (adaptive) join.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__count"))
    if min_count is not None:
        counts = counts.where(F.col("__count") >= F.lit(min_count))
    order = [F.desc("__count"), F.asc(column)]
    if top_n is not None:
        codes = F.broadcast(top_k(counts, order, top_n, "__code")
                            .select(column, F.col("__code").cast("double").alias(code_col)))
    else:
        codes = (global_row_number(counts, order, "__code", bucket_by="__count", descending=True)
                 .select(column, F.col("__code").cast("double").alias(code_col)))
    return (df.join(codes, column, "left")
              .withColumn(code_col, F.coalesce(F.col(code_col), F.lit(0.0))))


def index_by_frequency(df: DataFrame, columns: Sequence[str], suffix: str = "_idx") -> DataFrame:
    """Add ``<column><suffix>``: 0.0 for the most frequent value, ties by value; NULL stays
    NULL. All columns are counted and coded in one pass; each column's code table has one
    row per distinct value, and adaptive execution broadcasts it when its measured size is
    small, keeping a shuffle join otherwise."""
    codes = frequency_codes_by_column(df, columns)
    out = df
    for c in columns:
        table = codes.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"{c}{suffix}"))
        out = (out.join(table, F.col(c).cast("string") == F.col(f"__v_{c}"), "left")
                  .drop(f"__v_{c}"))
    return out


def listing_timestamps(df: DataFrame) -> DataFrame:
    """job_id, the four epoch-millisecond columns as timestamps, and days_open."""
    return df.select(
        "job_id",
        epoch_ms_to_timestamp("listed_time").alias("listed_ts"),
        epoch_ms_to_timestamp("original_listed_time").alias("original_listed_ts"),
        epoch_ms_to_timestamp("expiry").alias("expiry_ts"),
        epoch_ms_to_timestamp("closed_time").alias("closed_ts"),
        ((F.col("expiry") - F.col("listed_time")) / F.lit(86400000.0)).alias("days_open"),
    )


def current_rows(postings: DataFrame) -> DataFrame:
    """The latest row per job_id, only the columns the cleaned table needs."""
    return dedupe_latest(postings.select("job_id", "title", "formatted_work_type", "remote_allowed", LEVEL,
                                         SALARY, "location", *CURRENCY_ORDER))


def clean_rows(postings: DataFrame, lo: float = SALARY_BOUNDS[0], hi: float = SALARY_BOUNDS[1],
               current: DataFrame | None = None, median: float | None = None) -> DataFrame:
    """Latest row per job_id, outliers dropped, salaries imputed, defaults filled, state
    derived; codes not yet assigned.

    ``current`` (deduplicated rows) and ``median`` (of the kept salaries) may be passed in
    when already computed.
    """
    current = current if current is not None else current_rows(postings)
    kept = drop_salary_outliers(current, lo, hi)
    imputed = impute_salary(kept, median)
    return (imputed.transform(fill_defaults)
                   .transform(add_state)
                   .select("job_id", "title", "formatted_work_type", "remote_allowed", LEVEL, SALARY,
                           "salary_source", "state"))


def assign_codes(clean: DataFrame, top_n: int = TOP_TITLES) -> DataFrame:
    """Add the title code (top-n, others 0) and frequency codes of the indexed columns."""
    coded = bucket_rare(clean, "title", "title_idx_num", top_n)
    coded = index_by_frequency(coded, INDEXED_COLUMNS, "_idx_num")
    return coded.select("job_id", *CLEAN_JOB_COLUMNS)
