"""Reports and loaders over the CSV line exports (``job_lines`` and ``posting_lines``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.functions import (
    TIER_BOUNDS, UNKNOWN, clean_experience, default_if_blank, double_or_zero, jvm_trim, parse_decimal, preview_list,
    salary_tier, strip_quotes,
)
from wagegrid.operators.basics import sql_over
from wagegrid.operators.stats import global_row_number, null_safe_join, top_k_per_group
from wagegrid.sources.line_csv import (
    QUOTE_ANYWHERE_PATTERN,
    assemble_records,
    data_lines,
    exact_value,
    field_by_name,
    file_headers,
    split_fields,
    typed_value,
    unquote,
)
from wagegrid.sources.tables import JOB_COLUMNS, JOB_NUMERIC_COLUMNS, POSTINGS_FIELDS


def job_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the cleaned-jobs export, columns bound by each file's header.

    Carries ``n_fields`` and ``n_header`` so callers can tell short and over-long lines.
    """
    rows = data_lines(lines)
    # Clean every field once, element by element (trim, unquote, trim, empty -> NULL),
    # then bind by header position; each column is a cheap array lookup.
    trimmed = F.transform("fields", lambda x: jvm_trim(x))
    unquoted = F.transform(trimmed, lambda x: unquote(x))
    values = F.transform(unquoted, lambda x: F.nullif(jvm_trim(x), F.lit("")))
    cleaned = rows.select("file_name", "line_no", "n_fields", F.size("header_names").alias("n_header"),
                          "header_names", values.alias("__values"))
    return cleaned.select("file_name", "line_no", *typed_job_columns("__values"), "n_fields", "n_header")


def typed_job_columns(values: str) -> list[Column]:
    """The columns of the cleaned-jobs export from a line's cleaned fields."""
    texts = {c: field_by_name(c, values) for c in JOB_COLUMNS}
    return [(parse_decimal(text) if c in JOB_NUMERIC_COLUMNS else text).alias(c) for c, text in texts.items()]


def repair_shifted_lines(lines: DataFrame) -> DataFrame:
    """Over-long lines of the cleaned-jobs export, realigned where an unquoted comma split the title.

    Gives file_name, line_no, extra_fields, repaired and the typed columns. The title takes back as
    many fields as the line has too many, and later ones move to their places. A line counts as
    repaired only if salary_source and, where the header names it, remote_allowed then hold values that
    they can have; otherwise its columns are NULL. Without a title or salary_source in the header no
    line of a file is repaired.
    """
    rows = data_lines(lines).where(F.size("fields") > F.size("header_names"))
    extra = F.size("fields") - F.size("header_names")
    place = F.array_position("header_names", F.lit("title")).cast("int")
    # Pieces of a title stay as they are, but for quotes around a whole one.
    texts = F.transform("fields", lambda x: F.when(jvm_trim(x).startswith('"'), unquote(jvm_trim(x))).otherwise(x))
    rows = rows.select("file_name", "line_no", "header_names", extra.alias("extra_fields"), place.alias("__place"),
                       texts.alias("__texts"))
    title = F.array_join(F.slice("__texts", F.col("__place"), F.col("extra_fields") + 1), ",")
    after = F.col("__place") + F.col("extra_fields") + 1
    moved = F.concat(F.slice("__texts", F.lit(1), F.col("__place") - 1), F.array(title),
                     F.slice("__texts", after, F.size("__texts")))
    values = F.when(F.col("__place") > 0, F.transform(moved, lambda x: F.nullif(jvm_trim(x), F.lit(""))))
    rows = rows.withColumn("__values", values)
    remote_fits = (~F.array_contains("header_names", "remote_allowed")
                   | field_by_name("remote_allowed", "__values").isin("0.0", "1.0"))
    repaired = F.coalesce(field_by_name("salary_source", "__values").isin("Original", "Imputed") & remote_fits, F.lit(False))
    rows = rows.withColumn("repaired", repaired)
    kept = rows.withColumn("__values", F.when(F.col("repaired"), F.col("__values")))
    return kept.select("file_name", "line_no", "extra_fields", "repaired", *typed_job_columns("__values"))


def parse_job_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): typed rows of lines that fit their header, and the over-long
    lines with file name and line number."""
    rows = job_rows(lines)
    fits = F.col("n_fields") <= F.col("n_header")
    good = rows.where(fits).select("file_name", "line_no", *JOB_COLUMNS)
    bad = rows.where(~fits).select("file_name", "line_no", "n_fields", "n_header")
    return good, bad


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, repeated headers, empty lines, data lines, over-long and short
    data lines, and whether the header names remote_allowed."""
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("__first"))
    joined = lines.join(file_headers(lines), "file_name").join(first, "file_name")
    is_empty = jvm_trim("line") == F.lit("")
    is_repeat = (F.col("line") == F.col("header")) & (F.col("line_no") != F.col("__first"))
    is_data = (F.col("line") != F.col("header")) & ~is_empty
    n_fields = F.size(split_fields("line"))
    n_header = F.size("header_names")
    summary = joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_repeat).alias("header_repeats"),
        F.count_if(is_empty).alias("empty"),
        F.count_if(is_data & (n_fields > n_header)).alias("too_long"),
        F.count_if(is_data & (n_fields < n_header)).alias("short"),
        F.max(F.array_contains("header_names", "remote_allowed")).alias("has_remote"),
    )
    return summary.select(
        "file_name", "lines", "header_repeats", "empty",
        (F.col("lines") - 1 - F.col("header_repeats") - F.col("empty")).alias("data"),
        "too_long", "short", "has_remote")


def state_salaries(lines: DataFrame) -> DataFrame:
    """Per state of the cleaned-jobs export: mean salary and rank (1 = highest).

    The lenient reading: commas separate outside double quotes, wherever those begin; every double quote is removed and fields are trimmed; a missing
    or blank state is 'Unknown'; the salary is read with Spark's cast to double, and text
    that does not parse counts as 0.0. The cast accepts 'NaN', so a state with a NaN line
    averages NaN, which ranks above every number.
    """
    rows = data_lines(lines, QUOTE_ANYWHERE_PATTERN)
    state = F.coalesce(F.nullif(strip_quotes(field_by_name("state")), F.lit("")), F.lit(UNKNOWN))
    salary = double_or_zero(strip_quotes(field_by_name("normalized_salary")))
    per_state = (rows.select(state.alias("state"), salary.alias("salary"))
                     .groupBy("state").agg(F.avg("salary").alias("avg_salary")))
    return global_row_number(per_state, [F.desc("avg_salary"), F.asc("state")], "rank",
                               bucket_by="avg_salary", descending=True).select(
        "state", "avg_salary", "rank")


def level_report(lines: DataFrame, bounds: tuple[float, float] = TIER_BOUNDS) -> DataFrame:
    """Per experience level of the cleaned-jobs export: jobs, remote jobs, salary tiers (low, mid, high),
    distinct titles with the first three of them, and the highest salary.

    The lenient reading, as for ``state_salaries``, except that commas separate where an even number of
    quotes follows. Levels that hold a shifted flag ('0.0' or '1.0') count as 'Unknown'.
    """
    # With an odd number of quotes, one more in front makes those that follow a comma decide.
    odd = F.length(F.regexp_replace("line", '[^"]', "")) % 2 == 1
    rows = data_lines(lines, QUOTE_ANYWHERE_PATTERN)
    rows = rows.withColumn("fields", F.when(odd, split_fields(F.concat(F.lit('"'), "line"), QUOTE_ANYWHERE_PATTERN))
                           .otherwise(F.col("fields")))
    salary = F.col("salary")
    typed = rows.select(
        clean_experience(strip_quotes(field_by_name("formatted_experience_level"))).alias("experience"),
        default_if_blank(strip_quotes(field_by_name("title"))).alias("title"),
        F.coalesce(strip_quotes(field_by_name("remote_allowed")) == "1.0", F.lit(False)).alias("is_remote"),
        double_or_zero(strip_quotes(field_by_name("normalized_salary"))).alias("salary"),
    ).withColumn("tier", salary_tier("salary", bounds))
    # One row per level and title first, so no level is gathered in one task.
    titles = typed.groupBy("experience", "title").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if("is_remote").alias("remote"),
        *(F.count_if(F.col("tier") == tier).alias(tier.lower()) for tier in ("Low", "Mid", "High")),
        F.max(F.when(~F.isnan(salary), salary)).alias("max_salary"))
    totals = titles.groupBy("experience").agg(
        *(F.sum(c).alias(c) for c in ("jobs", "remote", "low", "mid", "high")),
        F.count(F.lit(1)).alias("n_titles"), F.max("max_salary").alias("max_salary"))
    first = top_k_per_group(titles.select("experience", "title"), ["experience"], ["title"], 3)
    samples = first.groupBy("experience").agg(
        preview_list(F.sort_array(F.collect_list("title")), 3, 25, " | ").alias("sample"))
    return null_safe_join(totals, samples, ["experience"]).select(
        "experience", "jobs", "remote", "low", "mid", "high", "n_titles", "sample", "max_salary")


def experience_salary(lines: DataFrame, min_count: int = 100) -> DataFrame:
    """Per experience level of the export: rounded mean salary and line count, for levels
    with more than ``min_count`` lines, highest average first (NULLs last)."""
    return sql_over(job_rows(lines), EXPERIENCE_SALARY_SPARK_SQL.format(min_count=int(min_count)), "jobs")


# The report as Spark SQL over the parsed export rows ({{jobs}} is bound to the DataFrame).
EXPERIENCE_SALARY_SPARK_SQL = """
SELECT formatted_experience_level AS experience_level,
       ROUND(AVG(normalized_salary), 2) AS avg_salary,
       COUNT(*) AS job_count
FROM {{jobs}}
GROUP BY formatted_experience_level
HAVING COUNT(*) > {min_count}
ORDER BY avg_salary DESC NULLS LAST, experience_level
"""


def ingest_postings(lines: DataFrame, expected_fields: int = len(POSTINGS_FIELDS)) -> DataFrame:
    """Typed records of the raw-postings export, each with ``status`` 'good' or 'bad'.

    Lines are joined into records (quoted line breaks continue a record); empty records
    and header copies are dropped. A record is good with exactly ``expected_fields``
    fields whose numeric ones are empty or valid numbers; fields map by position to the
    postings schema. Every record keeps its raw text for the quarantine.
    """
    records = assemble_records(lines)
    headers = file_headers(lines).select("file_name", "header")
    kept = (records.join(headers, "file_name")
                   .where((jvm_trim("record") != F.lit("")) & (F.col("record") != F.col("header")))
                   .withColumn("__fields", split_fields("record")))
    # Staged projections keep each generated method small: raw fields, then unquoted
    # text, then typed values with their validity.
    n = len(POSTINGS_FIELDS)
    raw = kept.select("file_name", "first_line_no", "record", F.size("__fields").alias("__n"),
                      *[F.get(F.col("__fields"), i).alias(f"__r{i}") for i in range(n)])
    text = raw.select("file_name", "first_line_no", "record", "__n",
                      *[exact_value(F.col(f"__r{i}")).alias(f"__t{i}") for i in range(n)])
    values, oks = [], []
    for i, (name, dtype) in enumerate(POSTINGS_FIELDS):
        value, ok = typed_value(F.col(f"__t{i}"), dtype.simpleString())
        values.append(value.alias(name))
        oks.append(ok)
    typed = text.select("file_name", "first_line_no", "record", "__n", *values,
                        F.array(*oks).alias("__oks"))
    all_ok = (F.col("__n") == F.lit(expected_fields)) & F.forall("__oks", lambda x: x)
    return typed.select(*[n for n, _ in POSTINGS_FIELDS], "file_name", "first_line_no",
                        F.col("record").alias("raw"),
                        F.when(all_ok, F.lit("good")).otherwise(F.lit("bad")).alias("status"))


def split_ingested(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) views of the output of ``ingest_postings``."""
    good = records.where(F.col("status") == "good").select(*[n for n, _ in POSTINGS_FIELDS],
                                                            "file_name", "first_line_no")
    bad = records.where(F.col("status") == "bad").select("file_name", "first_line_no", "raw")
    return good, bad
