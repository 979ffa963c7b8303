"""Data-quality profiling of a raw table.

Per-column measures are computed in one aggregation pass and turned into rows with
``inline`` over an array of structs, so a 31-column profile is a single scan. The fused
profile goes further: all single-row measures share one pass, and all value-frequency
sections share another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.functions import annual_factor, month_key, split_tokens, work_type_twin
from wagegrid.operators.stats import nearest_rank_quantiles, top_k, top_k_per_group

SALARY = "normalized_salary"

# Categorical columns profiled by top_values, and how many values each shows.
TOP_VALUE_COLUMNS = {
    "formatted_work_type": 15,
    "work_type": 15,
    "pay_period": 15,
    "currency": 15,
    "application_type": 15,
    "formatted_experience_level": 15,
    "posting_domain": 15,
    "sponsored": 5,
}
ENTITY_COLUMNS = ["location", "company_name", "title"]
NUMERIC_COLUMNS = ["min_salary", "max_salary", "normalized_salary", "views", "applies"]
ENGAGEMENT_COLUMNS = ["views", "applies"]
PERCENTILE_PROBS = (0.5, 0.9, 0.99)
PREVIEW_COLUMNS = ["job_id", "company_name", "title", "location", "formatted_work_type", "pay_period",
                   "min_salary", "max_salary", "currency", "work_type", "sponsored"]


def _inline_rows(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def table_overview(df: DataFrame) -> DataFrame:
    """rows, n_columns and the column names in ascending order."""
    names = sorted(df.columns)
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(n) for n in names]).alias("names"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """column, position, type, nullable, non_null for every column, from one scan."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).cast("int").alias("position"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.lit(f.nullable).alias("nullable"),
                 F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ]
    return _inline_rows(counts, structs)


def missing_values(df: DataFrame, blank_is_missing: bool = False) -> DataFrame:
    """column, missing count and percentage for every column, from one scan.

    With ``blank_is_missing`` strings that are empty after trimming count too. NaN never
    counts as missing.
    """
    fields = df.schema.fields

    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        if blank_is_missing and isinstance(f.dataType, T.StringType):
            return F.count_if(c.isNull() | (F.trim(c) == F.lit("")))
        return F.count_if(c.isNull())

    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[missing(f).alias(f"m{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("missing"),
                 F.coalesce(F.try_divide(F.col(f"m{i}"), F.col("__rows")) * F.lit(100.0),
                            F.lit(0.0)).alias("pct"))
        for i, f in enumerate(fields)
    ]
    return _inline_rows(counts, structs)


def duplicate_keys(df: DataFrame, key: str = "job_id") -> DataFrame:
    """rows, distinct_keys, duplicate_rows = rows - distinct_keys, and exact_copies = rows
    minus the number of distinct whole rows (NULLs equal).

    One pass: rows are grouped by key and a SHA-256 digest of the whole row, so long texts
    stay out of the shuffle; each group of m identical rows holds m - 1 copies and one key.
    """
    # Adding zero makes -0.0 equal to 0.0.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if t in ("double", "float") else F.col(c) for c, t in df.dtypes]
    digest = F.sha2(F.to_json(F.struct(*values)), 256).alias("__digest")
    groups = df.select(key, digest).groupBy(key, "__digest").agg(F.count(F.lit(1)).alias("__m"))
    stats = groups.agg(F.coalesce(F.sum("__m"), F.lit(0)).cast("long").alias("rows"),
                       F.count_distinct(F.col(key)).alias("distinct_keys"),
                       F.coalesce(F.sum(F.col("__m") - 1), F.lit(0)).cast("long").alias("exact_copies"))
    return stats.select("rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("duplicate_rows"),
                        "exact_copies")


def _value_counts_per_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value as text, count) for every listed column; NULL is a value."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("__kv")).select("__kv.column", "__kv.value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(df: DataFrame, columns: dict[str, int] | None = None) -> DataFrame:
    """column, rank, value, count: the most frequent values per column, ties by value
    with NULL first."""
    columns = columns or TOP_VALUE_COLUMNS
    counts = _value_counts_per_column(df, list(columns))
    kmax = max(columns.values())
    ranked = top_k_per_group(counts, ["column"], [F.desc("count"), F.asc_nulls_first("value")], kmax)
    limits = F.create_map(*[x for c, k in columns.items() for x in (F.lit(c), F.lit(k))])
    return ranked.where(F.col("rank") <= F.element_at(limits, F.col("column"))).select(
        "column", "rank", "value", "count")


def top_entities(df: DataFrame, columns: Sequence[str] = ENTITY_COLUMNS, k: int = 20) -> DataFrame:
    """column, rank, value, count for the k most common values of each column."""
    return top_values(df, {c: k for c in columns})


def numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """column, count, mean, stddev (sample), min, max over non-NULL values, one scan."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"a{i}"), F.stddev_samp(c).alias(f"s{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"a{i}").alias("mean"),
                 F.col(f"s{i}").cast("double").alias("stddev"), F.col(f"lo{i}").cast("double").alias("min"),
                 F.col(f"hi{i}").cast("double").alias("max"))
        for i, c in enumerate(columns)
    ]
    return _inline_rows(one, structs)


def range_violations(df: DataFrame, lo: str = "min_salary", hi: str = "max_salary") -> DataFrame:
    """violations: rows whose ``lo`` exceeds ``hi`` (both present)."""
    return df.agg(F.count_if(F.col(lo) > F.col(hi)).alias("violations"))


def counts_where_present(df: DataFrame, key: str = "pay_period", measure: str = SALARY) -> DataFrame:
    """Rows per ``key`` among rows with a non-NULL ``measure``; NULL key is a group."""
    return df.where(F.col(measure).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("__kv")).select("__kv.column", "__kv.value")


def _per_column_probs(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Every (column, prob) pair, so columns without values still get their rows."""
    spark = df.sparkSession
    return spark.createDataFrame([(c, float(p)) for c in columns for p in probs], "column string, prob double")


def percentiles(df: DataFrame, columns: Sequence[str] = ENGAGEMENT_COLUMNS,
                probs: Sequence[float] = PERCENTILE_PROBS) -> DataFrame:
    """Exact nearest-rank percentiles: column, prob, value (NULL for a column without values)."""
    names = [f"p{i}" for i in range(len(probs))]
    q = nearest_rank_quantiles(_long_values(df, columns), ["column"], "value", probs, names)
    long = q.select("column", F.explode(F.array(*[
        F.struct(F.lit(float(p)).alias("prob"), F.col(n).alias("value")) for p, n in zip(probs, names)
    ])).alias("__pv")).select("column", "__pv.prob", "__pv.value")
    grid = _per_column_probs(df, columns, probs)
    return grid.join(long, ["column", "prob"], "left").select("column", "prob", "value")


def approx_percentiles(df: DataFrame, columns: Sequence[str] = ENGAGEMENT_COLUMNS,
                       probs: Sequence[float] = PERCENTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles from mergeable sketches: rank error at most n / accuracy."""
    one = df.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(columns)])
    structs = [
        F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("prob"),
                 F.col(f"q{i}")[j].cast("double").alias("value"))
        for i, c in enumerate(columns) for j, p in enumerate(probs)
    ]
    return _inline_rows(one, structs)


def posts_by_month(df: DataFrame, epoch_ms: str = "listed_time") -> DataFrame:
    """listed_month ('yyyy-MM', UTC), count; in month order."""
    return (df.groupBy(month_key(epoch_ms).alias("listed_month"))
              .agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.asc_nulls_first("listed_month")))


def flag_distribution(df: DataFrame, column: str = "remote_allowed") -> DataFrame:
    """Distribution of a flag column with NULL as a value; an absent column is all NULL."""
    if column not in df.columns:
        return df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(None).cast("double").alias(column), "count")
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def text_length_stats(df: DataFrame, column: str = "skills_desc") -> DataFrame:
    """non_null, avg_length and max_length (characters) of a text column."""
    length = F.char_length(F.col(column))
    return df.agg(F.count(column).alias("non_null"), F.avg(length).alias("avg_length"),
                  F.max(length).cast("int").alias("max_length"))


def top_tokens(df: DataFrame, column: str = "skills_desc", k: int = 30) -> DataFrame:
    """rank, skill_token, count: the k most frequent comma-separated phrases."""
    tokens = (df.where(F.col(column).isNotNull())
                .select(F.explode(split_tokens(column)).alias("skill_token"))
                .groupBy("skill_token").agg(F.count(F.lit(1)).alias("count")))
    return top_k(tokens, [F.desc("count"), F.asc("skill_token")], k).select("rank", "skill_token", "count")


def preview_rows(df: DataFrame, key: str = "job_id", columns: Sequence[str] = PREVIEW_COLUMNS,
                 n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest keys, one row per key, in key order.

    Only keys travel to find the first ``n``; their rows are then picked with a broadcast
    semi-join of at most ``n`` keys.
    """
    first_keys = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    rows = df.select(*columns).join(F.broadcast(first_keys), key, "left_semi")
    others = [c for c in columns if c != key]
    one_each = rows.groupBy(key).agg(F.any_value(F.struct(*others)).alias("__r"))
    return one_each.select(key, *[F.col(f"__r.{c}").alias(c) for c in others]).orderBy(key)


def work_type_twin_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose work_type is not the upper-case code of formatted_work_type."""
    expected = work_type_twin("formatted_work_type")
    return df.where(~F.col("work_type").eqNullSafe(expected)).select(
        "job_id", "formatted_work_type", "work_type")


def expected_annual_salary(df: DataFrame) -> Column:
    factor = annual_factor("pay_period")
    both = F.col("min_salary").isNotNull() & F.col("max_salary").isNotNull()
    base = F.when(both, (F.col("min_salary") + F.col("max_salary")) / F.lit(2.0)).otherwise(F.col("med_salary"))
    return base * factor


def salary_mismatches(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose stored annual salary disagrees with the pay range times the period
    factor by more than ``tolerance`` of the expected value (any difference when 0)."""
    expected = expected_annual_salary(df)
    ns = F.col(SALARY)
    e = F.col("expected")
    bad = ((ns.isNotNull() & e.isNull())
           | (e.isNotNull() & (ns.isNull() | (F.abs(ns - e) > F.lit(tolerance) * F.abs(e)))))
    return df.select("job_id", "pay_period", SALARY, expected.alias("expected")).where(bad)


def approx_median_by(df: DataFrame, key: str = "formatted_work_type", value: str = SALARY,
                     accuracy: int = 10000) -> DataFrame:
    """Exact row count and an approximate median (rank error <= rows / accuracy) per key."""
    return (df.where(F.col(value).isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.percentile_approx(value, 0.5, accuracy).alias("median_salary")))


def approx_distinct_by(df: DataFrame, key: str = "formatted_experience_level", value: str = "title",
                       rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct non-NULL ``value`` per key."""
    return (df.groupBy(F.col(key).alias("experience_level"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.approx_count_distinct(value, rsd).alias("n_titles")))


# ---------------------------------------------------------------------------------------
# Fused profile: the single-row measures in one pass, the value frequencies in another.


def _long_row(section: str, item: Column | str, metric: str, value: Column) -> Column:
    item_col = item if isinstance(item, Column) else F.lit(item)
    return F.struct(F.lit(section).alias("section"), item_col.cast("string").alias("item"),
                    F.lit(metric).alias("metric"), value.cast("string").alias("value"))


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_row(section: str, item: str, metric: str, value_sql: str) -> str:
    return (f"named_struct('section', {_sql_text(section)}, 'item', {_sql_text(item)}, "
            f"'metric', {_sql_text(metric)}, 'value', CAST({value_sql} AS STRING))")


def scalar_profile(df: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS, text: str = "skills_desc") -> DataFrame:
    """Overview, schema, missing values, numeric summary, range violations and text length
    statistics from a single aggregation pass, as (section, item, metric, value) rows.

    The expressions are written as SQL text and handed over in one call each, so building
    a profile of a wide table costs no more than running it.
    """
    fields = df.schema.fields
    position = {f.name: i for i, f in enumerate(fields)}
    aggs = ["count(1) AS __rows"]
    aggs += [f"count(`{f.name}`) AS __nn{i}" for i, f in enumerate(fields)]
    for i, c in enumerate(numeric):
        aggs += [f"avg(`{c}`) AS __a{i}", f"stddev_samp(`{c}`) AS __s{i}",
                 f"min(`{c}`) AS __lo{i}", f"max(`{c}`) AS __hi{i}"]
    aggs += ["count_if(min_salary > max_salary) AS __viol",
             f"avg(char_length(`{text}`)) AS __tavg", f"max(char_length(`{text}`)) AS __tmax"]
    names = "to_json(array(" + ", ".join(_sql_text(n) for n in sorted(df.columns)) + "))"
    rows = [
        _sql_row("overview", "", "rows", "__rows"),
        _sql_row("overview", "", "n_columns", str(len(fields))),
        _sql_row("overview", "", "names", names),
        _sql_row("salary_range_violations", "", "violations", "__viol"),
    ]
    for i, f in enumerate(fields):
        rows += [
            _sql_row("schema", f.name, "position", str(i + 1)),
            _sql_row("schema", f.name, "type", _sql_text(f.dataType.simpleString())),
            _sql_row("schema", f.name, "nullable", "true" if f.nullable else "false"),
            _sql_row("schema", f.name, "non_null", f"__nn{i}"),
            _sql_row("missing_values", f.name, "missing", f"__rows - __nn{i}"),
            _sql_row("missing_values", f.name, "pct",
                     f"coalesce(try_divide(__rows - __nn{i}, __rows) * 100.0D, 0.0D)"),
        ]
    for i, c in enumerate(numeric):
        rows += [
            _sql_row("numeric_summary", c, "count", f"__nn{position[c]}"),
            _sql_row("numeric_summary", c, "mean", f"__a{i}"),
            _sql_row("numeric_summary", c, "stddev", f"__s{i}"),
            _sql_row("numeric_summary", c, "min", f"__lo{i}"),
            _sql_row("numeric_summary", c, "max", f"__hi{i}"),
        ]
    rows += [
        _sql_row("skills_text", "", "non_null", f"__nn{position[text]}"),
        _sql_row("skills_text", "", "avg_length", "__tavg"),
        _sql_row("skills_text", "", "max_length", "__tmax"),
    ]
    return df.selectExpr(*aggs).selectExpr("inline(array(" + ", ".join(rows) + "))")


# Frequency sections: ranked ones keep their top k per column, full ones every value.
RANKED_SECTIONS = {"top_values": TOP_VALUE_COLUMNS, "top_entities": {c: 20 for c in ENTITY_COLUMNS},
                   "skill_tokens": {"skill_token": 30}}
FULL_SECTIONS = ["pay_periods_with_salary", "posts_by_month", "remote_flag"]


def frequency_profile(df: DataFrame) -> DataFrame:
    """Top values, top entities, skill tokens, pay periods of salaried rows, months and the
    remote flag from one pass: every row emits its (section, column, value) triples, which
    are counted once (combined map-side) and then ranked or kept whole per section."""
    def triple(section: str, column: str, value: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(column).alias("column"),
                        value.cast("string").alias("value"))

    fixed = [triple("top_values", c, F.col(c)) for c in TOP_VALUE_COLUMNS]
    fixed += [triple("top_entities", c, F.col(c)) for c in ENTITY_COLUMNS]
    fixed += [triple("posts_by_month", "listed_month", month_key("listed_time")),
              triple("remote_flag", "remote_allowed", F.col("remote_allowed"))]
    salaried = F.filter(F.array(triple("pay_periods_with_salary", "pay_period", F.col("pay_period"))),
                        lambda _: F.col(SALARY).isNotNull())
    tokens = F.transform(F.coalesce(split_tokens("skills_desc"), F.array().cast("array<string>")),
                         lambda t: triple("skill_tokens", "skill_token", t))
    triples = df.select(F.explode(F.concat(F.array(*fixed), salaried, tokens)).alias("__t")).select("__t.*")
    counts = triples.groupBy("section", "column", "value").agg(F.count(F.lit(1)).alias("count"))

    limits = F.create_map(*[x for sec, cols in RANKED_SECTIONS.items() for c, k in cols.items()
                            for x in (F.lit(f"{sec}/{c}"), F.lit(k))])
    kmax = max(k for cols in RANKED_SECTIONS.values() for k in cols.values())
    ranked = top_k_per_group(counts.where(F.col("section").isin(*RANKED_SECTIONS)), ["section", "column"],
                             [F.desc("count"), F.asc_nulls_first("value")], kmax)
    ranked = ranked.where(F.col("rank") <= F.element_at(limits, F.concat_ws("/", "section", "column")))
    ranked_rows = ranked.select(F.explode(F.array(
        _long_row("", F.lit(""), "value", F.col("value")), _long_row("", F.lit(""), "count", F.col("count")))
    ).alias("__r"), "section", "column", "rank").select(
        "section", F.concat_ws(" / ", "column", F.col("rank").cast("string")).alias("item"),
        "__r.metric", "__r.value")
    full_rows = counts.where(F.col("section").isin(*FULL_SECTIONS)).select(
        "section", F.coalesce(F.col("value"), F.lit("NULL")).alias("item"), F.lit("count").alias("metric"),
        F.col("count").cast("string").alias("value"))
    return ranked_rows.unionByName(full_rows)
