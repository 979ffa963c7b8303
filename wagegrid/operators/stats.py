"""Grouped statistics, exact quantiles, ranking and top-k.

Design notes for large inputs:

* Exact quantiles never gather a group's rows. Rows are first reduced to
  (group, value, count) with a map-side combine; the distinct values are then cut into
  value buckets with per-bucket offsets, so even a hot group is spread over many tasks.
* Top-k uses ``row_number() <= k``: Spark turns it into a limit (``TakeOrderedAndProject``,
  k rows per partition, then k overall) and a per-group ``WindowGroupLimit`` for top-k per
  group, so no full sort happens before the single-partition step.
* Ranking a table that may be large cuts it into value buckets and adds per-bucket
  offsets instead of using a single-partition window. Buckets come from quantile
  boundaries fetched once and written into the plan, so every branch and every retried
  task assigns rows the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (NULL is a group of its own)."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., value, n) over rows with a non-NULL value; combined map-side."""
    return (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("__n")))


# Target number of rows per value bucket; the bucket count is the smaller of this
# sizing and the shuffle partition count.
ROWS_PER_BUCKET = 1_000_000


def with_value_buckets(df: DataFrame, value: str, out: str, buckets: int | None = None,
                       descending: bool = False) -> DataFrame:
    """Add ``out``: a deterministic bucket number for each row, by ranges of the numeric,
    non-NULL ``value``.

    Approximate quantile boundaries of ``value`` and the row count are computed once (one
    small job) and fixed in the plan, so the bucket is a pure function of the row: every
    branch of a plan, and every retried task, assigns the same bucket. There are about
    ``ROWS_PER_BUCKET`` rows per bucket, at most ``buckets`` (default: the shuffle partition
    count). MLlib's ``Bucketizer`` places a row by binary search over the boundaries.
    Buckets follow the value order (reversed with ``descending``); NaN sorts above every
    number. Non-numeric columns get one bucket.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numeric = isinstance(df.schema[value].dataType, T.NumericType)
    bounds: list[float] = []
    if buckets > 1 and numeric:
        probs = [i / buckets for i in range(1, buckets)]
        found, rows = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10000),
                             F.count(F.lit(1))).first()
        wanted = min(buckets, math.ceil(rows / ROWS_PER_BUCKET)) if rows else 1
        if wanted > 1:
            # Every (buckets / wanted)-th boundary: equal-sized buckets at the coarser count.
            picked = [found[round(i * buckets / wanted) - 1] for i in range(1, wanted)] if found else []
            bounds = sorted({float(b) for b in picked if b is not None and math.isfinite(b)})
    if not bounds:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    source = f"__bucket_source_{out}"
    bucketizer = Bucketizer(splits=splits, inputCol=source, outputCol=f"__bucket_{out}", handleInvalid="keep")
    placed = bucketizer.transform(df.withColumn(source, F.col(value).cast("double")))
    index = F.col(f"__bucket_{out}").cast("int")
    # Bucketizer keeps NaN in one extra bucket after the last range.
    last = len(splits) - 1
    number = F.lit(last) - index if descending else index
    return placed.withColumn(out, number).drop(source, f"__bucket_{out}")


def running_counts(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add to a table of (keys..., value, __n): ``__cum``, how many rows of the group have this value
    or a smaller one, and ``__total``, how many it has.

    The distinct values are cut into value buckets (``with_value_buckets``), so one group may span
    several. Each (bucket, group) slice keeps running counts of its own, and a small table of slice
    sizes supplies the offset of every slice.
    """
    bucketed = with_value_buckets(counts, value, "__pid")
    slice_running = (Window.partitionBy("__pid", *keys).orderBy(value)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.withColumn("__local", F.sum("__n").over(slice_running))
    sizes = local.groupBy("__pid", *keys).agg(F.max("__local").alias("__size"))
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes
               .withColumn("__offset", F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
               .withColumn("__total", F.sum("__size").over(Window.partitionBy(*keys)))
               .drop("__size"))
    joined = null_safe_join(local, offsets, ["__pid", *keys])
    return joined.withColumn("__cum", F.col("__offset") + F.col("__local")).drop("__pid", "__local", "__offset")


def nearest_rank_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    extra_stats: bool = False,
) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per group of ``keys`` (none: whole table).

    For each p the result is the smallest v with at least p of the group's non-NULL
    values <= v (p = 0.5 is the lower median). Repeated rows count. Groups without a
    non-NULL value do not appear (with no keys: one row of NULLs).

    Rows are reduced to (keys, value, count) with a map-side combine, and ``running_counts``
    ranks the distinct values. A group holding a third of the rows is spread over many tasks
    like any other range of values.

    With ``extra_stats`` the result also carries ``rows``, ``mean``, ``min`` and ``max``,
    computed from the same (value, count) table, so no second pass over the rows is needed.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    ranked = running_counts(value_counts(df, keys, value), keys, value)
    cum = F.col("__cum")
    aggs = []
    for p, name in zip(probs, names):
        # cum >= p * total, in exact decimal arithmetic.
        threshold = F.lit(Decimal(str(p))) * F.col("__total")
        aggs.append(F.min(F.when(cum >= threshold, F.col(value))).alias(name))
    if extra_stats:
        aggs += [
            F.sum("__n").alias("rows"),
            (F.sum(F.col(value) * F.col("__n")) / F.sum("__n")).alias("mean"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        ]
    return ranked.groupBy(*keys).agg(*aggs)


def global_nearest_rank(df: DataFrame, value: str, probs: Sequence[float],
                        names: Sequence[str] | None = None) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` over the whole table, as one row (NULLs
    when there are no values)."""
    return nearest_rank_quantiles(df, [], value, probs, names)


def lower_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact lower median (smallest value with at least half the values at or below it)."""
    return nearest_rank_quantiles(df, keys, value, [0.5], [name])


def salaried_stats(df: DataFrame, keys: Sequence[str], value: str = "normalized_salary") -> DataFrame:
    """Per group over rows with a non-NULL ``value``: rows, avg_salary, median_salary
    (lower median) and max_salary, from a single reduced (group, value, count) table."""
    q = nearest_rank_quantiles(df, keys, value, [0.5], ["median_salary"], extra_stats=True)
    return q.select(*keys, F.col("rows"), F.col("mean").alias("avg_salary"),
                    "median_salary", F.col("max").alias("max_salary"))


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order for a deterministic answer. Spark plans it as a
    ``TakeOrderedAndProject``: each partition keeps k rows before the final ranking.
    """
    w = Window.orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order: Sequence[ColumnOrName], col_name: str = "rank",
                      bucket_by: str | None = None, descending: bool = False,
                      num_buckets: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n by ``order`` (within each group of ``keys``, if given) without
    moving a whole table or group into one partition.

    ``bucket_by`` names the numeric column that leads ``order`` (``descending`` when it is
    sorted high to low). Rows are cut into value buckets of it (``with_value_buckets``),
    numbered within their (group, bucket) slice, and shifted by the sizes of the group's
    earlier slices; the offsets table has one row per slice. Without ``bucket_by`` each
    group is one slice, which suits only small groups.
    """
    keys = list(keys)
    order_cols = _cols(order)
    bucketed = (with_value_buckets(df, bucket_by, "__pid", num_buckets, descending) if bucket_by
                else df.withColumn("__pid", F.lit(0)))
    local = (bucketed
               .withColumn("__rn", F.row_number().over(Window.partitionBy("__pid", *keys).orderBy(*order_cols))))
    sizes = local.groupBy("__pid", *keys).agg(F.max("__rn").alias("__size"))
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(earlier), F.lit(0))).drop("__size")
    if keys:
        joined = null_safe_join(local, offsets, ["__pid", *keys])
    else:
        # One row per bucket: bounded by the bucket count.
        joined = local.join(F.broadcast(offsets), "__pid")
    return (joined.withColumn(col_name, (F.col("__offset") + F.col("__rn")).cast("int"))
                  .drop("__pid", "__rn", "__offset"))


def frequency_codes_by_column(df: DataFrame, columns: Sequence[str], start: int = 0) -> DataFrame:
    """(column, value, code) for several columns from one pass: codes by descending
    frequency within each column, ties by value ascending, from ``start``; NULL values get
    no code. Values are compared as text."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("__kv")).select("__kv.column", "__kv.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("__count"))
    numbered = global_row_number(counts, [F.desc("__count"), F.asc("value")], "__code",
                                 bucket_by="__count", descending=True, keys=["column"])
    return numbered.select("column", "value", (F.col("__code") - 1 + start).cast("double").alias("code"))
