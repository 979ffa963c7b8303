"""Small general-purpose DataFrame steps: counting, filtering, casting, labelling, sorting
and running SQL over a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def filter_remote(df: DataFrame, column: str = "remote_allowed") -> DataFrame:
    """Rows whose remote flag is 1.0: the text "1.0" exactly when the column holds text
    ("1", "true" and blanks do not match), the number 1.0 when it is numeric. A table
    without the column has no remote rows."""
    if column not in df.columns:
        return df.limit(0)
    field = df.schema[column].dataType
    if isinstance(field, T.StringType):
        return df.where(F.col(column) == F.lit("1.0"))
    return df.where(F.col(column) == F.lit(1.0))


def cast_numeric(df: DataFrame, columns: Sequence[str], type_name: str = "double") -> DataFrame:
    """Cast columns to ``type_name``; text that does not parse becomes NULL instead of
    failing under ANSI mode."""
    return df.withColumns({c: F.col(c).try_cast(type_name) for c in columns})


def label_nulls(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Show NULLs as labels (for printing aggregated results): each column in ``labels``
    becomes text with NULL replaced by its label."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(label)) for c, label in labels.items()})


def sort_by_key(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Ascending by the given keys."""
    return df.orderBy(*keys)


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Descending by ``measure`` with NULLs last, then ascending by ``key``."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc(key))


def sql_over(df: DataFrame, sql: str, name: str = "rows") -> DataFrame:
    """Run ``sql`` with ``{name}`` standing for ``df``; no session-wide view is created."""
    return df.sparkSession.sql(sql, **{name: df})


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Spark's seeded random split. The assignment depends on the input's partitioning;
    ``wagegrid.operators.ml.hashed_split`` gives one that does not."""
    return df.randomSplit(list(weights), seed)
