"""CSV and text file sources and sinks.

Writers always replace their target (``mode('overwrite')``) so a rerun leaves exactly one
copy of the output. Text fields are written as they are: Spark's CSV writer would trim
leading and trailing spaces by default, which is switched off here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.functions import format_amount

# Options shared by every CSV read and write: RFC 4180 quoting ("" inside quotes).
CSV_OPTIONS = {"quote": '"', "escape": '"'}
_WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``)."""
    return spark.read.text(path)


def scan_csv_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV with a header; every cell stays text; short rows are padded with NULL."""
    return (spark.read.options(**CSV_OPTIONS)
                 .option("header", "true").option("mode", "PERMISSIVE")
                 .option("multiLine", str(multi_line).lower())
                 .csv(path))


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   multi_line: bool = True) -> DataFrame:
    """CSV with a header and a given schema, or inferred types when ``schema`` is None."""
    reader = (spark.read.options(**CSV_OPTIONS).option("header", "true")
                   .option("multiLine", str(multi_line).lower()))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Drop every row equal to the header (each cell equal to its column name)."""
    cond = None
    for c in df.columns:
        term = F.col(c).eqNullSafe(F.lit(c))
        cond = term if cond is None else cond & term
    return df.where(~cond) if cond is not None else df


def bind_columns(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Select columns by name in any order; an absent column yields its default."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(v).alias(c) for c, v in defaults.items()])


def write_csv(df: DataFrame, path: str, header: bool = True, quote_all: bool = False,
              single_file: bool = False) -> str:
    """Write ``df`` as CSV under ``path`` (a folder), replacing any earlier output.

    ``single_file`` moves all rows to one task; use it only for bounded results.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .option("header", str(header).lower())
        .option("quoteAll", str(quote_all).lower())
        .csv(path))
    return path


def write_key_amount_lines(df: DataFrame, key: str, amount: str, path: str,
                           rank_col: str | None = None) -> str:
    """Headerless ``key,amount`` lines with the amount printed to two decimals (half up).

    With ``rank_col`` the lines go into one file in rank order; the input must then be
    bounded (one row per key of a small domain such as states).
    """
    text = format_amount(F.col(amount), "%.2f").alias(amount)
    if rank_col is None:
        lines = df.select(F.col(key), text)
    else:
        lines = df.repartition(1).sortWithinPartitions(rank_col).select(F.col(key), text)
    lines.write.mode("overwrite").options(**_WRITE_OPTIONS).option("header", "false").csv(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path
