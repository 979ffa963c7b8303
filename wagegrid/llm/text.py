"""Words, and batches of rows inside Python tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space is the ASCII kind only: space, tab, line feed, vertical tab, form feed, return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
find_words = re.compile(WORD_PATTERN).findall


def lower_words(text: str | None) -> list[str]:
    """The words of a text with A-Z in lower case; other letters stay, as ``bytes.lower`` leaves them."""
    return find_words((text or "").encode().lower().decode())


BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Keep the batches that Python tasks receive small, as texts may be very long."""
    spark.conf.set(BATCH_ROWS_CONF, str(rows))
    spark.conf.set(BATCH_BYTES_CONF, str(32 << 20))


def map_batches(
    frame: DataFrame,
    function: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list | pa.Array]]],
    schema: str,
) -> DataFrame:
    """mapInArrow for functions that take and give batches as {column: values}."""
    bound_batches(frame.sparkSession)
    target = frame.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ({name: batch.column(name).to_pylist() for name in batch.schema.names}
                   for batch in batches if batch.num_rows)
        for out in function(columns):
            arrays = [
                values.cast(field.type) if isinstance(values, pa.Array)
                else pa.array(values, type=field.type)
                for field, values in ((f, out[f.name]) for f in arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # The process lives on for other tasks and would keep what this one needed.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, schema)


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")
