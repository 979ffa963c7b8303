"""CSV parsing over tables of text lines (file_name, line_no, line).

Exports arrive as one row per text line. Parsing stays in Spark SQL expressions:

* each file's header is its first line, found with a per-file ``min_by`` aggregate (one
  small row per file, joined back; adaptive execution broadcasts it when small);
* a line is split into fields by a regular expression that honours double quotes;
* columns bind by header name, per file, through ``array_position``.

Records that span several lines (quoted line breaks) are reassembled from what each line does
to the reading state, inside or outside quotes, followed in bounded chunks of lines so no file
has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.functions import jvm_trim, parse_decimal, parse_integer, strip_quotes

# Lines per chunk when computing running sums along a file.
CHUNK_LINES = 4096


# Each field is matched with the comma before it; one is put in front of the text for the first.
# All loops are possessive, so a match never goes back and takes time in proportion to its length.
# A field that begins with a quote runs to the quote that closes it ("" inside is a quote), or to
# the end of the text if none does, and then on to the next comma.
FIELD_PATTERN = r'(?s),((?:"[^"]*+"?+)*+[^,]*+)'
# Here a quote anywhere opens a stretch in which commas do not separate.
QUOTE_ANYWHERE_PATTERN = r'(?s),([^",]*+(?:"[^"]*+"?+[^",]*+)*+)'


def split_fields(text: Column | str, pattern: str = FIELD_PATTERN) -> Column:
    """Raw CSV fields of a line or record, quotes kept. An empty text has one empty field."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(pattern), 1)


def unquote(field: Column) -> Column:
    """The text of a raw field: that between its quotes, with "" turned into ", and whatever
    follows the closing quote. A field that does not begin with a quote is left as it is."""
    quoted = F.regexp_extract(field, r'(?s)^((?:"[^"]*+"?+)*+)', 1)
    n_quotes = F.length(quoted) - F.length(F.replace(quoted, F.lit('"'), F.lit("")))
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - F.when(n_quotes % 2 == 0, 2).otherwise(1))
    rest = F.substring(field, F.length(quoted) + 1, F.length(field))
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)) \
        .otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Whether a text that starts outside quotes stops before its last field's quote closes."""
    return F.element_at(split_fields(text), -1).rlike(r'(?s)\A(?:"[^"]*+")*+"[^"]*+\z')


def csv_value(field: Column) -> Column:
    """A field as CSV text: trimmed, unquoted, trimmed again; empty gives NULL."""
    return F.nullif(jvm_trim(unquote(jvm_trim(field))), F.lit(""))


def exact_value(field: Column) -> Column:
    """A field unquoted but otherwise exactly as written; empty gives NULL."""
    return F.nullif(unquote(field), F.lit(""))


def file_headers(lines: DataFrame, pattern: str = FIELD_PATTERN) -> DataFrame:
    """file_name, header (the file's first line) and header_names (quotes removed, trimmed)."""
    headers = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"))
    return headers.withColumn("header_names", F.transform(split_fields("header", pattern), lambda f: strip_quotes(f)))


def data_lines(lines: DataFrame, pattern: str = FIELD_PATTERN) -> DataFrame:
    """Lines other than the header, its repeats and blank lines, with their header
    (``header``, ``header_names``), raw ``fields`` and ``n_fields``."""
    joined = lines.join(file_headers(lines, pattern), "file_name")
    kept = joined.where((F.col("line") != F.col("header")) & (jvm_trim("line") != F.lit("")))
    fields = split_fields("line", pattern)
    return kept.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def field_by_name(name: str, fields: str = "fields", names: str = "header_names") -> Column:
    """The raw field under header ``name`` (NULL when the header lacks it or the line is short)."""
    pos = F.array_position(F.col(names), F.lit(name))
    return F.when(pos > 0, F.get(F.col(fields), (pos - 1).cast("int")))


# ---------------------------------------------------------------------------------------
# Multi-line records


def _running_sum_along_files(df: DataFrame, value: str, out: str, chunk: int = CHUNK_LINES,
                             inclusive: bool = True) -> DataFrame:
    """Running sum of ``value`` in line_no order within each file.

    Lines are grouped into chunks of ``chunk`` consecutive line numbers. Chunk totals are
    summed per file (a table ``chunk`` times smaller than the lines), then each line adds
    its running sum inside its own chunk. No window ever spans more than one chunk of
    lines, or one row per chunk.
    """
    with_chunk = df.withColumn("__chunk", F.floor(F.col("line_no") / F.lit(chunk)))
    totals = with_chunk.groupBy("file_name", "__chunk").agg(F.sum(value).alias("__ctotal"))
    before = Window.partitionBy("file_name").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__coffset", F.coalesce(F.sum("__ctotal").over(before), F.lit(0))).drop("__ctotal")
    frame_end = Window.currentRow if inclusive else -1
    inner = (Window.partitionBy("file_name", "__chunk").orderBy("line_no")
             .rowsBetween(Window.unboundedPreceding, frame_end))
    return (with_chunk.join(offsets, ["file_name", "__chunk"])
                      .withColumn(out, F.col("__coffset") + F.coalesce(F.sum(value).over(inner), F.lit(0)))
                      .drop("__chunk", "__coffset"))


def _running_max_along_files(df: DataFrame, value: str, out: str, chunk: int = CHUNK_LINES,
                             inclusive: bool = True) -> DataFrame:
    """Running maximum of ``value`` in line_no order within each file (chunked as above)."""
    frame_end = Window.currentRow if inclusive else -1
    with_chunk = df.withColumn("__chunk", F.floor(F.col("line_no") / F.lit(chunk)))
    totals = with_chunk.groupBy("file_name", "__chunk").agg(F.max(value).alias("__cmax"))
    before = Window.partitionBy("file_name").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__cprev", F.max("__cmax").over(before)).drop("__cmax")
    inner = (Window.partitionBy("file_name", "__chunk").orderBy("line_no")
             .rowsBetween(Window.unboundedPreceding, frame_end))
    return (with_chunk.join(offsets, ["file_name", "__chunk"])
                      .withColumn(out, F.greatest(F.col("__cprev"), F.max(value).over(inner)))
                      .drop("__chunk", "__cprev"))


def assemble_records(lines: DataFrame, chunk: int = CHUNK_LINES) -> DataFrame:
    """Join lines into CSV records: a line break inside double quotes continues the record.

    Returns file_name, first_line_no and record (the lines joined by ``\\n``). A line starts a
    record when it starts outside quotes. Most lines end in the same state whether they start
    inside or outside, so a record that breaks off inside quotes spoils only the lines up to the
    next of those. The others keep the state or swap it: before any line it is that after the last
    line with one answer, swapped once for each swapping line since.
    """
    inside, outside = F.col("__from_inside"), F.col("__from_outside")
    narrow = lines.select(
        "file_name", "line_no", ends_inside_quotes(F.concat(F.lit('"'), "line")).alias("__from_inside"),
        ends_inside_quotes(F.col("line")).alias("__from_outside"))
    narrow = narrow.select(
        "file_name", "line_no", F.when(inside == outside, outside.cast("long")).alias("__answer"),
        (outside & ~inside).cast("long").alias("__swap"))
    swaps = _running_sum_along_files(narrow, "__swap", "__swaps", chunk)
    # The last answer travels with its line number in front, which makes it the largest.
    settled = swaps.withColumn("__settled", F.when(
        F.col("__answer").isNotNull(), F.col("line_no") * 2 + (F.col("__answer") + F.col("__swaps")) % 2))
    known = _running_max_along_files(settled, "__settled", "__last", chunk, inclusive=False)
    state = (F.coalesce("__last", F.lit(0)) + F.col("__swaps") - F.col("__swap")) % 2
    starts = known.select("file_name", "line_no", F.when(state == 0, F.col("line_no")).alias("__start"))
    owners = _running_max_along_files(starts, "__start", "first_line_no", chunk)
    owned = lines.join(owners.select("file_name", "line_no", "first_line_no"), ["file_name", "line_no"])
    grouped = owned.groupBy("file_name", "first_line_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("__parts"))
    return grouped.select(
        "file_name", "first_line_no",
        F.array_join(F.transform("__parts", lambda p: p["line"]), "\n").alias("record"))


def typed_value(text: Column, type_name: str) -> tuple[Column, Column]:
    """(value, ok) for one unquoted field (NULL when empty): ok when it is empty or a valid
    number of ``type_name``; text is always ok."""
    if type_name == "string":
        return text, F.lit(True)
    if type_name in ("bigint", "int"):
        parsed = parse_integer(text, type_name)
    else:
        parsed = parse_decimal(text)
    return parsed, text.isNull() | parsed.isNotNull()
