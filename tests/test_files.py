"""CSV file sources and sinks on small files written by the test (made-up rows)."""

import os
import tempfile

from pyspark.sql import functions as F

from wagegrid.sources import files

CSV_TEXT = (
    'title,state,normalized_salary\n'
    '"Director of Finance, N.A.",IN,165000.0\n'
    '"The ""Best"" Barista",WA,abc\n'
    'title,state,normalized_salary\n'
    'Short Row\n'
    'Welder,TX, 12\n'
)


def write_text(text):
    folder = tempfile.mkdtemp(prefix="wagegrid-files-")
    path = os.path.join(folder, "jobs.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_scan_strings_keeps_quoted_commas_and_drops_header_copies(spark):
    df = files.drop_repeated_headers(files.scan_csv_strings(spark, write_text(CSV_TEXT)))
    rows = df.collect()
    assert [r["title"] for r in rows] == ["Director of Finance, N.A.", 'The "Best" Barista', "Short Row", "Welder"]
    assert rows[2]["state"] is None and rows[2]["normalized_salary"] is None


def test_bind_columns_defaults_missing_columns(spark):
    df = files.scan_csv_strings(spark, write_text(CSV_TEXT))
    bound = files.bind_columns(df, {"state": "Unknown", "remote_allowed": None, "title": "Unknown"})
    assert bound.columns == ["state", "remote_allowed", "title"]
    assert bound.where(F.col("remote_allowed").isNotNull()).count() == 0


def test_typed_scan_and_text_scan(spark):
    path = write_text(CSV_TEXT)
    typed = files.scan_csv_typed(spark, path, schema=None)
    assert typed.count() == 5
    assert files.scan_text(spark, path).count() == 6


def test_csv_round_trip_keeps_text_exactly(spark):
    rows = [("  padded title ", 'has "quotes", and commas', None, 1.5)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double")
    out = files.write_csv(df, tempfile.mkdtemp(prefix="wagegrid-out-") + "/t", header=True, single_file=True)
    back = files.scan_csv_typed(spark, out, schema=df.schema).collect()
    assert [tuple(r) for r in back] == rows


def test_key_amount_lines_are_ranked_and_rounded(spark):
    df = spark.createDataFrame([("b", 2.005, 2), ("a, x", 10.0, 1), ("c", 0.125, 3)], "state string, avg double, rank int")
    out = files.write_key_amount_lines(df, "state", "avg", tempfile.mkdtemp(prefix="wagegrid-out-") + "/r",
                                       rank_col="rank")
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert lines == ['"a, x",10.00', "b,2.01", "c,0.13"]
