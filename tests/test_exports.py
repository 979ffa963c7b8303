"""The CSV export jobs against a plain-Python reading of the same lines (the csv module)."""

import csv
import io
import math
import re
from collections import defaultdict

import duckdb
import pytest

from tests.conftest import data_dir
from tests.support import assert_same_rows
from wagegrid.plans import export_reports
from wagegrid.sources.tables import JOB_COLUMNS, JOB_NUMERIC_COLUMNS, POSTINGS_FIELDS

DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")
DATASETS = ["sf0.01", "odd"]


def number(text):
    return float(text) if text is not None and DECIMAL.match(text) else None


def lenient_number(text):
    """Text as a double the way a JVM double parse reads it ('NaN' and '1e3' parse)."""
    try:
        return float(text) if text.strip() == text and text else None
    except ValueError:
        return None


def jvm_strip(text):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text)


def file_lines(dataset, table):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, line FROM read_parquet('{data_dir(dataset)}/{table}.parquet') "
                       "ORDER BY file_name, line_no").fetchall()
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    return files


def split_line(line):
    return next(csv.reader([line]))


def job_lines_by_csv_module(dataset):
    """(file, line_no, header_names, fields) for every data line."""
    out = []
    for f, lines in file_lines(dataset, "job_lines").items():
        header = lines[0][1]
        names = [jvm_strip(n.replace('"', "")) for n in split_line(header)]
        for n, line in lines:
            if line == header or jvm_strip(line) == "":
                continue
            out.append((f, n, names, split_line(line)))
    return out


def bound(names, fields, column):
    if column not in names:
        return None
    i = names.index(column)
    return fields[i] if i < len(fields) else None


def typed_job(names, fields):
    row = []
    for c in JOB_COLUMNS:
        raw = bound(names, fields, c)
        text = jvm_strip(raw) if raw is not None else None
        text = text or None
        row.append(number(text) if c in JOB_NUMERIC_COLUMNS else text)
    return row


@pytest.mark.parametrize("dataset", DATASETS)
def test_parse_job_lines(spark, dataset):
    want = [(f, n, *typed_job(names, fields)) for f, n, names, fields in job_lines_by_csv_module(dataset)
            if len(fields) <= len(names)]
    got = export_reports.parse_job_lines(spark, data_dir(dataset))
    assert got.columns == ["file_name", "line_no", *JOB_COLUMNS]
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_experience_salary_report(spark, dataset):
    groups = defaultdict(list)
    for f, n, names, fields in job_lines_by_csv_module(dataset):
        row = dict(zip(JOB_COLUMNS, typed_job(names, fields)))
        groups[row["formatted_experience_level"]].append(row["normalized_salary"])
    want = []
    for level, sal in groups.items():
        if len(sal) > 100:
            vals = [s for s in sal if s is not None]
            want.append((level, round(sum(vals) / len(vals), 2) if vals else None, len(sal)))
    got = export_reports.experience_salary_report(spark, data_dir(dataset)).collect()
    assert_same_rows(got, want)
    avgs = [r["avg_salary"] for r in got if r["avg_salary"] is not None]
    assert avgs == sorted(avgs, reverse=True)


@pytest.mark.parametrize("dataset", DATASETS)
def test_export_state_salaries(spark, dataset):
    sums = defaultdict(lambda: [0.0, 0])
    for f, n, names, fields in job_lines_by_csv_module(dataset):
        state = bound(names, fields, "state")
        state = jvm_strip(state.replace('"', "")) if state is not None else ""
        state = state or "Unknown"
        sal = bound(names, fields, "normalized_salary")
        sal = lenient_number(jvm_strip(sal.replace('"', ""))) if sal is not None else None
        sums[state][0] += sal if sal is not None else 0.0
        sums[state][1] += 1
    avgs = {s: t / c for s, (t, c) in sums.items()}
    # NaN ranks above every number, then by state.
    order = sorted(avgs, key=lambda s: (not math.isnan(avgs[s]), -avgs[s] if not math.isnan(avgs[s]) else 0,
                                        s.encode("utf-8")))
    want = [(s, avgs[s], i + 1) for i, s in enumerate(order)]
    got = export_reports.export_state_salaries(spark, data_dir(dataset))
    assert_same_rows(got.collect(), want)
    ranked = spark.read.text(spark.conf.get("wagegrid.output.dir") + "/export_state_salaries/ranked").collect()
    amounts = [float(next(csv.reader([r[0]]))[1]) for r in ranked]
    numbers = [a for a in amounts if not math.isnan(a)]
    assert len(ranked) == len(want) and numbers == sorted(numbers, reverse=True)
    assert amounts[:len(amounts) - len(numbers)] == [a for a in amounts if math.isnan(a)]


@pytest.mark.parametrize("dataset", DATASETS)
def test_job_lines_file_summary(spark, dataset):
    want = []
    for f, lines in file_lines(dataset, "job_lines").items():
        header = lines[0][1]
        n_header = len(split_line(header))
        repeats = sum(1 for n, line in lines[1:] if line == header)
        empty = sum(1 for n, line in lines if jvm_strip(line) == "")
        data = [line for n, line in lines if line != header and jvm_strip(line) != ""]
        names = [jvm_strip(x.replace('"', "")) for x in split_line(header)]
        want.append((f, len(lines), repeats, empty, len(lines) - 1 - repeats - empty,
                     sum(1 for line in data if len(split_line(line)) > n_header),
                     sum(1 for line in data if len(split_line(line)) < n_header),
                     "remote_allowed" in names))
    got = export_reports.job_lines_file_summary(spark, data_dir(dataset)).collect()
    assert_same_rows(got, want)


def typed_posting(fields):
    row, ok = [], len(fields) == len(POSTINGS_FIELDS)
    for (name, dtype), raw in zip(POSTINGS_FIELDS, fields + [""] * len(POSTINGS_FIELDS)):
        text = raw if raw != "" else None
        kind = dtype.simpleString()
        if kind == "string" or text is None:
            row.append(text)
        elif kind in ("bigint", "int"):
            valid = bool(INTEGER.match(text))
            ok = ok and valid
            row.append(int(text) if valid else None)
        else:
            value = number(text)
            ok = ok and value is not None
            row.append(value)
    return row, ok


@pytest.mark.parametrize("dataset", [*DATASETS, "sf0.1"])
def test_ingest_posting_csv(spark, dataset):
    want, bad = [], 0
    for f, lines in file_lines(dataset, "posting_lines").items():
        text = "\n".join(line for n, line in lines)
        header = next(csv.reader([lines[0][1]]))
        reader = csv.reader(io.StringIO(text))
        start = 1
        for fields in reader:
            first, start = start, reader.line_num + 1
            if not fields or fields == [""] or fields == header:
                continue
            row, ok = typed_posting(fields)
            if ok:
                want.append((*row, f, lines[first - 1][0]))
            else:
                bad += 1
    got = export_reports.ingest_posting_csv(spark, data_dir(dataset))
    assert got.columns == [n for n, _ in POSTINGS_FIELDS] + ["file_name", "first_line_no"]
    assert_same_rows(got.collect(), want, digits=12)
    quarantine = spark.read.parquet(spark.conf.get("wagegrid.output.dir") + "/ingest_posting_csv/records") \
        .where("status = 'bad'").count()
    assert quarantine == bad
    assert all(not (isinstance(v, float) and math.isnan(v)) for r in got.collect() for v in r)


@pytest.mark.parametrize("line", [
    ",a,b", '"x"y,z', '"open,z,w', '"a""b",c', "a", '""', '"a""",""""', 'a"b,c"d'])
def test_fields_like_the_csv_module(spark, line):
    from pyspark.sql import functions as F

    from wagegrid.sources.line_csv import split_fields, unquote

    frame = spark.createDataFrame([(line,)], "line string")
    assert frame.select(F.transform(split_fields("line"), unquote)).first()[0] == split_line(line)


def test_record_cut_short_inside_quotes_spoils_little(spark):
    from wagegrid.sources.line_csv import assemble_records

    # Made up for the test: the second line breaks off inside quotes.
    lines = ['1,"a, b",x', '2,"cut', '3,"c, d",y', '4,"two', 'lines",z', '5,"e",w']
    frame = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines, 1)],
                                  "file_name string, line_no long, line string")
    found = {r["first_line_no"]: r["record"] for r in assemble_records(frame, chunk=2).collect()}
    assert found == {1: lines[0], 2: lines[1] + "\n" + lines[2], 4: lines[3] + "\n" + lines[4], 6: lines[5]}


def test_ingest_of_a_file_with_only_a_header(spark, tmp_path):
    header = ",".join(n for n, _ in POSTINGS_FIELDS)
    spark.createDataFrame([("f", 1, header)], "file_name string, line_no long, line string") \
        .write.parquet(str(tmp_path / "posting_lines.parquet"))
    assert export_reports.ingest_posting_csv(spark, str(tmp_path)).count() == 0
