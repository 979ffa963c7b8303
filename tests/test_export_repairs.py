"""Repaired lines and the level report of the cleaned-jobs export, against plain Python readings."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.support import assert_same_rows
from tests.test_exports import DATASETS, file_lines, job_lines_by_csv_module, jvm_strip, lenient_number, number
from wagegrid.operators import exports
from wagegrid.plans import export_reports
from wagegrid.session import output_path
from wagegrid.sources.tables import JOB_COLUMNS

REPAIRED = ["title", "formatted_experience_level", "normalized_salary", "salary_source", "state"]


def repaired(names, fields):
    extra = len(fields) - len(names)
    nothing = (extra, False, *[None] * len(REPAIRED))
    if "title" not in names or "salary_source" not in names:
        return nothing
    p = names.index("title")
    fields = fields[:p] + [",".join(fields[p:p + extra + 1])] + fields[p + extra + 1:]
    row = {n: jvm_strip(f) or None for n, f in zip(names, fields)}
    if row["salary_source"] not in ("Original", "Imputed") or row.get("remote_allowed", "1.0") not in ("0.0", "1.0"):
        return nothing
    row["normalized_salary"] = number(row.get("normalized_salary"))
    return extra, True, *(row.get(c) for c in REPAIRED)


@pytest.mark.parametrize("dataset", DATASETS)
def test_repair_shifted_job_lines(spark, dataset):
    lines = job_lines_by_csv_module(dataset)
    want = [(f, n, *repaired(names, fields)) for f, n, names, fields in lines if len(fields) > len(names)]
    got = export_reports.repair_shifted_job_lines(spark, data_dir(dataset))
    assert got.columns == ["file_name", "line_no", "extra_fields", "repaired", *REPAIRED]
    assert_same_rows(got.collect(), want)
    n_repaired = sum(r[3] for r in want)
    assert n_repaired
    jobs = spark.read.parquet(output_path(spark, "repair_shifted_job_lines", "jobs"))
    quarantine = spark.read.parquet(output_path(spark, "repair_shifted_job_lines", "quarantine"))
    assert jobs.columns == ["file_name", "line_no", *JOB_COLUMNS]
    assert jobs.count() == len(lines) - len(want) + n_repaired
    assert quarantine.count() == len(want) - n_repaired


def test_repairs_of_odd_lines(spark):
    # Made up for the test: shifted lines, some beyond repair.
    files = {"a": ["title,state,salary_source", "Cook, Nights,TX,Original", '"Cook, A", B ,TX, Imputed ', "a,b,c,TX,Other", "a,b,c,d,,TX,Original"],
             "b": ["state,title", "TX,a,b"], "c": ["salary_source,remote_allowed,title", "Original,1.0,x,y,z", "Original,,x,y"]}
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    found = exports.repair_shifted_lines(table).orderBy("file_name", "line_no").collect()
    assert [(r["extra_fields"], r["repaired"], r["title"], r["state"]) for r in found] == [
        (1, True, "Cook, Nights", "TX"), (1, True, "Cook, A, B", "TX"), (2, False, None, None),
        (4, True, "a,b,c,d,", "TX"), (1, False, None, None), (2, True, "x,y,z", None), (1, False, None, None)]


def level_report(files):
    levels = defaultdict(list)
    for lines in files.values():
        def fields(line):
            out, start = [], 0
            for i, c in enumerate(line):
                if c == "," and line[i:].count('"') % 2 == 0:
                    out.append(line[start:i])
                    start = i + 1
            return [jvm_strip(x.replace('"', "")) for x in [*out, line[start:]]]

        names = fields(lines[0][1])
        for _, line in lines:
            if line == lines[0][1] or not jvm_strip(line):
                continue
            row = dict(zip(names, fields(line)))
            level = row.get("formatted_experience_level") or "Unknown"
            levels["Unknown" if level in ("0.0", "1.0") else level].append((
                row.get("title") or "Unknown", row.get("remote_allowed") == "1.0",
                lenient_number(row.get("normalized_salary") or "") or 0.0))
    for level, rows in levels.items():
        titles, pay = sorted({r[0] for r in rows}), [r[2] for r in rows]
        low, mid = sum(s < 60000 for s in pay), sum(60000 <= s < 100000 for s in pay)
        yield (level, len(rows), sum(r[1] for r in rows), low, mid, len(rows) - low - mid, len(titles),
               " | ".join(t[:25] for t in titles[:3]), max((s for s in pay if not math.isnan(s)), default=None))


@pytest.mark.parametrize("dataset", DATASETS)
def test_export_level_report(spark, dataset):
    got = export_reports.export_level_report(spark, data_dir(dataset))
    assert got.columns == ["experience", "jobs", "remote", "low", "mid", "high", "n_titles", "sample", "max_salary"]
    assert_same_rows(got.collect(), [*level_report(file_lines(dataset, "job_lines"))])


def test_level_report_with_unclosed_quotes(spark):
    # Made up for the test.
    lines = ["title,formatted_experience_level,remote_allowed,normalized_salary", 'a "b, c,Entry,1.0,NaN', '"x, y",Entry,1.0 ,70000',
             'x",Entry,0.0,5', "t,1.0,1.0,1e5", "z, ,,"]
    rows = [("f", i, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert_same_rows(exports.level_report(table).collect(), [*level_report({"f": [r[1:] for r in rows]})])
    assert exports.level_report(table.where(F.lit(False))).count() == 0
