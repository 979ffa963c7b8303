"""Files written by the jobs: formats, single-file outputs, and reruns replacing output."""

import csv
import glob
import os

from tests.conftest import data_dir
from wagegrid.plans import cleaning, export_reports


def out_dir(spark, *parts):
    return os.path.join(spark.conf.get("wagegrid.output.dir"), *parts)


def csv_parts(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*.csv")))


def test_prepare_jobs_round_trip_and_rerun(spark):
    first = cleaning.prepare_jobs(spark, data_dir("odd"))
    rows = sorted(map(tuple, first.collect()), key=repr)
    again = cleaning.prepare_jobs(spark, data_dir("odd"))
    assert sorted(map(tuple, again.collect()), key=repr) == rows
    parts = csv_parts(out_dir(spark, "prepare_jobs", "jobs_csv"))
    lines = []
    for p in parts:
        with open(p, newline="") as f:
            reader = csv.reader(f)
            header = next(reader)
            lines += list(reader)
    assert header[0] == "job_id" and len(header) == 13
    assert len(lines) == len(rows)
    assert again.select("job_id").distinct().count() == len(rows)


def test_snapshot_is_one_quoted_file(spark):
    snap = cleaning.jobs_snapshot_csv(spark, data_dir("sf0.01")).collect()
    parts = csv_parts(out_dir(spark, "jobs_snapshot_csv"))
    assert len(parts) == 1
    with open(parts[0], newline="") as f:
        raw = f.read().splitlines()
    assert len(raw) == 21 and all(line.startswith('"') for line in raw)
    records = list(csv.reader(raw))
    assert records[0][0] == "title"
    assert [r[0] for r in records[1:]] == [r["title"] for r in snap]
    ids = [r["job_id"] for r in snap]
    assert ids == sorted(ids)


def test_state_ranking_lines(spark):
    table = cleaning.prepared_state_ranking(spark, data_dir("sf0.01")).collect()
    parts = csv_parts(out_dir(spark, "prepared_state_ranking", "ranked"))
    assert len(parts) == 1
    with open(parts[0], newline="") as f:
        lines = list(csv.reader(f))
    by_rank = sorted(table, key=lambda r: r["rank"])
    assert [line[0] for line in lines] == [r["state"] for r in by_rank]
    assert all(line[1] == f"{r['avg_salary']:.2f}" or abs(float(line[1]) - r["avg_salary"]) <= 0.005
               for line, r in zip(lines, by_rank))
    assert all(len(line[1].split(".")[1]) == 2 for line in lines)


def test_export_folders_replace_on_rerun(spark):
    export_reports.export_state_salaries(spark, data_dir("sf0.01"))
    export_reports.export_state_salaries(spark, data_dir("sf0.01"))
    unordered = csv_parts(out_dir(spark, "export_state_salaries", "by_state"))
    total = sum(sum(1 for _ in open(p)) for p in unordered)
    states = export_reports.export_state_salaries(spark, data_dir("sf0.01")).count()
    assert total == states


def test_dedupe_table_is_idempotent(spark):
    once = cleaning.dedupe_postings(spark, data_dir("odd"))
    n = once.count()
    assert n == once.select("job_id").distinct().count()
    assert cleaning.dedupe_postings(spark, data_dir("odd")).count() == n
