"""Streaming jobs: stopped after their first micro-batch and restarted, they must end with
the same tables as a one-shot batch computation, and a further rerun changes nothing."""

import os
import tempfile
import time

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.support import assert_same_rows
from wagegrid.plans import streaming_jobs as sj
from wagegrid.streaming import upsert


@pytest.fixture(scope="module")
def split_input():
    """The odd postings table rewritten as five files, so the stream sees five batches."""
    root = tempfile.mkdtemp(prefix="wagegrid-stream-input-")
    folder = os.path.join(root, "postings.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(data_dir("odd"), "postings.parquet"))
    step = (table.num_rows + 4) // 5
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return root


def duck_rows(sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW postings AS SELECT * FROM read_parquet('{data_dir('odd')}/postings.parquet')")
    return con.execute(sql).fetchall()


def stop_after_first_batch(queries):
    queries = queries if isinstance(queries, list) else [queries]
    deadline = time.time() + 120
    while time.time() < deadline and not all(q.recentProgress for q in queries):
        time.sleep(0.2)
    for q in queries:
        q.stop()


CASES = [
    (sj.stream_salary_by_experience, sj.STREAM_SALARY_BY_EXPERIENCE_SQL),
    (sj.stream_daily_listings, sj.STREAM_DAILY_LISTINGS_SQL),
    (sj.upsert_posting_counters, sj.UPSERT_POSTING_COUNTERS_SQL),
    (sj.stream_ingest_postings, sj.STREAM_INGEST_POSTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_restart_gives_batch_result(spark, split_input, job, sql):
    stop_after_first_batch(job(spark, split_input, max_files_per_trigger=1, available_now=False))
    final = job(spark, split_input, max_files_per_trigger=1)
    want = duck_rows(sql)
    assert_same_rows(final.collect(), want)
    again = job(spark, split_input, max_files_per_trigger=1)
    assert_same_rows(again.collect(), want)


def test_ingest_accounts_for_every_row(spark, split_input):
    valid = sj.stream_ingest_postings(spark, split_input).count()
    folder = sj._folder(spark, "stream_ingest_postings", split_input)
    quarantined = spark.read.parquet(f"{folder}/quarantine").count()
    total = duck_rows("SELECT count(*) FROM postings")[0][0]
    assert valid + quarantined == total


def test_stored_table_has_one_row_per_key(spark, tmp_path):
    """Merged batches, one of them replayed and one that failed before its version was written."""
    path, ddl = str(tmp_path / "table"), "id long, n long"

    def batch(rows):
        return spark.createDataFrame(rows, ddl)

    upsert.merge_batch(batch([(i, 1) for i in range(50)] + [(None, 1)]), 0, path, ["id"], buckets=7)
    first = upsert.current_version(spark, path)
    upsert.merge_batch(batch([(3, 2), (None, 2), (99, 2)]), 1, path, ["id"])
    upsert.merge_batch(batch([(3, 5)]), 1, path, ["id"])
    version = upsert.current_version(spark, path)
    assert version["batch_id"] == 1 and version["buckets"] == 7
    # Buckets without changed keys keep their files.
    kept = [b for b, folder in first["folders"].items() if version["folders"][b] == folder]
    assert len(kept) >= 4
    stored = {r["id"]: r["n"] for r in upsert.read_current(spark, path, ddl).collect()}
    assert stored == {**{i: 1 for i in range(50)}, 3: 2, None: 2, 99: 2}
    assert upsert.read_current(spark, path, ddl).count() == 52
    # Files of an unfinished batch are not part of the table.
    batch([(3, 9)]).write.parquet(path + "/data/unfinished")
    upsert.merge_batch(batch([]), 2, path, ["id"])
    upsert.merge_batch(batch([(3, 7)]), 3, path, ["id"])
    assert upsert.read_current(spark, path, ddl).where("id = 3").collect() == [(3, 7)]
    assert upsert.read_current(spark, str(tmp_path / "none"), ddl).count() == 0
