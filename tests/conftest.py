import os
import tempfile

import duckdb
import pytest

from wagegrid.session import build_session

# Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["postings", "job_lines", "posting_lines"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wagegrid-tests-")
    session = build_session(
        "local[*]",
        app_name="wagegrid-tests",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "wagegrid.output.dir": os.path.join(scratch, "output"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    yield session
    session.stop()


def duck_for(name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir(name), f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(autouse=True)
def small_value_buckets(monkeypatch):
    """Use tiny value buckets so the small test tables exercise the multi-bucket paths of
    ranking and quantiles."""
    from wagegrid.operators import stats

    monkeypatch.setattr(stats, "ROWS_PER_BUCKET", 40)
