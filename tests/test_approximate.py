"""Approximate reports within their stated error of the exact answers."""

import duckdb
import pytest

from tests.conftest import data_dir
from wagegrid.plans import profile_reports as pp

DATASETS = ["sf0.1", "odd"]


def duck(dataset):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW postings AS SELECT * FROM read_parquet('{data_dir(dataset)}/postings.parquet')")
    return con


def rank_window(values, v):
    """(number of values < v, number of values <= v)."""
    return sum(1 for x in values if x < v), sum(1 for x in values if x <= v)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_view_percentiles(spark, dataset):
    con = duck(dataset)
    for row in pp.approx_view_percentiles(spark, data_dir(dataset)).collect():
        values = [r[0] for r in con.execute(f"SELECT {row['column']} FROM postings "
                                            f"WHERE {row['column']} IS NOT NULL").fetchall()]
        n = len(values)
        if n == 0:
            assert row["value"] is None
            continue
        below, upto = rank_window(values, row["value"])
        target = row["prob"] * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_median_by_work_type(spark, dataset):
    con = duck(dataset)
    for row in pp.approx_salary_median_by_work_type(spark, data_dir(dataset)).collect():
        key = row["formatted_work_type"]
        cond = "formatted_work_type IS NULL" if key is None else "formatted_work_type = ?"
        params = [] if key is None else [key]
        values = [r[0] for r in con.execute(f"SELECT normalized_salary FROM postings WHERE {cond} "
                                            "AND normalized_salary IS NOT NULL", params).fetchall()]
        assert row["rows"] == len(values)
        below, upto = rank_window(values, row["median_salary"])
        assert below - 0.01 * len(values) <= 0.5 * len(values) <= upto + 0.01 * len(values)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_titles(spark, dataset):
    exact = {r[0]: (r[1], r[2]) for r in duck(dataset).execute(
        "SELECT formatted_experience_level, count(*), count(DISTINCT title) FROM postings GROUP BY 1").fetchall()}
    got = pp.approx_distinct_titles_by_experience(spark, data_dir(dataset)).collect()
    assert len(got) == len(exact)
    for row in got:
        rows, distinct = exact[row["experience_level"]]
        assert row["rows"] == rows
        assert abs(row["n_titles"] - distinct) <= 0.05 * distinct
