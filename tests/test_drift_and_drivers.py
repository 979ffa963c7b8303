"""Drift between two sets of postings, and what drives pay, against plain Python."""

import numpy as np
import pytest

from tests.conftest import data_dir
from wagegrid.operators import drift, drivers
from wagegrid.plans import salary_models as jobs
from wagegrid.sources.tables import POSTINGS_SCHEMA


def postings(spark, rows):
    """Postings with only title, location and salary set."""
    names = POSTINGS_SCHEMA.fieldNames()
    return spark.createDataFrame(
        [tuple(dict(zip(("title", "location", "normalized_salary"), r)).get(n) for n in names) for r in rows], POSTINGS_SCHEMA)


def plain_drift(old, new, numeric):
    a, b = [x for x in old if x is not None], [x for x in new if x is not None]
    if not a or not b:
        return None
    if numeric:
        return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})
    return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2


def test_drift(spark):
    old = [("Nurse", "Austin, TX", 100.0 * (i % 90)) for i in range(200)] + [(None, "Ohio", None), ("Cook", "Ohio", -0.0)]
    new = [("Nurse", "Austin, TX", 130.0 * (i % 70)) for i in range(90)] + [("nurse", None, None), ("Cook ", "Ohio", 0.0)]
    sides = [postings(spark, old), postings(spark, new)]
    found = {r["column"]: r for r in drift.export_drift(drift.paired_counts(*sides)).collect()}
    assert set(found) == set(drift.COLUMNS)
    for i, name in ((0, "title"), (2, "normalized_salary")):
        a, b = [r[i] for r in old], [r[i] for r in new]
        known = [x for x in b if x is not None]
        assert found[name]["drift"] == pytest.approx(plain_drift(a, b, i == 2))
        assert found[name]["old_missing"] == pytest.approx(a.count(None) / len(a))
        assert found[name]["new_missing"] == pytest.approx(b.count(None) / len(b))
        assert found[name]["unseen"] == pytest.approx(sum(x not in a for x in known) / len(known))
    assert tuple(found["remote_allowed"])[1:] == (1.0, 1.0, None, None)
    back = {r["column"]: r["drift"] for r in drift.export_drift(drift.paired_counts(*sides[::-1])).collect()}
    assert back == pytest.approx({name: r["drift"] for name, r in found.items()})


def test_drift_of_nothing(spark):
    none, some = postings(spark, []), postings(spark, [("Nurse", "Ohio", 1.0)])
    assert {tuple(r)[1:] for r in drift.export_drift(drift.paired_counts(none, none)).collect()} == {(None,) * 4}
    found = {r["column"]: tuple(r)[1:] for r in drift.export_drift(drift.paired_counts(none, some)).collect()}
    assert found["title"] == found["normalized_salary"] == (None, 0.0, 1.0, None)


def test_drift_of_an_export(spark):
    found = jobs.check_export_drift(spark, data_dir("sf0.01")).collect()
    assert {r["column"] for r in found} == set(drift.COLUMNS)
    assert all(0 <= x <= 1 for r in found for x in tuple(r)[1:] if x is not None)


def plain_r2(rows, names):
    """Least squares on one column of zeros and ones per value."""
    pay = np.array([r["normalized_salary"] for r in rows])
    columns = [np.ones(len(rows))]
    for name in names:
        columns += [np.array([r[name] == value for r in rows], float) for value in {r[name] for r in rows}]
    x = np.stack(columns, 1)
    errors = pay - x @ np.linalg.lstsq(x, pay, rcond=None)[0]
    return 1 - (errors ** 2).sum() / ((pay - pay.mean()) ** 2).sum()


def check_drivers(found, rows):
    assert [r[0] for r in found] == list(drivers.FEATURES)
    for name, n_values, alone, without, everything in found:
        assert n_values == len({r[name] for r in rows})
        others = [x for x in drivers.FEATURES if x != name]
        assert (alone, without, everything) == pytest.approx(
            (plain_r2(rows, [name]), plain_r2(rows, others), plain_r2(rows, drivers.FEATURES)), rel=1e-6, abs=1e-9)


def test_drivers_of_postings(spark):
    found = jobs.salary_drivers(spark, data_dir("sf0.1")).collect()
    from wagegrid.plans.cleaning import build_jobs

    check_drivers(found, build_jobs(spark, data_dir("sf0.1")).where("salary_source = 'Original'").collect())


def test_drivers_of_overlapping_categories(spark):
    # The work type follows from the state, and one level occurs in a single row.
    rows = [(float(i % 4), None if i % 5 == 0 else f"s{i % 5}", f"w{i % 5 // 2}", "rare" if i == 7 else f"l{i % 3}",
             float(i % 2), 50000.0 + 900 * (i % 4) + 37 * (i * i % 11)) for i in range(60)]
    table = spark.createDataFrame(rows, ", ".join(
        f"{name} {'double' if name in ('title_idx_num', 'remote_allowed') else 'string'}"
        for name in drivers.FEATURES) + ", normalized_salary double")
    mean = np.mean([r[5] for r in rows])
    check_drivers(drivers.salary_drivers(drivers.pay_cells(table, float(mean))), table.collect())
    flat = drivers.salary_drivers(drivers.pay_cells(table.withColumn("normalized_salary", table.remote_allowed * 0), 0.0))
    assert {r[2:] for r in flat} == {(None, None, None)} and flat[0][1] == 4
