"""Jobs that compare, repair and fill in pay, against SQL and plain Python."""

import math
import random
from collections import defaultdict

import pytest

from tests.conftest import data_dir, duck_for
from tests.support import assert_same_rows
from wagegrid.operators import peers, places
from wagegrid.plans import pay_reports as pay

CASES = {
    "pay_against_peers": (pay.pay_against_peers, pay.PAY_AGAINST_PEERS_SQL),
    "repair_salary_units": (pay.repair_salary_units, pay.REPAIR_SALARY_UNITS_SQL),
    "unify_state_names": (pay.unify_state_names, pay.UNIFY_STATE_NAMES_SQL),
    "state_pay_index": (pay.state_pay_index, pay.STATE_PAY_INDEX_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    got, con = job(spark, data_dir(dataset)), duck_for(dataset)
    want = con.execute(sql).fetchall()
    assert got.columns == [d[0] for d in con.description] and want
    assert_same_rows(got.collect(), want)


def test_all_states_both_ways(spark):
    texts = {}
    for code, name in places.US_STATES.items():
        texts |= {f"Fairview, {code}": code, f"{name}, United States": code, f" {name.upper()} ,": code, code.lower(): code}
    texts |= {"Toronto, ON": None, "United States": None, ",": None, "Greater Boston Area": None, "": None,
              "Lakeview, Ohio, united states": "OH"}
    rows = spark.createDataFrame([(t, "x") for t in texts], "location string, us_state_old string")
    assert {r["location"]: r["us_state"] for r in places.location_states(rows).collect()} == texts
    assert len(places.US_STATES) == 51


PAY_SCHEMA = ("job_id long, title string, formatted_experience_level string, location string, "
              "normalized_salary double, min_salary double, max_salary double, med_salary double, pay_period string")


def test_salary_units_at_the_bounds(spark):
    nan = math.nan
    rows = [  # annual, min, max, median, period -> status, salary, period
        ((10000.0, None, None, None, None), ("kept", 10000.0, None)),
        ((160000.0, 1.0, 1.0, None, "HOURLY"), ("kept", 160000.0, "HOURLY")),
        ((160000.01, 40.0, 60.0, None, "HOURLY"), ("recomputed", 104000.0, "HOURLY")),
        ((9999.0, 10000.0, None, 10000.0, "YEARLY"), ("recomputed", 10000.0, "YEARLY")),
        ((1e8, 40.0, 60.0, None, "YEARLY"), ("corrected", 104000.0, "HOURLY")),
        # Weekly and twice a month both fit.
        ((1e8, 2000.0, 2000.0, None, "HOURLY"), ("unresolved", 1e8, "HOURLY")),
        ((nan, None, None, None, "yearly"), ("unresolved", nan, "yearly")),
        ((0.0, nan, 1.0, 50.0, None), ("unresolved", 0.0, None)),
    ]
    table = spark.createDataFrame([(i, "t", None, "x", *r) for i, (r, _) in enumerate(rows)], PAY_SCHEMA)
    found = peers.repair_salary_units(table).orderBy("job_id").collect()
    assert str([(r["status"], r["salary"], r["period"]) for r in found]) == str([want for _, want in rows])
    assert peers.repair_salary_units(table.limit(0)).count() == 0


def test_salaries_from_peers(spark):
    """Against a plain reading, with a group that holds a third of all rows."""
    random.seed(4)

    def row(i):
        title = random.choice([" Cook\t", "cook", "COOK", "Nurse", None] + [f"Rare {n}" for n in range(12)])
        if i % 3 == 0:
            title = "cook"
        place = random.choices(["Austin, TX", "Ohio", None, "A, B, C", "Rare, R"], [30, 9, 2, 2, 1])[0]
        salary = random.choices([None, random.randint(200, 900) * 100.0, 5e9, math.nan], [40, 57, 2, 1])[0]
        level = random.choices(["Entry", "Associate", None], [6, 3, 1])[0]
        return i % 200, title, level, place, salary, None, None, None, None

    rows = [row(i) for i in range(320)]

    def keys(r):
        state = r[3] and (r[3].split(",")[1] if "," in r[3] else r[3]).strip()
        return {"title": r[1] and r[1].strip().lower(), "level": r[2], "state": state}

    groups = defaultdict(list)
    for r in rows:
        if r[4] is not None and 10000 <= r[4] <= 160000:
            for level in [*peers.PEER_LEVELS, ()]:
                groups[level, tuple(keys(r)[c] for c in level)].append(r[4])
    wanted = []
    for r in rows:
        if r[4] is not None:
            wanted.append((r[0], r[4], "Original", None))
            continue
        for level in [*peers.PEER_LEVELS, ()]:
            donors = sorted(groups[level, tuple(keys(r)[c] for c in level)])
            if len(donors) >= 10 or not level:
                wanted.append((r[0], donors[(len(donors) + 1) // 2 - 1], ", ".join(level) or "all", len(donors)))
                break
    table = spark.createDataFrame(rows, PAY_SCHEMA)
    found = [tuple(r) for r in peers.impute_salary_by_peers(table).collect()]
    assert sorted(map(str, found)) == sorted(map(str, wanted))
    assert len({r[2] for r in wanted}) > 4
    none = table.where("normalized_salary IS NULL")
    assert {tuple(r)[1:] for r in peers.impute_salary_by_peers(none).collect()} == {(None, "all", 0)}
    assert peers.impute_salary_by_peers(table.limit(0)).count() == 0
