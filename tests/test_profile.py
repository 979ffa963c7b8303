"""The fused profile agrees with the section-by-section reports."""

import pytest

from tests.conftest import data_dir
from wagegrid.operators import profile
from wagegrid.plans import profile_reports
from wagegrid.sources.tables import read_postings


def as_float(text):
    return None if text is None else float(text)


@pytest.fixture(scope="module")
def fused(spark):
    rows = profile_reports.profile_postings(spark, data_dir("odd")).collect()
    out = {}
    for r in rows:
        out.setdefault(r["section"], {})[(r["item"], r["metric"])] = r["value"]
    return out


@pytest.fixture(scope="module")
def postings(spark):
    return read_postings(spark, data_dir("odd"))


def test_schema_and_missing(fused, postings):
    for r in profile.column_profile(postings).collect():
        assert fused["schema"][(r["column"], "non_null")] == str(r["non_null"])
        assert fused["schema"][(r["column"], "type")] == r["type"]
    for r in profile.missing_values(postings).collect():
        assert fused["missing_values"][(r["column"], "missing")] == str(r["missing"])
        assert as_float(fused["missing_values"][(r["column"], "pct")]) == pytest.approx(r["pct"])


def test_numeric_summary(fused, postings):
    for r in profile.numeric_summary(postings).collect():
        for m in ["count", "mean", "stddev", "min", "max"]:
            got = fused["numeric_summary"][(r["column"], m)]
            assert (got is None and r[m] is None) or as_float(got) == pytest.approx(r[m])


def test_frequencies(fused, postings):
    for r in profile.top_values(postings).collect():
        item = f"{r['column']} / {r['rank']}"
        assert fused["top_values"][(item, "value")] == r["value"]
        assert fused["top_values"][(item, "count")] == str(r["count"])
    for r in profile.top_tokens(postings).collect():
        assert fused["skill_tokens"][(f"skill_token / {r['rank']}", "count")] == str(r["count"])
    for r in profile.counts_where_present(postings).collect():
        key = r["pay_period"] if r["pay_period"] is not None else "NULL"
        assert fused["pay_periods_with_salary"][(key, "count")] == str(r["count"])
    months = {r["listed_month"] or "NULL": str(r["count"]) for r in profile.posts_by_month(postings).collect()}
    assert {k[0]: v for k, v in fused["posts_by_month"].items()} == months


def test_single_values(fused, postings):
    overview = profile.table_overview(postings).first()
    assert fused["overview"][("", "rows")] == str(overview["rows"])
    text = profile.text_length_stats(postings).first()
    assert fused["skills_text"][("", "max_length")] == str(text["max_length"])
    assert fused["salary_range_violations"][("", "violations")] == \
        str(profile.range_violations(postings).first()["violations"])


def test_duplicate_keys_compares_whole_rows(spark):
    rows = [(1, 0.0, None), (1, -0.0, None), (1, None, "0.0"), (None, float("nan"), ""), (None, float("nan"), "")]
    found = profile.duplicate_keys(spark.createDataFrame(rows, "job_id long, a double, b string")).first()
    assert tuple(found) == (5, 1, 4, 2)
