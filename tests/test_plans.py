"""Physical plans: work stays in the JVM, scans read only needed columns, top-k is a limit."""

import pytest

from tests.conftest import data_dir
from wagegrid.plans import cleaning, export_reports, postings_reports as pr, profile_reports as pp

LAZY_JOBS = [
    pr.avg_salary_by_state, pr.rank_states, pr.top_states, pr.avg_salary_by_experience,
    pr.company_salary_leaderboard, pr.salary_by_work_type, pr.salary_tiers, pr.title_summary,
    pr.max_salary_record, pp.top_values, pp.view_apply_percentiles, pp.check_normalized_salary,
    pp.top_skill_tokens, cleaning.index_by_frequency, cleaning.bucket_rare_titles,
    export_reports.experience_salary_report, export_reports.job_lines_file_summary,
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, job):
    plan = physical(job(spark, data_dir("sf0.01")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = physical(pr.avg_salary_by_state(spark, data_dir("sf0.01")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "location" in schema and "normalized_salary" in schema
    assert "description" not in schema and "title" not in schema


def test_top_states_is_a_limit(spark):
    plan = physical(pr.top_states(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_aggregations_combine_map_side(spark):
    plan = physical(pr.avg_salary_by_state(spark, data_dir("sf0.01")))
    assert "partial_avg" in plan and "partial_count" in plan
