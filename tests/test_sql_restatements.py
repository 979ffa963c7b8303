"""Each named job against its SQL restatement, run on DuckDB over the same tables."""

import pytest

from tests.conftest import data_dir, duck_for
from tests.support import assert_same_rows
from wagegrid.plans import cleaning, postings_reports as pr, profile_reports as pp, streaming_jobs as sj

CASES = {
    "fill_defaults": (cleaning.fill_defaults, cleaning.FILL_DEFAULTS_SQL),
    "extract_state": (cleaning.extract_state, cleaning.EXTRACT_STATE_SQL),
    "drop_salary_outliers": (cleaning.drop_salary_outliers, cleaning.DROP_SALARY_OUTLIERS_SQL),
    "impute_salary": (cleaning.impute_salary, cleaning.IMPUTE_SALARY_SQL),
    "bucket_rare_titles": (cleaning.bucket_rare_titles, cleaning.BUCKET_RARE_TITLES_SQL),
    "index_by_frequency": (cleaning.index_by_frequency, cleaning.INDEX_BY_FREQUENCY_SQL),
    "listing_timestamps": (cleaning.listing_timestamps, cleaning.LISTING_TIMESTAMPS_SQL),
    "dedupe_postings": (cleaning.dedupe_postings, cleaning.DEDUPE_POSTINGS_SQL),
    "prepare_jobs": (cleaning.prepare_jobs, cleaning.PREPARE_JOBS_SQL),
    "jobs_snapshot_csv": (cleaning.jobs_snapshot_csv, cleaning.JOBS_SNAPSHOT_CSV_SQL),
    "prepared_experience_salary": (cleaning.prepared_experience_salary, cleaning.PREPARED_EXPERIENCE_SALARY_SQL),
    "prepared_state_ranking": (cleaning.prepared_state_ranking, cleaning.PREPARED_STATE_RANKING_SQL),
    "avg_salary_by_state": (pr.avg_salary_by_state, pr.AVG_SALARY_BY_STATE_SQL),
    "rank_states": (pr.rank_states, pr.RANK_STATES_SQL),
    "top_states": (pr.top_states, pr.TOP_STATES_SQL),
    "avg_salary_by_experience": (pr.avg_salary_by_experience, pr.AVG_SALARY_BY_EXPERIENCE_SQL),
    "salary_by_level_and_work_type": (pr.salary_by_level_and_work_type, pr.SALARY_BY_LEVEL_AND_WORK_TYPE_SQL),
    "remote_salary_by_experience": (pr.remote_salary_by_experience, pr.REMOTE_SALARY_BY_EXPERIENCE_SQL),
    "company_salary_leaderboard": (pr.company_salary_leaderboard, pr.COMPANY_SALARY_LEADERBOARD_SQL),
    "weekly_salary_by_experience": (pr.weekly_salary_by_experience, pr.WEEKLY_SALARY_BY_EXPERIENCE_SQL),
    "monthly_salary_by_experience": (pr.monthly_salary_by_experience, pr.MONTHLY_SALARY_BY_EXPERIENCE_SQL),
    "top_titles_by_salary": (pr.top_titles_by_salary, pr.TOP_TITLES_BY_SALARY_SQL),
    "top_locations_by_salary": (pr.top_locations_by_salary, pr.TOP_LOCATIONS_BY_SALARY_SQL),
    "salary_by_work_type": (pr.salary_by_work_type, pr.SALARY_BY_WORK_TYPE_SQL),
    "salary_tiers": (pr.salary_tiers, pr.SALARY_TIERS_SQL),
    "tier_counts_by_state": (pr.tier_counts_by_state, pr.TIER_COUNTS_BY_STATE_SQL),
    "titles_by_experience": (pr.titles_by_experience, pr.TITLES_BY_EXPERIENCE_SQL),
    "title_summary": (pr.title_summary, pr.TITLE_SUMMARY_SQL),
    "max_salary_record": (pr.max_salary_record, pr.MAX_SALARY_RECORD_SQL),
    "remote_share": (pr.remote_share, pr.REMOTE_SHARE_SQL),
    "outliers_by_pay_period": (pr.outliers_by_pay_period, pr.OUTLIERS_BY_PAY_PERIOD_SQL),
    "remote_share_by_state": (pr.remote_share_by_state, pr.REMOTE_SHARE_BY_STATE_SQL),
    "days_open_by_work_type": (pr.days_open_by_work_type, pr.DAYS_OPEN_BY_WORK_TYPE_SQL),
    "repost_lag_by_company": (pr.repost_lag_by_company, pr.REPOST_LAG_BY_COMPANY_SQL),
    "salary_by_company_size": (pr.salary_by_company_size, pr.SALARY_BY_COMPANY_SIZE_SQL),
    "table_overview": (pp.table_overview, pp.TABLE_OVERVIEW_SQL),
    "missing_values": (pp.missing_values, pp.MISSING_VALUES_SQL),
    "column_profile": (pp.column_profile, pp.COLUMN_PROFILE_SQL),
    "duplicate_job_ids": (pp.duplicate_job_ids, pp.DUPLICATE_JOB_IDS_SQL),
    "top_values": (pp.top_values, pp.TOP_VALUES_SQL),
    "top_entities": (pp.top_entities, pp.TOP_ENTITIES_SQL),
    "numeric_summary": (pp.numeric_summary, pp.NUMERIC_SUMMARY_SQL),
    "salary_range_violations": (pp.salary_range_violations, pp.SALARY_RANGE_VIOLATIONS_SQL),
    "pay_periods_with_salary": (pp.pay_periods_with_salary, pp.PAY_PERIODS_WITH_SALARY_SQL),
    "view_apply_percentiles": (pp.view_apply_percentiles, pp.VIEW_APPLY_PERCENTILES_SQL),
    "posts_by_month": (pp.posts_by_month, pp.POSTS_BY_MONTH_SQL),
    "remote_flag_distribution": (pp.remote_flag_distribution, pp.REMOTE_FLAG_DISTRIBUTION_SQL),
    "skills_text_stats": (pp.skills_text_stats, pp.SKILLS_TEXT_STATS_SQL),
    "top_skill_tokens": (pp.top_skill_tokens, pp.TOP_SKILL_TOKENS_SQL),
    "check_work_type_twin": (pp.check_work_type_twin, pp.CHECK_WORK_TYPE_TWIN_SQL),
    "check_normalized_salary": (pp.check_normalized_salary, pp.CHECK_NORMALIZED_SALARY_SQL),
    "stream_ingest_postings": (sj.stream_ingest_postings, sj.STREAM_INGEST_POSTINGS_SQL),
    "stream_salary_by_experience": (sj.stream_salary_by_experience, sj.STREAM_SALARY_BY_EXPERIENCE_SQL),
    "stream_daily_listings": (sj.stream_daily_listings, sj.STREAM_DAILY_LISTINGS_SQL),
    "upsert_posting_counters": (sj.upsert_posting_counters, sj.UPSERT_POSTING_COUNTERS_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {"avg_salary_by_experience", "prepared_experience_salary", "salary_by_work_type",
           "posts_by_month", "jobs_snapshot_csv"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, dataset):
    fn, sql = CASES[name]
    got = fn(spark, data_dir(dataset))
    con = duck_for(dataset)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert got.columns == cols, f"columns differ: {got.columns} vs {cols}"
    assert_same_rows(got.collect(), want, ordered=name in ORDERED)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_first_remote_job(spark, dataset):
    got = {r["column"]: r["value"] for r in pr.first_remote_job(spark, data_dir(dataset)).collect()}
    row = duck_for(dataset).execute("""
        SELECT job_id, title, location FROM postings WHERE remote_allowed = 1.0
        ORDER BY job_id, views DESC NULLS LAST, applies DESC NULLS LAST LIMIT 1""").fetchall()
    if not row:
        assert got == {}
        return
    job_id, title, location = row[0]
    assert got["job_id"] == str(job_id) and got["title"] == title and got["location"] == location
    assert set(got) == {"job_id", "title", "company_name", "location", "formatted_work_type",
                        "formatted_experience_level", "normalized_salary"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_preview_postings(spark, dataset):
    got = pp.preview_postings(spark, data_dir(dataset)).collect()
    ids = [r[0] for r in duck_for(dataset).execute(
        "SELECT DISTINCT job_id FROM postings ORDER BY job_id LIMIT 10").fetchall()]
    assert [r["job_id"] for r in got] == ids
    assert got and len(got[0]) == 11
