"""Column expressions and small operators on hand-built rows, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from wagegrid.functions import (
    clean_experience,
    default_if_blank,
    double_or_zero,
    epoch_ms_to_timestamp,
    extract_state,
    month_key,
    parse_decimal,
    salary_tier,
    split_tokens,
    work_type_twin,
)
from wagegrid.operators import prepare, salary
from wagegrid.operators.stats import (
    global_nearest_rank,
    global_row_number,
    nearest_rank_quantiles,
    top_k,
    with_value_buckets,
)
from wagegrid.sources.tables import POSTINGS_SCHEMA


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_default_if_blank(spark):
    df = one_col(spark, [None, "", "   ", "\t", " Director\t"])
    got = [r[0] for r in df.select(default_if_blank("v")).collect()]
    assert got == ["Unknown", "Unknown", "Unknown", "Unknown", "Director"]


def test_double_or_zero(spark):
    df = one_col(spark, ["abc", "1,000", "", "1e3", " 12 ", None])
    assert [r[0] for r in df.select(double_or_zero("v")).collect()] == [0.0, 0.0, 0.0, 1000.0, 12.0, 0.0]


def test_clean_experience(spark):
    df = one_col(spark, ["0.0", "1.0", "", "Director"])
    assert [r[0] for r in df.select(clean_experience("v")).collect()] == ["Unknown"] * 3 + ["Director"]


def test_salary_tier_boundaries(spark):
    df = one_col(spark, [59999.99, 60000.0, 99999.99, 100000.0, None, float("nan")], "v double")
    got = [r[0] for r in df.select(salary_tier(double_or_zero("v"))).collect()]
    assert got == ["Low", "Mid", "Mid", "High", "Low", "High"]


def test_split_tokens(spark):
    df = one_col(spark, ["SQL, Java ,,a / b"])
    assert df.select(split_tokens("v")).first()[0] == ["sql", "java", "a / b"]


def test_extract_state(spark):
    df = one_col(spark, ["Raleigh, NC", "United States", "A, B, C", None, "Austin,"])
    assert [r[0] for r in df.select(extract_state("v")).collect()] == ["NC", "United States", "B", None, ""]


def test_parse_decimal(spark):
    df = one_col(spark, ["1e3", "NaN", "1,000", "abc", "", "-2.5", ".5", "Infinity", "12."])
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [1000.0, None, None, None, None, -2.5, 0.5, None, 12.0]


def test_epoch_and_month(spark):
    df = one_col(spark, [1869993461308.9, float("nan"), None, 1e300, -1.0], "v double")
    rows = df.select(epoch_ms_to_timestamp("v").alias("ts"), month_key("v").alias("m")).collect()
    assert rows[0]["m"] == "2029-04"
    assert rows[1]["ts"] is None and rows[2]["ts"] is None and rows[3]["ts"] is None
    assert rows[4]["m"] == "1969-12"


def test_work_type_twin(spark):
    df = one_col(spark, ["Full-time", "Part-time", None])
    assert [r[0] for r in df.select(work_type_twin("v")).collect()] == ["FULL_TIME", "PART_TIME", None]


def test_lower_median_and_percentiles(spark):
    df = spark.createDataFrame([("a", float(x)) for x in [1, 2, 3, 4]] + [("b", 5.0)] + [("c", None)],
                               "k string, v double")
    got = {r["k"]: r["m"] for r in nearest_rank_quantiles(df, ["k"], "v", [0.5], ["m"]).collect()}
    assert got == {"a": 2.0, "b": 5.0}
    whole = global_nearest_rank(df, "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).first()
    assert (whole["p50"], whole["p90"], whole["p99"]) == (3.0, 5.0, 5.0)


def test_global_median_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert global_nearest_rank(df, "v", [0.5]).first()[0] is None


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 503).alias("v"), F.col("id"))
    ranked = global_row_number(df, [F.desc("v"), F.asc("id")], "r", bucket_by="v", descending=True,
                               num_buckets=5).collect()
    by_rank = [r["v"] for r in sorted(ranked, key=lambda r: r["r"])]
    assert [r["r"] for r in sorted(ranked, key=lambda r: r["r"])] == list(range(1, 501))
    assert by_rank == sorted(by_rank, reverse=True)


def test_top_k_plans_a_limit(spark):
    df = spark.range(0, 100).select(F.col("id").alias("v"))
    plan = top_k(df, [F.desc("v")], 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalLimit 3" in plan
    assert [r["v"] for r in top_k(df, [F.desc("v")], 3).orderBy("rank").collect()] == [99, 98, 97]


def postings_rows(spark, rows):
    """Postings with every column NULL except those given per row (made up for the test)."""
    names = [f.name for f in POSTINGS_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, POSTINGS_SCHEMA)


def test_frequency_codes_ties(spark):
    df = postings_rows(spark, [{"job_id": i, "location": v} for i, v in enumerate(["b", "a", "c", "c", None])])
    coded = prepare.index_by_frequency(df, ["location"], "_idx").collect()
    codes = {r["location"]: r["location_idx"] for r in coded}
    assert codes == {"c": 0.0, "a": 1.0, "b": 2.0, None: None}


def test_title_summary_case(spark):
    df = postings_rows(spark, [{"job_id": i, "title": t, "formatted_experience_level": "X"}
                               for i, t in enumerate(["b", "a", "a", "B", "c"])])
    row = salary.title_summary(df).first()
    assert (row["n_titles"], row["sample"]) == (4, "B | a | b")


def test_avg_by_experience_boundaries(spark):
    rows = [{"job_id": i, "formatted_experience_level": "small", "normalized_salary": 1.0} for i in range(100)]
    rows += [{"job_id": 1000 + i, "formatted_experience_level": "big"} for i in range(101)]
    rows += [{"job_id": 5000 + i, "formatted_experience_level": None, "normalized_salary": 7.0} for i in range(101)]
    rows += [{"job_id": 9000 + i, "formatted_experience_level": "Unknown"} for i in range(101)]
    got = {r["experience_level"]: (r["avg_salary"], r["job_count"])
           for r in salary.avg_salary_by_experience(postings_rows(spark, rows)).collect()}
    assert got == {"big": (None, 101), None: (7.0, 101), "Unknown": (None, 101)}


def test_state_average_skips_nulls(spark):
    df = postings_rows(spark, [{"job_id": 1, "location": "X, NC", "normalized_salary": 100.0},
                               {"job_id": 2, "location": "Y, NC"}])
    row = salary.avg_salary_by_state(df).first()
    assert (row["postings"], row["salaried"], row["avg_salary"]) == (2, 1, 100.0)


def test_max_salary_record_nan_and_ties(spark):
    df = postings_rows(spark, [
        {"job_id": 5, "title": "b", "location": "Q", "normalized_salary": 10.0},
        {"job_id": 3, "title": "z", "location": "Q", "normalized_salary": 10.0},
        {"job_id": 9, "title": "a", "location": "Q", "normalized_salary": 1.0}])
    assert salary.max_salary_record(df).first()["job_id"] == 3
    with_nan = df.unionByName(postings_rows(spark, [{"job_id": 99, "title": "n", "location": "Q",
                                                     "normalized_salary": float("nan")}]))
    assert math.isnan(salary.max_salary_record(with_nan).first()["salary"])
    assert salary.max_salary_record(df.limit(0)).count() == 0


def test_remote_share_empty(spark):
    row = salary.remote_share(postings_rows(spark, [{"job_id": 1}]).limit(0)).first()
    assert (row["total"], row["remote"], row["pct"]) == (0, 0, 0.0)


def test_dedupe_prefers_latest_then_views(spark):
    df = postings_rows(spark, [
        {"job_id": 1, "listed_time": 5.0, "views": None, "title": "old"},
        {"job_id": 1, "listed_time": 5.0, "views": 3.0, "title": "new"},
        {"job_id": 1, "listed_time": 4.0, "views": 9.0, "title": "older"},
        {"job_id": 2, "listed_time": None, "title": "only"}])
    got = {r["job_id"]: r["title"] for r in prepare.dedupe_latest(df).collect()}
    assert got == {1: "new", 2: "only"}
    once = prepare.dedupe_latest(df)
    assert sorted(map(tuple, prepare.dedupe_latest(once).collect())) == sorted(map(tuple, once.collect()))


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_survive_repartitioning(spark, partitions):
    df = postings_rows(spark, [{"job_id": i, "location": f"C, S{i % 4}", "normalized_salary": float(i % 9)}
                               for i in range(200)]).repartition(partitions)
    got = sorted(map(tuple, salary.rank_states(df).collect()))
    ref = sorted(map(tuple, salary.rank_states(df.coalesce(1)).collect()))
    assert got == ref


def test_quantiles_of_a_hot_group_spread_over_partitions(spark):
    # One key holds most rows with many distinct values, so its range spans partitions.
    rows = [("hot", float(i % 997)) for i in range(6000)] + [("cold", float(i)) for i in range(7)] + [(None, 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["p50"], r["p90"], r["rows"]) for r in
           nearest_rank_quantiles(df, ["k"], "v", [0.5, 0.9], ["p50", "p90"], extra_stats=True).collect()}

    def nearest(values, p):
        values = sorted(values)
        return values[math.ceil(p * len(values)) - 1]

    for key in ["hot", "cold", None]:
        vals = [v for k, v in rows if k == key]
        assert got[key] == (nearest(vals, 0.5), nearest(vals, 0.9), len(vals))
    buckets = with_value_buckets(df, "v", "b", 8).where(F.col("k") == "hot")
    assert buckets.select("b").distinct().count() > 1


def test_basics(spark):
    from wagegrid.operators import basics
    text = one_col(spark, ["1.0", "1", "true", "", None], "remote_allowed string")
    assert basics.filter_remote(text).count() == 1
    assert basics.filter_remote(text.select(F.lit(1).alias("x"))).count() == 0
    nums = basics.cast_numeric(one_col(spark, ["abc", "2.5", None]), ["v"])
    assert [r[0] for r in nums.collect()] == [None, 2.5, None]
    labelled = basics.label_nulls(spark.createDataFrame([(None, None)], "k string, a double"),
                                  {"k": "Unknown", "a": "N/A"}).first()
    assert (labelled["k"], labelled["a"]) == ("Unknown", "N/A")
    assert basics.row_count(nums).first()["rows"] == 3
    assert basics.sql_over(nums, "SELECT count(v) AS n FROM {rows}").first()["n"] == 1
    parts = basics.random_split(spark.range(1000), (0.8, 0.2), 42)
    assert sum(p.count() for p in parts) == 1000


def test_row_number_within_groups_over_buckets(spark):
    rows = [("hot", i % 50, i) for i in range(3000)] + [("cold", i, i) for i in range(5)] + [(None, 1, 0)]
    df = spark.createDataFrame(rows, "k string, v long, id long")
    got = global_row_number(df, [F.desc("v"), F.asc("id")], "r", bucket_by="v", descending=True,
                            num_buckets=6, keys=["k"]).collect()
    for key in ["hot", "cold", None]:
        mine = sorted((r["r"], -r["v"], r["id"]) for r in got if r["k"] == key)
        assert [m[0] for m in mine] == list(range(1, len(mine) + 1))
        assert [m[1:] for m in mine] == sorted(m[1:] for m in mine)


def test_bucket_rare_min_count(spark):
    df = postings_rows(spark, [{"job_id": i, "title": t} for i, t in enumerate(["a", "a", "a", "b", "b", "c", None])])
    codes = {r["title"]: r["title_idx_num"] for r in prepare.bucket_rare(df, top_n=None, min_count=2).collect()}
    assert codes == {"a": 1.0, "b": 2.0, "c": 0.0, None: 0.0}
    top1 = {r["title"]: r["title_idx_num"] for r in prepare.bucket_rare(df, top_n=1).collect()}
    assert top1 == {"a": 1.0, "b": 0.0, "c": 0.0, None: 0.0}


def test_value_buckets_follow_order(spark):
    df = spark.createDataFrame([(float(x),) for x in range(100)] + [(float("nan"),)], "v double")
    up = sorted((r["v"], r["b"]) for r in with_value_buckets(df, "v", "b", 4).collect() if r["v"] == r["v"])
    assert [b for _, b in up] == sorted(b for _, b in up) and up[-1][1] > up[0][1]
    rows = with_value_buckets(df, "v", "b", 4, descending=True).collect()
    nan_bucket = [r["b"] for r in rows if r["v"] != r["v"]][0]
    assert nan_bucket == min(r["b"] for r in rows)


def test_split_fields_handles_long_quoted_fields(spark):
    from wagegrid.sources.line_csv import split_fields, unquote

    long_text = "word, " * 6000
    quoted = 'say ""hi"" ' * 2000
    df = spark.createDataFrame([(f'a,"{long_text}",b',), (f'"{quoted}",x',)], "line string")
    rows = df.select(F.transform(split_fields("line"), lambda f: unquote(f)).alias("f")).collect()
    assert rows[0]["f"] == ["a", long_text, "b"]
    assert rows[1]["f"] == [quoted.replace('""', '"'), "x"]
