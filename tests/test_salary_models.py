"""Salary models: nothing of a row's own fold reaches its features, and predictions beat the mean."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tests.conftest import data_dir
from wagegrid.operators import salary_models as models
from wagegrid.plans import cleaning
from wagegrid.plans import salary_models as jobs
from wagegrid.session import output_path


def test_models_are_compared_and_the_best_is_saved(spark):
    found = jobs.compare_salary_models(spark, data_dir("sf0.1")).collect()
    by_name = {r["model"]: r for r in found}
    cleaned = cleaning.cleaned_rows(spark, data_dir("sf0.1")).where("salary_source = 'Original'")
    pay = [r[0] for r in cleaned.select("normalized_salary").collect()]
    assert {r["rows"] for r in found} == {len(pay)}
    assert by_name["mean"]["rmse"] == pytest.approx(np.std(pay), rel=0.02)
    best = min(found, key=lambda r: r["rank"])
    assert best["rmse"] <= 0.95 * by_name["mean"]["rmse"]
    assert len({round((1 - r["r2"]) / r["rmse"] ** 2 * 1e9, 6) for r in found}) == 1
    path = output_path(spark, "compare_salary_models", "model")
    again = models.predict(cleaned.withColumn("extra", cleaned.title), ["job_id"], best["model"], path)
    assert again.columns == ["job_id", "predicted_salary"] and again.count() == len(pay)


def test_encodings_leave_out_own_and_held_out_fold(spark):
    rows = [(100.0 * (i % 7) + i, i % 5, f"t{i % 3}", None if i % 4 else "TX", "w", "l", "0.0") for i in range(60)]
    table = spark.createDataFrame(rows, "label double, fold int, " + ", ".join(f"{c} string" for c in models.FEATURES))
    encodings = models.Encodings.of(models.value_sums(table))
    found = encodings.attach(table).select(
        "label", "fold", "title", vector_to_array(encodings.features(2)).alias("x")).collect()
    assert len(found) == len(rows)
    for r in found:
        used = [x for x in rows if x[1] not in (2, r["fold"])]
        same = [x[0] for x in used if x[2] == r["title"]]
        mean = sum(x[0] for x in used) / len(used)
        assert r["x"][0] == pytest.approx((sum(same) + 20 * mean) / (len(same) + 20))


def test_score_new_export(spark):
    scored = jobs.score_new_export(spark, data_dir("sf0.1"))
    assert scored.columns == ["file_name", "first_line_no", "job_id", "normalized_salary", "predicted_salary"]
    rows = scored.collect()
    assert rows and all(math.isfinite(r["predicted_salary"]) for r in rows)
    known = [r for r in rows if r["normalized_salary"] and 10000 <= r["normalized_salary"] <= 160000]
    mean = cleaning.cleaned_rows(spark, data_dir("sf0.1")).where("salary_source = 'Original'").agg(
        {"normalized_salary": "avg"}).first()[0]
    errors = [sum((r["normalized_salary"] - p) ** 2 for r, p in zip(known, ps))
              for ps in ([r["predicted_salary"] for r in known], [mean] * len(known))]
    assert errors[0] < errors[1]
