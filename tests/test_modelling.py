"""Modelling jobs against numpy brute force on the same rows, plus their laws."""

import math

import numpy as np
import pytest

from tests.conftest import data_dir
from wagegrid.plans import modelling

DATASET = "sf0.1"


@pytest.fixture(scope="module")
def vectors(spark):
    rows = modelling.feature_vectors(spark, data_dir(DATASET)).collect()
    x = np.array([r["features_raw"] for r in rows])
    y = np.array([r["label"] for r in rows])
    return rows, x, y


def test_split_laws(spark):
    first = modelling.train_test_split(spark, data_dir(DATASET))
    a = {(r["file_name"], r["line_no"]): r["split"] for r in first.collect()}
    b = {(r["file_name"], r["line_no"]): r["split"] for r in
         modelling.train_test_split(spark, data_dir(DATASET)).repartition(3).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert 0.75 <= share <= 0.85
    assert first.count() == len(a)


def test_feature_vectors_one_hot(spark, vectors):
    rows, x, y = vectors
    assert x.shape[0] == len(rows) > 0
    # Every one-hot block holds at most one 1.0 and the trailing numeric slots are codes.
    assert set(np.unique(x[:, :-2])) <= {0.0, 1.0}
    assert (x[:, -1] >= 0).all()


def test_scaling_stats_match_numpy(spark, vectors):
    rows, x, y = vectors
    stats = sorted(modelling.feature_scaling_stats(spark, data_dir(DATASET)).collect(), key=lambda r: r["slot"])
    assert len(stats) == x.shape[1]
    np.testing.assert_allclose([r["mean"] for r in stats], x.mean(axis=0), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose([r["std"] for r in stats], x.std(axis=0, ddof=1), rtol=1e-7, atol=1e-9)


def test_standardized_laws(spark):
    rows = modelling.standardized_features(spark, data_dir(DATASET)).collect()
    z = np.array([r["features"] for r in rows])
    assert np.allclose(z.mean(axis=0), 0.0, atol=1e-9)
    sd = z.std(axis=0, ddof=1)
    assert np.all(np.isclose(sd, 1.0, atol=1e-9) | np.isclose(sd, 0.0, atol=1e-12))


def test_coefficients_are_minimum_norm_least_squares(spark):
    rows = modelling.standardized_features(spark, data_dir(DATASET)).collect()
    z = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    design = np.hstack([np.ones((len(y), 1)), z])
    coef = {r["slot"]: r["coefficient"] for r in
            modelling.salary_linear_coefficients(spark, data_dir(DATASET)).collect()}
    b, w = coef[-1], np.array([coef[i] for i in range(z.shape[1])])
    ours = np.sum((y - b - z @ w) ** 2)
    best, *_ = np.linalg.lstsq(design, y, rcond=None)
    minimum = np.sum((y - design @ best) ** 2)
    assert ours <= minimum * (1 + 1e-6) + 1e-6
    # Minimum norm over the slots: centred least squares via pseudo-inverse.
    zc, yc = z - z.mean(axis=0), y - y.mean()
    w_ref = np.linalg.pinv(zc) @ yc
    np.testing.assert_allclose(w, w_ref, rtol=1e-4, atol=1e-4 * max(1.0, np.abs(w_ref).max()))


def test_train_salary_model_laws(spark):
    row = modelling.train_salary_model(spark, data_dir(DATASET)).first()
    kept = modelling.train_test_split(spark, data_dir(DATASET)).count()
    assert row["train_rows"] + row["test_rows"] <= kept
    assert 0.75 <= row["train_rows"] / (row["train_rows"] + row["test_rows"]) <= 0.85
    assert row["rmse"] >= 0 and row["r2"] <= 1


def test_predictions_are_finite_and_centred(spark, vectors):
    _, _, y = vectors
    preds = [r["predicted_salary"] for r in modelling.predict_missing_salaries(spark, data_dir(DATASET)).collect()]
    assert preds and all(math.isfinite(p) for p in preds)
    assert abs(np.mean(preds) - y.mean()) <= 0.25 * y.mean()


def test_planted_linear_salary_is_learned(spark):
    # Made-up rows: salary is an exact linear function of the codes and the remote flag.
    rows = []
    for i in range(400):
        s, w, t, e, r = i % 7, i % 3, i % 5, float(i % 4), float(i % 2)
        salary = 50000 + 3000 * s + 7000 * w - 2000 * t + 4000 * e + 10000 * r
        rows.append(("f", i, "Original", float(salary), float(s), float(w), float(t), e, r))
    df = spark.createDataFrame(rows, "file_name string, line_no long, salary_source string, normalized_salary double, "
                                     "state_idx_num double, formatted_work_type_idx_num double, title_idx_num double, "
                                     "formatted_experience_level_idx_num double, remote_allowed double")
    from pyspark.ml.regression import LinearRegression

    from wagegrid.operators import ml
    split = ml.hashed_split(df)
    model = ml.fit_salary_model(split.where("split = 'train'"),
                                estimator=LinearRegression(featuresCol="features", labelCol="normalized_salary",
                                                           solver="normal"))
    rmse, r2 = ml.regression_metrics(model.transform(split.where("split = 'test'")))
    assert rmse < 1.0 and r2 > 0.999999
    tuned = ml.fit_salary_model(split.where("split = 'train'"))
    assert ml.regression_metrics(tuned.transform(split.where("split = 'test'")))[1] > 0.99


def test_feature_vectors_match_brute_force(spark):
    from wagegrid.operators import ml
    from wagegrid.operators.exports import job_rows
    from wagegrid.sources.tables import read_job_lines

    kept = ml.whole_codes(ml.modelling_rows(job_rows(read_job_lines(spark, data_dir(DATASET))))).collect()
    sizes = [int(max(r[c] for r in kept)) for c in ml.ONE_HOT_INPUTS]

    def expected(r):
        out = []
        for c, size in zip(ml.ONE_HOT_INPUTS, sizes):
            block = [0.0] * size
            if int(r[c]) < size:
                block[int(r[c])] = 1.0
            out += block
        return out + [r["formatted_experience_level_idx_num"], r["remote_allowed"]]

    want = {(r["file_name"], r["line_no"]): (expected(r), r["normalized_salary"]) for r in kept}
    got = {(r["file_name"], r["line_no"]): (list(r["features_raw"]), r["label"])
           for r in modelling.feature_vectors(spark, data_dir(DATASET)).collect()}
    assert got == want
