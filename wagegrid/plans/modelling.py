"""Named modelling jobs over the cleaned-jobs export: split, features, scaling, fit, score.

Modelling rows are export lines with salary_source 'Original', a numeric salary and all
five features. Fitted models and scored rows are written under the session's output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators import ml
from wagegrid.operators.exports import job_rows
from wagegrid.session import output_path, record_counts, shared_dir
from wagegrid.sources.files import write_parquet
from wagegrid.sources.tables import read_job_lines


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed export rows, checkpointed to the shared folder: model fitting makes several
    passes, and each would otherwise parse the text again."""
    shared_dir(spark)
    return job_rows(read_job_lines(spark, data_dir)).checkpoint(eager=True)


def _feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.whole_codes(ml.modelling_rows(_jobs(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling line assigned to 'train' (about 80%) or 'test', by a seeded hash."""
    rows = ml.modelling_rows(_jobs(spark, data_dir))
    return ml.hashed_split(rows).select("file_name", "line_no", "split")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot state, work-type and title codes plus experience code and remote flag."""
    raw = ml.raw_features(_feature_rows(spark, data_dir))
    return raw.select("file_name", "line_no", ml.vector_to_array("features_raw").alias("features_raw"), "label")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every raw feature slot."""
    rows = _feature_rows(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], "slot int, mean double, std double")
    return ml.slot_stats(ml.raw_features(rows))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feature vectors centred and scaled by the slot statistics of all rows."""
    rows = _feature_rows(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], "file_name string, line_no bigint, features array<double>, label double")
    scaled = ml.standardize(ml.raw_features(rows))
    return scaled.select("file_name", "line_no", ml.vector_to_array("features").alias("features"), "label")


def salary_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of salary on the standardised features (slot -1 is the
    intercept); minimum-norm where slots are collinear."""
    rows = _feature_rows(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], "slot int, coefficient double")
    scaled = ml.standardize(ml.raw_features(rows))
    b, w = ml.least_squares(scaled)
    found = [(-1, float(b))] + [(i, float(x)) for i, x in enumerate(w)]
    return spark.createDataFrame(found, "slot int, coefficient double")


def train_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit encoders, scaler and linear regression on the training split only, save the
    model, and report train/test sizes with test RMSE and R squared (NULL without rows)."""
    rows = ml.hashed_split(_feature_rows(spark, data_dir))
    train = rows.where(F.col("split") == "train").persist()
    test = rows.where(F.col("split") == "test")
    train_rows, test_rows = train.count(), test.count()
    record_counts(spark, "train_salary_model", {"train_rows": train_rows, "test_rows": test_rows})
    rmse = r2 = None
    if train_rows:
        model = ml.fit_salary_model(train)
        model.write().overwrite().save(output_path(spark, "train_salary_model", "model"))
        if test_rows:
            rmse, r2 = map(float, ml.regression_metrics(model.transform(ml.unseen_as_invalid(test))))
    train.unpersist()
    return spark.createDataFrame([(train_rows, test_rows, rmse, r2)],
                                 "train_rows bigint, test_rows bigint, rmse double, r2 double")


def predict_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on lines with original salaries, then predict a salary for every imputed line
    whose features are present; the model and the scored rows are written."""
    jobs = _jobs(spark, data_dir)
    train = ml.whole_codes(ml.modelling_rows(jobs))
    if train.isEmpty():
        return spark.createDataFrame([], "file_name string, line_no bigint, predicted_salary double")
    model = ml.fit_salary_model(train)
    model.write().overwrite().save(output_path(spark, "predict_missing_salaries", "model"))
    imputed = ml.unseen_as_invalid(ml.modelling_rows(jobs, source="Imputed", require_label=False))
    scored = model.transform(imputed).select("file_name", "line_no", F.col("prediction").alias("predicted_salary"))
    path = write_parquet(scored, output_path(spark, "predict_missing_salaries", "scored"))
    return spark.read.parquet(path)
