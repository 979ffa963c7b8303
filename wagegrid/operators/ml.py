"""Salary regression on the cleaned jobs: split, encode, assemble, scale, fit, score.

Everything is MLlib: ``OneHotEncoder``, ``VectorAssembler``, ``StandardScaler``,
``LinearRegression`` and ``Summarizer`` aggregate on the executors; only fitted
parameters (one value per feature slot) reach the driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

LABEL = "normalized_salary"
ONE_HOT_INPUTS = ["state_idx_num", "formatted_work_type_idx_num", "title_idx_num"]
ONE_HOT_OUTPUTS = ["state_vec", "work_type_vec", "title_vec"]
NUMERIC_FEATURES = ["formatted_experience_level_idx_num", "remote_allowed"]
FEATURE_INPUTS = ONE_HOT_INPUTS + NUMERIC_FEATURES
KEY = ["file_name", "line_no"]

# Split parameters: weights for train / test and the seed of the hashed assignment.
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 42
_HASH_BUCKETS = 1_000_000


def modelling_rows(jobs: DataFrame, source: str = "Original", require_label: bool = True) -> DataFrame:
    """Rows with ``salary_source`` equal to ``source`` and all five features present
    (and a numeric label when ``require_label``)."""
    cond = F.col("salary_source") == F.lit(source)
    if require_label:
        cond = cond & F.col(LABEL).isNotNull()
    for c in FEATURE_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return jobs.where(cond)


def whole_codes(df: DataFrame) -> DataFrame:
    """Keep rows whose one-hot codes are whole numbers >= 0."""
    cond = None
    for c in ONE_HOT_INPUTS:
        term = (F.col(c) >= 0) & (F.col(c) == F.floor(F.col(c))) & ~F.isnan(F.col(c))
        cond = term if cond is None else cond & term
    return df.where(cond)


def hashed_split(df: DataFrame, key: list[str] = KEY, weights: tuple[float, float] = SPLIT_WEIGHTS,
                 seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` = 'train' / 'test' from a seeded hash of the row key.

    Deterministic for a given seed and input, independent of partitioning, and blind to
    the label.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(_HASH_BUCKETS))
    share = weights[0] / (weights[0] + weights[1])
    return df.withColumn("split", F.when(h < F.lit(int(share * _HASH_BUCKETS)), "train").otherwise("test"))


def one_hot_encoder(handle_invalid: str = "error") -> OneHotEncoder:
    """One-hot of the state, work-type and title codes; the last category is dropped."""
    return OneHotEncoder(inputCols=ONE_HOT_INPUTS, outputCols=ONE_HOT_OUTPUTS, dropLast=True,
                         handleInvalid=handle_invalid)


def assembler() -> VectorAssembler:
    """features_raw = state, work type, title vectors, experience code, remote flag."""
    return VectorAssembler(inputCols=ONE_HOT_OUTPUTS + NUMERIC_FEATURES, outputCol="features_raw",
                           handleInvalid="error")


def scaler(with_mean: bool = True) -> StandardScaler:
    """Centre and scale every slot by its mean and sample deviation (0 for constants)."""
    return StandardScaler(inputCol="features_raw", outputCol="features", withMean=with_mean, withStd=True)


def feature_pipeline(handle_invalid: str = "error") -> Pipeline:
    return Pipeline(stages=[one_hot_encoder(handle_invalid), assembler(), scaler()])


def raw_features(rows: DataFrame) -> DataFrame:
    """file_name, line_no, features_raw (vector), label, with encoders fitted on ``rows``."""
    encoded = Pipeline(stages=[one_hot_encoder(), assembler()]).fit(rows).transform(rows)
    return encoded.select(*KEY, "features_raw", F.col(LABEL).alias("label"))


def slot_stats(features: DataFrame, column: str = "features_raw") -> DataFrame:
    """slot, mean, std (sample; 0.0 when constant or fewer than two rows) per vector slot."""
    summary = features.select(Summarizer.metrics("mean", "variance", "count").summary(F.col(column)).alias("s"))
    arrays = summary.select(vector_to_array("s.mean").alias("m"), vector_to_array("s.variance").alias("v"),
                            F.col("s.count").alias("n"))
    exploded = arrays.select(F.posexplode(F.arrays_zip("m", "v")).alias("slot", "mv"), "n")
    std = F.when((F.col("n") < 2) | F.isnan("mv.v"), F.lit(0.0)).otherwise(F.sqrt(F.greatest(F.col("mv.v"), F.lit(0.0))))
    return exploded.select(F.col("slot").cast("int").alias("slot"), F.col("mv.m").alias("mean"), std.alias("std"))


def standardize(features: DataFrame) -> DataFrame:
    """Scale features_raw with a StandardScaler fitted on the same rows."""
    model = scaler().fit(features)
    return model.transform(features)


def least_squares(features: DataFrame, column: str = "features", label: str = "label",
                  rcond: float = 1e-10) -> tuple[float, np.ndarray]:
    """Minimum-norm least-squares fit with intercept, without regularisation.

    The covariance of [features, label] is computed on the executors (MLlib's Pearson
    correlation plus per-slot deviations); the driver solves the small slot-by-slot system
    with a pseudo-inverse, which gives the minimum-norm answer when slots are collinear.
    """
    joined = features.select(
        array_to_vector(F.concat(vector_to_array(F.col(column)), F.array(F.col(label)))).alias("xy"))
    summary = joined.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("xy")).alias("s")).first()[0]
    mean = summary["mean"].toArray()
    var = summary["variance"].toArray()
    n = summary["count"]
    corr = Correlation.corr(joined, "xy", "pearson").first()[0].toArray()
    std = np.sqrt(np.maximum(var, 0.0))
    corr = np.nan_to_num(corr, nan=0.0)
    cov = corr * np.outer(std, std)
    k = len(mean) - 1
    cxx, cxy = cov[:k, :k], cov[:k, k]
    if n < 2 or k == 0:
        return float(mean[k]) if n else float("nan"), np.zeros(k)
    w = np.linalg.pinv(cxx, rcond=rcond, hermitian=True) @ cxy
    b = float(mean[k] - mean[:k] @ w)
    return b, w


# Ridge strengths tried when fitting the salary model; picked on a validation split of
# the training rows. Spark's penalty is small next to salary-sized squared errors, hence
# the wide range. Every strength is positive, so the normal equations stay solvable when
# one-hot slots are collinear. The solver is left to Spark: the normal equations take one pass but
# hold at most 4,096 slots, beyond which it fits by gradients.
RIDGE_GRID = (1e1, 1e3, 1e4, 1e5, 1e6)


def salary_regression() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                            regParam=RIDGE_GRID[0], elasticNetParam=0.0, fitIntercept=True, solver="auto")


def salary_model(handle_invalid: str = "keep") -> tuple[Pipeline, LinearRegression]:
    """Encoders, assembler, scaler and a ridge linear regression (the regression stage is
    returned too, for tuning its strength)."""
    lr = salary_regression()
    return Pipeline(stages=[one_hot_encoder(handle_invalid), assembler(), scaler(), lr]), lr


def unseen_as_invalid(df: DataFrame) -> DataFrame:
    """Codes that are not whole numbers >= 0 become a value no encoder has seen, so the
    keep-invalid encoders give them an all-zero one-hot part."""
    out = df
    for c in ONE_HOT_INPUTS:
        ok = (F.col(c) >= 0) & (F.col(c) == F.floor(F.col(c))) & ~F.isnan(F.col(c))
        out = out.withColumn(c, F.when(ok, F.col(c)).otherwise(F.lit(float(2**31 - 2))))
    return out


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> tuple[float, float]:
    """(rmse, r2) of ``prediction`` against ``label``."""
    ev = RegressionEvaluator(labelCol=label, predictionCol=prediction)
    return ev.setMetricName("rmse").evaluate(scored), ev.setMetricName("r2").evaluate(scored)


def fit_salary_model(train: DataFrame, grid: tuple[float, ...] = RIDGE_GRID, seed: int = SPLIT_SEED,
                     estimator=None) -> PipelineModel:
    """Fit the whole pipeline on ``train`` only.

    By default the last stage is a ridge regression whose strength is chosen by RMSE on a
    seeded 80/20 validation split of the training rows, then refitted on all of them. Any
    other ``pyspark.ml`` regressor reading ``features`` and ``normalized_salary`` can be
    passed as ``estimator``; it is fitted as given.
    """
    rows = unseen_as_invalid(train)
    if estimator is not None:
        stages = [one_hot_encoder("keep"), assembler(), scaler(), estimator]
        return Pipeline(stages=stages).fit(rows)
    pipeline, lr = salary_model()
    params = ParamGridBuilder().addGrid(lr.regParam, list(grid)).build()
    tuner = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=params,
                                 evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"),
                                 trainRatio=0.8, seed=seed, parallelism=4)
    best = tuner.fit(rows)
    log.info("salary model: validation RMSE by ridge strength %s", dict(zip(grid, best.validationMetrics)))
    return best.bestModel
