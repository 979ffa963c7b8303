"""Salary regressions on categories, compared by cross-validation and saved for scoring.

Each category value is encoded as the average salary seen with it, drawn towards the overall average
where few rows have it. A row's own salary must not reach its features, so sums are kept per fold and
a row's encoding leaves out its own fold, as well as the fold that is held out. All of this comes from
one table of sums; nothing is counted again for another fold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.base import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    LinearRegression, LinearRegressionModel, RandomForestRegressionModel, RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators.peers import comparable_title
from wagegrid.operators.prepare import LEVEL, SALARY
from wagegrid.operators.stats import null_safe_join

FEATURES = ("title", "state", "formatted_work_type", LEVEL, "remote_allowed")
FOLDS = 5
FOLD_SEED = 42
# An average over few rows counts as if it had this many more with the overall average.
PRIOR_ROWS = 20.0
SCORING = -1  # the fold of rows that are only scored

# How to make each regression (which takes a running session), and the model that it gives.
REGRESSIONS: dict[str, tuple[Callable[[], Estimator], type[Model]]] = {
    "linear": (lambda: LinearRegression(labelCol="label", regParam=1.0), LinearRegressionModel),
    "forest": (lambda: RandomForestRegressor(
        labelCol="label", numTrees=30, maxDepth=5, minInstancesPerNode=20, seed=FOLD_SEED), RandomForestRegressionModel),
}


def feature_rows(jobs: DataFrame, *keys: str) -> DataFrame:
    """The features as text, after any key columns. Titles are compared without case or outer space."""
    return jobs.select(*keys, comparable_title().alias("title"), *(F.col(c).cast("string").alias(c) for c in FEATURES[1:]))


def training_rows(jobs: DataFrame, key: str = "job_id") -> DataFrame:
    """Features, label and fold of all jobs with a salary of their own."""
    original = jobs.where(F.col("salary_source") == "Original")
    fold = F.pmod(F.xxhash64(F.lit(FOLD_SEED), key), F.lit(FOLDS)).cast("int")
    return feature_rows(original.select(*FEATURES, F.col(SALARY).alias("label"), fold.alias("fold")), "label", "fold")


def value_sums(rows: DataFrame) -> DataFrame:
    """feature, value, and per fold the sums and counts of its labels."""
    pairs = rows.select("label", "fold", F.explode(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES))).alias("p"))
    its = [F.when(F.col("fold") == fold, F.col("label")) for fold in range(FOLDS)]
    return pairs.groupBy("p.feature", "p.value").agg(
        F.array(*(F.coalesce(F.sum(x), F.lit(0.0)) for x in its)).alias("sums"),
        F.array(*(F.count(x) for x in its)).alias("counts"))


@dataclass
class Encodings:
    """Sums of labels for each value of each feature, and over all rows."""

    values: DataFrame
    sums: list[float]
    counts: list[int]

    @classmethod
    def of(cls, values: DataFrame) -> Encodings:
        """From a stored table of ``value_sums``. Every row has one value of each feature."""
        row = values.where(F.col("feature") == FEATURES[-1]).agg(*(
            F.coalesce(F.sum(F.col(c)[fold]), F.lit(0)) for c in ("sums", "counts") for fold in range(FOLDS))).first()
        return cls(values, [float(x) for x in row[:FOLDS]], [int(x) for x in row[FOLDS:]])

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the sums of each row's values, one column per feature."""
        for i, feature in enumerate(FEATURES):
            table = self.values.where(F.col("feature") == feature).select(
                F.col("value").alias(feature), F.struct("sums", "counts").alias(f"__sums{i}"))
            rows = null_safe_join(rows, table, [feature], "left")
        return rows

    def features(self, held_out: int | None = None) -> Column:
        """The encoded features, learned without a row's own fold and the one held out."""
        def over_folds(of_fold) -> Column:
            return sum((F.when(F.col("fold") != fold, F.coalesce(of_fold(fold), F.lit(0))).otherwise(0)
                        for fold in range(FOLDS) if fold != held_out), F.lit(0.0))

        usual = F.coalesce(F.try_divide(over_folds(lambda f: F.lit(self.sums[f])), over_folds(lambda f: F.lit(self.counts[f]))),
                           F.lit(0.0))
        return array_to_vector(F.array(*(
            (over_folds(lambda f: F.col(f"__sums{i}.sums")[f]) + PRIOR_ROWS * usual)
            / (over_folds(lambda f: F.col(f"__sums{i}.counts")[f]) + PRIOR_ROWS) for i in range(len(FEATURES)))))


def compare_models(rows: DataFrame, encodings: Encodings) -> list[tuple[str, int, float | None, float | None, int]]:
    """model, rows, rmse, r2 and rank of the mean and each regression, best first.

    ``rows`` are stored training rows with their sums attached. Every row is predicted once, by models
    fitted on the other folds. Errors are NULL if some fold holds all rows.
    """
    total = sum(encodings.counts)
    names = ["mean", *REGRESSIONS]
    if not total or max(encodings.counts) == total:
        return [(name, total, None, None, rank) for rank, name in enumerate(sorted(names), 1)]
    scored = []
    for fold in range(FOLDS):
        if not encodings.counts[fold]:
            continue
        mean = (sum(encodings.sums) - encodings.sums[fold]) / (total - encodings.counts[fold])
        encoded = rows.select("label", "fold", encodings.features(fold).alias("features"))
        train = encoded.where(F.col("fold") != fold).persist()
        held_out = encoded.where(F.col("fold") == fold).withColumn("mean", F.lit(mean))
        for name, (regression, _) in REGRESSIONS.items():
            held_out = regression().fit(train).setPredictionCol(name).transform(held_out)
        train.unpersist()
        scored.append(held_out.select("label", *names))
    both = scored[0]
    for part in scored[1:]:
        both = both.unionByName(part)
    found = both.agg(F.var_pop("label").alias("spread"), *(
        F.avg((F.col("label") - F.col(name)) ** 2).alias(name) for name in names)).first()
    ranked = sorted((found[name] ** 0.5, name) for name in names)
    return [(name, total, rmse, 1 - rmse ** 2 / found["spread"] if found["spread"] else None, rank)
            for rank, (rmse, name) in enumerate(ranked, 1)]


def save_model(rows: DataFrame, encodings: Encodings, name: str, path: str) -> None:
    """Fit a regression on all rows and save it with its encodings."""
    regression, _ = REGRESSIONS[name]
    model = regression().fit(rows.select("label", encodings.features().alias("features")))
    model.write().overwrite().save(f"{path}/{name}")
    encodings.values.write.mode("overwrite").parquet(f"{path}/encodings")


def predict(jobs: DataFrame, keys: list[str], name: str, path: str) -> DataFrame:
    """keys and ``predicted_salary`` of each job by a saved model. Missing values and those that the
    model hasn't seen count as average. ``jobs`` needs the columns that are its features."""
    spark: SparkSession = jobs.sparkSession
    encodings = Encodings.of(spark.read.parquet(f"{path}/encodings"))
    rows = encodings.attach(feature_rows(jobs, *keys).withColumn("fold", F.lit(SCORING)))
    encoded = rows.select(*keys, encodings.features().alias("features"))
    model = REGRESSIONS[name][1].load(f"{path}/{name}").setPredictionCol("predicted_salary")
    return model.transform(encoded).drop("features")
