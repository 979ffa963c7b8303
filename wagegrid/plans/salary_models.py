"""Named jobs that learn annual salaries from cleaned postings: what drives pay, comparing models,
checking and scoring new exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators import drift, drivers, exports, prepare
from wagegrid.operators import salary_models as models
from wagegrid.plans.cleaning import build_jobs, cleaned_rows
from wagegrid.session import output_path, record_counts
from wagegrid.sources.files import write_parquet
from wagegrid.sources.tables import read_posting_lines, read_postings

COMPARISON = "model string, rows bigint, rmse double, r2 double, rank int"
DRIVERS = "feature string, n_values bigint, r2_alone double, r2_without double, r2_all double"


def _learn(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, models.Encodings]:
    """Training rows with their sums, and the encodings, both stored: models pass over them often."""
    rows = spark.read.parquet(write_parquet(
        models.training_rows(cleaned_rows(spark, data_dir)), output_path(spark, job, "rows")))
    encodings = models.Encodings.of(spark.read.parquet(write_parquet(
        models.value_sums(rows), output_path(spark, job, "sums"))))
    attached = spark.read.parquet(write_parquet(encodings.attach(rows), output_path(spark, job, "training")))
    return attached, encodings


def compare_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regressions of annual salary ranked by cross-validation; the best is fitted on all rows and saved."""
    rows, encodings = _learn(spark, data_dir, "compare_salary_models")
    found = models.compare_models(rows, encodings)
    best = next((name for name, _, rmse, *_ in found if name != "mean" and rmse is not None), None)
    if best:
        models.save_model(rows, encodings, best, output_path(spark, "compare_salary_models", "model"))
    record_counts(spark, "compare_salary_models", {"rows": found[0][1], "saved": best})
    return spark.createDataFrame(found, COMPARISON)


def score_new_export(spark: SparkSession, data_dir: str, model: str = "linear") -> DataFrame:
    """Predicted annual salary of every good record of a raw CSV export, learned from stored postings.

    The model is saved with all that later exports need; the scored records are written as a table.
    """
    rows, encodings = _learn(spark, data_dir, "score_new_export")
    good, _ = exports.split_ingested(exports.ingest_postings(read_posting_lines(spark, data_dir)))
    keys = ["file_name", "first_line_no", "job_id", "normalized_salary"]
    jobs = good.transform(prepare.fill_defaults).transform(prepare.add_state)
    if sum(encodings.counts):
        path = output_path(spark, "score_new_export", "model")
        models.save_model(rows, encodings, model, path)
        scored = models.predict(jobs, keys, model, path)
    else:
        scored = jobs.select(*keys, F.lit(None).cast("double").alias("predicted_salary"))
    return spark.read.parquet(write_parquet(scored, output_path(spark, "score_new_export", "scored")))


def check_export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the good records of a raw CSV export have moved away from the stored postings, per column
    that a salary model learns from. Run it before scoring an export."""
    new, _ = exports.split_ingested(exports.ingest_postings(read_posting_lines(spark, data_dir)))
    counts = write_parquet(drift.paired_counts(read_postings(spark, data_dir), new),
                           output_path(spark, "check_export_drift", "counts"))
    return drift.export_drift(spark.read.parquet(counts))


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the differences in pay each feature explains, alone and beyond the others."""
    jobs = build_jobs(spark, data_dir).where("salary_source = 'Original'").select(*drivers.FEATURES, prepare.SALARY)
    rows = spark.read.parquet(write_parquet(jobs, output_path(spark, "salary_drivers", "rows")))
    mean = rows.agg(F.avg(prepare.SALARY)).first()[0]
    cells = spark.read.parquet(write_parquet(
        drivers.pay_cells(rows, mean or 0.0), output_path(spark, "salary_drivers", "cells")))
    return spark.createDataFrame(drivers.salary_drivers(cells), DRIVERS)
