"""How far one set of postings has moved away from another, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.operators.prepare import LEVEL, SALARY, add_state
from wagegrid.operators.stats import running_counts

CATEGORIES = ("title", "state", "formatted_work_type", LEVEL, "remote_allowed")
COLUMNS = (*CATEGORIES, SALARY)


def paired_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """column, value (as text), old and new: how many rows of each side hold the value. Every column
    has a row for NULL, also if neither side has rows."""
    def pairs(rows: DataFrame, is_old: int) -> DataFrame:
        # Adding zero makes one number of the two signed zeros.
        texts = [F.col(name) + 0.0 if name in ("remote_allowed", SALARY) else F.col(name) for name in COLUMNS]
        return rows.transform(add_state).select(F.lit(is_old).alias("old"), F.lit(1 - is_old).alias("new"), F.explode(F.array(*(
            F.struct(F.lit(name).alias("column"), text.cast("string").alias("value"))
            for name, text in zip(COLUMNS, texts)))).alias("pair"))

    always = old.sparkSession.createDataFrame([(name, None, 0, 0) for name in COLUMNS], "column string, value string, old int, new int")
    both = pairs(old, 1).unionByName(pairs(new, 0)).select("pair.column", "pair.value", "old", "new")
    return both.unionByName(always).groupBy("column", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))


def largest_gap(counts: DataFrame) -> DataFrame:
    """column and gap: the greatest difference between the shares of old and new numbers at or below
    any number. NULL if a side has none."""
    sides = counts.where("value IS NOT NULL").select("column", F.col("value").cast("double").alias("number"), F.inline(F.array(
        *(F.struct(F.lit(side).alias("side"), F.col(side).alias("__n")) for side in ("old", "new")))))
    ranked = running_counts(sides, ["column", "side"], "number")
    share = F.try_divide("__cum", "__total")
    at = ranked.groupBy("column", "number").agg(*(
        F.max(F.when(F.col("side") == side, share)).alias(side) for side in ("old", "new")))
    return at.groupBy("column").agg(F.max(F.abs(F.col("old") - F.col("new"))).alias("gap"))


def export_drift(counts: DataFrame) -> DataFrame:
    """Per column: shares of missing values, share of new values that the old side doesn't hold, and
    drift between both sides' values, from 0 (alike) to 1 (nothing in common).

    ``counts`` is a stored table of ``paired_counts``. Drift of salaries is the largest gap between
    their cumulative shares; that of categories is half the sum of the differences between shares.
    """
    known = F.col("value").isNotNull()
    totals = counts.groupBy("column").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("old", "new")),
        *(F.sum(F.when(known, F.col(side)).otherwise(0)).alias(f"{side}_known") for side in ("old", "new")),
        F.sum(F.when(known & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("unseen"))
    totals = F.broadcast(totals)  # one row per column
    apart = F.abs(F.try_divide("old", "old_known") - F.try_divide("new", "new_known"))
    moved = counts.where(known & (F.col("column") != SALARY)).join(totals.drop("unseen"), "column").groupBy("column").agg(
        (F.sum(apart) / 2).alias("gap"))
    moved = moved.unionByName(largest_gap(counts.where(F.col("column") == SALARY)))

    def missing(side: str) -> Column:
        return F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_known"), f"{side}_rows").alias(f"{side}_missing")

    # Sums of many shares may end a little above 1.
    return totals.join(moved, "column", "left").select(
        "column", missing("old"), missing("new"), F.try_divide("unseen", "new_known").alias("unseen"),
        F.when(F.col("gap").isNotNull(), F.least("gap", F.lit(1.0))).alias("drift"))
