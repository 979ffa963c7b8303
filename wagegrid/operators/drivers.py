"""How much of the differences in pay each feature explains, by exact least squares on categories.

A fit of pay on categories needs only sums over their values and over pairs of values. States may
be many, so they are taken out first: pay and all other categories are counted as differences from
their state's average. What is left to solve has one unknown per title code, work type, level and
remote flag, however many rows and states there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.operators.prepare import LEVEL, SALARY

ABSORBED = "state"
SOLVED = ("title_idx_num", "formatted_work_type", LEVEL, "remote_allowed")
FEATURES = (SOLVED[0], ABSORBED, *SOLVED[1:])
# Directions with less than this share of their category's weight are combinations of others.
NEGLIGIBLE = 1e-9


def pay_cells(jobs: DataFrame, mean: float) -> DataFrame:
    """Rows (n), and sums of pay above the mean (above) and of its square, per combination of features."""
    above = F.col(SALARY) - F.lit(mean)
    return jobs.groupBy(*FEATURES).agg(
        F.count("*").alias("n"), F.sum(above).alias("above"), F.sum(above * above).alias("squares"))


def _explained_by(cells: DataFrame, feature: str) -> tuple[int, float]:
    """Number of values, and the squares that their averages explain."""
    found = cells.groupBy(feature).agg(F.sum("n").alias("n"), F.sum("above").alias("above")).agg(
        F.count("*"), F.coalesce(F.sum(F.col("above") * F.col("above") / F.col("n")), F.lit(0.0))).first()
    return found[0], found[1]


class Moments:
    """Sums over all values of the solved features, and pairs of them, as differences from the
    averages of each group."""

    def __init__(self, cells: DataFrame, group: Column) -> None:
        values = F.array(*(F.struct(F.lit(i).alias("feature"), F.col(name).cast("string").alias("value"))
                           for i, name in enumerate(SOLVED)))
        slots = cells.select(group.alias("group"), "n", "above", values.alias("others"), F.explode(values).alias("a"))
        # Each row counts once for every feature.
        held = slots.groupBy("group", "a").agg(F.sum("n").alias("n"), F.sum("above").alias("above"))
        groups = held.groupBy("group").agg(
            F.collect_list(F.struct("a", "n")).alias("others"),
            (F.sum("n") / len(SOLVED)).alias("size"), (F.sum("above") / len(SOLVED)).alias("above"))
        usual = groups.select("size", "above", "others", F.inline("others"))
        pay = slots.select("a", "above").unionByName(usual.select("a", (-F.col("n") * F.col("above") / F.col("size")).alias("above")))
        pay = pay.groupBy("a").agg(F.sum("above")).collect()
        pairs = slots.select("a", F.explode("others").alias("b"), F.col("n").cast("double").alias("n")).unionByName(
            usual.select("a", "n", "size", F.explode("others").alias("other")).select(
                "a", F.col("other.a").alias("b"), (-F.col("n") * F.col("other.n") / F.col("size")).alias("n")))
        rows = F.sum(F.when(F.col("n") > 0, F.col("n")))
        pairs = pairs.groupBy("a", "b").agg(F.sum("n"), rows).collect()

        places = {slot: i for i, (slot, _) in enumerate(pay)}
        self.features = np.array([slot["feature"] for slot in places], int)
        self.pay = np.array([above for _, above in pay], float)
        self.shared = np.zeros((len(pay), len(pay)))
        self.rows = np.ones(len(pay))
        for a, b, n, n_rows in pairs:
            self.shared[places[a], places[b]] = n
            if a == b:
                self.rows[places[a]] = n_rows

    def explained(self, without: str | None = None) -> float:
        """The squares that all solved features, or all but one, explain within groups."""
        used = np.flatnonzero(self.features != (SOLVED.index(without) if without else -1))
        scale = 1 / np.sqrt(self.rows[used])
        pay, shared = self.pay[used] * scale, self.shared[np.ix_(used, used)] * np.outer(scale, scale)
        sizes, directions = np.linalg.eigh(shared)
        kept = sizes > NEGLIGIBLE
        return float((((pay @ directions)[kept]) ** 2 / sizes[kept]).sum())


def salary_drivers(cells: DataFrame) -> list[tuple[str, int, float | None, float | None, float | None]]:
    """feature, n_values, r2_alone, r2_without and r2_all of each feature: the share of the squared
    differences in pay that it explains, that the others explain without it, and that all explain.

    ``cells`` is a stored table of ``pay_cells``. A missing value is a category of its own. Shares are
    None where pay does not differ.
    """
    total = cells.agg(F.sum("squares")).first()[0]
    alone = {name: _explained_by(cells, name) for name in FEATURES}
    if not total:
        return [(name, alone[name][0], None, None, None) for name in FEATURES]
    within = Moments(cells, F.col(ABSORBED))
    between = alone[ABSORBED][1]
    everything = between + within.explained()

    def share(squares: float) -> float:
        return min(max(squares, 0.0), everything) / total

    without = {name: between + within.explained(name) for name in SOLVED}
    without[ABSORBED] = Moments(cells, F.lit(0)).explained()
    return [(name, alone[name][0], share(alone[name][1]), share(without[name]), share(everything)) for name in FEATURES]
