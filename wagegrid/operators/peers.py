"""Pay compared with that of similar postings.

Postings are compared by title (outer white space and case aside), experience level and place.
Medians and ranks come from value counts with running sums, so a group of any size, also one with
a third of all rows, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.functions import PAY_PERIOD_FACTORS, annual_factor, extract_state, jvm_trim
from wagegrid.operators.places import add_us_state
from wagegrid.operators.prepare import LEVEL, SALARY, SALARY_BOUNDS
from wagegrid.operators.stats import (
    nearest_rank_quantiles, null_safe_join, running_counts, top_k, value_counts,
)

# A peer group must have this many postings with a salary to fill in that of others.
MIN_DONORS = 10
# Peer groups from the most similar to the least.
PEER_LEVELS = [
    ("title", "level", "state"), ("title", "level"), ("title", "state"), ("title",), ("level", "state"), ("level",),
    ("state",),
]


def plausible(salary: Column, lo: float = SALARY_BOUNDS[0], hi: float = SALARY_BOUNDS[1]) -> Column:
    """Whether an annual salary lies within the bounds; false for NULL and NaN."""
    return F.coalesce((salary >= lo) & (salary <= hi), F.lit(False))


def comparable_title(title: str = "title") -> Column:
    return F.lower(jvm_trim(title))


def pay_against_peers(postings: DataFrame) -> DataFrame:
    """job_id, title, experience_level, salary, peers, peer_median and percentile.

    Postings with a salary are compared with all others of the same title and experience level;
    NULL is a level of its own. Rows equal in all four columns count once. ``percentile`` is the
    share of peers paid no more than this one; ``peer_median`` the lower median.
    """
    group = ["title", "experience_level"]
    rows = postings.where(F.col(SALARY).isNotNull() & ~F.isnan(SALARY)).select(
        "job_id", comparable_title().alias("title"), F.col(LEVEL).alias("experience_level"),
        F.col(SALARY).alias("salary")).distinct()
    ranked = running_counts(value_counts(rows, group, "salary"), group, "salary")
    medians = ranked.where(2 * F.col("__cum") >= F.col("__total")).groupBy(*group).agg(
        F.min("salary").alias("peer_median"))
    places = null_safe_join(ranked, medians, group).select(
        *group, "salary", F.col("__total").alias("peers"), "peer_median",
        (F.col("__cum") / F.col("__total") * 100).alias("percentile"))
    return null_safe_join(rows, places, [*group, "salary"]).select(
        "job_id", *group, "salary", "peers", "peer_median", "percentile")


def repair_salary_units(postings: DataFrame, lo: float = SALARY_BOUNDS[0], hi: float = SALARY_BOUNDS[1]) -> DataFrame:
    """job_id, normalized_salary, salary, period and status of postings with an annual salary.

    A plausible salary is 'kept'. Otherwise it is 'recomputed' from the stated pay and pay period, if
    that is plausible. If not, the stated period may be wrong: where exactly one period makes the pay
    plausible, the salary is 'corrected' with it. All others stay 'unresolved', as they are.
    """
    pay = F.coalesce((F.col("min_salary") + F.col("max_salary")) / 2, F.col("med_salary"))
    rows = postings.where(F.col(SALARY).isNotNull()).select(
        "job_id", SALARY, F.col("pay_period").alias("__stated"), pay.alias("__pay"),
        (pay * annual_factor("pay_period")).alias("__annual"))
    periods = F.array(*(F.struct(F.lit(name).alias("name"), (F.col("__pay") * factor).alias("annual"))
                        for name, factor in PAY_PERIOD_FACTORS.items()))
    rows = rows.withColumn("__fits", F.filter(periods, lambda p: plausible(p["annual"], lo, hi)))
    status = (F.when(plausible(F.col(SALARY), lo, hi), "kept").when(plausible(F.col("__annual"), lo, hi), "recomputed")
               .when(F.size("__fits") == 1, "corrected").otherwise("unresolved"))
    found, only = rows.withColumn("status", status), F.get("__fits", 0)
    return found.select(
        "job_id", SALARY,
        F.when(F.col("status") == "recomputed", F.col("__annual")).when(F.col("status") == "corrected", only["annual"])
         .otherwise(F.col(SALARY)).alias("salary"),
        F.when(F.col("status") == "corrected", only["name"]).otherwise(F.col("__stated")).alias("period"), "status")


def donor_medians(donors: DataFrame) -> DataFrame:
    """title, level, state, rank (place in ``PEER_LEVELS``; one more for all donors), donors and median
    of every group of donors. Columns by which a group isn't formed are NULL."""
    counts = donors.groupBy("title", "level", "state", SALARY).agg(F.count(F.lit(1)).alias("n"))
    groups = F.array(*(
        F.struct(F.lit(rank).alias("rank"), *((F.col(c) if c in level else F.lit(None).cast("string")).alias(c)
                                              for c in ("title", "level", "state")))
        for rank, level in enumerate([*PEER_LEVELS, ()])))
    keys = ["rank", "title", "level", "state"]
    spread = counts.select(F.explode(groups).alias("g"), SALARY, "n").select("g.*", SALARY, "n")
    ranked = running_counts(spread.groupBy(*keys, SALARY).agg(F.sum("n").alias("__n")), keys, SALARY)
    return ranked.groupBy(*keys).agg(
        F.sum("__n").alias("donors"), F.min(F.when(2 * F.col("__cum") >= F.col("__total"), F.col(SALARY))).alias("median"))


def impute_salary_by_peers(postings: DataFrame, min_donors: int = MIN_DONORS) -> DataFrame:
    """job_id, normalized_salary, based_on and donors: missing salaries filled from similar postings.

    Each takes the median of the narrowest group (``PEER_LEVELS``) that has ``min_donors`` plausible
    salaries, else that of all of them. ``based_on`` names the group, 'Original' a salary that was
    there. Without any plausible salary a missing one stays NULL.
    """
    keys = ["title", "level", "state"]
    rows = postings.select("job_id", SALARY, comparable_title().alias("title"), F.col(LEVEL).alias("level"),
                           extract_state("location").alias("state"))
    medians = donor_medians(rows.where(plausible(F.col(SALARY))))
    usable = medians.where((F.col("donors") >= min_donors) & (F.col("rank") < len(PEER_LEVELS)))
    # Groups are looked up once for each distinct combination, then given to its rows.
    asked = rows.where(F.col(SALARY).isNull()).select(*keys).distinct()
    wanted = asked.select(*(F.col(c).alias(f"own_{c}") for c in keys), F.explode(F.array(*(
        F.struct(F.lit(rank).alias("rank"), *((F.col(c) if c in level else F.lit(None).cast("string")).alias(c)
                                              for c in keys))
        for rank, level in enumerate(PEER_LEVELS)))).alias("g")).select("own_title", "own_level", "own_state", "g.*")
    best = null_safe_join(wanted, usable, ["rank", *keys]).groupBy("own_title", "own_level", "own_state").agg(
        F.min(F.struct("rank", "median", "donors")).alias("best"))
    best = best.select(*(F.col(f"own_{c}").alias(c) for c in keys), "best")
    everyone = medians.where(F.col("rank") == len(PEER_LEVELS)).agg(
        F.max("median").alias("all_median"), F.coalesce(F.max("donors"), F.lit(0)).alias("all_donors"))
    missing = null_safe_join(rows.where(F.col(SALARY).isNull()), best, keys, "left").crossJoin(F.broadcast(everyone))
    names = F.array(*(F.lit(", ".join(level)) for level in PEER_LEVELS))
    filled = missing.select(
        "job_id", F.coalesce("best.median", "all_median").alias(SALARY),
        F.coalesce(F.get(names, F.col("best.rank")), F.lit("all")).alias("based_on"),
        F.coalesce("best.donors", "all_donors").alias("donors"))
    return rows.where(F.col(SALARY).isNotNull()).select(
        "job_id", SALARY, F.lit("Original").alias("based_on"), F.lit(None).cast("bigint").alias("donors")).unionByName(filled)


def state_pay_index(postings: DataFrame, min_postings: int = 20) -> DataFrame:
    """us_state, postings, avg_salary, expected_salary, pay_index and rank.

    Each state's average salary is set against what the same jobs pay on average everywhere, so a
    state with many well-paid kinds of jobs doesn't lead for that alone. Jobs (title and experience
    level) found in one state only are left out; states with fewer than ``min_postings`` have no rank.
    """
    job = ["title", "level"]
    rows = add_us_state(postings.where(plausible(F.col(SALARY)))).where(F.col("us_state").isNotNull())
    # One row per job and state from here on.
    cells = rows.groupBy(comparable_title().alias("title"), F.col(LEVEL).alias("level"), "us_state").agg(
        F.count(F.lit(1)).alias("n"), F.sum(SALARY).alias("total"))
    jobs = cells.groupBy(*job).agg(F.count(F.lit(1)).alias("states"), (F.sum("total") / F.sum("n")).alias("usual"))
    states = null_safe_join(cells, jobs.where("states > 1"), job).groupBy("us_state").agg(
        F.sum("n").alias("postings"), (F.sum("total") / F.sum("n")).alias("avg_salary"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("expected_salary"))
    states = states.withColumn("pay_index", F.col("avg_salary") / F.col("expected_salary") * 100)
    # At most one row per US state.
    ranked = top_k(states.where(F.col("postings") >= min_postings), [F.desc("pay_index"), "us_state"], 51)
    small = states.where(F.col("postings") < min_postings).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(small)
