"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links between ids -> (id, component), the smallest id that can be reached.

    Alternates two steps until nothing changes: every id passes the smallest id next to it on
    to its larger neighbours, then to its smaller ones. Chains halve in each round, so long ones
    need few rounds. Smallest neighbours are found by a partial aggregation, which keeps ids
    with very many links out of single tasks. Links with a null end are ignored.
    """
    links = links.select("a", "b").filter("a <> b").distinct()
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = smallest.filter("m < a").select("a", F.col("m").alias("b"))
        stars = written(larger.unionByName(own).filter("a > b").distinct(), "links")
        smallest = stars.groupBy("a").agg(F.min("b").alias("m"))
        down = stars.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(
            down.unionByName(smallest.select("a", F.col("m").alias("b"))).filter("a > b").distinct(), "links")
        # Sums over whole links tell whether this round changed any of them.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
