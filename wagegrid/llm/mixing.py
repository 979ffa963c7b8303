"""Mix sources to target weights by weighted fair queueing.

Every source is shuffled, by a hash of its documents' ids, and offered for several epochs. A
document's finish time is the number of its source's words up to and including it, over what
the source is to give. Served in the order of finish times until the budget is used up, all
sources come near their targets together. As each target is a source's exact share of the
budget, the budget is used up at finish time 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wagegrid.llm.storage import written
from wagegrid.llm.text import words_of

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
EPOCHS = 2
# Documents of a source lie in ranges of their shuffling hash, of about this many each.
RANGE_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, epochs: int) -> DataFrame:
    """source, source_size, target from (source, source_size): the budget, a share of all sizes,
    dealt by weight. No target exceeds ``epochs`` times its source's size; what is over is dealt
    anew among the others. Weights repeat over the sources by name, null last.

    With sources in the order of capacity over weight, those before some point are filled and
    the rest share what is left in proportion: running sums find that point at once. The frame
    has a row for each source.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (position + 1).cast("int"))
    order = W.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    share = (F.col("total") * F.lit(budget) - F.col("filled")) / F.col("rest_weight")
    # The level is the share of one unit of weight; sources that it would overfill are capped.
    return (
        sizes.withColumn("weight", weight).withColumn("capacity", F.col("source_size") * epochs)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("filled", F.coalesce(F.sum("capacity").over(before), F.lit(0)))
        .withColumn("rest_weight", F.sum("weight").over(onwards))
        .withColumn("open", F.col("capacity") >= share * F.col("weight"))
        .withColumn("level", F.max(F.when(F.col("open"), share)).over(everything))
        .select("source", "source_size",
                F.when(F.col("open"), F.col("level") * F.col("weight"))
                .otherwise(F.col("capacity")).cast("double").alias("target")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    budget: float = BUDGET,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Per document: source, size (words), source_size, target (of its source) and times, how
    often the mix takes it, from 0 to ``epochs``.

    ``docs`` needs doc_id, text and source; null texts have size 0, and null is a source of its
    own. A document is taken whole or not at all in each epoch: it is taken when its finish time,
    counted to its middle, lies within the budget, so a source misses its target by at most half
    a document. Ties in the shuffling hash are broken by doc_id, and repeated rows count as one
    document that is that much longer: all are taken or none. Reruns take the same documents.
    """
    rows = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    rows = written(rows.withColumn("order", F.xxhash64("doc_id")), "sizes")
    ranges = max(64, rows.count() // RANGE_ROWS)
    rows = rows.withColumn("range", F.pmod("order", F.lit(ranges)))
    by_range = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    running = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    targets = source_targets(
        by_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, budget, epochs)
    starts = (
        by_range.withColumn("before", F.coalesce(F.sum("range_size").over(running), F.lit(0)))
        .drop("range_size").alias("s")
        .join(targets.alias("t"), F.expr("s.source <=> t.source"))
        .select("s.source", "s.range", "before", "source_size", "target"))
    inside = W.partitionBy("source", "range").orderBy("order", "doc_id")
    placed = (
        rows.withColumn("until", F.sum("size").over(inside)).alias("r")
        .join(starts.alias("s"), F.expr("r.source <=> s.source AND r.range = s.range"))
        .select("doc_id", "r.source", "size", "source_size", "target",
                (F.col("before") + F.col("until") - F.col("size") / 2).alias("middle")))
    finish = [F.try_divide(F.col("middle") + epoch * F.col("source_size"), F.col("target"))
              for epoch in range(epochs)]
    taken = [F.when((F.col("size") > 0) & (f <= 1), 1).otherwise(0) for f in finish]
    return placed.withColumn("times", reduce(lambda a, b: a + b, taken)).drop("middle")
