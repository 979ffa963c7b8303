"""Rank all documents for each of a set of query texts, exactly, by the terms they share.

Terms are dealt to stages by how many documents hold them, rare ones first. A stage's owners hold
the postings of its terms. Queries travel in bundles from stage to stage and take along the scores
that documents have so far; each stage adds what its terms give. All sums are of integers, so their
order doesn't matter.

Documents are dealt over slices, so a term that most documents hold has many owners. After each
stage a query knows a score that its last place needs at least. What the later stages can still add
is known too, so documents that can't reach that score are left out, and nothing is lost by it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wagegrid.llm.storage import small_enough, written
from wagegrid.llm.text import map_batches

# Terms are runs of ASCII letters and digits and of anything beyond ASCII.
find_terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
# Terms in at most this share of the documents belong to the first stages; the last has all others.
STAGE_SHARES = (0.001, 0.01, 0.1)
SLICE_POSTINGS = 1_000_000
BUNDLE_ITEMS = 1_000
# Tasks hold the queries' terms to leave out others at once, if there are at most this many.
HELD_TERMS = 500_000
BUNDLE = ("bundle int, slice int, item long, terms array<int>, stages array<int>, times array<long>, "
          "most array<long>, least long, docs array<long>, scores array<long>, best array<long>")


def term_counts(rows: DataFrame, text: str, wanted: set[str] | None = None) -> DataFrame:
    """Adds n, the number of a text's terms, and counts: term and tf of those that are wanted.
    A-Z count as a-z; a null text has no terms."""
    names = [c for c in rows.columns if c != text]
    held = rows.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def count(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        keep = held.value.__contains__ if held else None
        for batch in batches:
            sizes, counts = [], []
            for value in batch[text]:
                terms = find_terms((value or "").encode().lower().decode())
                sizes.append(len(terms))
                counts.append([*Counter(filter(keep, terms) if keep else terms).items()])
            yield {**{c: batch[c] for c in names}, "n": sizes, "counts": counts}

    types = dict(rows.dtypes)
    return map_batches(rows, count, ", ".join([
        *(f"`{c}` {types[c]}" for c in names), "n long", "counts array<struct<term:string,tf:long>>"]))


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() if row.is_valid else np.zeros(0, np.int64) for row in column]


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    return scores if len(scores) <= k else np.partition(scores, len(scores) - k)[-k:]


def add_stage(postings: pa.Table, bundle: pa.Table, stage: int, k: int) -> pa.Table:
    """The bundle's queries after the stage: documents with their new scores, as far as they can still
    come among a query's best ``k``."""
    terms, docs, gains = (postings.column(c).to_numpy() for c in ("term", "doc", "gain"))
    order = np.lexsort((docs, terms))
    terms, docs, gains = terms[order], docs[order], gains[order]
    all_docs, places = np.unique(docs, return_inverse=True)
    results: dict[str, list] = {"docs": [], "scores": [], "best": []}
    columns = [_lists(bundle.column(c)) for c in ("terms", "stages", "times", "most", "docs", "scores")]
    for least, its_terms, stages, times, most, held, scores in zip(bundle.column("least").to_pylist(), *columns):
        now = np.flatnonzero(stages == stage)
        later = int(most[stages > stage].sum())
        spans = [(*np.searchsorted(terms, [t, t + 1]), n) for t, n in zip(its_terms[now], times[now])]
        if int(most[now].sum()) + later >= least:
            sums = np.zeros(len(all_docs), np.int64)
            for a, b, n in spans:
                sums[places[a:b]] += gains[a:b] * n
            at = np.searchsorted(all_docs, held)
            known = at < len(all_docs)
            known[known] = all_docs[at[known]] == held[known]
            sums[at[known]] += scores[known]
            new = np.flatnonzero(sums)
            held = np.concatenate([all_docs[new], held[~known]])
            scores = np.concatenate([sums[new], scores[~known]])
        else:
            # No document without a score can get among the best any more.
            scores = scores.copy()
            for a, b, n in spans if len(held) else ():
                at = a + np.searchsorted(docs[a:b], held)
                known = at < b
                known[known] = docs[at[known]] == held[known]
                scores[known] += gains[at[known]] * n
        best = _top(scores, k)
        if len(best) == k:
            least = max(least, int(best.min()))
        stays = scores + later >= least
        order = np.argsort(held[stays])
        for name, values in zip(results, (held[stays][order], scores[stays][order], best)):
            results[name].append(values)
    for name, values in results.items():
        bundle = bundle.set_column(bundle.schema.get_field_index(name), name, pa.array(values, pa.list_(pa.int64())))
    return bundle


def weighted_terms(postings: DataFrame, n_docs: int) -> DataFrame:
    """term, weight, most (the greatest gain a document has from it), stage and number."""
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    stage = sum((F.col("df") > share * n_docs).cast("int") for share in STAGE_SHARES)
    counted = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("share").alias("share"))
    return written(counted.select(
        "term", weight.alias("weight"), (weight * F.col("share")).alias("most"), stage.alias("stage"),
        F.row_number().over(W.orderBy("term")).alias("number")), "terms")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` highest-scoring documents for each item.

    ``docs`` needs doc_id and text, ``items`` item_id and text. A document's score sums, over the item's
    terms with repeats, the term's weight times a share that grows with its count in the document and
    shrinks with the document's length. Only scores above 0 are ranked; ties go to the smaller doc_id,
    documents without an id come last. Each row is a document or item of its own, also if it repeats
    another. Null and empty texts have no terms: they match nothing.
    """
    spark = docs.sparkSession
    asked = written(term_counts(items.select("item_id", "text"), "text").withColumn(
        "item", F.monotonically_increasing_id()), "items")
    item_terms = asked.select("item", F.inline("counts")).withColumnRenamed("tf", "times")
    vocabulary = written(item_terms.select("term").distinct(), "vocabulary")
    wanted = {r["term"] for r in vocabulary.toLocalIterator()} if vocabulary.count() <= HELD_TERMS else None
    counts = written(term_counts(docs.select("doc_id", "text"), "text", wanted).withColumn(
        "doc", F.monotonically_increasing_id()), "term-counts")
    n_docs, n_terms, n_postings = counts.filter("n > 0").agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("counts")), F.lit(0))).first()
    n_slices = n_postings // SLICE_POSTINGS + 1

    length = 75 + F.expr(f"(25 * n * {n_docs}L) DIV {max(n_terms, 1)}L")
    postings = counts.select("doc", length.alias("length"), F.inline("counts")).select(
        "doc", "term", F.expr("(1000000000 * tf) DIV (1000 * tf + 12 * length)").alias("share"))
    if wanted is None:
        postings = postings.join(vocabulary.hint("merge"), "term", "left_semi")
    terms = weighted_terms(postings, n_docs)
    gains = written(postings.join(small_enough(terms), "term").select(
        "stage", F.pmod(F.xxhash64("doc"), F.lit(n_slices)).cast("int").alias("slice"), F.col("number").alias("term"),
        "doc", (F.col("weight") * F.col("share")).alias("gain")), "postings")

    bundle = F.dense_rank().over(W.orderBy("item"))
    parts = F.collect_list(F.struct("number", "stage", "times", (F.col("most") * F.col("times")).alias("most")))
    queries = written(item_terms.join(terms, "term").groupBy("item").agg(parts.alias("parts")).select(
        F.floor((bundle - 1) / BUNDLE_ITEMS).cast("int").alias("bundle"), "item", "parts"), "queries")
    nothing = F.array().cast("array<long>")
    bundles = queries.select(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"), "item",
        *(F.col(f"parts.{c}").alias(name) for c, name in zip(
            ("number", "stage", "times", "most"), ("terms", "stages", "times", "most"))),
        F.lit(1).cast("long").alias("least"), *(nothing.alias(c) for c in ("docs", "scores", "best")))
    owners = queries.select(F.col("bundle").alias("owner"), F.explode("parts.number").alias("term")).distinct()

    def adder(stage: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda left, right: add_stage(left, right, stage, k)

    for stage in range(len(STAGE_SHARES) + 1):
        its_own = gains.filter(F.col("stage") == stage).join(small_enough(owners), "term").select(
            F.col("owner").alias("bundle"), "slice", "term", "doc", "gain")
        bundles = written(its_own.groupBy("bundle", "slice").cogroup(bundles.groupBy("bundle", "slice")).applyInArrow(
            adder(stage), BUNDLE), "bundles")
        # The k-th best score of a query so far is the least that its last place can have.
        best = W.partitionBy("item").orderBy(F.desc("score"))
        least = bundles.select("item", F.explode("best").alias("score")).withColumn("place", F.row_number().over(best)) \
            .filter(F.col("place") == k).select("item", F.col("score").alias("found"))
        bundles = bundles.join(least, "item", "left").withColumn(
            "least", F.coalesce("found", "least")).select(*(c.split()[0] for c in BUNDLE.split(", ")))

    found = bundles.select("item", "least", F.inline(F.arrays_zip("docs", "scores"))).filter("scores >= least")
    order = W.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last(), "doc")
    return (
        found.select("item", F.col("docs").alias("doc"), F.col("scores").alias("score"))
        .join(counts.select("doc", "doc_id"), "doc").withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k).join(asked.select("item", "item_id"), "item")
        .select("item_id", "rank", "doc_id", "score"))
