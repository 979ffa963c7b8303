"""Approximate nearest neighbours by posting lists around centroids.

Centroids are fitted to a bounded sample and split until their lists are balanced. Every vector
is filed under its nearest centroid, and vectors near a boundary also under the others that are
almost as near. A query walks a graph that links each centroid to those next to it and takes the
lists whose centroids are at most so many times as far away as the nearest. That ratio is set on
the sample, so that nearly all neighbours there are found: clustered vectors need few lists, and
vectors without clusters many. If these lists hold too few vectors, the distance at which there
are enough takes the place of the nearest centroid's. Equal vectors are filed as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wagegrid.llm.storage import written
from wagegrid.llm.text import map_batches

# The index is fitted on at most this many vectors and has at most this many centroids, which
# every task holds in memory.
SAMPLE = 20_000
MAX_CENTROIDS = 2_048
LIST_SIZE = 400
COPIES = 2
FILE_RATIO = 1.02
LINKS = 32
# Share of the sample's neighbours that the search ratio has to find, over this many queries.
FOUND_SHARE = 0.98
FIT_QUERIES = 300
# A list is compared in blocks of about this many vectors.
BLOCK_SIZE = 4_000


class CentroidGraph:
    """Centroids with links to near ones, searched from a fixed entry by best-first steps."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.norms = (centroids ** 2).sum(1)
        n = len(centroids)
        near = [np.argsort(self.norms - 2 * centroids @ c)[1:LINKS + 1] for c in centroids]
        # Links go both ways, and a ring keeps the graph connected.
        links = [{(i + 1) % n, (i - 1) % n} for i in range(n)]
        for i, its in enumerate(near):
            for j in its.tolist():
                links[i].add(j)
                links[j].add(i)
        self.links = [np.array(sorted(x - {i}), np.int64) for i, x in enumerate(links)]
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 32)).astype(np.int64))

    def file(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that hold each vector, nearest first, and which of the places are used."""
        far = self.norms - 2 * vectors @ self.centroids.T + (vectors ** 2).sum(1)[:, None]
        lists = np.argsort(far, axis=1, kind="stable")[:, :COPIES]
        far = np.take_along_axis(far, lists, 1)
        used = far <= np.maximum(far[:, :1], 0) * FILE_RATIO ** 2
        used[:, 0] = True
        return lists, used

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The first list of each vector."""
        return (self.norms - 2 * vectors @ self.centroids.T).argmin(1)

    def search(self, vector: np.ndarray, ratio: float, sizes: np.ndarray, wanted: int) -> list[int]:
        """Lists up to ``ratio`` times as far away as the nearest one found on the walk or, if they
        hold fewer than ``wanted`` vectors by ``sizes``, as the nearest ones that hold so many."""
        lists = self._walk(vector, ratio)
        if sizes[lists].sum() >= wanted:
            return lists
        far = np.maximum(((self.centroids - vector) ** 2).sum(1), 1e-12)
        order = np.argsort(far, kind="stable")
        last = min(int(np.searchsorted(sizes[order].cumsum(), wanted)), len(order) - 1)
        return np.flatnonzero(far <= far[order[last]] * ratio ** 2).tolist()

    def _walk(self, vector: np.ndarray, ratio: float) -> list[int]:
        far = np.full(len(self.norms), np.inf)
        opened = np.zeros(len(far), bool)

        def measure(places: np.ndarray) -> None:
            far[places] = np.maximum(((self.centroids[places] - vector) ** 2).sum(1), 1e-12)

        measure(self.entries)
        while True:
            waiting = np.where(opened, np.inf, far)
            best = int(np.argmin(waiting))
            if waiting[best] > far.min() * ratio ** 2 or np.isinf(waiting[best]):
                return np.flatnonzero(far <= far.min() * ratio ** 2).tolist()
            opened[best] = True
            new = self.links[best]
            measure(new[np.isinf(far[new])])


def fitted_ratio(graph: CentroidGraph, sample: np.ndarray, k: int) -> float:
    """The search ratio that finds FOUND_SHARE of the neighbours within the sample."""
    lists, used = graph.file(sample)
    needed = []
    for i in range(min(FIT_QUERIES, len(sample))):
        far = ((sample - sample[i]) ** 2).sum(1)
        far[i] = np.inf
        near = np.argpartition(far, min(k, len(far) - 1))[:k]
        centroids = np.sqrt(np.maximum(((graph.centroids - sample[i]) ** 2).sum(1), 1e-12))
        needed += (np.where(used[near], centroids[lists[near]], np.inf).min(1) / centroids.min()).tolist()
    return float(np.quantile(needed, FOUND_SHARE)) + 1e-9


def balanced_centroids(sample: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """Split the largest cluster in two until there are ``count``; then a few k-means rounds."""
    random = np.random.default_rng(seed)
    clusters = [np.arange(len(sample))]
    while len(clusters) < count:
        clusters.sort(key=len)
        members = clusters.pop()
        if len(members) < 2:
            clusters.append(members)
            break
        points = sample[members]
        ends = points[random.choice(len(points), 2, replace=False)]
        for _ in range(4):
            side = ((points - ends[0]) ** 2).sum(1) > ((points - ends[1]) ** 2).sum(1)
            if side.all() or not side.any():
                side = np.arange(len(points)) % 2 == 1
            ends = np.array([points[~side].mean(0), points[side].mean(0)])
        clusters += [members[~side], members[side]]
    return np.array([sample[c].mean(0) for c in clusters])


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of the rows that can be compared: not null, not all
    zeros, and without null, infinite or undefined components."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
        .filter(~unusable & F.exists("embedding", lambda x: x != 0)))


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's k nearest vectors.

    ``table`` needs vec_id and embedding; ``is_query`` is an SQL condition on vec_id. A query is
    not its own neighbour. Ties go to the smaller vec_id. Vectors that are null, zero, or hold
    null or non-finite components take no part. Rows with equal vec_id and vector count once.
    """
    spark = table.sparkSession
    rows = written(usable_vectors(table).withColumn("vector", F.xxhash64("embedding")), "vectors")
    # Among equal vectors only the k + 1 smallest ids can be neighbours: k, and a query itself.
    members = rows.select("vector", "vec_id").distinct()
    by_id = W.partitionBy("vector").orderBy("vec_id")
    members = members.withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k + 1)
    members = members.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = rows.groupBy("vector").agg(F.first("embedding").alias("embedding"))

    n_points = points.count()
    if not n_points:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # The sample is that of the smallest hashes, so reruns fit the same index.
    sample = np.array([r[0] for r in points.orderBy("vector").select("embedding").limit(SAMPLE).collect()])
    graph = CentroidGraph(balanced_centroids(sample, max(1, min(MAX_CENTROIDS, n_points // LIST_SIZE))))
    ratio = fitted_ratio(graph, sample, k)
    shared = spark.sparkContext.broadcast(graph)

    def first_lists(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            yield {"vector": batch["vector"], "list": shared.value.nearest(np.array(batch["embedding"])).tolist()}

    # Each vector counts in its first list only, so lists never hold fewer than their sizes add up to.
    sizes = np.zeros(len(graph.norms), np.int64)
    firsts = map_batches(rows.select("vector", "embedding"), first_lists, "vector long, list int")
    for row in firsts.dropDuplicates(["vector"]).groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    blocks = n_points * COPIES // len(graph.norms) // BLOCK_SIZE + 1

    def file(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            lists, used = shared.value.file(np.array(batch["embedding"]))
            yield {**batch, "lists": [its[u].tolist() for its, u in zip(lists, used)]}

    def search(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            yield {**batch, "lists": [
                shared.value.search(np.array(v), ratio, sizes, k + 1) for v in batch["embedding"]]}

    schema = "vector long, embedding array<double>, lists array<int>"
    filed = map_batches(points, file, schema).select(
        F.explode("lists").alias("list"), F.expr(f"pmod(vector, {blocks})").alias("block"), "vector", "embedding")
    asked = map_batches(
        rows.filter(is_query).select("vector", "embedding").dropDuplicates(["vector"]), search, schema,
    ).select("vector", "embedding", F.explode("lists").alias("list")).select(
        "list", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "vector", "embedding")

    def compare(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The k + 1 nearest of a block to each of its queries, with all that tie."""
        if queries.empty or held.empty:
            return pd.DataFrame({"query": [], "vector": [], "score": []})
        vectors, names = np.stack(held["embedding"]), held["vector"].to_numpy()
        out = []
        norms = (vectors ** 2).sum(1)
        for name, asked_for in zip(queries["vector"], queries["embedding"]):
            rough = norms - 2 * vectors @ asked_for
            last = min(k, len(rough) - 1)
            slack = 1e-9 * (norms.max() + asked_for @ asked_for)
            some = np.flatnonzero(rough <= np.partition(rough, last)[last] + slack)
            scores = np.sqrt(((vectors[some] - asked_for) ** 2).sum(1))
            out.append(pd.DataFrame({"query": name, "vector": names[some], "score": scores}))
        return pd.concat(out)

    found = asked.groupBy("list", "block").cogroup(filed.groupBy("list", "block")).applyInPandas(
        compare, "query long, vector long, score double").distinct()

    # k + 1 distinct vectors hold at least k neighbours besides the query itself.
    by_score = W.partitionBy("query").orderBy("score")
    nearest = found.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= k + 1)
    answers = nearest.join(members, "vector").select("query", "score", F.explode("ids").alias("vec_id"))
    by_rank = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).distinct()
        .join(answers, "query").filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(by_rank)).filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
