"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from wagegrid.llm import ranking

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERMS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, k):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(map(bool, sizes)), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for (doc_id, tf), n in zip(counts, sizes):
            m = 75 + 25 * n * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * tf[t] // (1000 * tf[t] + 12 * m)) for t in terms_of(text) if tf[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item_id, rank, s[2], -s[0]) for rank, s in enumerate(scores[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("held_terms, bundle_items, slice_postings", [(1000, 1000, 300), (0, 7, 1000)])
def test_matches_brute_force(spark, monkeypatch, held_terms, bundle_items, slice_postings):
    monkeypatch.setattr(ranking, "HELD_TERMS", held_terms)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", bundle_items)
    monkeypatch.setattr(ranking, "SLICE_POSTINGS", slice_postings)
    random.seed(3)
    words = [f"w{i}" for i in range(200)] + ["Élan", "日本", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(random.choices(words, weights, k=random.randint(1, 60)))) for i in range(300)]
    # Made up for the test: null, empty, very long, repeated and odd texts.
    docs += [(400, None), (401, ""), (402, "--- !"), (403, "THE W1_w2,w3\x00w4"), (404, "w5 " * 50_000), (None, "w150 w7"),
             *((500 + i, docs[7][1]) for i in range(40)), docs[9], docs[9]]
    items = [(i, docs[i * 11][1] + " extra") for i in range(20)] + [
        (30, None), (31, ""), (32, "nowhere"), (33, "w1 w1 W1 the"), (34, "日本 Élan"), (None, "w150"), (33, "w2")]
    found = ranking.rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(4),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, term string"), 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
