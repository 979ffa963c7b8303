"""Remove passages that an earlier document has already.

Windows of 13 words are the edges of a de Bruijn graph: each leads from its first twelve words
to its last twelve. A passage that documents share is a path of repeated edges. Most edges occur
once, so they are sifted first: of the short word runs inside a window, the one with the smallest
hash is its anchor, equal windows have equal anchors, and neighbouring windows mostly share one.
Only windows whose anchor occurs in several documents can be repeated. These are sent to their anchor's
task, neighbours with the same anchor as one row. There each edge finds its source: the smallest doc_id
it starts in, and where. Edges that follow each other in a document and in its source form a path
without branches and are compacted to one passage.
Edges are told apart by hashes, so the words of each passage are compared with those at its source
before they are taken out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wagegrid.llm.quality import once
from wagegrid.llm.storage import remove_written, small_enough, written
from wagegrid.llm.text import bound_batches, find_words, map_batches, words_of

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Anchors share this many slots of a bitmap that every task holds (64 MB). In a corpus with more
# anchors than slots the bitmap sifts less and more windows go on to the join; none is lost.
SLOT_BITS = 29
SLICES = 256

MIX = np.uint64(0x9E3779B97F4A7C15)


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many words, from the words' hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = (out ^ hashes[i:i + n]) * MIX
        out ^= out >> np.uint64(32)
    return out


def windows_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window of a text, and that of its anchor."""
    from xxhash import xxh64_intdigest

    words = find_words(text or "")
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    windows = _runs(hashes, WINDOW_WORDS)
    if not len(windows):
        return windows, windows
    anchors = _runs(hashes, ANCHOR_WORDS)
    n = len(windows)
    least = anchors[:n].copy()
    for i in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(least, anchors[i:i + n], out=least)
    return windows, least


def slots_of(anchors: np.ndarray) -> np.ndarray:
    """The slot of each anchor. Small hashes win, so it comes from the lower bits."""
    return anchors & np.uint64((1 << SLOT_BITS) - 1)


def _seen_twice(slots: np.ndarray) -> np.ndarray:
    """Each slot once or, if it occurs more often, twice."""
    values, counts = np.unique(slots, return_counts=True)
    return np.concatenate([values, values[counts > 1]])


def shared_slots(docs: DataFrame) -> list[bytes]:
    """A bitmap of the slots whose anchors lie in more than one document, in compressed slices: few
    slots take little room on their way to the tasks."""

    def collect(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        held = np.zeros(0, np.uint32)
        for batch in batches:
            new = [np.unique(slots_of(windows_of(text)[1])).astype(np.uint32) for text in batch["text"]]
            held = _seen_twice(np.concatenate([held, *new]))
        held.sort()
        cuts = np.searchsorted(held, np.arange(1, SLICES) << (SLOT_BITS - SLICES.bit_length() + 1))
        if len(held):
            yield {"slice": [*range(SLICES)], "slots": [x.tobytes() for x in np.split(held, cuts)]}

    size = (1 << SLOT_BITS) // SLICES

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(0, np.uint32)
        for slots in rows["slots"]:
            held = _seen_twice(np.concatenate([held, np.frombuffer(slots, np.uint32)]))
        values, counts = np.unique(held, return_counts=True)
        bits = np.zeros(size, bool)
        bits[values[counts > 1] % size] = True
        return pd.DataFrame({"slice": rows["slice"][:1], "slots": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

    schema = "slice int, slots binary"
    found = map_batches(docs.select("text"), collect, schema).groupBy("slice").applyInPandas(merge, schema)
    bitmap = [zlib.compress(bytes(size // 8), 1)] * SLICES
    for row in found.toLocalIterator():
        bitmap[row["slice"]] = bytes(row["slots"])
    return bitmap


def unpacked(slices: list[bytes]) -> np.ndarray:
    """The whole bitmap, eight slots to a byte."""
    size = (1 << SLOT_BITS) // SLICES // 8
    bitmap = np.empty(size * len(slices), np.uint8)
    for i, data in enumerate(slices):
        bitmap[i * size:(i + 1) * size] = np.frombuffer(zlib.decompress(data), np.uint8)
    return bitmap


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, digest (of the text), start, length, source and source_start: stretches
    of words whose windows all start in a document with a smaller doc_id too, by their hashes, and
    where they lie there."""
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("digest"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(shared_slots(docs))

    def sift(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list | pa.Array]]:
        bitmap = unpacked(shared.value)
        for batch in batches:
            texts, edges, starts, anchors = [], [], [], []
            for i, text in enumerate(batch["text"]):
                windows, its_anchors = windows_of(text)
                slots = slots_of(its_anchors)
                known = np.flatnonzero(bitmap[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8) & 1)
                if len(known):
                    for values, value in zip((texts, edges, starts, anchors), (
                            np.full(len(known), i), windows[known], known, its_anchors[known])):
                        values.append(value)
            if texts:
                yield packed(batch, *map(np.concatenate, (texts, edges, starts, anchors)))

    def packed(batch: dict[str, list], text: np.ndarray, edges: np.ndarray, start: np.ndarray,
               anchors: np.ndarray) -> dict[str, pa.Array]:
        """A row for each run of windows with the same anchor. A text's first row counts all its windows."""
        first = _starts(text, anchors, start - np.arange(len(start)))
        its = text[first]
        new = _starts(its)
        n = np.zeros(len(first), np.int32)
        n[new] = np.diff(np.append(first[new], len(text)))
        counted = np.zeros(len(first), bool)
        counted[new] = True
        ends = (8 * np.append(first, len(text))).astype(np.int32)
        return {
            "doc_id": pa.array(batch["doc_id"], pa.int64()).take(pa.array(its)),
            "digest": pa.array(batch["digest"], pa.int64()).take(pa.array(its)),
            "n": pa.array(n, mask=~counted), "anchor": pa.array(anchors[first].view(np.int64)),
            "start": pa.array(start[first].astype(np.int32)),
            "edges": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(edges)])}

    sifted = written(map_batches(
        docs, sift, "doc_id long, digest long, n int, anchor long, start int, edges binary"), "edges")
    shared.destroy()
    # A copy of an earlier text is one passage, and no window has its source there.
    texts, text = sifted.filter("n IS NOT NULL"), ["digest", "n"]
    first = texts.groupBy(*text).agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).filter(
        "source < last").drop("last")
    copies = written(
        texts.select("doc_id", *text).join(first, text).filter("doc_id > source").distinct(), "copies")
    whole = copies.select("doc_id", "digest", F.lit(0).alias("start"), (F.col("n") + WINDOW_WORDS - 1).alias("length"),
                          "source", F.lit(0).alias("source_start"))

    runs = sifted.drop("n").join(small_enough(copies.select("doc_id", "digest")), ["doc_id", "digest"], "left_anti")
    # Pieces of a passage follow each other here and at their source.
    path = W.partitionBy("doc_id", "digest", "source", "shift").orderBy("start")
    before = F.max("end").over(path.rowsBetween(W.unboundedPreceding, -1))
    parts = with_sources(runs).withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn(
        "path", F.sum("new").over(path.rowsBetween(W.unboundedPreceding, 0))).groupBy(
        "doc_id", "digest", "source", "shift", "path").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start") + WINDOW_WORDS - 1).alias("length"))
    found = written(whole.unionByName(parts.select(
        "doc_id", "digest", "start", "length", "source", (F.col("start") + F.col("shift")).alias("source_start"))), "passages")
    remove_written(sifted)
    return found


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def with_sources(runs: DataFrame) -> DataFrame:
    """doc_id, digest, start, end, source and shift: stretches of windows that start in a document with
    a smaller doc_id too, the smallest of these, and how much further on they start there.

    Equal windows have equal anchors, so all windows of an anchor meet in one task, by doc_id. A task
    remembers only the different windows of the anchor at hand.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_id, digest, anchor, start = (batch.column(c).to_numpy() for c in ("doc_id", "digest", "anchor", "start"))
            edges = batch.column("edges")
            sizes = pc.binary_length(edges).to_numpy() // 8
            run = np.repeat(np.arange(len(sizes)), sizes)
            place = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rows = (np.frombuffer(b"".join(edges.to_pylist()), np.int64), doc_id[run], place, anchor[run])
            edge, owner, at, anchors = (np.concatenate(pair) for pair in zip(held, rows))
            # Rows come in order, so the first of equal windows has the smallest doc_id.
            _, first, same = np.unique(edge, return_index=True, return_inverse=True)
            source = first[same[len(held[0]):]]
            kept = first[anchors[first] == anchor[-1]]
            moved = np.flatnonzero(owner[source] < rows[1])
            run, place, source, shift = run[moved], place[moved], owner[source[moved]], (at[source] - place)[moved]
            new = _starts(run, source, shift, place - np.arange(len(place))) if len(moved) else moved
            last = np.append(new[1:], len(moved))[:len(new)] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (doc_id[run[new]], digest[run[new]], place[new].astype(np.int32),
                                       (place[last] + 1).astype(np.int32), source[new], shift[new].astype(np.int32))],
                ["doc_id", "digest", "start", "end", "source", "shift"])
            held = [x[kept] for x in (edge, owner, at, anchors)]

    bound_batches(runs.sparkSession, 20_000)
    return runs.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(
        match, "doc_id long, digest long, start int, end int, source long, shift int")


def _digest(words: Column, start: Column, length: Column) -> Column:
    return F.sha2(F.array_join(F.slice(words, start + 1, length), " "), 256)


def with_source_words(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id, digest and passages: each text's passages in order, with digests of the words at their
    source. There are several if rows with different texts share the source's doc_id."""
    place = ["source", "source_start", "length"]
    asked = written(passages.groupBy("source").agg(
        F.collect_set(F.struct("source_start", "length")).alias("places")), "places")
    texts = docs.select(F.col("doc_id").alias("source"), "text").join(
        small_enough(asked.select("source")), "source", "left_semi")
    digests = texts.join(asked, "source").select("source", F.inline(once(
        words_of(F.col("text")), lambda words: F.transform("places", lambda p: F.struct(
            p["source_start"].alias("source_start"), p["length"].alias("length"),
            _digest(words, p["source_start"], p["length"]).alias("digest"))))))
    digests = digests.groupBy(*place).agg(F.collect_set("digest").alias("digests"))
    return passages.join(digests, place).groupBy("doc_id", "digest").agg(F.array_sort(F.collect_list(
        F.struct("start", "length", "digests"))).alias("passages"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Adds n_words, n_removed and kept, the words left, to each document.

    ``docs`` needs doc_id and text; columns named like the new ones are replaced. Words are taken
    as they are. Windows are judged on the whole input, not on what is left of it. A null text has
    no words. Rows that share a doc_id are no sources for each other; rows without one are kept whole
    and are no source.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    found = written(with_source_words(repeated_passages(docs), docs), "removals")
    # Only texts with passages meet these in a join; most others never leave their place.
    ids = small_enough(found.select("doc_id").distinct())
    passages = F.lit(None).cast(found.schema["passages"].dataType).alias("_passages")
    joined = docs.join(ids, "doc_id", "left_semi").alias("d").join(
        found.alias("f"), F.expr("d.doc_id = f.doc_id AND xxhash64(d.text) = f.digest"), "left").select(
        "d.*", F.col("f.passages").alias("_passages")).unionByName(
        docs.join(ids, "doc_id", "left_anti").select("*", passages))

    def kept(words: Column, passages: Column) -> Column:
        """What lies before the first passage, and between each one's end and the next start."""
        ends = F.concat(F.array(F.lit(0)), F.transform(passages, lambda p: p["start"] + p["length"]))
        starts = F.concat(F.transform(passages, lambda p: p["start"]), F.array(F.size(words)))
        gaps = F.filter(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda gap: gap["a"] < gap["b"])
        return F.flatten(F.transform(gaps, lambda gap: F.slice(words, gap["a"] + 1, gap["b"] - gap["a"])))

    def without_passages(words: Column) -> Column:
        same = F.filter("_passages", lambda p: F.array_contains(
            p["digests"], _digest(words, p["start"], p["length"])))
        return once(same, lambda passages: kept(words, passages))

    result = once(words_of(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n"),
        F.when(F.col("_passages").isNull(), words).otherwise(without_passages(words)).alias("kept")))
    return joined.withColumn("_result", result).select(
        *docs.columns, F.col("_result.n").alias("n_words"),
        (F.col("_result.n") - F.size("_result.kept")).alias("n_removed"),
        F.col("_result.kept").alias("kept"))
