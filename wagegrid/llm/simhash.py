"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits in two segments of 32. Two fingerprints that differ in at most 4 bits
differ in at most 2 within one of the segments. Each fingerprint is therefore filed, for each
segment, under the segment's value and all values one bit away: values at most two bits apart
meet under a common one. Fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.components import connected_components
from wagegrid.llm.storage import written
from wagegrid.llm.text import lower_words, map_batches

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint: bit i is set where over half of the shingles' hashes have it set.
    A text without words has fingerprint 0; one with fewer words than a shingle is one."""
    from xxhash import xxh64_intdigest

    words = lower_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(" ".join, zip(*(words[i:i + n] for i in range(shingle_words)))) \
        if n > 1 else [" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 8192):
        block = hashes[start:start + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keys: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the keys (columns of longs) and fingerprint, as a signed long, of each row of ``docs``."""

    def batches(rows: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in rows:
            values = np.array([simhash(t, shingle_words) for t in batch["text"]], np.uint64)
            yield {**batch, "fingerprint": values.view(np.int64).tolist()}

    schema = ", ".join(f"{name} long" for name in ("doc_id", *keys, "fingerprint"))
    return map_batches(docs.select("doc_id", "text", *keys), batches, schema)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, at most ``max_bits`` apart (5 at most)."""
    if not 0 <= max_bits <= 5:
        raise ValueError("two segments with a ball of one bit around each find up to 5 bits")
    halves = [F.shiftrightunsigned("f", 32), F.col("f").bitwiseAND(0xFFFFFFFF)]
    flips = F.array(F.lit(0), *(F.lit(1 << i) for i in range(32))).cast("array<long>")
    filed = prints.select(F.col("fingerprint").alias("f")).distinct().select(
        "f", F.posexplode(F.array(*halves)).alias("segment", "value")).select(
        "f", "segment", "value", F.explode(flips).alias("flip")).select(
        "f", (F.col("value").bitwiseXOR(F.col("flip")) * 2 + F.col("segment")).alias("slot"))
    a, b = filed.alias("a"), filed.alias("b")
    # Values may meet in several slots; only one of them reports the pair: the one reached from
    # a by no flip if they are at most one bit apart, or else by the smaller of two flips.
    own = "CASE WHEN a.slot % 2 = 0 THEN shiftrightunsigned(a.f, 32) ELSE a.f & 4294967295L END"
    other = own.replace("a.", "b.")
    flip_a, flip_b = f"(({own}) ^ (a.slot DIV 2))", f"(({other}) ^ (b.slot DIV 2))"
    once = (f"CASE WHEN bit_count({flip_a} ^ {flip_b}) < 2 THEN {flip_a} = 0 "
            f"ELSE {flip_a} > 0 AND {flip_a} < {flip_b} END")
    # Each fingerprint is filed 66 times, which size estimates miss: without the hint, Spark may take this
    # table for a small one and gather it to send it to all tasks.
    return (
        a.join(b.hint("merge"), F.expr(f"a.slot = b.slot AND a.f < b.f AND bit_count(a.f ^ b.f) <= {max_bits} AND {once}"))
        .select(F.col("a.f").alias("a"), F.col("b.f").alias("b")).distinct())


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Per document: its fingerprint and component_id, the smallest doc_id that links of at most
    ``max_bits`` differing bits lead to, itself included. Also component, which tells groups apart
    where ids are missing or shared, and the columns named by ``keys``.

    ``docs`` needs doc_id and text. Texts are lower-cased (A-Z) and cut into shingles of words.
    A null or empty text has fingerprint 0 and is linked like any other. Documents with equal
    fingerprints count as one in the search, so groups of copies cost nothing. Rows without a
    doc_id get the component of the others, or null if none has one.
    """
    prints = written(fingerprints(docs, shingle_words, keys), "fingerprints")
    found = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(close_pairs(found, max_bits))
    owners = found.join(groups, found["fingerprint"] == groups["id"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    # Components are named by a fingerprint; name them by their smallest doc_id instead.
    names = owners.groupBy("component").agg(F.min("first").alias("component_id"))
    named = owners.join(names, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", *keys, "fingerprint", "component", "component_id")
