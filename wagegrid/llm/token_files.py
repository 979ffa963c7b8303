"""Token ids in files that give any token without decoding others.

Ids are kept as directly addressable codes. An id is split into chunks of 8 bits, lowest first.
Level 0 holds the first chunk of every id, level 1 the second chunk of the ids that have one,
and so on. A bitmap on each level marks the ids that go on, and a rank directory holds the
number of marks before each block of the bitmap. So the place of an id's next chunk is one
lookup and one count within a block away.

A table of such codes is a Parquet folder, which any store that Spark writes to can hold. Each
row has the codes of consecutive documents, and rows follow each other by (shard, part);
``before`` is the number of ids in the shard's earlier parts.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wagegrid.llm.byte_pairs import byte_pair_encoder
from wagegrid.llm.text import map_batches

BLOCK_BYTES = 64
PART_TOKENS = 1 << 20
SHARD_ROWS = 4_000
MAX_SHARDS = 10_000


class DirectCodes:
    """Directly addressable codes of a sequence of unsigned numbers."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.levels = levels

    @classmethod
    def of(cls, values: np.ndarray) -> DirectCodes:
        levels, rest = [], values.astype(np.uint32)
        while len(rest) or not levels:
            goes_on = rest > 0xFF
            bitmap = np.packbits(goes_on)
            sums = np.add.reduceat(np.bitwise_count(bitmap).astype(np.uint32),
                                   np.arange(0, len(bitmap), BLOCK_BYTES)) if len(bitmap) else []
            ranks = np.concatenate([[0], np.cumsum(sums)[:-1]]) if len(sums) else np.zeros(0)
            levels.append(((rest & 0xFF).astype(np.uint8), bitmap, ranks.astype("<u4")))
            rest = rest[goes_on] >> 8
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place: int) -> int:
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * level
            byte, bit = divmod(place, 8)
            if not bitmap[byte] >> 7 - bit & 1:
                break
            block = byte // BLOCK_BYTES
            place = int(ranks[block]) + int(bitmap[byte] >> 8 - bit).bit_count() + int(
                np.bitwise_count(bitmap[block * BLOCK_BYTES:byte]).sum(dtype=np.int64))
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            above, values = values, chunks.astype(np.uint32)
            values[np.unpackbits(bitmap, count=len(chunks)).view(bool)] |= above << np.uint32(8)
        return values

    def to_bytes(self) -> bytes:
        head = np.array([len(self.levels), *(len(x[0]) for x in self.levels)], "<u4").tobytes()
        return head + b"".join(array.tobytes() for level in self.levels for array in level)

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        n_levels = int(np.frombuffer(data, "<u4", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<u4", n_levels, 4).tolist(), 4 + 4 * n_levels, []
        for size in sizes:
            n_bitmap = -(-size // 8)
            n_ranks = -(-n_bitmap // BLOCK_BYTES)
            levels.append((np.frombuffer(data, np.uint8, size, at),
                           np.frombuffer(data, np.uint8, n_bitmap, at + size),
                           np.frombuffer(data, "<u4", n_ranks, at + size + n_bitmap)))
            at += size + n_bitmap + 4 * n_ranks
        return cls(levels)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode whole texts, append ``end_id`` to each, and write all ids in doc_id order.

    ``docs`` needs doc_id and text. A null text counts as empty and has the end id alone. Rows
    without a doc_id come last, and rows that share one follow each other. An empty table gives
    an empty folder of files.
    """
    n_rows = docs.select("doc_id").count()
    n_shards = min(MAX_SHARDS, n_rows // SHARD_ROWS + 1)
    steps = [i / n_shards for i in range(1, n_shards)]
    limits = docs.select(F.percentile_approx("doc_id", steps)).first()[0] or [] if steps else []

    def encode(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        encoder = byte_pair_encoder(tokenizer_path)
        end = array(encoder.code, [end_id])
        for batch in batches:
            ids = [encoder.encode(text or "") for text in batch["text"]]
            yield {"doc_id": batch["doc_id"],
                   "shard": [n_shards if d is None else bisect_right(limits, d) for d in batch["doc_id"]],
                   "id_bytes": [end.itemsize] * len(ids), "ids": [x + end.tobytes() for x in ids]}

    def pack(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        held: list[tuple[int | None, np.ndarray]] = []
        size, shard, part, before = 0, None, 0, 0

        def row() -> dict[str, list]:
            codes = DirectCodes.of(np.concatenate([ids for _, ids in held]))
            return {"shard": [shard], "part": [part], "before": [before], "doc_ids": [[d for d, _ in held]],
                    "sizes": [[len(ids) for _, ids in held]], "n_tokens": [len(codes)],
                    "codes": [codes.to_bytes()]}

        for batch in batches:
            for doc_id, its, width, ids in zip(*(batch[k] for k in ("doc_id", "shard", "id_bytes", "ids"))):
                if held and (its != shard or size >= PART_TOKENS):
                    yield row()
                    part, before = (part + 1, before + size) if its == shard else (0, 0)
                    held, size = [], 0
                shard = its
                held.append((doc_id, np.frombuffer(ids, f"u{width}")))
                size += len(held[-1][1])
        if held:
            yield row()

    encoded = map_batches(docs.select("doc_id", "text"), encode,
                          "doc_id long, shard int, id_bytes int, ids binary")
    ordered = encoded.repartition("shard").sortWithinPartitions("shard", F.col("doc_id").asc_nulls_last())
    map_batches(ordered, pack, "shard int, part int, before long, doc_ids array<long>, "
                               "sizes array<long>, n_tokens long, codes binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it) and ids, as little-endian
    unsigned 32-bit integers."""
    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(W.orderBy("shard")) - F.col("n")).alias("first"))

    def unpack(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            for shard, before, doc_ids, sizes, codes in zip(*(
                    batch[k] for k in ("shard", "before", "doc_ids", "sizes", "codes"))):
                ids, ends = DirectCodes.from_bytes(codes).all(), np.cumsum(sizes)
                begins = ends - np.array(sizes)
                for i in range(0, len(sizes), 500):
                    some = slice(i, i + 500)
                    yield {"shard": [shard] * len(sizes[some]), "doc_id": doc_ids[some],
                           "start": (before + begins[some]).tolist(),
                           "ids": [ids[a:b].tobytes() for a, b in zip(begins[some], ends[some])]}

    rows = map_batches(files, unpack, "shard int, doc_id long, start long, ids binary")
    # There are at most MAX_SHARDS and one shards, so their starts can go to every task.
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "ids")
