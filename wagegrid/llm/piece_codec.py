"""Texts to SentencePiece ids and back, with giant texts shared out over tasks.

A text longer than ``chunk_chars`` is cut into chunks that separate tasks encode. Most cuts
fall between segments, where nothing is carried over. Inside a segment longer than a chunk (a
text without spaces) the pieces around a cut depend on both sides. There each chunk first gives
a transfer matrix: which pieces near its left cut can be followed, by pieces that stay apart,
by which pieces near its right cut. Chained from left to right these matrices leave one path
through all cuts, and each chunk then traces its own part of it back.

The matrices are those of a max-plus scan whose weights are 0 (allowed) and minus infinity
(not allowed), as byte-pair encoding has one valid path; a row is therefore kept as a bit set.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.piece_model import PieceModel, piece_model, segments_of
from wagegrid.llm.text import map_batches

# A place on a path: where a piece ends, counted from the cut, and the piece.
Node = tuple[int, str]
START: Node = (0, "")


def entries(model: PieceModel, text: str, cut: int) -> list[Node]:
    """The nodes from which a path can cross the cut; only START where the segment starts."""
    if not cut:
        return [START]
    return [(end - cut, piece) for end in range(max(1, cut - model.longest + 1), cut + 1)
            for piece in model.pieces_ending(text, end)]


def reached(model: PieceModel, text: str, cut: int, sources: list[Node]) -> dict[Node, int]:
    """For each node after the cut, the set of source nodes (as bits) with a path to it."""
    at: dict[int, list[tuple[str, int]]] = {}
    for bit, (end, piece) in enumerate(sources):
        at.setdefault(end, []).append((piece, 1 << bit))
    found: dict[Node, int] = {}
    for end in range(cut + 1, len(text) + 1):
        for piece in model.pieces_ending(text, end):
            bits = 0
            for before, its in at.get(end - len(piece) - cut, ()):
                if model.apart(before, piece):
                    bits |= its
            if bits:
                found[end - cut, piece] = bits
                at.setdefault(end - cut, []).append((piece, bits))
    return found


def transfer(model: PieceModel, text: str, cut: int) -> dict[Node, list[Node]]:
    """The transfer matrix of a chunk: exit nodes, near its right end, with their entry nodes."""
    sources, length = entries(model, text, cut), len(text) - cut
    return {node: [s for bit, s in enumerate(sources) if bits >> bit & 1]
            for node, bits in reached(model, text, cut, sources).items()
            if node[0] > length - model.longest}


def chain(matrices: list[tuple[int, dict[Node, list[Node]]]]) -> list[tuple[Node, Node]]:
    """(chunk length, matrix) of a segment's chunks in order -> each chunk's entry and exit."""
    possible, kept = {START}, []
    for length, matrix in matrices:
        kept.append({node: [s for s in sources if s in possible]
                     for node, sources in matrix.items() if not possible.isdisjoint(sources)})
        possible = {(end - length, piece) for end, piece in kept[-1]}
    path: list[tuple[Node, Node]] = []
    leave = next(node for node in kept[-1] if node[0] == matrices[-1][0])
    for (length, _), matrix in zip(reversed(matrices), reversed(kept)):
        enter = max(matrix[leave])
        path.append((enter, leave))
        if len(path) < len(matrices):
            leave = (enter[0] + matrices[-len(path) - 1][0], enter[1])
    return path[::-1]


def trace(model: PieceModel, text: str, cut: int, enter: Node, leave: Node) -> list[int]:
    """The ids of a chunk's pieces after its entry node, up to its exit node."""
    nodes = {enter, *reached(model, text, cut, [enter])}
    by_end: dict[int, list[str]] = {}
    for end, piece in nodes:
        by_end.setdefault(end, []).append(piece)
    pieces, (end, piece) = [], leave
    while (end, piece) != enter:
        pieces.append(piece)
        end -= len(piece)
        piece = next(p for p in by_end[end] if model.apart(p, piece))
    return [i for piece in reversed(pieces) for i in model.ids_of(piece)]


def chunks_of(model: PieceModel, text: str, chunk_chars: int) -> Iterator[tuple[int, str, int]]:
    """(segment, text, cut) of each chunk. Whole segments have segment -1 and are grouped; a
    longer segment comes in strips, each with what lies left of its cut as far as needed."""
    group: list[str] = []
    size = 0
    for number, segment in enumerate(segments_of(text)):
        if group and size + len(segment) > chunk_chars:
            yield -1, "".join(group), 0
            group, size = [], 0
        if len(segment) <= chunk_chars:
            group.append(segment)
            size += len(segment)
            continue
        step, context = max(chunk_chars, model.longest), 2 * model.longest
        starts = [*range(0, len(segment) - model.longest, step)]
        for start, stop in zip(starts, [*starts[1:], len(segment)]):
            left = max(0, start - context)
            yield number, segment[left:stop], start - left
    if group:
        yield -1, "".join(group), 0


def encode_documents(docs: DataFrame, model_path: str, chunk_chars: int = 100_000) -> DataFrame:
    """Per document: its ids, their number, and whether decoding them gives the text back.

    ``docs`` needs doc_id and text. A null text counts as empty and has no ids. Repeated rows
    each give a row. ``lossless`` is false only for texts that hold the model's own mark for
    spaces, which comes back as a space.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = F.length("text") <= chunk_chars

    def encode(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        model = piece_model(model_path)
        for batch in batches:
            model.remember({s for text in batch["text"] for s in segments_of(text)})
            ids = [model.encode(text) for text in batch["text"]]
            yield {"doc_id": batch["doc_id"], "n_tokens": [*map(len, ids)], "ids": _lists(ids),
                   "lossless": [model.decode(i) == t for i, t in zip(ids, batch["text"])]}
        model.forget()

    schema = "doc_id long, n_tokens long, ids array<int>, lossless boolean"
    long_texts = _encode_long(docs.filter(~short), model_path, chunk_chars)
    return map_batches(docs.filter(short), encode, schema).unionByName(long_texts)


def _lists(values: list[array]) -> pa.ListArray:
    """Arrays of 4-byte integers as an Arrow column, without making objects of the numbers."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    numbers = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(values))])
    return pa.ListArray.from_arrays(pa.array(ends), numbers)


def _encode_long(docs: DataFrame, model_path: str, chunk_chars: int) -> DataFrame:
    """Encode by chunks. Each distinct text goes through once, under its digest."""
    docs = docs.withColumn("key", F.sha2("text", 256))
    texts = docs.groupBy("key").agg(F.first("text").alias("text"))

    def cut(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        model = piece_model(model_path)
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for part, (segment, piece, left) in enumerate(chunks_of(model, text, chunk_chars)):
                    yield {"key": [key], "part": [part], "segment": [segment],
                           "chunk": [piece], "cut": [left]}

    chunks = map_batches(
        texts, cut, "key string, part long, segment long, chunk string, cut int",
    ).repartition("key", "part")
    inner = F.col("segment") >= 0

    def matrices(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        model = piece_model(model_path)
        for batch in batches:
            rows = [[(end, piece, [e for e, _ in s], [p for _, p in s])
                     for (end, piece), s in transfer(model, text, left).items()]
                    for text, left in zip(batch["chunk"], batch["cut"])]
            yield {**{k: batch[k] for k in ("key", "segment", "part")},
                   "length": [len(t) - c for t, c in zip(batch["chunk"], batch["cut"])],
                   "exits": rows}

    transfers = map_batches(
        chunks.filter(inner), matrices,
        "key string, segment long, part long, length int, exits array<struct<"
        "stop: int, piece: string, from_ends: array<int>, from_pieces: array<string>>>")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        path = chain([
            (length, {(x["stop"], x["piece"]): [*zip(x["from_ends"], x["from_pieces"])]
                      for x in exits})
            for length, exits in zip(rows["length"], rows["exits"])])
        return pd.DataFrame({
            "key": rows["key"], "part": rows["part"],
            "enter_end": [int(a[0]) for a, _ in path], "enter_piece": [a[1] for a, _ in path],
            "leave_end": [int(b[0]) for _, b in path], "leave_piece": [b[1] for _, b in path]})

    paths = transfers.groupBy("key", "segment").applyInPandas(
        solve, "key string, part long, enter_end int, enter_piece string, leave_end int, "
               "leave_piece string")

    def finish(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        model = piece_model(model_path)
        for batch in batches:
            ids = []
            for text, left, segment, *nodes in zip(*(batch[k] for k in (
                    "chunk", "cut", "segment", "enter_end", "enter_piece", "leave_end",
                    "leave_piece"))):
                if segment < 0:  # whole segments: the first space is that of the model
                    ids.append(model.encode(text[1:]) if text != " " else model.ids_of(text))
                else:
                    ids.append(trace(model, text, left, tuple(nodes[:2]), tuple(nodes[2:])))
            yield {**{k: batch[k] for k in ("key", "part")}, "ids": ids}

    encoded = map_batches(chunks.join(paths, ["key", "part"], "left"), finish,
                          "key string, part long, ids array<int>")
    whole = (
        encoded.groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
        .select("key", F.flatten("parts.ids").alias("ids")))

    def compare(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        model = piece_model(model_path)
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "n_tokens": [*map(len, batch["ids"])],
                   "ids": batch["ids"],
                   "lossless": [model.decode(i) == t for i, t in zip(batch["ids"], batch["text"])]}

    return map_batches(docs.join(whole, "key"), compare,
                       "doc_id long, n_tokens long, ids array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids -> doc_id and text. Null ids count as none and give an empty text."""

    def decode(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        model = piece_model(model_path)
        for batch in batches:
            yield {"doc_id": batch["doc_id"],
                   "text": [model.decode(ids or []) for ids in batch["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, text string")
