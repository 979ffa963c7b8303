"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two of its units into prefix, middle and suffix, and the middle moves to the end.
A unit is a word with the white space before it; white space at the end of a text is a unit too.
The cuts are found with a Fenwick tree over blocks of the text, which counts units and code
points: it leads to the block of a cut, and only that block is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.text import map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1024


class UnitTree:
    """Finds where a text's units end."""

    def __init__(self, text: bytes) -> None:
        codes = np.frombuffer(text, np.uint8)
        space = (codes == 0x20) | (codes - np.uint8(9) < 5)
        self.ends = ~space
        self.ends[:-1] &= space[1:]
        self.ends[-1:] = True
        self.begins = codes & 0xC0 != 0x80  # of code points
        blocks = np.arange(0, len(codes), BLOCK_BYTES)
        self.units, self.chars = (
            self._tree(np.add.reduceat(marks, blocks, dtype=np.int64).tolist() if len(codes) else [])
            for marks in (self.ends, self.begins))
        self.n_units = int(self.ends.sum())

    @staticmethod
    def _tree(counts: list[int]) -> list[int]:
        tree = [0, *counts]
        for i in range(1, len(tree)):
            above = i + (i & -i)
            if above < len(tree):
                tree[above] += tree[i]
        return tree

    def find(self, n: int) -> tuple[int, int]:
        """Bytes and code points of the first n units."""
        if not n:
            return 0, 0
        block = chars = 0
        step = 1 << len(self.units).bit_length()
        while step:
            if block + step < len(self.units) and self.units[block + step] < n:
                block += step
                n -= self.units[block]
                chars += self.chars[block]
            step >>= 1
        start = block * BLOCK_BYTES
        end = start + int(np.flatnonzero(self.ends[start:start + BLOCK_BYTES])[n - 1]) + 1
        return end, chars + int(self.begins[start:end].sum())


def rearrange(text: str, key: str, share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the new text. The hash of ``key`` decides."""
    data = text.encode()
    tree = UnitTree(data)
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or form % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tree.n_units, "plain", None, None, text
    cuts = sorted((first % (tree.n_units + 1), second % (tree.n_units + 1)))
    (a, a_chars), (b, b_chars) = map(tree.find, cuts)
    prefix, middle, suffix = data[:a].decode(), data[a:b].decode(), data[b:].decode()
    if order % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return tree.n_units, form, a_chars, b_chars - a_chars, output


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output for each row.

    ``docs`` needs doc_id and text. About ``share`` percent of texts are rearranged, ``suffix_first``
    percent of these with the suffix first (form spm, else psm). Others stay as they are (plain), as
    do empty and null texts and those that hold one of the marks. A row's doc_id and ``seed`` alone
    decide, so rows that share an id are cut at the same hash values; a null id counts as empty.
    """
    names = ("n", "form", "prefix_chars", "middle_chars", "output")

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            rows = [rearrange(text or "", f"{seed}:{'' if doc_id is None else doc_id}", share, suffix_first)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])]
            yield {"doc_id": batch["doc_id"], **dict(zip(names, map(list, zip(*rows))))}

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm, spm = (F.concat(*(F.get(parts, i) for i in order)) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
