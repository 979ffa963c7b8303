"""Exact token counts of every prefix of a text, stored once, and what follows from them.

One pass of dynamic programming over a text gives the number of tokens of each of its prefixes. They
are kept as differences from one character to the next, a byte each. The stored table answers how
long texts are, how much of them fits any budget and how many tokens any prefix takes, without the
tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from wagegrid.llm.piece_model import PieceModel, piece_model, segments_of
from wagegrid.llm.storage import written
from wagegrid.llm.text import map_batches


class PrefixCounts:
    """Token counts of all prefixes of one text, from its stored steps."""

    def __init__(self, steps: bytes) -> None:
        # The first step is that of the space which the model puts in front.
        self.counts = np.frombuffer(steps, np.int8).cumsum(dtype=np.int64)

    @property
    def total(self) -> int:
        return int(self.counts[-1]) if len(self.counts) else 0

    def of_prefix(self, n_chars: int) -> int:
        """Tokens of the text's first characters."""
        return int(self.counts[min(n_chars, len(self.counts) - 1)]) if n_chars > 0 and len(self.counts) else 0

    def fitting_chars(self, limit: int) -> int:
        """The length of the longest prefix within the limit."""
        fitting = np.flatnonzero(self.counts <= limit)
        return int(fitting[-1]) if len(fitting) else 0


def prefix_steps(model: PieceModel, text: str) -> bytes:
    return model.prefix_steps(segments_of(text))


def count_prefixes(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_bytes and steps of each document: a table to store, for ``apply_budget`` and
    ``PrefixCounts``.

    ``docs`` needs doc_id and text; other columns are not read. A null text counts as empty: no bytes,
    no steps. Repeated rows each give a row.
    """

    def count(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        model = piece_model(model_path)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            model.remember_steps({s for text in texts for s in segments_of(text)})
            yield {"doc_id": batch["doc_id"], "n_bytes": [len(text.encode()) for text in texts],
                   "steps": [prefix_steps(model, text) for text in texts]}

    return map_batches(docs.select("doc_id", "text"), count, "doc_id long, n_bytes long, steps binary")


def apply_budget(prefixes: DataFrame, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit (more tokens than the limit) and fit_chars, the length of the
    longest prefix that takes at most the limit, from a stored table of ``count_prefixes``."""

    def fit(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            counts = [PrefixCounts(steps) for steps in batch["steps"]]
            totals = [its.total for its in counts]
            yield {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": totals,
                   "over_limit": [total > limit for total in totals],
                   "fit_chars": [its.fitting_chars(limit) for its in counts]}

    return map_batches(prefixes, fit, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")


def count_tokens(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """``apply_budget`` on the documents' prefix counts, which are stored on the way."""
    return apply_budget(written(count_prefixes(docs, model_path), "prefix-counts"), limit)
