"""Byte-pair pieces of a SentencePiece model, by dynamic programming over prefixes.

A byte-pair encoding is the only way to cut a text into pieces in which every two neighbours
stay apart when the merge rules run over just the two of them. So the last piece of each
prefix's encoding follows from the last pieces of shorter prefixes, and one pass over a text
gives the encoding of all its prefixes.

No piece holds a space after another character. A text therefore falls into segments (some
spaces, then other characters) that are encoded apart from each other.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache
from operator import sub
from os.path import commonprefix

SPACE = "▁"
find_segments = re.compile(" *[^ ]+| +").findall
MAX_REMEMBERED = 800_000
# Texts without spaces are long segments, so what is remembered is limited by characters as well.
MAX_REMEMBERED_CHARS = 16_000_000


def segments_of(text: str) -> list[str]:
    """The text, with the space that the model puts in front, in parts encoded separately."""
    if not text:
        return []
    text = " " + text.replace(SPACE, " ")
    if "  " in text or "\0" in text:
        return find_segments(text)
    return text.replace(" ", "\0 ").split("\0")[1:]


class PieceModel:
    """Encodes with a SentencePiece byte-pair model that leaves texts as they are but for a
    space put in front, and writes characters outside its vocabulary as bytes."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        self.processor = SentencePieceProcessor(model_file=path)
        proto = model_pb2.ModelProto()
        proto.ParseFromString(self.processor.serialized_model_proto())
        normalizer, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = model_pb2.ModelProto.SentencePiece
        plain = (trainer.model_type == model_pb2.TrainerSpec.BPE and trainer.byte_fallback
                 and not normalizer.precompiled_charsmap and normalizer.add_dummy_prefix
                 and not normalizer.remove_extra_whitespaces
                 and not trainer.treat_whitespace_as_suffix
                 and all(p.type != kinds.USER_DEFINED for p in proto.pieces))
        if not plain:
            raise ValueError(f"{path} is not a plain byte-pair model with byte fallback")
        self.ids = {p.piece.replace(SPACE, " "): i
                    for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.scores = {piece: proto.pieces[i].score for piece, i in self.ids.items()}
        self.byte_ids = [0] * 256
        self.bytes_of = {}
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.bytes_of[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kinds.NORMAL:
                self.bytes_of[i] = p.piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.ids))
        # Every ending of a piece, and whether it is a piece itself.
        self._endings = {piece[i:]: piece[i:] in self.ids for piece in self.ids for i in range(len(piece))}
        self._apart: dict[tuple[str, str], bool] = {}
        self._encoded: dict[str, bytes] = {}
        self._chars = 0
        self._steps: dict[str, bytes] = {}
        self._step_chars = 0

    def apart(self, left: str, right: str) -> bool:
        """Whether the merge rules, run over the two pieces' characters, end in these two."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > MAX_REMEMBERED:
                self._apart.clear()
            known = self._apart[left, right] = (
                self._merged(left + right) == ([left, right] if left else [right]))
        return known

    def _merged(self, text: str) -> list[str]:
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def pieces_ending(self, text: str, end: int) -> list[str]:
        """Pieces of the vocabulary, and any single character, that end there; longest first."""
        found = [text[end - 1:end]]
        for start in range(end - 2, -1, -1):
            piece = text[start:end]
            whole = self._endings.get(piece)
            if whole is None:
                break
            if whole:
                found.append(piece)
        found.reverse()
        return found

    def last_pieces(self, text: str, known: Sequence[str] = ()) -> list[str]:
        """For each prefix of a segment, from one character on, the last piece of its encoding. Those of
        the first prefixes may be known."""
        last, apart = [*known], self._apart
        for end in range(len(last) + 1, len(text) + 1):
            for piece in self.pieces_ending(text, end):
                left = last[end - len(piece) - 1] if end > len(piece) else ""
                fits = apart.get((left, piece))
                if self.apart(left, piece) if fits is None else fits:
                    last.append(piece)
                    break
        return last

    def size(self, piece: str) -> int:
        """How many ids a piece takes: one, or its bytes where the vocabulary lacks it."""
        return 1 if piece in self.ids else len(piece.encode())

    def ids_of(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [self.byte_ids[b] for b in piece.encode()] if known is None else [known]

    def prefix_steps(self, segments: list[str]) -> bytes:
        """By how much each character of the segments changes the number of ids of the text up to
        there, as signed bytes. A segment's characters follow those of the one before."""
        try:
            return b"".join(map(self._steps.__getitem__, segments))
        except KeyError:
            self.remember_steps(set(segments))
            return b"".join(map(self._steps.__getitem__, segments))

    def remember_steps(self, segments: set[str]) -> None:
        """Count the prefixes of those of the segments that are not remembered. In alphabetical order,
        each shares its first prefixes with the one before."""
        missing = segments.difference(self._steps)
        self._step_chars += sum(map(len, missing))
        if len(self._steps) + len(missing) > MAX_REMEMBERED or self._step_chars > MAX_REMEMBERED_CHARS:
            self._steps.clear()
            missing = segments
            self._step_chars = sum(map(len, missing))
        last, counts, before = [], [0], ""
        for segment in sorted(missing):
            same = len(commonprefix((before, segment)))
            last, counts, before = self.last_pieces(segment, last[:same]), counts[:same + 1], segment
            for end in range(same + 1, len(segment) + 1):
                piece = last[end - 1]
                counts.append(counts[end - len(piece)] + self.size(piece))
            self._steps[segment] = array("b", map(sub, counts[1:], counts)).tobytes()

    def remember(self, segments: set[str]) -> None:
        """Have the library encode those of the segments that are not remembered, all at once.
        It puts a space in front itself, so each goes without its first one."""
        missing = list(segments.difference(self._encoded))
        chars = sum(map(len, missing))
        if len(self._encoded) + len(missing) > MAX_REMEMBERED or self._chars + chars > MAX_REMEMBERED_CHARS:
            self._encoded.clear()
            self._chars = 0
            missing = list(segments)
            chars = sum(map(len, missing))
        self._chars += chars
        ids = self.processor.encode([s[1:] for s in missing], num_threads=1)
        self._encoded.update(zip(missing, (array("i", i).tobytes() for i in ids)))
        self._encoded[" "] = array("i", [self.ids[" "]]).tobytes()

    def forget(self) -> None:
        """Drop the remembered segments, for a process that goes on to other work."""
        self._encoded = {}
        self._chars = 0

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """The ids of each segment, as the bytes of an array of 4-byte integers."""
        try:
            return [*map(self._encoded.__getitem__, segments)]
        except KeyError:
            self.remember(set(segments))
            return [*map(self._encoded.__getitem__, segments)]

    def encode(self, text: str) -> array:
        """The ids of a text, as the library gives them."""
        return array("i", b"".join(self.encode_segments(segments_of(text))))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of these ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(2)
def piece_model(path: str) -> PieceModel:
    """The model of a process: later tasks find it, with all it remembers."""
    return PieceModel(path)
