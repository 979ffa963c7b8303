"""Fast encoding with a byte-level byte-pair tokenizer of the tokenizers library."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

# The split pattern of such tokenizers starts a new part at a space before a visible character,
# whatever comes before. Parts cut there are encoded apart from each other.
_split_parts = re.compile(r"(?= \S)").split
_space_in_run = re.compile(r" \s|\0").search
MAX_REMEMBERED = 400_000
# Texts without spaces are long parts, so what is remembered is limited by characters as well.
MAX_REMEMBERED_CHARS = 16_000_000
# How such tokenizers cut texts of Latin letters and ASCII signs into what their model encodes.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_is_plain = re.compile(f"[\0-\x7f{LATIN}]*").fullmatch
_find_words = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^ \t-\r{LATIN}0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
).findall


def split_parts(text: str) -> list[str]:
    """The text, cut before spaces that a visible character follows."""
    if _space_in_run(text):
        return _split_parts(text)
    return text.replace(" ", "\0 ").split("\0")


class BytePairEncoder(dict[str, bytes]):
    """Gives the ids that the library gives for whole texts, without added special tokens.

    As a dictionary it holds the ids of parts met lately, as the bytes of an array, and works out
    those of others when asked for them. A text that holds one of the tokenizer's special tokens
    goes to the library whole, as the token cuts the text differently.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.chars = 0
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        before = settings["pre_tokenizer"] or {}
        self.by_parts = (
            settings["model"]["type"] == "BPE" and not settings["normalizer"]
            and before.get("type") == "ByteLevel" and before.get("use_regex")
            and not before.get("add_prefix_space"))
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        # The library's own signs for bytes, by which its model writes words.
        codes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = sorted(set(range(256)).difference(codes))
        self.signs = {**{c: c for c in codes}, **{c: 256 + i for i, c in enumerate(rest)}}
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        """The ids of a part. The whole library, which also keeps track of positions, is slow on
        short texts; words of plain letters go straight to its model."""
        if len(self) >= MAX_REMEMBERED or self.chars > MAX_REMEMBERED_CHARS:
            self.clear()
            self.chars = 0
        self.chars += len(part)
        if not _is_plain(part):
            ids = self._library(part)
        elif part[1:].isalpha() and (part[0].isalpha() or part[0] == " "):
            ids = self._word(part)
        else:
            words = _find_words(part)
            ids = b"".join([self[word] for word in words]) if len(words) > 1 else self._word(part)
        self[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        signs = word.encode().decode("latin-1").translate(self.signs)
        return array(self.code, [token.id for token in self.tokenize(signs)]).tobytes()

    def _library(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as the bytes of an array of type ``code``."""
        if not self.by_parts or any(special in text for special in self.special):
            return self._library(text)
        return b"".join(map(self.__getitem__, split_parts(text)))


@lru_cache(2)
def byte_pair_encoder(path: str) -> BytePairEncoder:
    """The encoder of a process: later tasks find it, with all it remembers."""
    return BytePairEncoder(path)
