"""Text to token ids with a byte-level BPE tokenizer file, remembering word parts.

The tokenizer cuts a text into parts (a word with its space, a number, a run
of punctuation) and merges bytes within a part only. Most parts repeat, so
each is merged once and its ids are kept. The cut is done here for texts of
Latin letters and ASCII; any other text goes through the tokenizer whole.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_LETTERS = "A-Za-zÀ-ÖØ-öø-ſ"
_PART = re.compile(
    rf"'(?:[sdmt]|ll|ve|re)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\t-\r {_LETTERS}0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
_UNUSUAL = re.compile(rf"[^\x00-\x7f{_LETTERS}]")


def _byte_letters() -> dict[int, int]:
    """The byte-level alphabet: visible bytes stand for themselves, the rest follow from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


class PartEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``max_parts`` bounds the parts remembered; beyond it the memory is emptied.
    """

    def __init__(self, tokenizer_file: str, max_parts: int = 750_000) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge = self._tokenizer.model.tokenize
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self._ids: dict[str, bytes] = {}
        self._max_parts = max_parts

    def whole(self, text: str) -> bytes:
        """The tokenizer's own answer for a text."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        if _UNUSUAL.search(text) or any(s in text for s in self._special):
            return self.whole(text)
        parts, ids = _PART.findall(text), self._ids
        if len(ids) > self._max_parts:
            ids.clear()
        for part in set(parts).difference(ids):
            spelled = part.encode().decode("latin-1").translate(self._letters)
            ids[part] = np.array([t.id for t in self._merge(spelled)], "<u4").tobytes()
        return b"".join(map(ids.__getitem__, parts))


@lru_cache(maxsize=1)
def part_encoder(tokenizer_file: str) -> PartEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return PartEncoder(tokenizer_file)
