"""Words and word chunks, shared by the text operators.

A word is a maximal run of characters other than the six ASCII white-space characters;
``bytes.split`` and Spark's regular expressions agree on that definition.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"

_MIXED_SPACE = re.compile(r"\s | \s")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def chunks(text: str) -> list[str]:
    """Cut a text before each single space between words; the chunks join back to the text.

    Byte-level tokenizers never form a token across such a place, so each chunk can be
    encoded on its own and remembered.
    """
    if _MIXED_SPACE.search(text):
        return _BEFORE_WORD.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + part for part in rest)]


class ChunkMemo:
    """What ``encode`` gives for each chunk, remembered for the first ``limit`` distinct chunks.

    Frequent chunks appear early, so they are all remembered; later rare ones are encoded
    again each time and the memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 700_000, longest: int = 64):
        self.encode, self.limit, self.longest, self.known = encode, limit, longest, {}

    def __call__(self, text: str) -> list:
        known = self.known
        parts = chunks(text)
        missing = list({part for part in parts if part not in known})
        if not missing:
            return [known[part] for part in parts]
        new = dict(zip(missing, self.encode(missing), strict=True))
        if len(known) < self.limit:
            known.update((part, value) for part, value in new.items() if len(part) <= self.longest)
        return [new[part] if part in new else known[part] for part in parts]


#: A-Z in lower case; ASCII characters other than letters and digits become spaces.
_TERM_BYTES = bytes.maketrans(
    bytes(range(128)), bytes(ord(chr(c).lower()) if chr(c).isalnum() else ord(" ") for c in range(128))
)


def terms(text: str | None) -> list[bytes]:
    """The words of a text without ASCII punctuation and case, in UTF-8 (null: none)."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def text_slices(texts: pd.Series, most: int = 2_000_000) -> Iterator[pd.Series]:
    """The texts in order, in parts of about ``most`` characters; a longer text is a part of its own."""
    ends = texts.str.len().fillna(0).astype("int64").cumsum().to_numpy()
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // most)) + 1):
        if len(part):
            yield texts.iloc[part]
