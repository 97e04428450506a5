"""Hashing the words of many texts at once with numpy.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``; ``A``-``Z``
count as lower case.  Equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: Bytes hashed in one go; bounds the scratch memory of a task.
BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

_SPACE = re.compile(rb"[ \t-\r]")


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits of the result depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_values() -> np.ndarray:
    """One scattered value per byte; capitals share theirs with the small letters."""
    code = np.arange(256, dtype=np.uint64)
    code[65:91] += np.uint64(32)
    return mix(code + np.uint64(1))


class WordHasher:
    """Hashes words by prefix sums of a polynomial in the byte values."""

    def __init__(self) -> None:
        self.values = byte_values()
        self.space = np.zeros(256, bool)
        self.space[list(SPACES)] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reserve(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, BLOCK_BYTES)
            inverse = pow(BASE, -1, 1 << 64)
            self.powers = np.cumprod(np.full(size, BASE, np.uint64))
            self.inverses = np.cumprod(np.full(size, inverse, np.uint64))

    def block(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets and hashes of the words in ``data``."""
        raw = np.frombuffer(data, np.uint8)
        self._reserve(len(raw) + 1)
        blank = np.empty(len(raw) + 2, bool)
        blank[0] = blank[-1] = True
        blank[1:-1] = self.space[raw]
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.values[raw] * self.powers[:len(raw)], out=sums[1:])
        return starts, mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def hashes(self, data: bytes) -> np.ndarray:
        """Hashes of the words of one text of any length, in order."""
        found, at = [], 0
        while at < len(data):
            cut = _SPACE.search(data, at + BLOCK_BYTES) if len(data) - at > BLOCK_BYTES else None
            end = cut.end() if cut else len(data)
            found.append(self.block(data[at:end])[1])
            at = end
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    def each(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        """The word hashes of every text in turn; short texts are hashed together."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            text = text or b""
            if group and size + len(text) > BLOCK_BYTES:
                yield from self._together(group)
                group, size = [], 0
            if len(text) > BLOCK_BYTES:
                yield self.hashes(text)
            else:
                group.append(text)
                size += len(text) + 1
        yield from self._together(group)

    def _together(self, group: list[bytes]) -> Iterator[np.ndarray]:
        starts, found = self.block(b"\n".join(group))
        ends = np.cumsum([len(text) + 1 for text in group])
        at = 0
        for to in np.searchsorted(starts, ends):
            yield found[at:to]
            at = to


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of every ``length`` words in a row.

    Fewer words make one shingle of all of them; no words make none.
    """
    if not len(words):
        return words
    span = min(length, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[i:len(words) - span + 1 + i]
    return np.unique(mix(total))
