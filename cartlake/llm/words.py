"""Words of many texts at once, as 64-bit codes with their byte ranges."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHARD_BYTES = 8 << 20
"""Text that is read at once; a longer one is read alone."""


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes within ``ranges``, first and last included."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# All characters above ASCII are bytes from 0x80 in UTF-8.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))

FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[0x41:0x5B] += 0x20  # A-Z count as a-z
BYTE_CODES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)[FOLDED]
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of several texts: 64-bit codes, byte ranges, and the text that each lies in."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


class WordReader:
    """Finds and codes the words of texts that lie one after another in one buffer.

    ``in_word`` says which bytes belong to a word.
    """

    def __init__(self, in_word: np.ndarray) -> None:
        self.in_word = in_word
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def read(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """``bounds`` holds the start of each text in ``data`` and the end of the last."""
        if len(data) >= len(self.powers):
            self.powers, self.inverses = _powers(BASE, len(data) + 1), _powers(BASE_INVERSE, len(data) + 1)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.in_word[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds - bounds[0]] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * self.powers[:len(data)], out=sums[1:])
        codes = (sums[ends] - sums[starts]) * self.inverses[starts]
        return Words(codes, starts, ends, np.searchsorted(bounds - bounds[0], starts, "right") - 1)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the bounds of its texts; NULL is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return (np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)), bounds


def shards_of(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``SHARD_BYTES`` each."""
    bounds = text_buffer(texts)[1]
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SHARD_BYTES, "right")) - 1)
        yield texts.slice(first, end - first)
        first = end
