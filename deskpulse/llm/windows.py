"""Cutting sequences so that equal windows can be found without comparing all of them.

Every window of `length` symbols has an anchor: the place, within it, of the
short run of symbols with the smallest hash.  Equal windows have it in the
same place, so only windows with equal anchors can be equal.  Neighbouring
windows mostly share their anchor; such a stretch of windows is a segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from deskpulse.llm.text import scramble

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


class _Powers:
    """Powers of the hash base and of its inverse, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            steps = np.full(max(count, 2 * len(cls.up)), _BASE, np.uint64)
            steps[0] = 1
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            cls.down = np.multiply.accumulate(steps)
        return cls.up[:count], cls.down[:count]


class Hashes:
    """Hashes of any stretch of a sequence of 64-bit symbols, by running sums."""

    def __init__(self, symbols: np.ndarray) -> None:
        up, self.down = _Powers.of(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:-1], out=self.sums[1:])

    def runs(self, length: int) -> np.ndarray:
        """The hash of every stretch of `length` symbols."""
        count = max(len(self.sums) - length, 0)
        return scramble((self.sums[length:] - self.sums[:count]) * self.down[:count])

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return scramble((self.sums[stop] - self.sums[start]) * self.down[start])


_SYMBOLS = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _SYMBOLS.copy()
_LOWER[65:91] = _SYMBOLS[97:123]


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def byte_symbols(raw: np.ndarray) -> np.ndarray:
    return _SYMBOLS[raw]


def word_places(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and stop: runs without ASCII white space."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_symbols(raw: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text; `lower` makes A-Z equal to a-z."""
    return Hashes((_LOWER if lower else _SYMBOLS)[raw]).between(*word_places(raw))


class Segments(NamedTuple):
    start: np.ndarray   # first window
    count: np.ndarray   # windows
    anchor: np.ndarray  # place of the anchor
    key: np.ndarray     # hash of the anchor's symbols
    whole: np.ndarray   # hash of all symbols that the windows cover


def segments(hashes: Hashes, length: int, anchor_length: int) -> Segments:
    """The segments of a sequence; none if it is shorter than a window."""
    windows = len(hashes.sums) - length
    if windows <= 0:
        none = np.empty(0, np.int64)
        return Segments(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    keys = hashes.runs(anchor_length)
    place_bits = np.uint64(len(keys).bit_length())
    least = (keys >> place_bits << place_bits) | np.arange(len(keys), dtype=np.uint64)
    span, width = 1, length - anchor_length + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:-(width - span)], least[width - span:])
    anchors = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    count = np.diff(np.append(start, windows))
    anchor = anchors[start]
    whole = hashes.between(start, start + count - 1 + length)
    return Segments(start, count, anchor, keys[anchor],
                    scramble(whole + (anchor - start).astype(np.uint64)))


def covered(starts: np.ndarray, counts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` symbols lie in the windows of these stretches."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + counts - 1 + length, -1)
    return np.cumsum(edges[:-1]) > 0
