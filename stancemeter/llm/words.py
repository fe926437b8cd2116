"""Hashes of all words of a text with a few numpy passes instead of a loop over words.

A word is a run of letters and digits; everything else in ASCII separates
words, and case is ignored.  The bytes of a text are weighted with powers of
an odd number modulo 2**64 and summed up once.  The difference of two running
sums, divided by the power at its start, then depends on the bytes between
them alone.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20  # bytes hashed at a time; a longer word is cut there

_IS_GAP = np.ones(256, dtype=bool)
_IS_GAP[ord("0"):ord("9") + 1] = False
_IS_GAP[ord("a"):ord("z") + 1] = False
_IS_GAP[128:] = False

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers["up"]) < n:
        size = 1 << max(12, (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _segments(data: np.ndarray):
    start = 0
    while len(data) - start > _SEGMENT:
        gaps = np.flatnonzero(_IS_GAP[data[start:start + _SEGMENT]])
        stop = start + (int(gaps[-1]) + 1 if len(gaps) else _SEGMENT)
        yield data[start:stop]
        start = stop
    yield data[start:]


def word_hashes(text: str | None, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """One row per word: the word's hash, then those of its first so many bytes.

    The shape is (words, 1 + len(prefixes)).  A missing text has no words.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    found = []
    for part in _segments(data):
        edge = np.ones(len(part) + 2, np.int8)
        edge[1:-1] = _IS_GAP[part]
        turns = np.flatnonzero(np.diff(edge))
        starts, ends = turns[::2], turns[1::2]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        before, scale = sums[starts], down[starts]
        columns = [(sums[ends] - before) * scale]
        columns += [(sums[np.minimum(ends, starts + n)] - before) * scale + np.uint64(n) for n in prefixes]
        found.append(mix(np.stack(columns, axis=1)))
    return np.concatenate(found)
