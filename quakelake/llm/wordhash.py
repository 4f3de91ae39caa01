"""Words of a text as numpy arrays, with a 64-bit hash for every word and for every window of words.

A hash of any range is taken from prefix sums of a polynomial, so all windows
of one length cost a few array operations however long they are.
"""

from __future__ import annotations

import numpy as np

#: Bytes between words when a word is a run of anything but white space.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes between words when a word is a run of a-z, 0-9 and characters beyond ASCII.
PUNCTUATION = np.array([b < 0x30 or 0x3A <= b < 0x61 or 0x7B <= b < 0x80 for b in range(256)])
#: A-Z lower-cased, every other byte as it is.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
_WORDS_AT_ONCE = 100_000
_powers_of: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _geometric(base: int, n: int) -> np.ndarray:
    series = np.full(n, base, np.uint64)
    series[0] = 1
    return np.multiply.accumulate(series)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2^64."""
    known = _powers_of.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        known = tuple(_geometric(b, size) for b in (base, pow(base, -1, 1 << 64)))
        if size <= 1 << 22:
            _powers_of[base] = known
    return known


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each pair; equal ranges have equal hashes wherever they stand."""
    powers, inverse = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; none for a missing one."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def word_spans(data: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where each word starts and ends."""
    edges = np.flatnonzero(np.diff(~between[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word, worked out over a bounded stretch of text at a time."""
    parts = [np.empty(0, np.uint64)]
    for i in range(0, len(starts), _WORDS_AT_ONCE):
        s, e = starts[i : i + _WORDS_AT_ONCE], ends[i : i + _WORDS_AT_ONCE]
        parts.append(range_hashes(_BYTE_VALUES[data[s[0] : e[-1]]], s - s[0], e - s[0], BYTE_BASE))
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int, base: int = WORD_BASE) -> np.ndarray:
    """A hash for each window of so many consecutive words, by the word it starts at."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    at = np.arange(len(words) - size + 1)
    return range_hashes(words, at, at + size, base)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each window of so many consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])
