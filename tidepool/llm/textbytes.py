"""Words of whole text columns as numpy arrays, without a Python step per word.

Texts arrive as Arrow string arrays. They are cut into blocks of about half a
megabyte (a longer text is a block of its own), so the working memory of a task
does not depend on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: Bytes that separate words: the space and the controls from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Bytes of letters: A-Z, a-z, and every byte of a multi-byte character.
LETTERS = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])

#: Bytes of letters and digits, multi-byte characters included.
ALPHANUMERIC = LETTERS | np.isin(np.arange(256), range(0x30, 0x3A))

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def _byte_codes() -> np.ndarray:
    """A random 64-bit code per byte; A-Z share the codes of a-z."""
    codes = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row bounds within the bytes) for runs of rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _position_factors(n: int) -> np.ndarray:
    """Powers of the multiplier (row 0) and of its inverse (row 1), at least n of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, BLOCK_BYTES + 1)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = _MULTIPLIER, _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def word_hashes(data: np.ndarray, bounds: np.ndarray, part_of_word: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a block, A-Z lower-cased, and each row's bounds among them.

    A word is a longest run of bytes for which ``part_of_word`` holds; rows never share a word.
    With ``longest``, only so many bytes from the start of each word are hashed.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = part_of_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    if longest:
        lengths = np.minimum(lengths, longest)
    factors = _position_factors(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * factors[0, :len(data)], out=sums[1:])
    hashes = mix((sums[starts + lengths] - sums[starts]) * factors[1, starts])
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, one for each start; the caller drops those that cross rows."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[k:k + n]
    return mix(total)
