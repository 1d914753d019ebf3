"""Word-shingle sets and MinHash signatures of whole texts, computed on Arrow batches.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct shingles of ``size`` words; a shorter text has
its whole word sequence as its only shingle, and a text without words has none.
Shingles are represented by 64-bit hashes.

Hashes are computed straight from the bytes of a column, a bounded piece at a
time, so memory follows the longest single text and not the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)


def _odd(n: int) -> np.ndarray:
    return _random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_CODES = _odd(256)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES[_IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in UTF-8 bytes, in order."""
    found = []
    begin = 0
    while begin < len(data):
        end = min(begin + _PIECE_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:  # a word is never cut
            end += 1
        piece = data[begin:end]
        begin = end
        space = _IS_SPACE[piece]
        starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        if not len(starts):
            continue
        lengths = np.diff(np.append(starts, len(piece)))
        powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
        at = np.arange(starts[0], len(piece)) - np.repeat(starts, lengths)
        codes = _BYTE_CODES[piece[starts[0] :]] * powers[at]
        found.append(mix(np.add.reduceat(codes, starts - starts[0])))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingle_set(data: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of one text."""
    words = word_hashes(data)
    n = min(size, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total * _BASE + words[i : len(words) - n + 1 + i])
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text without copying them; a null text is empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary())
        _, offsets, data = chunk.buffers()
        if not len(chunk):
            continue
        at = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
        valid = chunk.is_valid().to_numpy(zero_copy_only=False)
        for begin, end, ok in zip(at[:-1], at[1:], valid, strict=True):
            yield data[begin:end] if ok else data[:0]


class MinHash:
    """Signatures of ``n`` components of 16 bits each."""

    def __init__(self, n: int) -> None:
        random = np.random.default_rng(7)
        self.factors = random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shifts = random.integers(0, 2**63, n, dtype=np.uint64)

    def __call__(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of components per set.  No set may be empty."""
        joined = np.concatenate(sets)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        out = np.empty((len(sets), len(self.factors)), dtype=np.uint16)
        for k, (factor, shift) in enumerate(zip(self.factors, self.shifts, strict=True)):
            lowest = np.minimum.reduceat((joined ^ shift) * factor, starts)
            out[:, k] = mix(lowest) >> np.uint64(48)
        return out
