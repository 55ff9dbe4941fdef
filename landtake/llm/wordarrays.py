"""Words of many texts as numpy arrays, straight from Arrow's UTF-8 buffers.

Words are runs of bytes other than space and the control characters 9 to 13. All functions work on
whole slices of a batch at once, so a task's Python spends its time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
#: Texts are handled in slices of about so many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 2 << 20
#: Odd multipliers of the polynomial hashes of bytes in a word and of words in a run.
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xD6E8FEB86659FD93
_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def _steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BYTE_STEP up to n, and their inverses modulo 2^64."""
    global _powers, _inverse
    if len(_powers) < n:
        base = np.full(n, BYTE_STEP, dtype=np.uint64)
        back = np.full(n, pow(BYTE_STEP, -1, 1 << 64), dtype=np.uint64)
        base[0] = back[0] = 1
        _powers, _inverse = np.multiply.accumulate(base), np.multiply.accumulate(back)
    return _powers[:n], _inverse


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def five(values: np.ndarray) -> bytes:
    """40-bit numbers as five bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def from_five(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    out[:, :5] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; nulls are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``most`` bytes together."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, last
        first = last


class Words:
    """Words of the texts between consecutive offsets.

    starts and ends: byte places in ``data``; bounds: for each text the number of words before it,
    and at last the number of all; hashes: one well mixed 64-bit number for each word. ``separator``
    tells for each byte value whether it stands between words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR) -> None:
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        inside = ~separator[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        opens[edges] = inside[edges]
        closes[edges[1:] - 1] = inside[edges[1:] - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self._hashes: np.ndarray | None = None
        self._running: tuple[np.ndarray, np.ndarray] | None = None

    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of the bytes' polynomial, and its inverse steps."""
        if self._running is None:
            powers, inverse = _steps(len(self.data))
            values = powers * (self.data.astype(np.uint64) + np.uint64(1))
            self._running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]), inverse
        return self._running

    def beginnings(self, words: np.ndarray, length: int) -> np.ndarray:
        """Hash of the first bytes of some words; it differs from that of a whole word."""
        sums, inverse = self._sums()
        starts = self.starts[words]
        return mixed((sums[starts + length] - sums[starts]) * inverse[starts] + np.uint64(length))

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            sums, inverse = self._sums()
            self._hashes = mixed((sums[self.ends] - sums[self.starts]) * inverse[self.starts])
        return self._hashes

    @property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether they all lie in one text."""
        h = self.hashes
        if len(h) < n:
            return np.zeros(len(h), np.uint64), np.zeros(len(h), bool)
        total = np.zeros(len(h) - n + 1, dtype=np.uint64)
        for i in range(n):
            total = total * np.uint64(WORD_STEP) + h[i : i + len(total)]
        total = np.concatenate([mixed(total), np.zeros(n - 1, np.uint64)])
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(h))
        return total, left >= n
