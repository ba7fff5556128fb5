"""Words and lines of whole texts as 64-bit codes, computed on Arrow batches with numpy:
no Python object is made for a word.

A word is a run of bytes other than space and \\x09-\\x0D. Equal words have equal codes in
every task; different words share a code with a chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8)
# Bytes of text taken at a time: the working arrays hold about 40 bytes for each.
PART_BYTES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every 64-bit value over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    b = np.arange(256, dtype=np.uint64)
    if lower:
        b[65:91] += np.uint64(32)
    return mixed((b + np.uint64(1)) * _STEP)


IS_WORD = ~np.isin(np.arange(256), SPACES)
_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, PART_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


class Texts:
    """The bytes of consecutive texts: text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one for each byte) in every text."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.offsets])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of set flags; no run crosses from one text to the next."""
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def codes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """A code for the bytes of every span; lower: A-Z count as a-z."""
        out, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):
            first = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, first + PART_BYTES, "right")))
            part = self.data[first : ends[j - 1]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_CODES[lower][part] * _power(_BASE, len(part)), out=total[1:])
            s, e = starts[i:j] - first, ends[i:j] - first
            back = _power(pow(_BASE, -1, 1 << 64), len(part) + 1)
            out[i:j] = mixed((total[e] - total[s]) * back[s] + (e - s).astype(np.uint64))
            i = j
        return out

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words, and where the words of each text begin (one more at the end)."""
        starts, ends = self.spans(IS_WORD[self.data])
        return self.codes(starts, ends, lower), np.searchsorted(starts, self.offsets)


def parts(column: pa.Array) -> Iterator[Texts]:
    """The texts of an Arrow column in turn (null counts as empty), about PART_BYTES at a time."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    i = 0
    while i < len(column):
        j = min(len(column), max(i + 1, int(np.searchsorted(offsets, offsets[i] + PART_BYTES, "right")) - 1))
        yield Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def windows(codes: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` words inside one text, the number of the text each lies in
    and the position of its first word."""
    n = max(0, len(codes) - size + 1)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    at = np.flatnonzero(text[:n] == text[size - 1 :]) if n else np.empty(0, np.int64)
    run = codes[at]
    for k in range(1, size):
        run = run * _STEP + codes[at + k]
    return mixed(run), text[at], at
