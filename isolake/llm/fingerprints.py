"""Document fingerprints from closed syncmers.

A run of RUN characters is a closed syncmer if the smallest hash among its inner runs of INNER
characters lies at its first or last place. Whether a run is chosen depends on its own characters
only, so shared passages give shared anchors whatever stands around them. A fingerprint keeps
all anchors with a hash below BOUND, so their number grows with the text, and at least the ANCHORS
smallest ones, with their positions.

A text without a closed syncmer (as one shorter than RUN characters) has one anchor, its own
hash. Null and empty texts have an
empty fingerprint; two of these are alike (1), one of these and any other is not (0).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from isolake.llm.words import mixed

RUN, INNER, ANCHORS = 11, 4, 64
#: One closed syncmer in 64 has a smaller hash (of 48 bits): about one in 256 characters.
BOUND = 1 << 42
#: Neighbouring common anchors belong together if their distance differs by no more than SLACK characters and an eighth.
SLACK = 16
_BASE = 0x9E3779B97F4A7C15
#: Characters hashed at a time; neighbouring parts overlap, so the result is that of the whole.
PART = 500_000


def _run_hashes(chars: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` characters (a power of two), by doubling."""
    h, n = mixed(chars.astype(np.uint64) + np.uint64(1)), 1
    while n < length:
        h = h[: len(h) - n] * np.uint64(pow(_BASE, n, 1 << 64)) + h[n:]
        n *= 2
    return mixed(h)


def _syncmers(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of at least RUN characters."""
    inner = _run_hashes(chars, INNER)
    width = RUN - INNER + 1  # inner runs in a run, a power of two
    low, n = inner, 1
    while n < width:
        low = np.minimum(low[: len(low) - n], low[n:])
        n *= 2
    first, last = inner[: len(low)], inner[width - 1 :]
    at = np.flatnonzero((first == low) | (last == low))
    middle = inner[at + width // 2]
    return at, mixed(first[at] * np.uint64(_BASE) + middle * np.uint64(3) + last[at])


def anchors(text: str | None) -> np.ndarray:
    """The fingerprint as rows of (hash, position), by hash; the leftmost place of a repeated anchor."""
    if not text:
        return np.empty((2, 0), np.uint64)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    best = np.empty((2, 0), np.uint64)
    for start in range(0, len(chars) - RUN + 1, PART):
        at, h = _syncmers(chars[start : start + PART + RUN - 1])
        if len(h) > 4 * ANCHORS:  # repeats may fill places, so more than enough are kept at first
            few = np.flatnonzero(h < np.uint64(BOUND << 16))
            if len(few) < 4 * ANCHORS:
                few = np.argpartition(h, 4 * ANCHORS)[: 4 * ANCHORS]
            few = few if len(np.unique(h[few])) > ANCHORS else np.arange(len(h))
            at, h = at[few], h[few]
        both = np.concatenate([best, np.stack([h >> np.uint64(16), at.astype(np.uint64) + np.uint64(start)])], axis=1)
        both = both[:, np.lexsort(both[::-1])]
        best = both[:, np.diff(both[0], prepend=both[0, :1] + np.uint64(1)) != 0]
        best = best[:, : max(ANCHORS, int(np.searchsorted(best[0], np.uint64(BOUND))))]
    if not best.shape[1]:
        whole = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))
        best = np.array([[whole >> 16], [0]], np.uint64)
    return best


def written(found: np.ndarray) -> str:
    """Anchors as hexadecimal text: all hashes (16 digits each), then all positions (8 digits each)."""
    return found[0].astype(">u8").tobytes().hex() + found[1].astype(">u4").tobytes().hex()


def read(fingerprint: str | None) -> np.ndarray:
    raw = bytes.fromhex(fingerprint or "")
    n = len(raw) // 12
    return np.stack([np.frombuffer(raw, ">u8", n), np.frombuffer(raw, ">u4", n, 8 * n)]).astype(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share (0 to 1) of the anchors of both texts that they have in common at matching
    positions: of the smallest hashes of both, those held by both and moved by the same distance
    as another common anchor, or by nearly the same as the common anchor before or after it, so that
    scattered edits cost only the anchors they touch. A single common anchor counts if it is all that a text has."""
    if not a.shape[1] or not b.shape[1]:
        return float(a.shape[1] == b.shape[1])
    if a.shape == b.shape and (a == b).all():
        return 1.0
    n = max(a.shape[1], b.shape[1])
    i = np.searchsorted(b[0], a[0])
    i[i == b.shape[1]] = 0
    common = b[0, i] == a[0]
    last = np.sort(np.concatenate([a[0], b[0, ~np.isin(np.arange(b.shape[1]), i[common])]]))[:n][-1]
    moved = b[1, i[common]].astype(np.int64) - a[1, common].astype(np.int64)
    in_order = np.sort(moved)
    votes = np.searchsorted(in_order, moved, "right") - np.searchsorted(in_order, moved, "left")
    by_place = np.argsort(a[1, common])
    gaps = np.diff(a[1, common][by_place].astype(np.int64))
    together = np.flatnonzero(np.abs(np.diff(moved[by_place])) <= SLACK + gaps // 8)
    votes[by_place[together]] = votes[by_place[together + 1]] = 2
    placed = (votes > 1) | (min(a.shape[1], b.shape[1]) == 1)
    return float((placed & (a[0, common] <= last)).sum() / n)


@lru_cache(12_000)  # copies, and texts that several columns hold
def _made(text: str | None) -> str:
    return written(anchors(text))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return pa.array((_made(t.as_py()) for t in texts), pa.string())

    return made(text)


def near(one: Column, other: Column) -> Column:
    """The likeness (0 to 1) of two fingerprint columns."""

    @F.arrow_udf("double")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array((likeness(read(a.as_py()), read(b.as_py())) for a, b in zip(ones, others, strict=True)), pa.float64())

    return compared(one, other)
