"""Reads cleaned for assembly and typing: control-genome pairs dropped, adapters and poor ends cut away.

The screen sequences are a short list, so every task gets an index of them. A read can only share CONTROL_MATCH
bases with the control genome if it holds one of its seeds of SEED bases at a multiple of SEED; only reads
with such a seed are compared window by window. All of this runs on Arrow batches of reads with numpy, without
an object for each read. Reads that can't be kept lose their bases before the shuffle that brings mates together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bases in a row that a read shares with the control genome, on either strand, if it comes from there.
CONTROL_MATCH = 25
#: Bases of an adapter's beginning that mark where it starts in a read.
ADAPTER_MATCH = 12
#: Any CONTROL_MATCH bases in a row hold a whole seed that begins at a multiple of its length.
SEED = (CONTROL_MATCH + 1) // 2
#: Bases of all screen sequences together, which every task holds in memory.
MAX_SCREEN = 20_000_000

MIN_QUALITY = 20
MIN_LENGTH = 50

CLEANED = "struct<control:boolean,seq:string,qual:string>"


def _make_codes():
    """Build the window coder as a closure over numpy only, so Spark ships it to executors by value."""
    bases = np.full(256, 4, np.uint8)
    for i, letter in enumerate("ACGT"):
        bases[[ord(letter), ord(letter.lower())]] = i

    def codes(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The code of every window of ``size`` (at most 31) letters of ``text``, two bits a base, and whether
        all its letters are bases."""
        n = len(text) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        letters = bases[text]
        bad = np.concatenate([[0], np.cumsum(letters == 4)])
        # windows of 1, 2, 4, ... letters, joined to one of the size that is asked for
        part, width, code, done = (letters & 3).astype(np.uint64), 1, np.zeros(len(text), np.uint64), 0
        while done < size:
            if size & width:
                code[: len(text) - done] = (code[: len(text) - done] << np.uint64(2 * width)) | part[done:]
                done += width
            part[: len(part) - width] = (part[: len(part) - width] << np.uint64(2 * width)) | part[width:]
            width *= 2
        return code[:n], bad[size : size + n] == bad[:n]

    return codes


window_codes = _make_codes()


def _index(sequences: list[str], size: int) -> np.ndarray:
    """Sorted codes of all windows of the sequences."""
    found = [np.empty(0, np.uint64)]
    for s in sequences:
        code, good = window_codes(np.frombuffer(s.encode("ascii", "replace"), np.uint8), size)
        found.append(code[good])
    return np.unique(np.concatenate(found))


def _both_strands(sequence: str) -> list[str]:
    return [sequence, sequence.translate(str.maketrans("ACGTacgt", "TGCAtgca"))[::-1]]


def read_cleaner(controls: list[str], adapters: list[str], min_quality: int = MIN_QUALITY):
    """A function of (seq, qual) columns that gives CLEANED: whether the read comes from a control sequence, and what
    is left of it once adapters and poor ends are gone. Bases without a quality are cut off."""
    strands = [s for c in controls for s in _both_strands(c)]
    windows, seeds = _index(strands, CONTROL_MATCH), _index(strands, SEED)
    starts = _index([a[:ADAPTER_MATCH] for a in adapters], ADAPTER_MATCH)
    codes = _make_codes()
    match, seed, begin, lowest = CONTROL_MATCH, SEED, ADAPTER_MATCH, 33 + min_quality

    def held(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        column = column.cast(pa.large_string()).fill_null("")
        if not len(column):
            return np.empty(0, np.uint8), np.zeros(1, np.int64)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]

    def among(code: np.ndarray, index: np.ndarray) -> np.ndarray:
        if not len(index):
            return np.zeros(len(code), bool)
        return index[np.minimum(np.searchsorted(index, code), len(index) - 1)] == code

    def hits(text: np.ndarray, offsets: np.ndarray, size: int, index: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Places of windows that lie in one read and in the index."""
        code, good = codes(text, size)
        at = np.arange(len(code)) if at is None else at[at < len(code)]
        at = at[good[at]]
        at = at[among(code[at], index)]
        return at[at + size <= offsets[np.searchsorted(offsets, at, "right")]]

    def cut(data: np.ndarray, first: np.ndarray, n: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(n)])
        kept = data[np.repeat(first - ends[:-1], n) + np.arange(ends[-1])]
        return pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept.tobytes())).cast(pa.string())

    def cleaned(seq: pa.Array, qual: pa.Array) -> pa.Array:
        (text, offsets), (scores, places) = held(seq), held(qual)
        n = len(seq)
        length = np.diff(offsets)
        read = lambda at: np.searchsorted(offsets, at, "right") - 1
        # seeds are looked up at every multiple of their length within each read
        per_read = length // seed
        steps = np.arange(per_read.sum()) - np.repeat(np.cumsum(per_read) - per_read, per_read)
        suspect = np.zeros(n, bool)
        suspect[read(hits(text, offsets, seed, seeds, np.repeat(offsets[:-1], per_read) + seed * steps))] = True
        control = np.zeros(n, bool)
        if suspect.any():
            control[read(hits(text, offsets, match, windows, np.flatnonzero(np.repeat(suspect, length))))] = True
        end = np.minimum(length, np.diff(places))
        adapter = hits(text, offsets, begin, starts)
        np.minimum.at(end, read(adapter), adapter - offsets[read(adapter)])
        good = np.flatnonzero(scores >= lowest)
        of = np.searchsorted(places, good, "right") - 1
        inside = good - places[of] < end[of]
        good, of = good[inside], of[inside]
        first, last = np.searchsorted(of, np.arange(n)), np.searchsorted(of, np.arange(n), "right")
        some = last > first
        start, left = np.zeros(n, np.int64), np.zeros(n, np.int64)
        start[some] = good[first[some]] - places[:-1][some]
        left[some] = good[last[some] - 1] - places[:-1][some] + 1 - start[some]
        return pa.StructArray.from_arrays(
            [pa.array(control), cut(text, offsets[:-1] + start, left), cut(scores, places[:-1] + start, left)], ["control", "seq", "qual"])

    return cleaned


def cleaned(seq: Column, qual: Column, screen: DataFrame) -> Column:
    """Reads as CLEANED by the rows of ``screen`` (kind, seq), which are few."""
    size = screen.agg(F.coalesce(F.sum(F.length("seq")), F.lit(0))).first()[0]
    if size > MAX_SCREEN:
        raise ValueError(f"the screen sequences have {size} bases; at most {MAX_SCREEN} can be held by every task")
    rows = screen.filter("seq is not null").select("kind", "seq").collect()
    clean = read_cleaner([r.seq for r in rows if r.kind == "control"], [r.seq for r in rows if r.kind == "adapter"])
    clean.__annotations__ = {"seq": pa.Array, "qual": pa.Array, "return": pa.Array}
    return F.arrow_udf(clean, CLEANED)(seq, qual)


def clean_pairs(reads: DataFrame, screen: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(sample, run_name, idx, paired, control, mates): a row for every pair number of a sample's run.

    ``paired``: both mates have landed. ``control``: one of them comes from the control genome. ``mates`` has the
    cleaned reads (mate, seq, qual) of at least ``min_length`` bases, none for control pairs. Of copies of a read, one counts."""
    c = F.col("c")
    long = ~c["control"] & (F.length(c["seq"]) >= min_length)
    read = F.struct(c["control"].alias("control"), F.when(long, F.struct("mate", c["seq"].alias("seq"), c["qual"].alias("qual"))).alias("left"))
    each = reads.filter(F.col("mate").isin(1, 2)).select("sample", "run_name", "idx", "mate", cleaned(F.col("seq"), F.col("qual"), screen).alias("c"))
    mates = each.select("sample", "run_name", "idx", "mate", read.alias("read")).groupBy("sample", "run_name", "idx").agg(
        *[F.max(F.when(F.col("mate") == m, F.col("read"))).alias(f"read_{m}") for m in (1, 2)])
    one, two = F.col("read_1"), F.col("read_2")
    control = F.coalesce(one["control"], F.lit(False)) | F.coalesce(two["control"], F.lit(False))
    left = F.filter(F.array(one["left"], two["left"]), lambda r: r.isNotNull() & ~control)
    return mates.select("sample", "run_name", "idx", (one.isNotNull() & two.isNotNull()).alias("paired"), control.alias("control"), left.alias("mates"))


def kept_pairs(pairs: DataFrame) -> DataFrame:
    """(sample, run_name, idx, mate, seq, qual): both reads of every pair that is kept."""
    return pairs.filter(F.size("mates") == 2).select("sample", "run_name", "idx", F.inline("mates"))


def single_reads(pairs: DataFrame) -> DataFrame:
    """The same columns for clean reads whose mate is missing or was too poor to keep."""
    return pairs.filter(F.size("mates") == 1).select("sample", "run_name", "idx", F.inline("mates"))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(sample, pairs_total, pairs_control, pairs_kept, percent_kept) over the pairs that landed whole."""
    found = pairs.filter("paired").groupBy("sample").agg(
        F.count(F.lit(1)).alias("pairs_total"), F.count_if("control").alias("pairs_control"), F.count_if(F.size("mates") == 2).alias("pairs_kept"))
    return found.withColumn("percent_kept", F.col("pairs_kept") * 100.0 / F.col("pairs_total"))
