"""URL rules by host and path, and exact membership of listed URL keys by a Bloom filter cascade.

The first filter of a cascade holds the listed keys. The second holds those unlisted keys of
the corpus that the first wrongly accepts, the third the listed keys that the second wrongly
accepts, and so on until none is left. As every key of the corpus took part, the answer is
exact for all of them, from a few bits a key and without a join.

Null URLs and URLs without "://" have an empty host and path; no rule fits them. A null key is
never listed. Repeated URLs get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.sinks.stores import cut_lineage

BITS_PER_KEY, HASHES = 10, 7
#: A cascade is sent to every task up to this size in all; a longer list is looked up by a join.
MAX_BYTES = 256_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first "://" and the next "/", "?" or "#", in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to "?" or "#"; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host, then path from its first "/") that fits, or null. A rule fits its
    host and all subdomains, where the path starts with its path."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _positions(one: np.ndarray, two: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield (one.view(np.uint64) + np.uint64(i) * (two.view(np.uint64) | np.uint64(1))) % np.uint64(bits)


def _holds(filter_bits: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    found = np.ones(len(one), bool)
    for at in _positions(one, two, len(filter_bits) * 8):
        found &= (filter_bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _hashes(key: Column, level: int) -> tuple[Column, Column]:
    return F.xxhash64(key, F.lit(2 * level)), F.xxhash64(key, F.lit(2 * level + 1))


def _build(keys: DataFrame, n: int, level: int) -> np.ndarray:
    """The filter of ``n`` keys: tasks turn keys into byte positions and bits, which Spark
    combines; only the finished filter comes to the driver."""
    size = max(8, n * BITS_PER_KEY // 8)

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at = np.concatenate([*_positions(b["one"].to_numpy(), b["two"].to_numpy(), size * 8)]).astype(np.int64)
            yield pd.DataFrame({"at": at >> 3, "bit": 1 << (at & 7)})

    one, two = _hashes(F.col("key"), level)
    found = keys.select(one.alias("one"), two.alias("two")).mapInPandas(bits, "at long, bit long").groupBy("at").agg(F.bit_or("bit").cast("short").alias("bits"))
    rows = found.toArrow()
    out = np.zeros(size, np.uint8)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out


class Cascade:
    """Exact membership for every key that took part in building it."""

    def __init__(self, filters: list[np.ndarray]):
        self.filters = filters

    def lists(self, key: Column) -> Column:
        """Whether a key of the corpus is listed. The first filter that refuses a key settles
        it: unlisted at the first, third, ... and listed at the second, fourth, ..."""
        n = len(self.filters)
        if not n:
            return F.lit(False)
        from pyspark.sql import SparkSession

        sent = SparkSession.active().sparkContext.broadcast(self.filters)

        @F.pandas_udf("boolean")
        def listed(*hashes: pd.Series) -> pd.Series:
            accepted = np.ones(len(hashes[0]), bool)
            answer = np.full(len(hashes[0]), n % 2 == 1)
            for level, bits in enumerate(sent.value):
                held = _holds(bits, hashes[2 * level].to_numpy(), hashes[2 * level + 1].to_numpy())
                answer[accepted & ~held] = level % 2 == 1
                accepted &= held
            return pd.Series(answer)

        return F.when(key.isNull(), F.lit(False)).otherwise(listed(*[h for level in range(n) for h in _hashes(key, level)]))


def build_cascade(universe: DataFrame) -> Cascade | None:
    """The cascade of ``universe`` (key, listed: boolean), which has every key of the corpus; None
    if it would exceed MAX_BYTES. Repeated keys and null keys are allowed; a key listed once is listed."""
    universe = cut_lineage(universe.filter("key is not null").groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")
    sides = [universe.filter("listed").select("key"), universe.filter("not listed").select("key")]
    filters: list[np.ndarray] = []
    while n := sides[0].count():
        if sum(map(len, filters)) + n * BITS_PER_KEY // 8 > MAX_BYTES:
            return None
        filters.append(_build(sides[0], n, len(filters)))
        sides = [cut_lineage(sides[1].filter(_wrong(filters[-1], len(filters) - 1)), "url-false-positives"), sides[0]]
    return Cascade(filters)


def _wrong(bits: np.ndarray, level: int) -> Column:
    """Whether one filter accepts the key."""

    @F.pandas_udf("boolean")
    def accepted(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(_holds(bits, one.to_numpy(), two.to_numpy()))

    return accepted(*_hashes(F.col("key"), level))


def mark_listed(rows: DataFrame, key: Column, listed: DataFrame, name: str = "listed") -> DataFrame:
    """``rows`` with a boolean column ``name``: whether ``key`` is among the keys of ``listed`` (key)."""
    keys = rows.select(key.alias("key"))
    known = listed.select("key").distinct()
    universe = keys.select("key", F.lit(False).alias("listed")).union(known.select("key", F.lit(True)))
    if (cascade := build_cascade(universe)) is not None:
        return rows.withColumn(name, cascade.lists(key))
    known = known.select(F.col("key").alias("_key"))
    return rows.withColumn("_at", key).join(known, F.col("_at") == F.col("_key"), "left").withColumn(name, F.col("_key").isNotNull()).drop("_at", "_key")
