"""Packing documents into training sequences of a fixed length by cutting-stock column generation.

Each document's tokens, with an end token, are cut into full sequences and a rest. A rest longer than half a
sequence is cut there once more, since no two of them would fit one sequence. The rests are the demand
of a cutting-stock problem: how often each length occurs, in steps of UNIT tokens. A linear program over patterns
(sets of lengths that fit one sequence) covers the demand with the fewest sequences. Patterns are generated
as needed: a knapsack dynamic program finds the best one under the current prices of the lengths.
The solution is rounded down to whole numbers of sequences and the few rests left over are packed by best fit.
Then the k-th rest of each length, counted over the whole corpus, takes the k-th place that the patterns have for it.
Rests are counted in the order of the documents, so copies that a shuffle has spread don't meet in a sequence.

The histogram has at most 1024 / UNIT entries, so planning costs the same for any corpus. Null and
empty texts are one end token. Rows that repeat an id are packed as rows of their own.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isolake.llm.tokens import token_ids
from isolake.sinks.stores import cut_lineage

Pattern = tuple[int, ...]
#: Tokens in a step of length: a rest wastes less than this.
UNIT = 4
#: The linear program ends when no more than this share of sequences could still be saved.
GAP = 5e-3
#: About how many bytes of token ids a task holds before it hands pieces on.
HELD_BYTES = 2_000_000
_PIECE = {"start": "long", "length": "long", "ids": "binary", "ids_crc32": "long", "doc_tokens": "long", "steps": "long", "nth": "long"}


def _best_pattern(price: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, Pattern]:
    """The pattern of greatest total price, by the unbounded knapsack's dynamic program."""
    worth = np.full(capacity, -1.0)  # of lengths 1, 2, ...
    worth[lengths - 1] = price
    best, last = np.zeros(capacity + 1), [0] * (capacity + 1)
    for room in range(1, capacity + 1):
        sums = best[room - 1 :: -1] + worth[:room]
        k = int(sums.argmax())
        if sums[k] > 0:
            best[room], last[room] = sums[k], k + 1
    pattern, room = [], int(best.argmax())
    while room and last[room]:
        pattern.append(last[room])
        room -= pattern[-1]
    return float(best.max()), tuple(sorted(pattern, reverse=True))


def plan(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """How many sequences to fill by each pattern, so that each length occurs as often as
    ``demand`` says."""
    lengths = np.array(sorted(k for k, n in demand.items() if n > 0), np.int64)
    if not len(lengths):
        return {}
    need = np.array([demand[k] for k in lengths.tolist()], float)
    place = {k: i for i, k in enumerate(lengths.tolist())}
    # revised simplex method; each length begins with a pattern of its own
    patterns: list[Pattern] = [(k,) * (capacity // k) for k in lengths.tolist()]
    inverse = np.diag([1 / len(p) for p in patterns])
    used = inverse @ need
    for _ in range(20 * len(lengths)):
        price = inverse.sum(axis=0)
        worth, pattern = _best_pattern(price, lengths, capacity)
        if worth <= 1 + GAP:  # price / worth is feasible for the dual, which bounds the saving
            break
        column = np.bincount([place[k] for k in pattern], minlength=len(lengths)).astype(float)
        enters = inverse @ column
        ratio = np.where(enters > 1e-9, used / np.where(enters > 1e-9, enters, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        used -= step * enters
        used[leaves] = step
        inverse[leaves] /= enters[leaves]
        others = enters.copy()
        others[leaves] = 0
        inverse -= np.outer(others, inverse[leaves])
        patterns[leaves] = pattern
    # whole sequences, never more of a length than there are
    out: Counter[Pattern] = Counter()
    left = Counter({k: int(n) for k, n in demand.items() if n > 0})
    for pattern, times in sorted(zip(patterns, used.tolist(), strict=True)):
        whole = min([int(times + 1e-6), *(left[k] // n for k, n in Counter(pattern).items())])
        if whole > 0:
            out[pattern] += whole
            left.subtract({k: n * whole for k, n in Counter(pattern).items()})
    out.update(_best_fit(left, capacity))
    return dict(out)


def _best_fit(left: Counter[int], capacity: int) -> Counter[Pattern]:
    """Patterns for what rounding left over: the longest rest that still fits comes next."""
    out: Counter[Pattern] = Counter()
    lengths = sorted((k for k, n in left.items() if n > 0), reverse=True)
    while lengths:
        pattern, room = [], capacity
        for k in lengths:
            n = min(left[k], room // k)
            pattern += [k] * n
            room -= n * k
        uses = Counter(pattern)
        times = min(left[k] // n for k, n in uses.items())
        out[tuple(pattern)] += times
        left.subtract({k: n * times for k, n in uses.items()})
        lengths = [k for k in lengths if left[k] > 0]
    return out


def places(planned: dict[Pattern, int]) -> dict[int, list[tuple[int, int, int, int]]]:
    """By length, the runs of places that the patterns have for it: (rank of the first rest, places in
    a sequence, first sequence, number of the first place). Sequences are numbered pattern by pattern."""
    out: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    first = 0
    for pattern, times in sorted(planned.items(), reverse=True):
        place = 0
        for k, n in sorted(Counter(pattern).items(), reverse=True):
            out.setdefault(k, []).append((ranks[k], n, first, place))
            ranks[k] += n * times
            place += n
        first += times
    return out


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text) and ``end``, cut into pieces of ``capacity``, one of half of it if the rest is longer,
    and what is left: doc_id, start, length, ids, ids_crc32, doc_tokens, steps (of UNIT tokens), and nth, which counts
    the pieces of as many steps that the task has made before."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: Counter[int] = Counter()
        for b in batches:
            rows, held = [], 0
            for i, text in enumerate(b.column(1)):
                tokens = token_ids(text.as_py(), tokenizer) + end.to_bytes(4, "little")
                at = 0
                while at < len(tokens):
                    size = capacity if len(tokens) - at >= 4 * capacity else capacity // 2
                    ids = tokens[at : at + 4 * size]
                    steps = -(-len(ids) // (4 * UNIT))
                    rows.append((i, at // 4, len(ids) // 4, ids, zlib.crc32(ids), len(tokens) // 4, steps, made[steps]))
                    made[steps] += 1
                    at += len(ids)
                held += len(tokens)
                if held > HELD_BYTES or i == len(b) - 1:
                    owner, *columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(owner)), *map(pa.array, columns)], ["doc_id", *_PIECE])
                    rows, held = [], 0

    schema = docs.select("doc_id").schema
    for name, kind in _PIECE.items():
        schema = schema.add(name, kind)
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 0) -> DataFrame:
    """The packed pieces of ``docs`` (doc_id, text): doc_id, start (in its document), length, ids (4 bytes each), ids_crc32,
    doc_tokens, sequence_id and offset. Offsets in a sequence have no gaps; sequence ids can have some.

    Texts are tokenized once, into a written table. A piece that fills a sequence stays where it is; the token ids of the
    others move once, and only if the caller reads them."""
    pieces = cut_lineage(cut_pieces(docs, tokenizer, capacity, end).withColumn("task", F.spark_partition_id()), "token-pieces")
    full = F.col("length") == capacity
    sizes = pieces.filter(~full).groupBy("steps", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("steps").orderBy("task")) - F.col("n")
    sizes = cut_lineage(sizes.select("steps", "task", "n", before.alias("before")), "piece-counts")
    demand = {r["steps"]: r["n"] for r in sizes.groupBy("steps").agg(F.sum("n").alias("n")).collect()}
    planned = plan(demand, capacity // UNIT)
    schema = "steps long, runs array<struct<first:long,n:long,sequence:long,place:long>>"
    table = F.broadcast(docs.sparkSession.createDataFrame(sorted(places(planned).items()), schema))  # one row for each number of steps
    rank = F.col("before") + F.col("nth")
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= rank), -1)
    placed = pieces.filter(~full).join(sizes.drop("n"), ["steps", "task"]).join(table, "steps").withColumn("run", run).withColumn("turn", rank - F.col("run.first"))
    placed = placed.withColumn("sequence_id", F.col("run.sequence") + F.floor(F.col("turn") / F.col("run.n"))).withColumn("place", F.col("run.place") + F.col("turn") % F.col("run.n"))
    offset = F.coalesce(F.sum("length").over(Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kept = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    alone = F.lit(sum(planned.values())) + F.monotonically_increasing_id()
    return placed.select(*kept, "sequence_id", offset.alias("offset")).union(
        pieces.filter(full).select(*kept, alone.alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
