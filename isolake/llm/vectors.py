"""What jobs over vector columns share: which vectors count, their whole-number matrix, and reductions of task results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.sinks.stores import cut_lineage

#: Results of tasks that are put together at a time.
FAN_IN = 16


def is_whole(vector: str | Column) -> Column:
    """Whether a vector is there, with all its components, and each a finite number."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix(column: pa.Array, scale: int, offset: int = 0, largest: int = 1 << 40) -> np.ndarray:
    """floor(scale * x) + offset for every component of equally long vectors, a row for each. ``column`` has no nulls."""
    widths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(widths) > 1:
        raise ValueError(f"vectors must have one length, but some have {widths[0]} and some {widths[-1]} components")
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > largest:
        raise ValueError(f"vectors must have no component beyond {largest / scale:g}")
    return values.astype(np.int64).reshape(len(column), -1) + offset


def blocks(batches: Iterator[pa.RecordBatch], cells: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of batches (first column: vectors) with about ``cells`` components at a time."""
    for b in batches:
        width = max(1, len(b.column(0).flatten()) // max(1, len(b)))
        for i in range(0, len(b), step := max(1, cells // width)):
            yield b.slice(i, step)


def reduced(rows: DataFrame, add: Callable[[bytes, bytes], bytes]) -> bytes | None:
    """One value from the task results ``rows`` (number, value): FAN_IN at a time are put together in tasks, until
    one is left. None without rows."""

    def together(group: pd.DataFrame) -> pd.DataFrame:
        values = iter(group.sort_values("number")["value"])
        total = next(values)
        for v in values:
            total = add(total, v)
        return pd.DataFrame({"number": [int(group["number"].iloc[0]) // FAN_IN], "value": [total]})

    rows = cut_lineage(rows, "vector-sums")
    while (n := rows.agg(F.max("number")).first()[0]) is not None and n > 0:
        rows = cut_lineage(rows.groupBy(F.floor(F.col("number") / FAN_IN).alias("of")).applyInPandas(together, "number long, value binary"), "vector-sums")
    last = rows.first()
    return last and bytes(last["value"])
