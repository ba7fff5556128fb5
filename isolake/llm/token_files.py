"""Token ids in compact binary files, by a range asymmetric numeral system.

One frequency table of all tokens serves every file. A block codes its tokens with LANES interleaved
states, token i by lane i % LANES, so numpy advances all lanes at once. Blocks are independent: each has its lanes'
final states, a checksum, and where its documents begin. So any reader can decode any block alone, and
blocks are decoded in parallel.

Files are Parquet tables with one row for each block, in ascending order of doc_id: part (0, 1, ...), part_start (tokens
before the block in its part), doc_ids, doc_tokens, states, words (the coded tokens) and crc32 (of the ids as unsigned
32-bit integers). Spark writes and reads them, so a lost executor costs only its own tasks.

Null and empty texts are one end token. Rows without an id come first. An empty table has no blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isolake.llm.tokens import token_ids
from isolake.sinks.stores import cut_lineage

LANES = 4096
#: Frequencies sum to 2**BITS.
BITS = 20
#: A block ends with the document that brings it to this many tokens; a longer document has a block of its own.
BLOCK = 1 << 20
_LOW = np.uint64(1 << 31)
BLOCKS = "part int, part_start long, doc_ids array<long>, doc_tokens array<long>, states binary, words binary, crc32 long"


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Shares of 2**BITS in proportion to the tokens' counts, at least 1 for each that occurs."""
    used = counts > 0
    share = np.where(used, np.maximum(1, counts * ((1 << BITS) - used.sum()) // max(1, counts.sum())), 0)
    if used.any():
        share[share.argmax()] += (1 << BITS) - share.sum()
    return share.astype(np.uint64)


def encode(tokens: np.ndarray, shares: np.ndarray) -> tuple[bytes, bytes]:
    """Final states of the lanes, and the coded words in the order in which they are read back."""
    share, begin = shares[tokens], (np.cumsum(shares) - shares)[tokens]
    state = np.full(LANES, _LOW)
    out = []
    for i in range((len(tokens) - 1) // LANES * LANES, -1, -LANES):
        f, b = share[i : i + LANES], begin[i : i + LANES]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - BITS)
        out.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[: len(f)] = (whole << np.uint64(BITS)) + x - whole * f + b
    return state.astype("<u8").tobytes(), np.concatenate([np.empty(0, "<u4"), *out[::-1]]).tobytes()


def slots(shares: np.ndarray) -> np.ndarray:
    """The token of each of 2**BITS slots."""
    return np.repeat(np.arange(len(shares), dtype=np.uint32), shares.astype(np.int64))


def decode(n: int, states: bytes, words: bytes, shares: np.ndarray, token_of: np.ndarray) -> np.ndarray:
    """The ``n`` tokens of a block; ``token_of`` is slots(shares)."""
    state, coded, read = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4"), 0
    out, begin = np.empty(n, np.uint32), np.cumsum(shares) - shares
    mask = np.uint64((1 << BITS) - 1)
    for i in range(0, n, LANES):
        x = state[: min(LANES, n - i)]
        slot = x & mask
        out[i : i + LANES] = k = token_of[slot]
        x = shares[k] * (x >> np.uint64(BITS)) + slot - begin[k]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = x[empty] << np.uint64(32) | coded[read : read + len(empty)]
        read += len(empty)
        state[: len(x)] = x
    return out


@cache
def _zstd() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(1), zstandard.ZstdDecompressor()


def _packed(ids: bytes) -> bytes:
    """Ids for a table in between: first all low bytes, then the next ones, which are nearly all zero."""
    return _zstd()[0].compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(packed: bytes) -> bytes:
    return np.frombuffer(_zstd()[1].decompress(packed), np.uint8).reshape(4, -1).T.tobytes()


def _tokenized(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Two kinds of rows for ``docs`` (doc_id, text): doc_id with its packed ``ids``, and each ``token`` with its number ``n`` in a task."""
    last = end.to_bytes(4, "little")
    types = {"doc_id": pa.int64(), "ids": pa.binary(), "token": pa.int64(), "n": pa.int64()}

    def rows(**columns: pa.Array | np.ndarray | list[bytes]) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(length, t) for c, t in types.items()], list(types))

    def added(n: np.ndarray, lot: list[bytes]) -> np.ndarray:
        more = np.bincount(np.frombuffer(b"".join(lot), "<u4"), minlength=len(n))
        more[: len(n)] += n
        return more

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, lot, held = np.zeros(0, np.int64), [], 0
        for b in batches:
            packed = []
            for text in b.column(1):
                lot.append(token_ids(text.as_py(), tokenizer) + last)
                packed.append(_packed(lot[-1]))
                held += len(lot[-1])
                if held > BLOCK:
                    n, lot, held = added(n, lot), [], 0
            yield rows(doc_id=b.column(0), ids=packed)
        n = added(n, lot)
        yield rows(token=np.flatnonzero(n), n=n[n > 0])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tokenized, "doc_id long, ids binary, token long, n long")


def _shares(tokens: DataFrame) -> np.ndarray:
    """From the counts of all tokens in the rows of ``_tokenized``."""
    rows = tokens.filter("token is not null").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    return frequencies(np.bincount(rows["token"].to_numpy(), rows["n"].to_numpy()).astype(np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 1) -> None:
    """Write the tokens of ``docs`` (doc_id: long, text) below ``path``: blocks, and the frequency table."""
    spark = docs.sparkSession
    tokens = cut_lineage(_tokenized(docs, tokenizer, end), "document-tokens")
    shares = _shares(tokens)
    spark.createDataFrame(pa.table({"id": np.arange(len(shares)), "share": shares.astype(np.int64)})).coalesce(1).write.parquet(f"{path}/frequencies")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, size, held = 0, 0, []

        def block() -> pa.RecordBatch:
            part, doc_ids, ids = zip(*held, strict=True)
            raw = b"".join(ids)
            states, words = encode(np.frombuffer(raw, "<u4"), shares)
            row = {"part": part[0], "part_start": start, "doc_ids": doc_ids, "doc_tokens": [len(x) // 4 for x in ids], "states": states, "words": words, "crc32": zlib.crc32(raw)}
            return pa.RecordBatch.from_pylist([row], schema)

        for b in batches:
            for part, doc_id, packed in zip(*b.columns, strict=True):
                held.append((part.as_py(), doc_id.as_py(), _unpacked(packed.as_py())))
                size += len(held[-1][2]) // 4
                if size >= BLOCK:
                    yield block()
                    start, size, held = start + size, 0, []
        if held:
            yield block()

    long, raw = pa.int64(), pa.binary()
    schema = pa.schema([("part", pa.int32()), ("part_start", long), ("doc_ids", pa.list_(long)), ("doc_tokens", pa.list_(long)), ("states", raw), ("words", raw), ("crc32", long)])
    ordered = tokens.filter("ids is not null").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "ids")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of all documents below ``path``: start counts the tokens of all documents
    before, ids has 4 bytes for each token. A block whose checksum differs is an error."""
    shares = spark.read.parquet(f"{path}/frequencies").orderBy("id").toArrow()["share"].to_numpy().astype(np.uint64)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.groupBy("part").agg(F.sum(size).alias("n")).orderBy("part").toArrow()  # one row for each file
    n = sizes["n"].to_numpy()
    starts = dict(zip(sizes["part"].to_pylist(), (np.cumsum(n) - n).tolist(), strict=True))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = slots(shares)
        for b in batches:
            for row in b.to_pylist():
                ends = np.cumsum(row["doc_tokens"])
                raw = decode(int(ends[-1]), row["states"], row["words"], shares, token_of).astype("<u4").tobytes()
                if zlib.crc32(raw) != row["crc32"]:
                    raise ValueError(f"damaged block at token {row['part_start']} of part {row['part']}")
                begins = ends - row["doc_tokens"]
                ids = [raw[4 * i : 4 * j] for i, j in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["part_start"] + starts[row["part"]]), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(decoded, "doc_id long, start long, ids binary")
