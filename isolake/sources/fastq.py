"""FASTQ read files as a table of reads.

Spark's text source lists and opens the files (any file system it can reach,
gzip decompressed in the JVM). Records are four lines (``@name``, bases, ``+``,
qualities). A gzip file is read by one task; an uncompressed one may be split over many, so
its lines are counted by split first. Each task then knows the number of its first line in the
file, assembles the records that lie wholly in its split, and passes on the lines of
records cut by an edge, which are joined by record number.

Sample and mate come from the file name by the intake rules; ``idx`` is the
record's number in its file (from 1), so mates of a pair share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isolake.functions.text import base_name
from isolake.operators.intake import LANE_PATTERN

_LINES = ["head", "seq", "plus", "qual"]
_SCHEMA = "file string, idx long, head string, seq string, plus string, qual string"


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records, and single lines (the other three null) of records cut by a split's edge.
    ``batches`` has file, start and before (lines of the file before the split), in file order."""

    def table(file: str, first: int, lines: np.ndarray) -> pd.DataFrame:
        whole = lines.reshape(-1, 4)
        return pd.DataFrame({"file": file, "idx": first // 4 + 1 + np.arange(len(whole))} | dict(zip(_LINES, whole.T, strict=True)))

    def single(file: str, first: int, lines: np.ndarray) -> pd.DataFrame:
        at = first + np.arange(len(lines))
        return pd.DataFrame({"file": file, "idx": at // 4 + 1} | {name: np.where(at % 4 == i, lines, None) for i, name in enumerate(_LINES)})

    split, number, held = None, 0, np.empty(0, object)
    for b in batches:
        for key, rows in b.groupby(["file", "start"], sort=False):
            if key != split:
                if len(held):
                    yield single(split[0], number, held)
                split, number, held = key, int(rows["before"].iloc[0]), np.empty(0, object)
            held = np.concatenate([held, rows["value"].to_numpy(object)])
            if skip := min(-number % 4, len(held)):
                yield single(key[0], number, held[:skip])
                number, held = number + skip, held[skip:]
            n = len(held) // 4 * 4
            yield table(key[0], number, held[:n])
            number, held = number + n, held[n:]
    if len(held):
        yield single(split[0], number, held)


def read_fastq(spark: SparkSession, paths) -> DataFrame:
    """(sample, mate, idx, read_name, seq, qual, file, run_name) for every record of the
    FASTQ files under ``paths`` (``.fastq``, ``.fq``, optionally ``.gz``); run_name
    comes from a ``runs/<run>/`` folder in the file's path (NULL outside one). A record that
    is cut short or malformed is an error."""
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.{fastq,fq,fastq.gz,fq.gz}")
             .text(paths)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     "value"))
    plain = ~F.endswith("file", F.lit(".gz"))
    order = Window.partitionBy("file").orderBy("start")
    splits = lines.filter(plain).groupBy("file", "start").agg(F.count(F.lit(1)).alias("n"))
    splits = splits.select("file", "start", (F.sum("n").over(order) - F.col("n")).alias("before"))

    def assembled(part: DataFrame) -> DataFrame:
        return part.select("file", "start", "before", "value").mapInPandas(_records, _SCHEMA)

    packed = assembled(lines.filter(~plain).withColumn("before", F.lit(0)))
    # one row for each split; broadcasting it keeps the lines in their order
    loose = assembled(lines.filter(plain).join(F.broadcast(splits), ["file", "start"]))
    whole = F.col("head").isNotNull() & F.col("qual").isNotNull()
    joined = loose.filter(~whole).groupBy("file", "idx").agg(*[F.max(c).alias(c) for c in _LINES])
    recs = packed.unionByName(loose.filter(whole)).unionByName(joined)
    short = F.col("head").isNull() | F.col("seq").isNull() | F.col("plus").isNull() | F.col("qual").isNull()
    sound = F.startswith("head", F.lit("@")) & F.startswith("plus", F.lit("+")) & (F.length("seq") == F.length("qual"))
    where = F.concat(F.lit(" "), F.col("idx").cast("string"), F.lit(" in "), F.col("file"))
    seq = F.when(short, F.raise_error(F.concat(F.lit("truncated FASTQ record"), where))).when(
        ~sound, F.raise_error(F.concat(F.lit("malformed FASTQ record"), where))).otherwise(F.col("seq"))
    name = base_name("file")
    r_mate = F.regexp_extract(name, r"^(.*)_R([12])", 2)
    d_mate = F.regexp_extract(name, r"^(.*)_([12])[._]", 2)
    stem = F.when(r_mate != "", F.regexp_extract(name, r"^(.*)_R([12])", 1)).when(
        d_mate != "", F.regexp_extract(name, r"^(.*)_([12])[._]", 1)).otherwise(F.substring_index(name, ".", 1))
    mate = F.when(r_mate != "", r_mate).when(d_mate != "", d_mate).cast("int")
    run = F.regexp_extract("file", r"runs/([^/]+)/", 1)
    return recs.select(
        F.regexp_replace(stem, LANE_PATTERN, "").alias("sample"), mate.alias("mate"),
        "idx", F.regexp_extract("head", r"^@([^ \t]*)", 1).alias("read_name"), seq.alias("seq"), "qual", "file",
        F.when(run != "", run).alias("run_name"),
    )
