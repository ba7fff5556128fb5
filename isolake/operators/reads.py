"""Read statistics computed from sequencing reads.

Every per-sample aggregate is partial (map-side) first, so a specimen holding a large
share of all reads is reduced in every task before the shuffle on sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isolake.functions.sequences import quality_sums, trimmed_length


def read_counts(reads: DataFrame) -> DataFrame:
    return reads.groupBy("sample").agg(
        F.count_if(F.col("mate") == 1).alias("reads_1"),
        F.count_if(F.col("mate") == 2).alias("reads_2"),
    )


def read_metrics(reads: DataFrame, genome_lengths: DataFrame) -> DataFrame:
    """Mean read length, mean base quality, total bases and depth per sample.

    ``genome_lengths`` has (wgs_id, genome_length_resolved)."""
    r = reads.select("sample", "seq", "qual").select(
        "sample",
        F.length("seq").cast("bigint").alias("n"),
        quality_sums("qual").alias("qs"),
        F.length("qual").cast("bigint").alias("qn"),
    )
    g = r.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.avg("n").alias("mean_length"),
        F.try_divide(F.sum("qs"), F.sum("qn")).alias("mean_quality"),
        F.sum("n").alias("total_bases"),
    )
    gl = genome_lengths.select(F.col("wgs_id").alias("sample"), F.col("genome_length_resolved").alias("genome_length"))
    j = g.join(gl, "sample", "left")
    return j.select(
        "sample", "n_reads", "mean_length", "mean_quality", "total_bases", "genome_length",
        F.try_divide(F.col("total_bases"), F.col("genome_length")).alias("coverage"),
    )


def read_pair_filter(reads: DataFrame, min_q: int = 20, min_len: int = 50) -> DataFrame:
    """Quality-trim both ends of each read; a pair (sample, run_name, idx with mates 1
    and 2) is kept when both trimmed mates are at least ``min_len`` long."""
    r = reads.select("sample", "run_name", "idx", "mate", trimmed_length("qual", min_q).alias("t"))
    pairs = r.groupBy("sample", "run_name", "idx").agg(
        F.min(F.when(F.col("mate") == 1, F.col("t"))).alias("t1"),
        F.min(F.when(F.col("mate") == 2, F.col("t"))).alias("t2"),
    ).filter(F.col("t1").isNotNull() & F.col("t2").isNotNull())
    kept = (F.col("t1") >= min_len) & (F.col("t2") >= min_len)
    g = pairs.groupBy("sample").agg(
        F.count(F.lit(1)).alias("pairs_total"),
        F.count_if(kept).alias("pairs_kept"),
    )
    return g.select("sample", "pairs_total", "pairs_kept", (F.col("pairs_kept") * 100.0 / F.col("pairs_total")).alias("percent_kept"))
