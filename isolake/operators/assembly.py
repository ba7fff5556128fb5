"""Assembly and annotation statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isolake.functions.sequences import acgt_count, gc_count, n_count

MIN_CONTIG = 500


def contig_records(contigs: DataFrame, min_len: int = MIN_CONTIG) -> DataFrame:
    """Each contig with its length, depth parsed from its id, filter status and N count."""
    cov = F.regexp_extract("contig_id", r"_cov_([0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)", 1)
    length = F.length("seq").cast("bigint")
    return contigs.select(
        "sample",
        "contig_id",
        length.alias("length"),
        F.when(cov != "", cov.try_cast("double")).alias("cov"),
        (length >= min_len).alias("kept"),
        n_count("seq").cast("bigint").alias("n_count"),
    )


def assembly_stats(contigs: DataFrame, min_len: int = MIN_CONTIG) -> DataFrame:
    """Contig count, total length, largest contig, N50 and GC % per sample.

    Contigs are first reduced to (sample, length) groups, so the N50 running sum per
    sample works on distinct lengths only, not on every contig row."""
    c = contigs.select(
        "sample",
        F.length("seq").cast("bigint").alias("len"),
        gc_count("seq").cast("bigint").alias("gc"),
        acgt_count("seq").cast("bigint").alias("acgt"),
    ).filter(F.col("len") >= min_len)
    by_len = c.groupBy("sample", "len").agg(
        F.count(F.lit(1)).alias("k"), F.sum("gc").alias("gc"), F.sum("acgt").alias("acgt")
    )
    w = Window.partitionBy("sample").orderBy(F.col("len").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = Window.partitionBy("sample")
    r = by_len.select(
        "*",
        F.sum(F.col("len") * F.col("k")).over(w).alias("run"),
        F.sum(F.col("len") * F.col("k")).over(wt).alias("total"),
    )
    return r.groupBy("sample").agg(
        F.sum("k").alias("n_contigs"),
        F.first("total").alias("total_length"),
        F.max("len").alias("largest"),
        F.max(F.when(F.col("run") * 2 >= F.col("total"), F.col("len"))).alias("n50"),
        F.try_divide(F.sum("gc") * 100.0, F.sum("acgt")).alias("gc_pct"),
    )


def annotation_counts(features: DataFrame) -> DataFrame:
    cds = F.col("feature_type") == "CDS"
    return features.groupBy("sample").agg(
        F.count_if(cds).alias("n_cds"),
        F.count_if(F.col("feature_type") == "tRNA").alias("n_trna"),
        F.count_if(F.col("feature_type") == "rRNA").alias("n_rrna"),
        F.count_if(cds & F.col("gene").isNotNull()).alias("n_named_cds"),
        F.count_if(cds & (F.col("product") == "hypothetical protein")).alias("n_hypothetical"),
    )
