"""Gene presence/absence across annotated samples (genes matched by name)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pan-genome categories: (name, minimum share of samples), tried in order.
CATEGORIES = [("core", 0.99), ("soft_core", 0.95), ("shell", 0.15)]
CLOUD = "cloud"


def named_cds(features: DataFrame) -> DataFrame:
    return features.filter((F.col("feature_type") == "CDS") & F.col("gene").isNotNull()).select("gene", "sample")


def gene_presence_absence(features: DataFrame) -> DataFrame:
    """One row per (gene, sample) present, with the gene's copies and sample count.
    Copies are counted per pair first and the pairs are totalled per gene, each with partial counts before
    its shuffle, so a gene that every sample carries isn't left to one task."""
    per = named_cds(features).groupBy("gene", "sample").agg(F.count(F.lit(1)).alias("c"))
    totals = per.groupBy("gene").agg(F.sum("c").alias("n_copies"), F.count(F.lit(1)).alias("n_samples"))
    return per.join(totals, "gene").select("gene", "sample", "n_copies", "n_samples")


def _gene_counts(features: DataFrame) -> DataFrame:
    return named_cds(features).groupBy("gene").agg(F.count_distinct("sample").alias("n_samples"))


def _sample_total(features: DataFrame):
    return features.select(F.count_distinct("sample")).scalar()


def _threshold(n, frac: float):
    # ceiling(frac * n) on the exact decimal value of frac
    return F.ceil(F.lit(frac).cast("decimal(10,4)") * n)


def core_genes(features: DataFrame, frac: float = 0.99) -> DataFrame:
    n = _sample_total(features)
    g = _gene_counts(features).withColumn("n_total", n)
    return g.filter(F.col("n_samples") >= _threshold(F.col("n_total"), frac)).select("gene", "n_samples", "n_total")


def pan_genome_summary(features: DataFrame) -> DataFrame:
    n = _sample_total(features)
    g = _gene_counts(features).withColumn("n_total", n)
    cat = None
    for name, frac in CATEGORIES:
        cond = F.col("n_samples") >= _threshold(F.col("n_total"), frac)
        cat = F.when(cond, F.lit(name)) if cat is None else cat.when(cond, F.lit(name))
    cat = cat.otherwise(F.lit(CLOUD))
    return g.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).alias("n_genes"))
