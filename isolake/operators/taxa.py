"""Read-classification report reductions and species checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHED = "Matched"
MISMATCH = "Warning: IDs do not match"
MISSING_SPECIES = "missing"


def top_classified_species(reports: DataFrame, rank: str = "S") -> DataFrame:
    """Species row with the greatest numeric percent per sample; ties by line_no."""
    r = reports.filter(F.col("rank_code") == rank).select(
        "sample", "line_no", F.trim("name").alias("name"), "direct_reads",
        F.trim("percent").try_cast("double").alias("pct"),
    )
    order = F.struct(F.col("pct").isNull(), -F.col("pct"), F.col("line_no"))
    g = r.groupBy("sample").agg(F.min_by(F.struct("name", "pct", "direct_reads"), order).alias("b"))
    return g.select(
        "sample",
        F.col("b.name").alias("kraken2_top_species"),
        F.col("b.pct").alias("kraken2_percent"),
        F.col("b.direct_reads").alias("kraken2_reads"),
    )


def contamination_top_share(reports: DataFrame) -> DataFrame:
    """Species with the highest share of classified reads per sample, among species-
    and subspecies-level rows; the first row in report order wins ties. A sample whose
    rows carry no positive share reports 'missing' with a share of 0.0."""
    r = reports.filter(F.col("rank_code").startswith("S")).select(
        "sample", "line_no", F.trim("name").alias("species"), F.trim("percent").try_cast("double").alias("pct")
    ).filter(F.col("species") != "all")
    order = F.struct(F.col("pct").isNull(), -F.col("pct"), F.col("line_no"))
    g = r.groupBy("sample").agg(F.min_by(F.struct("species", "pct"), order).alias("b"))
    found = F.col("b.pct") > 0
    return g.select(
        "sample",
        F.when(found, F.col("b.species")).otherwise(F.lit(MISSING_SPECIES)).alias("top_species"),
        F.when(found, F.col("b.pct")).otherwise(F.lit(0.0)).alias("top_percent"),
    )


def species_id_agreement(latest: DataFrame, top: DataFrame) -> DataFrame:
    """Summary species (newest row per wgs_id) against the top classified species."""
    t = top.select(F.col("sample").alias("wgs_id"), "kraken2_top_species")
    j = latest.select("wgs_id", "species").join(t, "wgs_id", "left")
    ok = F.col("species").isNotNull() & F.col("kraken2_top_species").isNotNull() & (F.col("species") == F.col("kraken2_top_species"))
    return j.select("wgs_id", "species", "kraken2_top_species", F.when(ok, MATCHED).otherwise(MISMATCH).alias("check"))
