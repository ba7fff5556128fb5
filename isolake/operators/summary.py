"""The archived per-sample metrics summary: every tool's reduction in one wide row.

Each reduction yields at most one row per sample and is grouped by sample, so the
left joins onto the sample universe all share the same key; no chain of full outer
joins is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.operators.assembly import assembly_stats
from isolake.operators.genes import gene_lists
from isolake.operators.reads import read_counts
from isolake.operators.refs import nearest_reference, top_ani_hit
from isolake.operators.taxa import top_classified_species

SUMMARY_COLUMNS = [
    "sample", "reads_1", "reads_2", "n_contigs", "total_length", "n50", "gc_pct",
    "mash_reference", "mash_distance", "mash_organism", "ani_reference", "ani_score", "ani_pct_aligned",
    "kraken2_top_species", "kraken2_percent", "amr_genes", "virulence_genes", "ref_genome_length",
]


def sample_universe(*frames: DataFrame) -> DataFrame:
    u = None
    for f in frames:
        s = f.select("sample")
        u = s if u is None else u.unionByName(s)
    return u.distinct()


def sample_metrics_summary(reads: DataFrame, contigs: DataFrame, ref_hits: DataFrame, taxa: DataFrame,
                           hits: DataFrame, genome_lengths: DataFrame) -> DataFrame:
    """One row per sample seen by any tool, with defaults where a tool has no row."""
    u = sample_universe(reads, contigs, ref_hits, taxa, hits)
    rc = read_counts(reads)
    asm = assembly_stats(contigs).select("sample", "n_contigs", "total_length", "n50", "gc_pct")
    mash = nearest_reference(ref_hits).select("sample", "mash_reference", "mash_distance", "mash_organism")
    ani = top_ani_hit(ref_hits)
    kr = top_classified_species(taxa).select("sample", "kraken2_top_species", "kraken2_percent")
    gl = gene_lists(hits)
    ref = genome_lengths.select(F.col("wgs_id").alias("sample"), F.col("genome_length_resolved").alias("ref_genome_length"))
    mash, ani, kr = (part.withColumn(name, F.lit(True)) for name, part in (("has_mash", mash), ("has_ani", ani), ("has_taxa", kr)))

    def absent(tool: str, column: str, default) -> Column:
        """The default for samples without a row of the tool; a null in a row it has stays null."""
        return F.when(F.col(tool), F.col(column)).otherwise(F.lit(default)).alias(column)

    j = u
    for part in (rc, asm, mash, ani, kr, gl, ref):
        j = j.join(part, "sample", "left")
    return j.select(
        "sample",
        F.coalesce("reads_1", F.lit(0)).cast("bigint").alias("reads_1"),
        F.coalesce("reads_2", F.lit(0)).cast("bigint").alias("reads_2"),
        "n_contigs", "total_length", "n50", "gc_pct",
        absent("has_mash", "mash_reference", "missing"),
        "mash_distance",
        absent("has_mash", "mash_organism", "missing"),
        absent("has_ani", "ani_reference", "not identified"),
        absent("has_ani", "ani_score", 0.0),
        absent("has_ani", "ani_pct_aligned", 0.0),
        absent("has_taxa", "kraken2_top_species", "NA"),
        absent("has_taxa", "kraken2_percent", 0.0),
        F.coalesce("amr_genes", F.lit("none")).alias("amr_genes"),
        F.coalesce("virulence_genes", F.lit("none")).alias("virulence_genes"),
        "ref_genome_length",
    )
