"""Run-summary operators: typed views, canonical ids, latest row per specimen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isolake.functions import genes as G
from isolake.functions.ids import archived_sample_id, id_pieces, is_control, wgs_id
from isolake.functions.text import na_null, to_bigint, to_double

MIN_COVERAGE = 30.0
STATUS_COMPLETE = "Complete"
STATUS_FAILED = "Failed_QC"
LOW_COVERAGE_TAG = "Low_Coverage(<30)"
# Tag text of the archived QC step, spelling kept as it appears in stored tables.
MANY_CONTIGS_TAG = "Warining:large_num_contigs(>=200)"
MANY_CONTIGS = 200


def with_wgs_id(summaries: DataFrame, id_col: str = "id") -> DataFrame:
    return summaries.withColumn("wgs_id", wgs_id(id_col))


def canonical_ids(summaries: DataFrame) -> DataFrame:
    """One row per distinct id: its canonical specimen id and control flag."""
    ids = summaries.select("id").distinct()
    return ids.select("id", wgs_id("id").alias("wgs_id"), is_control("id").alias("is_control"))


def archived_ids(summaries: DataFrame) -> DataFrame:
    ids = summaries.select("id").distinct()
    return ids.select(
        "id",
        archived_sample_id("id").alias("sample_id"),
        F.size(id_pieces("id")).cast("int").alias("n_parts"),
    )


def coverage_status_col(coverage: Column, min_cov: float = MIN_COVERAGE) -> Column:
    return F.when(coverage >= F.lit(min_cov), F.lit(STATUS_COMPLETE)).otherwise(F.lit(STATUS_FAILED))


def coverage_status(summaries: DataFrame, min_cov: float = MIN_COVERAGE) -> DataFrame:
    """Archived QC status and warning tag per distinct (run_name, id)."""
    rows = newest_per_run_id(summaries.select("run_name", "id", "landed_at", "estimated_coverage", "scaffolds_over_500bp"))
    cov = to_double("estimated_coverage")
    contigs = to_bigint("scaffolds_over_500bp")
    rows = rows.select("run_name", "id", cov.alias("coverage"), contigs.alias("contigs"))
    low = F.when(F.col("coverage").isNull() | (F.col("coverage") < F.lit(min_cov)), F.lit(LOW_COVERAGE_TAG))
    many = F.when(F.col("contigs") >= MANY_CONTIGS, F.lit(MANY_CONTIGS_TAG))
    return rows.select(
        "run_name",
        "id",
        "coverage",
        "contigs",
        coverage_status_col(F.col("coverage"), min_cov).alias("status"),
        F.concat_ws(";", low, many).alias("qc_tag"),
    )


def latest_per_specimen(summaries: DataFrame) -> DataFrame:
    """The newest row per canonical id: greatest landed_at, then run_name, then id.
    Uses a partial max_by aggregate, so a specimen with very many rows is reduced
    map-side instead of being sorted in one task."""
    df = summaries if "wgs_id" in summaries.columns else with_wgs_id(summaries)
    cols = [c for c in df.columns if c != "wgs_id"]
    order = F.struct("landed_at", "run_name", "id")
    return df.groupBy("wgs_id").agg(F.max_by(F.struct(*cols), order).alias("r")).select("wgs_id", "r.*")


def newest_per_run_id(summaries: DataFrame) -> DataFrame:
    """One summary row per (run_name, id): the newest landed one (then the greatest
    remaining fields, so the choice is deterministic). Re-landed rows of a sample can
    differ; the newest replaces the older, as in the QC store."""
    cols = [c for c in summaries.columns if c not in ("run_name", "id")]
    rest = [c for c in cols if c != "landed_at"]
    order = F.struct("landed_at", *rest)
    return summaries.groupBy("run_name", "id").agg(F.max_by(F.struct(*cols), order).alias("r")).select(
        "run_name", "id", "r.*"
    )


def typed_summary(summaries: DataFrame) -> DataFrame:
    """Typed, flagged form of each landed summary row (rows kept one for one)."""
    bl = G.list_or_sentinel("beta_lactam_genes")
    return summaries.select(
        F.col("id"),
        wgs_id("id").alias("wgs_id"),
        na_null("run_name").alias("run_name"),
        F.col("landed_at"),
        na_null("auto_qc_outcome").alias("auto_qc_outcome"),
        na_null("species").alias("species"),
        to_double("estimated_coverage").alias("estimated_coverage"),
        to_bigint("genome_length").alias("genome_length"),
        to_double("gc_percent").alias("gc_percent"),
        to_bigint("warning_count").alias("warning_count"),
        to_bigint("scaffolds_over_500bp").alias("scaffolds_over_500bp"),
        bl.alias("beta_lactam_genes"),
        G.list_or_sentinel("other_ar_genes").alias("other_ar_genes"),
        G.prefix_flag(bl, "blaKPC").alias("kpc"),
        G.prefix_flag(bl, "blaNDM").alias("ndm"),
        G.prefix_flag(bl, "blaVIM").alias("vim"),
        G.prefix_flag(bl, "blaIMP").alias("imp"),
    )


def carbapenemase_flags(summaries: DataFrame) -> DataFrame:
    """KPC/NDM/VIM/IMP presence per distinct (run_name, id) from the beta-lactam list."""
    rows = newest_per_run_id(summaries.select("run_name", "id", "landed_at", "beta_lactam_genes"))
    bl = G.list_or_sentinel("beta_lactam_genes")
    return rows.select(
        "run_name", "id", *[G.detected(G.prefix_flag(bl, fam)).alias(fam) for fam in G.PREFIX_FAMILIES]
    )


def sample_gene_rows(summaries: DataFrame) -> DataFrame:
    """One row per gene item of each summary row's two lists (trimmed, empties dropped)."""
    rows = newest_per_run_id(summaries.select("run_name", "id", "landed_at", "beta_lactam_genes", "other_ar_genes"))
    lists = rows.select(
        "run_name",
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("beta_lactam").alias("list"), G.trimmed_items("beta_lactam_genes").alias("items")),
                F.struct(F.lit("other").alias("list"), G.trimmed_items("other_ar_genes").alias("items")),
            )
        ).alias("l"),
    )
    exploded = lists.select("run_name", "id", "l.list", F.posexplode("l.items").alias("pos", "item"))
    us = F.instr("item", "_")
    return exploded.select(
        "run_name",
        "id",
        "list",
        (F.col("pos") + 1).cast("int").alias("position"),
        G.symbol("item").alias("gene_symbol"),
        F.when(us > 0, F.substr(F.col("item"), us + 1)).alias("allele_tag"),
    ).distinct()


def sequence_type_labels(summaries: DataFrame) -> DataFrame:
    rows = newest_per_run_id(summaries.select("run_name", "id", "landed_at", "mlst_1"))
    m = na_null("mlst_1")
    label = F.when(m.startswith("ST"), m).when(m.rlike("^[0-9]+$"), F.concat(F.lit("ST"), m))
    return rows.select("run_name", "id", m.alias("mlst_1"), label.alias("st_label"))
