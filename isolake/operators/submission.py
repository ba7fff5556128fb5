"""Repository submission tables, transfer manifests and assembly folders.

Read files are matched to a sample when their base name starts with its canonical id.
That prefix match is written as an equi join: every file name is expanded into its
prefixes up to the longest specimen id (12 characters), so no nested-loop join runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isolake.functions.ids import SPECIMEN_ID_LENGTH, is_control, wgs_id
from isolake.functions.rules import bioproject
from isolake.functions.runs import instrument_field, instrument_model
from isolake.functions.text import base_name
from isolake.operators.qc import MISSING, specimen_keys

# Constant fields of a submission metadata row.
METADATA_CONSTANTS = [
    ("library_strategy", "WGS"),
    ("library_source", "GENOMIC"),
    ("library_selection", "RANDOM"),
    ("library_layout", "PAIRED"),
    ("platform", "ILLUMINA"),
]
DESIGN_DESCRIPTION = "Illumina DNA Prep"
FILETYPE = "fastq"
# Constant fields of a submission attribute row.
ATTRIBUTE_CONSTANTS = [("geo_loc_name", "USA"), ("host", "Homo sapiens"), ("host_disease", "missing")]
SAMPLE_TYPE = "whole organism"


def passed_rows(summaries: DataFrame, *columns: str) -> DataFrame:
    """(run_name, wgs_id, *columns) of each passed sample, from its row of smallest id, and of
    rows that share it from the newest landed."""
    rows = summaries.filter(F.col("auto_qc_outcome") == "PASS").withColumn("wgs_id", wgs_id("id"))
    order = F.struct("id", (-F.unix_micros(F.col("landed_at").cast("timestamp"))).alias("age"), *columns)
    return rows.groupBy("run_name", "wgs_id").agg(F.min_by(F.struct(*columns), order).alias("r")).select("run_name", "wgs_id", "r.*")


def submission_candidates(summaries: DataFrame) -> DataFrame:
    """Passed, non-control (run_name, wgs_id) pairs with their id and species."""
    return passed_rows(summaries, "id", "species").filter(~is_control("wgs_id"))


def files_by_prefix(candidates: DataFrame, files: DataFrame, max_len: int = SPECIMEN_ID_LENGTH) -> DataFrame:
    """(run_name, wgs_id, path, file_name) for files of the same run whose base name
    starts with wgs_id. Ids longer than ``max_len`` are matched by a direct prefix test
    after an equi join on their first ``max_len`` characters."""
    c = candidates.select("run_name", "wgs_id").withColumn(
        "prefix", F.substring("wgs_id", 1, max_len)
    ).withColumn("n", F.least(F.length("wgs_id"), F.lit(max_len)))
    # a file name is cut at the lengths that ids have, which are one or two as a rule
    lengths = c.agg(F.collect_set("n").alias("lengths")).scalar()
    f = files.select("run_name", "path", base_name("path").alias("file_name"), lengths.alias("lengths"))
    f = f.select("run_name", "path", "file_name", F.explode(F.filter("lengths", lambda n: n <= F.length("file_name"))).alias("n"))
    f = f.withColumn("prefix", F.substring("file_name", 1, F.col("n")))
    j = c.join(f, ["run_name", "prefix", "n"], "inner")
    return j.filter(F.col("file_name").startswith(F.col("wgs_id"))).select("run_name", "wgs_id", "path", "file_name")


def _two_files(matched: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_name", "wgs_id").orderBy("file_name", "path")
    ranked = matched.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= 2)
    return ranked.groupBy("run_name", "wgs_id").agg(
        F.max(F.when(F.col("k") == 1, F.col("file_name"))).alias("filename"),
        F.max(F.when(F.col("k") == 2, F.col("file_name"))).alias("filename2"),
    )


def submission_metadata(summaries: DataFrame, files: DataFrame) -> DataFrame:
    cand = submission_candidates(summaries)
    pairs = _two_files(files_by_prefix(cand, files)).filter(F.col("filename2").isNotNull())
    j = cand.join(pairs, ["run_name", "wgs_id"], "inner").withColumn("instrument_model", instrument_model("run_name"))
    j = j.filter(F.col("instrument_model").isNotNull())
    return j.select(
        "run_name",
        F.col("wgs_id").alias("sample_name"),
        F.col("wgs_id").alias("library_id"),
        F.concat(F.lit("Illumina sequencing of "), "wgs_id").alias("title"),
        *[F.lit(v).alias(k) for k, v in METADATA_CONSTANTS],
        "instrument_model",
        F.lit(DESIGN_DESCRIPTION).alias("design_description"),
        F.lit(FILETYPE).alias("filetype"),
        "filename",
        "filename2",
    )


def submission_rejects(summaries: DataFrame, files: DataFrame) -> DataFrame:
    cand = submission_candidates(summaries)
    n = files_by_prefix(cand, files).groupBy("run_name", "wgs_id").agg(F.count(F.lit(1)).alias("n_files"))
    j = cand.join(n, ["run_name", "wgs_id"], "left").withColumn("n_files", F.coalesce("n_files", F.lit(0)).cast("bigint"))
    field = instrument_field("run_name")
    reason = F.when(field.isNull() | instrument_model("run_name").isNull(), "instrument").when(
        F.col("n_files") < 2, "files"
    )
    return j.select("run_name", "wgs_id", reason.alias("reason"), "n_files").filter(F.col("reason").isNotNull())


def source_sites(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("hai_wgs_id").agg(F.min("source_site").alias("source_site"))


def submission_attributes(summaries: DataFrame, manifest: DataFrame, year) -> DataFrame:
    cand = submission_candidates(summaries)
    sites = source_sites(manifest)
    j = cand.join(sites, cand.wgs_id == sites.hai_wgs_id, "left")
    return j.select(
        "run_name",
        F.col("wgs_id").alias("sample_name"),
        F.lit("").alias("sample_title"),
        bioproject("species").alias("bioproject_accession"),
        F.col("species").alias("organism"),
        F.lit(year).cast("int").alias("collection_date") if isinstance(year, int) else year.cast("int").alias("collection_date"),
        *[F.lit(v).alias(k) for k, v in ATTRIBUTE_CONSTANTS],
        F.col("wgs_id").alias("isolate"),
        F.col("source_site").alias("isolation_source"),
        F.lit(SAMPLE_TYPE).alias("sample_type"),
    )


def read_transfer_manifest(summaries: DataFrame, files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Read files to copy per passed non-control sample, renamed <specimen>_<file>."""
    cand = submission_candidates(summaries).select("run_name", "wgs_id")
    m = files_by_prefix(cand, files)
    keys = specimen_keys(manifest)
    j = m.join(keys, m.wgs_id == keys.hai_wgs_id, "left")
    spec = F.coalesce("specimen_key", F.lit(MISSING))
    return j.select(
        "run_name", "wgs_id", "path", F.concat(spec, F.lit("_"), "file_name").alias("target_name"), spec.alias("s")
    ).filter(F.col("s") != MISSING).drop("s").distinct()


def assembly_manifest(summaries: DataFrame) -> DataFrame:
    """Passed non-control samples grouped into genus_species folders."""
    rows = summaries.filter(F.col("auto_qc_outcome") == "PASS").withColumn("wgs_id", wgs_id("id"))
    rows = rows.filter(~is_control("wgs_id"))
    sp = F.col("species")
    genus = F.substring_index(sp, " ", 1)
    part = F.split_part(sp, F.lit(" "), F.lit(2))
    folder = F.when(sp.isNull(), F.lit(MISSING)).otherwise(F.concat(genus, F.lit("_"), part))
    return rows.select(folder.alias("folder"), "run_name", "wgs_id").distinct()


def submission_file_list(files: DataFrame) -> DataFrame:
    name = base_name("path")
    return files.filter(name.startswith("20") & name.endswith(".fastq.gz")).select(
        "path", "run_name", name.alias("file_name")
    ).distinct()
