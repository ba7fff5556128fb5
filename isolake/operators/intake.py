"""Read-file intake: classify landed files, quarantine undersized ones, pair mates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isolake.functions.ids import is_control, wgs_id
from isolake.functions.text import base_name

MIN_BYTES = 1_000_000
READ_FILE_PATTERN = r"\.(fastq|fastq\.gz|fq|fq\.gz)$"
LANE_PATTERN = r"_S[0-9]+_L[0-9]+"


def classify_read_files(files: DataFrame) -> DataFrame:
    """Read files (by extension) with mate and sample parsed from the base name.

    The mate is the last ``_R1``/``_R2`` marker, else the last ``_1``/``_2`` marker;
    the stem before it, with every ``_S<n>_L<n>`` removed, is the sample. Names with
    no marker keep the name without extension as stem and a NULL mate."""
    name = base_name("path")
    f = files.select("path", "length", "run_name", name.alias("file_name")).filter(
        F.col("file_name").rlike(READ_FILE_PATTERN)
    )
    r_mate = F.regexp_extract("file_name", r"^(.*)_R([12])", 2)
    r_stem = F.regexp_extract("file_name", r"^(.*)_R([12])", 1)
    d_mate = F.regexp_extract("file_name", r"^(.*)_([12])", 2)
    d_stem = F.regexp_extract("file_name", r"^(.*)_([12])", 1)
    mate = F.when(r_mate != "", r_mate).when(d_mate != "", d_mate).cast("int")
    stem = F.when(r_mate != "", r_stem).when(d_mate != "", d_stem).otherwise(
        F.regexp_replace("file_name", READ_FILE_PATTERN, "")
    )
    return f.select(
        "path", "length", "run_name", "file_name", mate.alias("mate"),
        F.regexp_replace(stem, LANE_PATTERN, "").alias("sample"),
    )


def undersized_read_files(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Quarantine log: read files smaller than ``min_bytes`` (exactly min_bytes is kept)."""
    name = base_name("path")
    return files.filter(name.rlike(READ_FILE_PATTERN) & (F.col("length") < min_bytes)).select(
        "path", "run_name", "length"
    )


def kept_read_files(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    return classify_read_files(files).filter(F.col("length") >= min_bytes)


def _mate_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy("run_name", "sample").agg(
        F.count_if(F.col("mate") == 1).alias("n1"),
        F.count_if(F.col("mate") == 2).alias("n2"),
        F.max(F.when(F.col("mate") == 1, F.col("path"))).alias("fastq_1"),
        F.max(F.when(F.col("mate") == 2, F.col("path"))).alias("fastq_2"),
    )


def paired_read_files(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Sample sheet rows: (run_name, sample) with exactly one kept file of each mate."""
    g = _mate_counts(kept_read_files(files, min_bytes))
    return g.filter((F.col("n1") == 1) & (F.col("n2") == 1)).select("run_name", "sample", "fastq_1", "fastq_2")


def sample_sheet(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    return paired_read_files(files, min_bytes).distinct()


def unpaired_read_files(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Kept files of (run_name, sample) groups lacking exactly one file of each mate."""
    kept = kept_read_files(files, min_bytes)
    bad = _mate_counts(kept).filter(~((F.col("n1") == 1) & (F.col("n2") == 1))).select("run_name", "sample")
    return kept.join(bad, ["run_name", "sample"], "left_semi").select("run_name", "sample", "path", "mate")


def run_intake_summary(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per run: read files landed and their bytes, files quarantined as undersized,
    samples with a complete pair on the sample sheet, and kept files left unpaired."""
    c = classify_read_files(files)
    runs = c.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_read_files"),
        F.sum("length").alias("total_bytes"),
        F.count_if(F.col("length") < min_bytes).alias("n_quarantined"),
    )
    paired = paired_read_files(files, min_bytes).groupBy("run_name").agg(F.count(F.lit(1)).alias("n_paired_samples"))
    unpaired = unpaired_read_files(files, min_bytes).groupBy("run_name").agg(F.count(F.lit(1)).alias("n_unpaired_files"))
    j = runs.join(paired, "run_name", "left").join(unpaired, "run_name", "left")
    return j.select(
        "run_name", "n_read_files", "total_bytes", "n_quarantined",
        F.coalesce("n_paired_samples", F.lit(0)).alias("n_paired_samples"),
        F.coalesce("n_unpaired_files", F.lit(0)).alias("n_unpaired_files"),
    )


def lost_specimens(files: DataFrame, summaries: DataFrame, manifest: DataFrame) -> DataFrame:
    """(run_name, wgs_id, has_reads, has_summary, has_sheet): specimens of a run that some, but not all, of landed read
    files, run summary and specimen sheet know. Controls are left out. All three sources are reconciled in one shuffle."""
    name = base_name("path")
    sources = {
        "has_reads": files.filter(name.rlike(READ_FILE_PATTERN)).select("run_name", wgs_id(name).alias("wgs_id")),
        "has_summary": summaries.select("run_name", wgs_id("id").alias("wgs_id")),
        "has_sheet": manifest.select(F.col("sheet_name").alias("run_name"), F.col("hai_wgs_id").alias("wgs_id")),
    }
    rows = None
    for source, found in sources.items():
        marked = found.select("run_name", "wgs_id", *[F.lit(source == s).alias(s) for s in sources])
        rows = marked if rows is None else rows.unionByName(marked)
    known = rows.filter(~is_control("wgs_id")).groupBy("run_name", "wgs_id").agg(*[F.bool_or(s).alias(s) for s in sources])
    return known.filter(~(F.col("has_reads") & F.col("has_summary") & F.col("has_sheet")))
