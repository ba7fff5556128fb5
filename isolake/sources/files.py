"""Readers of the files sequencing runs and analysis tools leave behind.

All readers take paths (files, folders or globs) and return DataFrames whose rows
carry the file they came from, so many runs and samples are read in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from isolake.functions.text import base_name

# Header of a run summary file and the column names used in this library.
SUMMARY_COLUMNS = [
    ("ID", "id"), ("Auto_QC_Outcome", "auto_qc_outcome"), ("Warning_Count", "warning_count"),
    ("Estimated_Coverage", "estimated_coverage"), ("Genome_Length", "genome_length"),
    ("Assembly_Ratio_(STDev)", "assembly_ratio_stdev"), ("#_of_Scaffolds_>500bp", "scaffolds_over_500bp"),
    ("GC_%", "gc_percent"), ("Species", "species"), ("Taxa_Confidence", "taxa_confidence"),
    ("Taxa_Coverage", "taxa_coverage"), ("Taxa_Source", "taxa_source"), ("Kraken2_Trimd", "kraken2_trimd"),
    ("Kraken2_Weighted", "kraken2_weighted"), ("MLST_Scheme_1", "mlst_scheme_1"), ("MLST_1", "mlst_1"),
    ("MLST_Scheme_2", "mlst_scheme_2"), ("MLST_2", "mlst_2"),
    ("GAMMA_Beta_Lactam_Resistance_Genes", "beta_lactam_genes"), ("GAMMA_Other_AR_Genes", "other_ar_genes"),
    ("AMRFinder_Point_Mutations", "point_mutations"), ("Hypervirulence_Genes", "hypervirulence_genes"),
    ("Plasmid_Incompatibility_Replicons", "plasmid_replicons"), ("Auto_QC_Failure_Reason", "auto_qc_failure_reason"),
]

def _layouts(spark: SparkSession, paths) -> list[tuple[str, list[str]]]:
    """(header line, files) per distinct header of the summary files under ``paths``.
    A header line names both the ID and the QC outcome column, in any order; only
    header lines reach the driver, one short line per file."""
    lines = spark.read.option("recursiveFileLookup", True).text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"))
    fields = F.transform(F.split("value", "\t"), lambda x: F.regexp_replace(x, '^"|"\r?$', ""))
    heads = lines.filter(F.array_contains(fields, "ID") & F.array_contains(fields, "Auto_QC_Outcome"))
    by = {}
    for r in heads.select(F.regexp_replace("value", "\r$", "").alias("h"), "file").distinct().collect():
        by.setdefault(r.h, []).append(r.file)
    return sorted((h, sorted(f)) for h, f in by.items())


def read_summaries(spark: SparkSession, paths) -> DataFrame:
    """Tab-separated run summaries of many runs, every field as text, columns bound by
    header name: files are grouped by header layout (pipeline versions order and add
    columns differently), each layout is read with its own header and the layouts are
    combined by name. run_name comes from the folder ``runs/<run>/`` of each file,
    source_file is its path."""
    parts = []
    for _, files in _layouts(spark, paths):
        df = spark.read.option("sep", "\t").option("header", True).option("enforceSchema", False).csv(files)
        cols = []
        for header, name in SUMMARY_COLUMNS:
            cols.append((F.col(f"`{header}`") if header in df.columns else F.lit(None)).cast("string").alias(name))
        path = F.col("_metadata.file_path")
        parts.append(df.select(
            *cols,
            F.regexp_extract(path, r"runs/([^/]+)/", 1).alias("run_name"),
            path.alias("source_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        ))
    if not parts:
        raise ValueError("no run summary file found")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """(path, length, run_name, modified_at) of files below ``root``; file contents are
    not read (only path and length are selected, and size filters push into the scan)."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
          .option("pathGlobFilter", glob).load(root))
    return df.select(
        "path", "length",
        F.regexp_extract("path", r"runs/([^/]+)/", 1).alias("run_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def read_family_dictionary(spark: SparkSession, paths) -> DataFrame:
    """(allele, family) from headerless tab-separated ``family<TAB>gene`` lines, the
    lab's dictionary of carbapenemase alleles; blank lines are skipped and a gene
    listed twice keeps its smallest family."""
    df = spark.read.option("sep", "\t").schema("family string, allele string").csv(paths)
    return df.filter(F.col("allele").isNotNull()).groupBy("allele").agg(F.min("family").alias("family"))


# Header of a genome-size table and the column names used in this library.
GENOME_SIZE_COLUMNS = [
    ("Organism_ID", "organism", "string"),
    ("ncbi_median_genome_size", "median_genome_size", "bigint"),
    ("ncbi_GC_%", "median_gc_percent", "double"),
]


def read_genome_size_table(spark: SparkSession, paths) -> DataFrame:
    """(organism, median_genome_size, median_gc_percent) from tab-separated tables with
    a header naming the organism and its median genome size and GC %; values that are
    not numbers become NULL."""
    df = spark.read.option("sep", "\t").option("header", True).csv(paths)
    return df.select(*[
        (F.col(f"`{h}`") if h in df.columns else F.lit(None)).cast("string").try_cast(t).alias(n)
        for h, n, t in GENOME_SIZE_COLUMNS
    ]).filter(F.col("organism").isNotNull())


def read_fasta(spark: SparkSession, paths) -> DataFrame:
    """(sample, contig_id, seq) from FASTA files; sample is the file's base name up to
    its first '.'. Records are split on '>' at line starts."""
    raw = spark.read.option("lineSep", "\n>").text(paths).select("value", F.col("_metadata.file_path").alias("f"))
    rec = raw.select(F.regexp_replace("value", "^>", "").alias("r"), "f").filter(F.col("r") != "")
    first_nl = F.instr("r", "\n")
    header = F.regexp_replace(F.when(first_nl > 0, F.substring("r", 1, first_nl - 1)).otherwise(F.col("r")), "\r$", "")
    body = F.when(first_nl > 0, F.substr(F.col("r"), first_nl + 1)).otherwise(F.lit(""))
    return rec.select(
        F.substring_index(base_name("f"), ".", 1).alias("sample"),
        F.substring_index(header, " ", 1).alias("contig_id"),
        F.regexp_replace(body, r"\s", "").alias("seq"),
    )


GFF_SCHEMA = StructType([StructField(n, StringType()) for n in
                         ["seqid", "source", "feature_type", "start", "end", "score", "strand", "phase", "attributes"]])


def read_gff(spark: SparkSession, paths) -> DataFrame:
    """Annotation features from GFF3 files (comment lines and the FASTA section skipped);
    gene, product and locus_tag taken from the attributes and decoded; an undefined
    source ('.') is NULL."""
    df = spark.read.schema(GFF_SCHEMA).option("sep", "\t").option("comment", "#").csv(paths)
    df = df.filter(F.col("attributes").isNotNull()).select("*", F.col("_metadata.file_path").alias("f"))

    def attr(key):
        # values are percent-encoded (GFF3 escapes ; = & , % and tabs); '+' stays literal
        v = F.regexp_extract("attributes", rf"(?:^|;){key}=([^;]*)", 1)
        decoded = F.coalesce(F.try_url_decode(F.replace(v, F.lit("+"), F.lit("%2B"))), v)
        return F.when(v != "", decoded)

    return df.select(
        F.substring_index(base_name("f"), ".", 1).alias("sample"),
        "seqid", F.when(F.col("source") != ".", F.col("source")).alias("source"), "feature_type",
        F.col("start").try_cast("bigint").alias("start"), F.col("end").try_cast("bigint").alias("end"),
        "strand", attr("gene").alias("gene"), attr("product").alias("product"), attr("locus_tag").alias("locus_tag"),
    )
