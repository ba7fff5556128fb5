"""Per-sample tool reports: small text files that typing and QC tools leave, one or a
few per sample, read for many samples in one job.

Each file is read whole (one row per file) and split into numbered lines inside the
task, so line order ("the last line", "the header") survives without a sort; the
sample comes from the file's path. Reductions over the lines are in
``isolake.operators.typing`` and ``kv_metrics`` below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isolake.functions.text import base_name

# Named metrics of plain-text tool reports: (metric, regex with the value in group 1).
# Lines are matched whole; fields may be separated by tabs or by aligning spaces.
KV_RULES = [
    ("total_sequences", r"^Total Sequences\s+([0-9]+)\s*$"),
    ("estimated_genome_size", r"^Estimated genome size:\s*([0-9.eE+]+)\s*$"),
    ("estimated_coverage", r"^Estimated coverage:\s*([0-9.eE+]+)\s*$"),
    ("gc_percent", r"^GC \(%\)\s+([0-9.]+)\s*$"),
    ("contigs", r"^# contigs\s+([0-9]+)\s*$"),
    ("n50", r"^N50\s+([0-9]+)\s*$"),
    ("total_length", r"^Total length\s+([0-9]+)\s*$"),
]


def sample_from_path(path, rule: str = "name", suffix: str | None = None) -> Column:
    """The sample a report belongs to, from its path: ``name`` takes the base name up
    to its first '.' and, when given, without the trailing ``suffix`` (a tool's
    ``_results`` tag, say); ``folder`` the name of the folder holding the file (a
    ``key=value`` folder gives its value)."""
    p = F.col(path) if isinstance(path, str) else path
    if rule == "name":
        stem = F.substring_index(base_name(p), ".", 1)
        return F.regexp_replace(stem, suffix + "$", "") if suffix else stem
    if rule == "folder":
        parent = F.substring_index(F.substring_index(p, "/", -2), "/", 1)
        return F.regexp_replace(parent, "^[^=]*=", "")
    raise ValueError(f"unknown sample rule {rule!r}")


def report_kind(path) -> Column:
    """The report's kind: the folder above the sample's folder (``<kind>/<sample>/file``)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(F.substring_index(F.substring_index(p, "/", -3), "/", 1), "^[^=]*=", "")


def report_lines(spark: SparkSession, paths, sample_rule: str = "name", suffix: str | None = None) -> DataFrame:
    """(file, sample, line_no, line) of every line of the report files under ``paths``
    (folders are searched recursively); line_no counts from 1 within a file; a final
    newline adds no empty line."""
    # wholetext is passed to text() itself, which would otherwise reset it to False
    raw = (spark.read.option("recursiveFileLookup", True).text(paths, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file"), "value"))
    return lines_of(raw, "file", "value", sample_from_path("file", sample_rule, suffix))


def lines_of(files: DataFrame, file_col: str, text_col: str, sample: Column) -> DataFrame:
    """Split whole-file texts into numbered lines (``\\n`` or ``\\r\\n``)."""
    body = F.regexp_replace(F.col(text_col), r"\r?\n$", "")
    exploded = files.select(F.col(file_col).alias("file"), sample.alias("sample"),
                            F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
    return exploded.select("file", "sample", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def drop_comments(lines: DataFrame, marks=("#",)) -> DataFrame:
    """Lines that do not start with any of ``marks``."""
    cond = F.lit(True)
    for m in marks:
        cond = cond & ~F.col("line").startswith(m)
    return lines.filter(cond)


def kv_metrics(lines: DataFrame, rules=KV_RULES) -> DataFrame:
    """One row per report file with the named metrics found in it, as text (NULL when
    absent; the first matching line wins). ``lines`` has (file, sample, line_no, line)."""
    found = [
        F.min_by(F.when(F.col("line").rlike(rx), F.regexp_extract("line", rx, 1)),
                 F.when(F.col("line").rlike(rx), F.col("line_no"))).alias(name)
        for name, rx in rules
    ]
    return lines.groupBy("file", "sample").agg(*found)


def read_kv_reports(spark: SparkSession, paths, rules=KV_RULES, sample_rule: str = "name") -> DataFrame:
    """(sample, report, <metrics>) for every plain-text report under ``paths``; report
    is the kind of report (``<kind>/<sample>/file``), NULL for a flat folder."""
    m = kv_metrics(report_lines(spark, paths, sample_rule), rules)
    kind = report_kind("file") if sample_rule == "folder" else F.lit(None).cast("string")
    return m.select("sample", kind.alias("report"), *[n for n, _ in rules])
