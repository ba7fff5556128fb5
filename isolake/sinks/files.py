"""Writers of the job outputs labs and repositories read.

Every writer partitions by the folder key the consumer expects (run, sample, cluster,
species folder), and a failed task is retried without leaving partial files behind.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isolake.operators.qc import QC_HEADER

# Extra, always-empty columns of the repository metadata file.
METADATA_EMPTY = ["filename3", "filename4", "assembly", "fasta_file"]
# Attribute file header as the repository spells it (required fields start with '*').
ATTRIBUTE_HEADER = [
    ("sample_name", "*sample_name"), ("sample_title", "sample_title"),
    ("bioproject_accession", "bioproject_accession"), ("organism", "*organism"),
    ("collection_date", "*collection_date"), ("geo_loc_name", "*geo_loc_name"), ("host", "*host"),
    ("host_disease", "*host_disease"), ("isolate", "*isolate"), ("isolation_source", "*isolation_source"),
    ("sample_type", "*sample_type"),
]


def _spread_units(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on the keys of its output files into the session's shuffle
    partition count. A file costs about the same to create whatever its size, so a sink
    writing one small file per key needs many writing tasks even when the data is small;
    adaptive execution would otherwise coalesce a small shuffle into one task that
    creates every file in turn. A grouping on the same keys reuses this partitioning."""
    setting = str(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = int(setting) if setting.isdigit() else df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys)


# Characters that Spark writes as %XX in the name of a partition's folder.
ESCAPED = {c: f"%{c:02X}" for c in [*range(1, 32), 127, *map(ord, "\"#%'*/:=?\\{[]^")]}


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, if it is on a local or mounted disk."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(p).toUri().getPath() if store.getUri().getScheme() == "file" else None


def _write_texts(files: DataFrame, path: str) -> None:
    """One file for each row of ``files``, whose last column is the text and whose others, distinct together, name its folder.

    On a disk Spark's writer starts several processes for each file, to set permissions. That takes far longer than
    writing a small file, so there the tasks write the files themselves, each under its name only once it is complete."""
    *keys, value = files.columns
    folder = _local_folder(files.sparkSession, path)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for *values, text in zip(*(c.to_pylist() for c in b.columns), strict=True):
                names = [f"{k}={v.translate(ESCAPED) if v else '__HIVE_DEFAULT_PARTITION__'}" for k, v in zip(keys, values, strict=True)]
                place = os.path.join(folder, *names)
                os.makedirs(place, exist_ok=True)
                begun = os.path.join(place, f".{uuid.uuid4().hex}")
                with open(begun, "w", encoding="utf-8", newline="") as f:
                    f.write(f"{text}\n")
                os.replace(begun, os.path.join(place, f"part-{sha256(repr(values).encode()).hexdigest()[:16]}.txt"))
            yield b.slice(0, 0)

    if folder:  # no row is left for Spark's writer, which empties the folder before and marks it as complete after
        files = files.select(*[F.col(k).cast("string").alias(k) for k in keys], value)
        files = files.mapInArrow(written, files.schema)
    files.write.mode("overwrite").partitionBy(*keys).text(path)


def _tsv_field(c):
    """A value as text; tabs and line breaks in it become spaces, so that every row keeps its columns."""
    return F.translate(F.coalesce(F.col(c).cast("string"), F.lit("")), "\t\r\n", "   ")


def _tsv(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str]) -> None:
    """One tab-separated file per value of ``partition_cols`` (a folder key=value per
    column), header first, rows ordered by ``sort_cols``. Each file is one bounded
    unit (a sample's report, a run's sheet), so its lines are assembled from a sorted
    list in one task and written as a single text value; that keeps the row order,
    which a partitioned file writer does not promise."""
    body_cols = [c for c in df.columns if c not in partition_cols]
    header = "\t".join(body_cols)
    line = F.concat_ws("\t", *[_tsv_field(c) for c in body_cols])
    keyed = df.select(*partition_cols, F.struct(*[F.col(c) for c in sort_cols], line.alias("line")).alias("r"))
    files = _spread_units(keyed, partition_cols).groupBy(*partition_cols).agg(F.array_sort(F.collect_list("r")).alias("rows"))
    # The text writer ends every value with a newline itself.
    text = F.concat(F.lit(header + "\n"), F.array_join(F.transform("rows", lambda x: x["line"]), "\n"))
    _write_texts(files.select(*partition_cols, text.alias("value")), path)


def write_gene_reports(report: DataFrame, path: str) -> None:
    """One tab-separated gene report per run and sample, ordered by gene symbol."""
    _tsv(report.select("run_name", "wgs_id", F.col("gene_symbol").alias("Gene_symbol"), "product_name"),
         path, ["run_name", "wgs_id"], ["Gene_symbol", "product_name"])


def write_qc_results(qc_table: DataFrame, path: str) -> None:
    """QC table per run with the lab's column headers, ordered by WGS id."""
    cols = [c for c in qc_table.columns if c != "id"]
    renamed = qc_table.select(*[F.col(c).alias(h) for c, h in zip(cols, QC_HEADER)], F.col("id").alias("_id"))
    _tsv(renamed.withColumn("run", F.col("run_name")), path, ["run"], ["WGS_id", "_id"])


def write_submission(metadata: DataFrame, attributes: DataFrame, path: str) -> None:
    """Repository metadata and attribute files, one pair per run."""
    meta = metadata.select("*", *[F.lit("").alias(c) for c in METADATA_EMPTY]).withColumnRenamed("library_id", "library_ID")
    _tsv(meta, f"{path}/metadata", ["run_name"], ["sample_name"])
    attr = attributes.select("run_name", *[F.col(c).alias(h) for c, h in ATTRIBUTE_HEADER])
    _tsv(attr, f"{path}/attributes", ["run_name"], ["*sample_name"])


def write_sample_sheets(sheet: DataFrame, path: str) -> None:
    """Assembly sample sheet per run (sample, fastq_1, fastq_2), sorted by sample."""
    _tsv(sheet.select("run_name", "sample", "fastq_1", "fastq_2"), path, ["run_name"], ["sample"])


def write_quarantine(undersized: DataFrame, path: str) -> None:
    """Quarantine log of undersized read files with their sizes, per run."""
    _tsv(undersized.select("run_name", "path", "length"), path, ["run_name"], ["path"])


def write_assembly_manifest(manifest: DataFrame, path: str) -> None:
    """Assembly manifest partitioned by genus_species folder: ``folder=<name>/`` holds
    tab-separated files with a header, whose rows, read in file-name order, are sorted
    by run and WGS id. A folder grows with every run of its species, so it is not
    gathered into one task: rows are range-partitioned on the full sort key and a
    large folder is written by several tasks, one sorted file each."""
    key = ["folder", "run_name", "wgs_id"]
    (manifest.select(*key).repartitionByRange(*key).sortWithinPartitions(*key)
     .write.mode("overwrite").partitionBy("folder").option("sep", "\t").option("header", True).csv(path))


def write_matrix(rows: DataFrame, path: str) -> None:
    """Wide per-cluster matrix rows (sample → map of distances), one folder per cluster.
    Rows are range-partitioned on (cluster, sample), so a large cluster's matrix is
    written by several tasks."""
    (rows.repartitionByRange("cluster", "sample").sortWithinPartitions("cluster", "sample")
     .write.mode("overwrite").partitionBy("cluster").json(path))


def write_line_lists(lines: DataFrame, path: str) -> None:
    """Line list of every outbreak request (``request=<name>``): tab-separated with a header, sorted by group and
    sample; several submitters or sites of a sample are joined by ';'."""
    flat = lines.select(*[F.array_join(c, ";").alias(c) if kind.startswith("array") else F.col(c) for c, kind in lines.dtypes])
    key = ["request", "group_id", "sample"]
    (flat.repartitionByRange(*key).sortWithinPartitions(*key)
     .write.mode("overwrite").partitionBy("request").option("sep", "\t").option("header", True).csv(path))


def write_sorted_table(df: DataFrame, path: str, key: str) -> None:
    """Parquet table range-partitioned and sorted by ``key`` (a globally ordered read)."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def write_html_reports(html: DataFrame, path: str) -> None:
    """One HTML document per run and sample."""
    keys = ["run_name", "wgs_id"]
    _write_texts(_spread_units(html, keys).groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_list("html")), "\n").alias("html")), path)


def write_merged_reports(lines: DataFrame, path: str) -> str:
    """The tab-separated reports (sample, line_no, line) of one tool as a single file, its header once; returns its path.

    Columns are matched by name, since tool versions order them differently. Tasks write sorted parts; the file is then put
    together from their bytes, so no task and no machine ever holds all lines."""
    spark = lines.sparkSession
    head = lines.groupBy("sample").agg(F.min(F.struct("line_no", "line")).alias("head"))
    names = head.select(F.posexplode(F.split("head.line", "\t")).alias("place", "name")).groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name")
    columns = [r["name"] for r in names.collect()]  # as many as the tool's versions have columns
    rows = lines.join(head, "sample").filter(F.col("line_no") > F.col("head.line_no"))
    places, fields = F.split("head.line", "\t"), F.split("line", "\t")
    value = lambda name: F.coalesce(F.get(fields, F.nullif(F.array_position(places, name), F.lit(0)).cast("int") - 1), F.lit(""))
    body = rows.select("sample", "line_no", F.concat_ws("\t", *[value(n) for n in columns]).alias("value"))
    body.repartitionByRange("sample", "line_no").sortWithinPartitions("sample", "line_no").select("value").write.text(f"{path}/parts")

    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    root = hadoop.fs.Path(path)
    store = root.getFileSystem(conf)
    merged = hadoop.fs.Path(root, "reports.tsv")
    out = store.create(merged)
    try:
        out.write(("\t".join(columns) + "\n").encode())
        for part in sorted(f.getPath().toString() for f in store.globStatus(hadoop.fs.Path(root, "parts/part-*"))):
            source = store.open(hadoop.fs.Path(part))
            hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            source.close()
    finally:
        out.close()
    return merged.toString()
