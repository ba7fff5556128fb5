"""Tool metrics of each sample, assembled while the tools' reports are still arriving."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isolake.sinks.stores import read_version, upsert_qc_store

#: Metrics in output order: column, type, tool and the label of its line.
METRICS = [
    ("reads_1", "bigint", "reads_1", "Total Sequences"),
    ("reads_2", "bigint", "reads_2", "Total Sequences"),
    ("genome_size", "double", "sketch", "Estimated genome size"),
    ("coverage", "double", "sketch", "Estimated coverage"),
    ("n_contigs", "bigint", "assembly", "# contigs"),
    ("total_length", "bigint", "assembly", "Total length"),
    ("n50", "bigint", "assembly", "N50"),
    ("gc_pct", "double", "assembly", "GC (%)"),
]
SEQUENCE_TYPE_TOOL = "mlst"
NUMBERS = {"bigint": r"[-+]?[0-9]+", "double": r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"}


def report_metrics(lines: DataFrame) -> DataFrame:
    """Report lines (sample, tool, line_no, line) as mergeable rows: for each metric a struct of line number and value."""
    rows = lines.filter(F.col("tool").isin(*{m[2] for m in METRICS}, SEQUENCE_TYPE_TOOL))
    found = []
    for name, kind, tool, label in METRICS:
        value = F.regexp_extract("line", f"^{re.escape(label)}[: \t]+({NUMBERS[kind]})$", 1)
        value = F.when((F.col("tool") == tool) & (value != ""), value.try_cast(kind))
        found.append(F.when(value.isNotNull(), F.struct("line_no", value.alias("value"))).alias(name))
    third = F.get(F.split("line", "\t"), F.lit(2))
    found.append(F.when((F.col("tool") == SEQUENCE_TYPE_TOOL) & third.isNotNull(), F.struct("line_no", F.concat(F.lit("ST"), third).alias("value"))).alias("sequence_type"))
    return rows.select("sample", *found)


def merged_metrics(rows: DataFrame) -> DataFrame:
    """One row per sample: of each metric the value with the smallest line number. Rows can be merged again, in any
    order and more than once."""
    return rows.groupBy("sample").agg(*[F.min(c).alias(c) for c in rows.columns if c != "sample"])


def assemble_tool_metrics(spark: SparkSession, source: str, store_dir: str, checkpoint_dir: str, schema: StructType, files_per_batch: int = 1) -> None:
    """Take the report lines that have arrived at ``source`` into the store of tool metrics, then stop.

    Every micro-batch is one load numbered by its batch id, so one that is replayed after a failure finds its load written.
    Samples never close: a tool that reports late fills in its columns."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_qc_store(batch.sparkSession, store_dir, report_metrics(batch), version=batch_id + 1, merge=merged_metrics)

    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def current_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    """The metrics known so far, a row per sample; null where no tool has reported one."""
    rows = read_version(spark, store_dir, merge=merged_metrics)
    return rows.select("sample", *[F.col(f"{c}.value").alias(c) for c in rows.columns if c != "sample"])
