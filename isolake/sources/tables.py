"""Loading the landed tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_optional(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """Table ``name`` with the columns of ``schema`` at least: those it lacks are null. A table that was never
    landed has no rows."""
    wanted = StructType.fromDDL(schema)
    try:
        table = read_table(spark, tables_dir, name)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], wanted)
    return table.withColumns({f.name: F.lit(None).cast(f.dataType) for f in wanted if f.name not in table.columns})


def require_nonempty(df: DataFrame, message: str) -> DataFrame:
    """Raise ``ValueError(message)`` when ``df`` has no rows (one bounded job)."""
    if df.isEmpty():
        raise ValueError(message)
    return df
