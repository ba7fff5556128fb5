"""Long-lived stored tables on plain Parquet: versioned upsert, run-keyed append and
whole-table replace.

Every write is a new folder, ``<store>/<kind>/<number>-<random>``, in which Spark writes ``_SUCCESS`` last.
A folder without that mark doesn't count, so a write that was cut short changes nothing and is done
again in a folder of its own. Nothing is edited or deleted. A store has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isolake.operators.qc import newest_per_sample

Merge = Callable[[DataFrame], DataFrame]
#: After this many loads the whole QC store is written anew, so that reading it opens few folders.
FOLD = 16


def store_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: the session's checkpoint folder when the cluster
    names one, else the SQL warehouse folder. On a cluster that one must not be a local folder, which
    other machines can't read."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
        if (d.startswith("file:") or ":" not in d) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return d.rstrip("/")


def new_store_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused store location under the shared root."""
    return f"{store_root(spark)}/isolake-stores/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return the written table, so side
    outputs derived from it and the caller's result share one computation and the
    lineage is cut at the write."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` once so that several consumers (or the next round of an
    iteration) read it instead of recomputing it: a Parquet table written under the
    shared store folder (the session's checkpoint folder when it names one). Writing
    computes ``df`` once; an eager ``checkpoint()`` would compute it twice."""
    return stored(df, new_store_path(df.sparkSession, name))


def drop_made(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote itself (a superseded round of an iteration)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _finished(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Folders of the finished writes of one kind, by number."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}")
    marks = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root.suffix("/*/_SUCCESS"))
    folders = sorted((m.getPath().getParent() for m in marks or []), key=lambda f: f.getName(), reverse=True)
    return {int(f.getName().split("-")[0]): f.toString() for f in folders}


def _write(df: DataFrame, path: str, kind: str, number: int) -> None:
    df.write.parquet(f"{path}/{kind}/{number:09d}-{uuid.uuid4().hex}")


def current_version(spark: SparkSession, path: str) -> int:
    """Number of the newest load in a QC store; 0 if there is none."""
    return max(_finished(spark, path, "loads"), default=0)


def read_version(spark: SparkSession, path: str, version: int | None = None, merge: Merge = newest_per_sample) -> DataFrame | None:
    """The merged rows after load ``version`` (by default the newest load), which is the newest per wgs_id unless ``merge``
    says otherwise: the last whole table written until then and the loads since. None if the store holds no load."""
    loads = _finished(spark, path, "loads")
    version = max(loads, default=0) if version is None else version
    tables = {n: f for n, f in _finished(spark, path, "tables").items() if n <= version}
    whole = max(tables, default=0)
    folders = [tables[n] for n in tables if n == whole] + [f for n, f in loads.items() if whole < n <= version]
    return merge(spark.read.parquet(*folders)) if folders else None


def upsert_qc_store(spark: SparkSession, path: str, incoming: DataFrame, version: int | None = None, merge: Merge = newest_per_sample) -> int:
    """Apply one load of store rows: only the load's own merged rows (the newest per wgs_id) are written, and
    readers merge those of all loads. ``merge`` must give the same whatever the order and grouping of loads. Applying the same load twice yields the same rows. With ``version``
    given (a stream's batch id + 1) a finished load of that number is skipped, which makes replays idempotent.
    Returns the version now current."""
    loads = _finished(spark, path, "loads")
    if version in loads:
        return max(loads)
    new = max(loads, default=0) + 1 if version is None else version
    _write(merge(incoming), path, "loads", new)
    if new % FOLD == 0:
        _write(read_version(spark, path, new, merge), path, "tables", new)
    return max([new, *loads])


def append_runs(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append result rows keyed by run_name; runs already stored are refused (skipped),
    so the table never holds a run twice. Rows lie in order of run_name, so reading one run skips other files."""
    stored_runs = read_runs(spark, path)
    if stored_runs is not None:
        rows = rows.join(stored_runs.select("run_name").distinct(), "run_name", "left_anti").select(rows.columns)
    number = max(_finished(spark, path, "appends"), default=0) + 1
    _write(rows.repartitionByRange("run_name").sortWithinPartitions("run_name"), path, "appends", number)


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """All appended rows; None before the first append."""
    folders = _finished(spark, path, "appends").values()
    return spark.read.parquet(*folders) if folders else None


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a stored table as a whole. Readers see the old rows until the new ones are complete."""
    _write(df, path, "replaced", max(_finished(df.sparkSession, path, "replaced"), default=0) + 1)


def read_replaced(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows written last by ``replace_table``; None before the first."""
    written = _finished(spark, path, "replaced")
    return spark.read.parquet(written[max(written)]) if written else None
