"""Compare a named job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

from isolake.plans import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql"

TABLES = [
    "run_summaries", "sample_manifest", "gene_catalog", "genome_sizes", "read_files", "seq_reads", "contigs",
    "gene_features", "gene_hits", "ref_hits", "taxa_reports", "core_alignment", "tool_reports",
]


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "asDict"):
        return str(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark, name: str, tables_dir: str, fn=None) -> tuple[list, list]:
    """Rows of the Spark job and of the SQL, both normalised and sorted."""
    fn = fn or getattr(jobs, name)
    df = fn(spark, tables_dir)
    cols = df.columns
    got = normalise(df.collect())
    con = duck(tables_dir)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    rel = con.sql(sql)
    want_rows = rel.select(*[f'"{c}"' for c in cols]).fetchall()
    return got, normalise(want_rows)
