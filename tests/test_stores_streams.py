"""Stored tables and streaming jobs: round trips, idempotence and restarts."""

import datetime as dt
from pathlib import Path

from isolake.operators import intake
from isolake.plans import jobs
from isolake.sinks import stores

T = dt.datetime


def summary_rows(spark):
    cols = ["id", "run_name", "landed_at", "auto_qc_outcome", "estimated_coverage", "species", "beta_lactam_genes",
            "other_ar_genes", "genome_length", "gc_percent", "warning_count", "scaffolds_over_500bp"]
    rows = [
        ("2024AB-00001-S1", "AR_240101_M1_0", T(2024, 1, 2), "PASS", "40.1", "Escherichia coli", "blaKPC-2_A", "NA", "5000000", "50.1", "1", "10"),
        ("2024AB-00001-S1", "AR_240101_M1_0", T(2024, 1, 2), "PASS", "40.1", "Escherichia coli", "blaKPC-2_A", "NA", "5000000", "50.1", "1", "10"),
        ("2024AB-00001-RPT", "AR_240301_V2_1", T(2024, 3, 5), "FAIL", "NaN", "N/A", None, None, "x", "", "NA", "200"),
        ("2024AB-00002", "AR_240101_M1_0", T(2024, 1, 2), "PASS", "25", None, '"blaNDM-1_B, blaVIM-2_C"', "sul1_D", None, None, None, None),
        ("CONPOS-1", "AR_240101_M1_0", T(2024, 2, 20), "PASS", "99", "Escherichia coli", "", "", "1", "1", "1", "1"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp_ntz' if c == 'landed_at' else 'string'}" for c in cols))


def test_append_refuses_stored_runs(spark, scratch):
    path = f"{scratch}/results"
    rows = summary_rows(spark).distinct().select("run_name", "id")
    stores.append_runs(spark, path, rows)
    stores.append_runs(spark, path, rows)
    assert stores.read_runs(spark, path).count() == rows.count()


def cut_short(path):
    """Make a finished write look like one whose last files never came."""
    newest = max(Path(path).iterdir(), key=lambda f: f.name)
    (newest / "_SUCCESS").unlink()
    next(newest.glob("*.parquet")).unlink()


def test_jobs_called_twice_on_one_store(spark, scratch):
    summary_rows(spark).write.parquet(f"{scratch}/run_summaries.parquet")
    for job in (jobs.qc_store_upsert, jobs.results_append):
        store = f"{scratch}/{job.__name__}"
        once = sorted(job(spark, scratch, store=store).collect())
        assert sorted(job(spark, scratch, store=store).collect()) == once


def test_read_file_intake(spark):
    files = [
        ("runs/r1/reads/S1_S3_L001_R1_001.fastq.gz", 2_000_000, "r1"),
        ("runs/r1/reads/S1_S3_L001_R2_001.fastq.gz", 1_000_000, "r1"),
        ("runs/r1/reads/S2_1.fq.gz", 5_000_000, "r1"),
        ("runs/r1/reads/S2_2.fq.gz", 999_999, "r1"),
        ("runs/r1/reads/S3_R1_001.fastq", 5_000_000, "r1"),
        ("runs/r1/reads/S3_R1_002.fastq", 5_000_000, "r1"),
        ("runs/r1/reads/S3_R2_001.fastq", 5_000_000, "r1"),
        ("runs/r1/SampleSheet.csv", 10, "r1"),
        ("runs/r1/reads/S4.fastq.gz", 5_000_000, "r1"),
    ]
    df = spark.createDataFrame(files, "path string, length long, run_name string")
    pairs = {(r.run_name, r.sample): (r.fastq_1, r.fastq_2) for r in intake.paired_read_files(df).collect()}
    assert pairs == {("r1", "S1"): (files[0][0], files[1][0])}
    small = {r.path for r in intake.undersized_read_files(df).collect()}
    assert small == {files[3][0]}
    unpaired = {(r.sample, r.path, r.mate) for r in intake.unpaired_read_files(df).collect()}
    assert unpaired == {("S2", files[2][0], 1), ("S3", files[4][0], 1), ("S3", files[5][0], 1),
                        ("S3", files[6][0], 2), ("S4", files[8][0], None)}
