"""FASTQ source: an exact round trip of reads through gzip and plain FASTQ files."""

import gzip
from pathlib import Path

import pytest

from isolake.sources.fastq import read_fastq
from isolake.sources.tables import read_table


def test_fastq_round_trip(spark, data_root, scratch):
    reads = read_table(spark, f"{data_root}/odd", "seq_reads").toPandas()
    want = {}
    root = Path(scratch) / "runs"
    for i, ((run, sample, mate), g) in enumerate(reads.groupby(["run_name", "sample", "mate"])):
        g = g.sort_values(["idx", "read_name"])
        folder = root / run / "reads"
        folder.mkdir(parents=True, exist_ok=True)
        text = "".join(f"@{r.read_name} length={len(r.seq)}\n{r.seq}\n+\n{r.qual}\n" for r in g.itertuples())
        if i % 3 == 0:  # some files plain, the rest gzip
            path = folder / f"{sample}_{mate}.fq"
            path.write_text(text)
        else:
            path = folder / f"{sample}_S7_L001_R{mate}_001.fastq.gz"
            with gzip.open(path, "wt") as fh:
                fh.write(text)
        want[(str(path), sample, int(mate))] = [(r.read_name, r.seq, r.qual) for r in g.itertuples()]
    got = {}
    for r in read_fastq(spark, str(root)).collect():
        got.setdefault((r.file.removeprefix("file:"), r.sample, r.mate), []).append((r.idx, r.read_name, r.seq, r.qual))
    assert set(got) == set(want)
    for k, rows in got.items():
        rows.sort()
        assert [i for i, *_ in rows] == list(range(1, len(rows) + 1))
        assert [tuple(x) for _, *x in rows] == want[k]


def test_fastq_truncated_record_fails(spark, scratch):
    p = Path(scratch) / "bad_R1.fastq"
    p.write_text("@r1\nACGT\n+\nIIII\n@r2\nACGT\n")  # made-up reads; the last record is cut short
    with pytest.raises(Exception, match="truncated FASTQ record"):
        read_fastq(spark, str(p)).collect()


@pytest.mark.parametrize("split_bytes", [37, 100, 1000])
def test_a_file_split_over_many_tasks_gives_every_record_once(spark, scratch, split_bytes):
    # made-up reads; qualities begin with '@' and '+' as real ones may
    want = [(i, f"r{i}", "ACGTN"[: i % 5 + 1] * 3, "@+I"[i % 3] * (3 * (i % 5 + 1))) for i in range(1, 90)]
    p = Path(scratch) / "s1_R1.fastq"
    p.write_text("".join(f"@{n} x\n{s}\n+\n{q}\n" for _, n, s, q in want))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = read_fastq(spark, str(p)).select("idx", "read_name", "seq", "qual").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(map(tuple, rows)) == want
