"""Typing steps, lost specimens, carbapenemase families and streamed tool metrics on small made-up rows."""

import datetime

import pytest
from isolake.operators import intake, surveillance, typing
from isolake.sinks.files import write_merged_reports
from isolake.streaming import reports

LINES = "sample string, tool string, line_no int, line string"


def test_worklist_takes_the_input_that_each_tool_needs(spark):
    flags = spark.createDataFrame([
        ("both", "found", "found", "found"), ("reads", "found", "found", "found"), ("assembly", "found", "found", "found"),
        ("none", "found", "found", "found"), ("other", "not", "not", "not")], "sample string, salmonella string, ecoli_shigella string, kleb_group string")
    held = lambda names: spark.createDataFrame([(n,) for n in names] * 2, "sample string")
    got = {tuple(r) for r in typing.typing_worklist(flags, held(["both", "reads", "other"]), held(["both", "assembly", "other"])).collect()}
    assert got == {
        ("both", "serotype", "reads"), ("both", "antigen", "assembly"), ("both", "shigella", "reads"), ("both", "klebsiella", "assembly"),
        ("reads", "serotype", "reads"), ("reads", "shigella", "reads"),
        ("assembly", "serotype", "assembly"), ("assembly", "antigen", "assembly"), ("assembly", "klebsiella", "assembly")}


@pytest.mark.parametrize("sheet", [True, False])
def test_specimens_missing_from_a_source_are_listed(spark, sheet):
    files = [("runs/r/reads/2024AA-00001-S1_R1.fastq.gz", "r"), ("runs/r/reads/2024AA-00002_1.fq", "r"), ("runs/r/SampleSheet.csv", "r"), ("x/CONPOS-1_R1.fastq", "r")]
    summaries = [("2024AA-00001-S1", "r"), ("2024AA-00003", "r"), ("CONNEG-1", "r")]
    manifest = [("2024AA-00001", "r"), ("2024AA-00003", "q"), ("2024AA-00003", "q")] if sheet else []
    found = intake.lost_specimens(
        spark.createDataFrame(files, "path string, run_name string"), spark.createDataFrame(summaries, "id string, run_name string"),
        spark.createDataFrame(manifest, "hai_wgs_id string, sheet_name string"))
    want = {("r", "2024AA-00002", True, False, False), ("r", "2024AA-00003", False, True, False)}
    want |= {("q", "2024AA-00003", False, False, True)} if sheet else {("r", "2024AA-00001", True, True, False)}
    assert {tuple(r) for r in found.collect()} == want


CATALOG = [
    ("blaOXA-23", "class D beta-lactamase OXA-23"), ("blaOXA-72", "OXA-24/40 family class D beta-lactamase OXA-72, OXA-24 like"), ("blaOXA-58", "OXA-58"),
    ("blaOXA-181", "OXA-48 family class D beta-lactamase"), ("blaOXA-1", "class D beta-lactamase OXA-1"), (None, "OXA-23 family")]
GENES = [
    ("blaKPC-2_x", ["blaKPC"]), ("blaNDM-1", ["blaNDM"]), ("blaVIM-4_1", ["blaVIM"]), ("blaIMP-1", ["blaIMP"]), ("blaOXA-23_a", ["blaOXA-23"]),
    ("blaOXA-72", ["blaOXA-24/40"]), ("blaOXA-58", ["blaOXA-58"]), ("blaOXA-181", ["blaOXA-48"]), ("blaOXA-1", []), (" blaKPC-2", []), (None, []), ("N/A", []),
    ('"blaKPC-3_a,blaOXA-23"', ["blaKPC", "blaOXA-23"])]


def _summaries(spark, rows):
    names = ["id", "run_name", "auto_qc_outcome", "beta_lactam_genes", "estimated_coverage", "scaffolds_over_500bp", "species", "genome_length", "gc_percent", "hypervirulence_genes", "mlst_1"]
    rest = ("12.5", "200", "Escherichia coli", "5000000", "50.1", None, "ST1", datetime.datetime(2024, 1, 1))
    return spark.createDataFrame([(*r, *rest) for r in rows], ", ".join(f"{n} string" for n in names) + ", landed_at timestamp_ntz")


def test_facilities_have_a_first_isolate_for_each_family(spark):
    catalog = spark.createDataFrame(CATALOG, "allele string, product_name string")
    rows = [("2024AA-00002", "AR_240105_M1_1", "PASS", "blaKPC-2"), ("2024AA-00001-S9", "AR_240105_M1_1", "PASS", "blaKPC-3"), ("2024AA-00001", "AR_240301_M1_1", "PASS", "blaKPC-3"),
            ("2024AA-00003", "AR_23_M1_1", "PASS", "blaNDM-1"), ("2024AA-00004", "AR_230101_M1_1", "FAIL", "blaKPC-2"), ("CONPOS-1", "AR_230101_M1_1", "PASS", "blaKPC-2")]
    manifest = spark.createDataFrame([("2024AA-00001", "lab"), ("2024AA-00002", "lab"), ("2024AA-00002", "lab"), ("2024AA-00001", "ward"), ("2024AA-00003", None)], "hai_wgs_id string, submitter string")
    found = surveillance.facility_detections(_summaries(spark, rows + rows[:1]), catalog, manifest)
    first = datetime.date(2024, 1, 5)
    assert {tuple(r) for r in found.collect()} == {
        ("lab", "blaKPC", 2, first, "2024AA-00001"), ("ward", "blaKPC", 1, first, "2024AA-00001"), ("missing", "blaNDM", 1, None, None)}


def test_merged_reports_match_columns_by_name(spark, scratch):
    lines = [("b", 1, "strain\tST\tscore"), ("b", 2, "b\tST2\t4"), ("a", 1, "strain\tscore\textra"), ("a", 2, "a\t1\tx"), ("a", 3, "a"), ("c", 1, "strain")]
    path = write_merged_reports(spark.createDataFrame(lines, "sample string, line_no int, line string"), f"{scratch}/merged")
    with open(path.removeprefix("file:")) as f:
        assert f.read() == "strain\tST\tscore\textra\na\t\t1\tx\na\t\t\t\nb\tST2\t4\t\n"


def test_tool_metrics_survive_restarts_and_late_reports(spark, scratch):
    source, store, progress = f"{scratch}/landed", f"{scratch}/store", f"{scratch}/progress"
    land = lambda rows: spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(source)
    take = lambda: reports.assemble_tool_metrics(spark, source, store, progress, spark.read.parquet(source).schema)
    current = lambda: {r["sample"]: r for r in reports.current_metrics(spark, store).collect()}
    land([("a", "reads_1", 5, "Total Sequences\t200"), ("a", "reads_1", 9, "Total Sequences\t7"), ("a", "assembly", 2, "# contigs (>= 0 bp)  9"), ("b", "shigella", 1, "x")])
    take()
    take()
    row = current()["a"]
    assert (row.reads_1, row.n_contigs, row.sequence_type) == (200, None, None) and set(current()) == {"a"}
    land([("a", "assembly", 3, "# contigs   12"), ("a", "reads_1", 3, "Total Sequences: 150"), ("a", "mlst", 1, "f\tecoli\t-"), ("c", "sketch", 1, "Estimated genome size: 5.4e+06"), ("c", "sketch", 2, "Estimated coverage: 4 x")])
    take()
    rows = current()
    assert (rows["a"].reads_1, rows["a"].n_contigs, rows["a"].sequence_type) == (150, 12, "ST-")
    assert (rows["c"].genome_size, rows["c"].coverage) == (5.4e6, None) and set(rows) == {"a", "c"}
