"""Typing-report reductions and report sources, on small report files written here.

All report contents below are made up for the tests; they follow the layout of the
tools' tab-separated outputs but carry no real results.
"""

from pathlib import Path

from isolake.operators import typing as ty
from isolake.sources import reports


def _write(root: Path, rel: str, text: str) -> None:
    p = root / rel
    p.parent.mkdir(parents=True, exist_ok=True)
    p.write_bytes(text.encode())


SERO_HEADER = "\t".join(["Sample name", "Output directory", "Input files", "O antigen prediction",
                         "H1 antigen prediction(fliC)", "H2 antigen prediction(fljB)", "Predicted identification",
                         "Predicted antigenic profile", "Predicted serotype", "Potential inter-serotype contamination",
                         "Note"])


def _sero_row(profile, serotype, contamination, note):
    return "\t".join(["x", "out", "in.fq", "9", "g,m", "-", "Salmonella enterica", profile, serotype, contamination, note])


def test_serotype_labels(spark, scratch):
    root = Path(scratch) / "sero"
    _write(root, "s1/SeqSero_result.tsv", SERO_HEADER + "\n" + _sero_row("9:g,m:-", "Enteritidis", "", "Detected Sdf I") + "\n")
    _write(root, "s2/SeqSero_result.tsv", SERO_HEADER + "\n" + _sero_row("9:g,m:-", "Enteritidis", "", "none") + "\n")
    _write(root, "s3/SeqSero_result.tsv", SERO_HEADER + "\r\n" + _sero_row("4:i:1,2", "Typhimurium", "yes", "") + "\r\n")
    _write(root, "s4/SeqSero_result.tsv", SERO_HEADER + "\n")
    lines = reports.report_lines(spark, str(root), sample_rule="folder")
    got = {r.sample: (r.serotype, r.antigenic_profile, r.contamination) for r in ty.serotype_labels(lines).collect()}
    assert got == {
        "s1": ("Enteritidis (Sdf+)", "9:g,m:-", "NA"),
        "s2": ("Enteritidis (Sdf-)", "9:g,m:-", "NA"),
        "s3": ("Typhimurium", "4:i:1,2", "yes"),
        # header only: its own fields are the last line, as a field cut of the file gives
        "s4": ("Predicted serotype", "Predicted antigenic profile", "Potential inter-serotype contamination"),
    }


def test_antigen_lists(spark, scratch):
    root = Path(scratch) / "sf"
    head = "Database\tGene\tSerotype\tIdentity\n"
    _write(root, "a/results_tab.tsv", head + "H_type\tfliC\tH7\t100\nO_type\twzx\tO157\t99\nO_type\twzy\tO157\t99\n"
                                      "H_type\tflkA\tH12\t98\nO_type\twzx\tO111\t97\n")
    _write(root, "b/results_tab.tsv", head)
    _write(root, "c/results_tab.tsv", head + "H_type\tfliC\tH4\t100\nonly-one-field\n")
    lines = reports.report_lines(spark, str(root), sample_rule="folder")
    got = {r.sample: (r.h_type, r.o_type) for r in ty.antigen_lists(lines).collect()}
    assert got == {"a": ("H12,H7", "O111,O157"), "b": ("none", "none"), "c": ("H4", "none")}


def test_prediction_lists_keep_order_and_repeats(spark, scratch):
    root = Path(scratch) / "st"
    head = "sample\tprediction\tipaB\n"
    _write(root, "s1_shigatyper.tsv", head + "s1\tS. sonnei form II\t+\ns1\tS. flexneri 2a\t+\ns1\tS. sonnei form II\t-\n")
    _write(root, "s2_shigatyper.tsv", head)
    lines = reports.report_lines(spark, str(root), suffix="_shigatyper")
    got = {r.sample: r.predictions for r in ty.prediction_lists(lines).collect()}
    assert got == {"s1": "S. sonnei form II,S. flexneri 2a,S. sonnei form II", "s2": "none"}


def test_report_columns_by_exact_header(spark, scratch):
    root = Path(scratch) / "kl"
    _write(root, "k1_results.txt", "strain\tST\tvirulence_score\tYbST\nk1\tST258\t3\t12\n")
    _write(root, "k2_results.txt", "strain\tYbST\tvirulence_score\nk2\t5\t\n")
    _write(root, "k3_results.txt", "strain\tST\tvirulence_score\n")
    lines = reports.report_lines(spark, str(root), suffix="_results")
    got = {r.sample: (r.ST, r.virulence_score) for r in ty.report_columns(lines, ["ST", "virulence_score"]).collect()}
    assert got == {"k1": ("ST258", "3"), "k2": ("NA", "NA"), "k3": ("NA", "NA")}


def test_report_lines_numbering_and_comments(spark, scratch):
    root = Path(scratch) / "ln"
    _write(root, "s1.txt", "# made-up comment\nfirst\n\nthird")
    lines = reports.report_lines(spark, str(root))
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
        (1, "# made-up comment"), (2, "first"), (3, ""), (4, "third")]
    assert [r.line for r in reports.drop_comments(lines).orderBy("line_no").collect()] == ["first", "", "third"]


def test_kv_reports_aligned_and_tabbed(spark, scratch):
    root = Path(scratch) / "kv"
    _write(root, "quast/s1/report.txt", "Assembly                    s1\n# contigs (>= 0 bp)         40\n"
                                        "# contigs                   12\nTotal length                90000\n"
                                        "GC (%)                      51.20\nN50                         4000\n")
    _write(root, "fastqc_1/s1/fastqc_data.txt", "Filename\ts1_R1.fastq.gz\nTotal Sequences\t1500\n")
    rows = {(r.sample, r.report): r for r in reports.read_kv_reports(spark, str(root), sample_rule="folder").collect()}
    q = rows[("s1", "quast")]
    assert (q.contigs, q.total_length, q.gc_percent, q.n50, q.total_sequences) == ("12", "90000", "51.20", "4000", None)
    assert rows[("s1", "fastqc_1")].total_sequences == "1500"
