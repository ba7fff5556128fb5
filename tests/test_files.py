"""File sources and sinks: exact round trips through the written formats."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from isolake.operators import intake
from isolake.sinks import files as out
from isolake.sources import files as src
from isolake.sources import reports
from isolake.sources.tables import read_table


def test_summary_tsv_round_trip(spark, data_root, scratch):
    d = f"{data_root}/odd"
    s = read_table(spark, d, "run_summaries")
    run = s.select("run_name").first()[0]
    rows = s.filter(F.col("run_name") == run)
    header = {name: h for h, name in src.SUMMARY_COLUMNS}
    folder = f"{scratch}/runs/{run}"
    # written in reversed column order: columns are bound by header name on read
    cols = [c for _, c in src.SUMMARY_COLUMNS][::-1]
    rows.select(*[F.col(c).alias(header[c]) for c in cols]).coalesce(1).write.option("sep", "\t").option(
        "header", True).option("nullValue", None).csv(folder)
    back = src.read_summaries(spark, folder)
    assert back.select("run_name").distinct().collect()[0][0] == run
    key = [c for _, c in src.SUMMARY_COLUMNS if c not in ("beta_lactam_genes", "other_ar_genes")]
    got = sorted(tuple(r) for r in back.select(*key).fillna("").collect())
    want = sorted(tuple(r) for r in rows.select(*key).fillna("").collect())
    assert got == want


def test_summaries_of_different_layouts_bind_by_header(spark, data_root, scratch):
    d = f"{data_root}/odd"
    s = read_table(spark, d, "run_summaries")
    runs = [r[0] for r in s.select("run_name").distinct().orderBy("run_name").limit(2).collect()]
    header = {name: h for h, name in src.SUMMARY_COLUMNS}
    names = [c for _, c in src.SUMMARY_COLUMNS]
    # two pipeline versions: one writes the columns reversed, the other leaves one out
    layouts = {runs[0]: names[::-1], runs[1]: [c for c in names if c != "point_mutations"]}
    for run, cols in layouts.items():
        rows = s.filter(F.col("run_name") == run)
        (rows.select(*[F.col(c).alias(header[c]) for c in cols]).coalesce(1).write.option("sep", "\t")
         .option("header", True).option("nullValue", None).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/runs/{run}"))
    back = src.read_summaries(spark, f"{scratch}/runs")
    key = [c for c in names if c not in ("beta_lactam_genes", "other_ar_genes")]
    got = sorted(tuple(r) for r in back.select("run_name", *key).fillna("").collect())
    want = s.filter(F.col("run_name").isin(runs)).withColumn(
        "point_mutations", F.when(F.col("run_name") == runs[1], F.lit(None)).otherwise(F.col("point_mutations")))
    assert got == sorted(tuple(r) for r in want.select("run_name", *key).fillna("").collect())


def test_fasta_and_gff_round_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    contigs = read_table(spark, d, "contigs").dropDuplicates(["sample", "contig_id"])
    folder = Path(scratch) / "asm"
    folder.mkdir()
    for sample, group in contigs.toPandas().groupby("sample"):
        with open(folder / f"{sample}.contigs.fa", "w") as fh:
            for _, r in group.iterrows():
                fh.write(f">{r.contig_id} assembled\n")
                for i in range(0, len(r.seq), 60):
                    fh.write(r.seq[i:i + 60] + "\n")
    back = src.read_fasta(spark, str(folder))
    assert sorted(back.collect()) == sorted(contigs.select("sample", "contig_id", "seq").collect())

    feats = read_table(spark, d, "gene_features")
    gdir = Path(scratch) / "gff"
    gdir.mkdir()
    for sample, group in feats.toPandas().groupby("sample"):
        with open(gdir / f"{sample}.gff", "w") as fh:
            fh.write("##gff-version 3\n")
            for _, r in group.iterrows():
                attrs = [f"ID={r.locus_tag}"] + ([f"gene={r.gene}"] if r.gene is not None else []) + \
                        [f"product={r['product']}", f"locus_tag={r.locus_tag}"]
                fh.write("\t".join([r.seqid, r.source, r.feature_type, str(r.start), str(r.end), ".", r.strand, "0",
                                    ";".join(attrs)]) + "\n")
    g = src.read_gff(spark, str(gdir))
    cols = ["sample", "seqid", "source", "feature_type", "start", "end", "strand", "gene", "product", "locus_tag"]
    assert sorted(g.select(*cols).collect()) == sorted(feats.select(*cols).collect())


def test_kv_reports(spark, scratch):
    folder = Path(scratch) / "kv"
    folder.mkdir()
    (folder / "s1.report.txt").write_text("Assembly\ts1\n# contigs\t12\nN50\t4000\nTotal length\t90000\nGC (%)\t51.2\n")
    (folder / "s2.report.txt").write_text("Filename\tx\nTotal Sequences\t1500\nEstimated coverage: 31.5\n")
    rows = {r.sample: r for r in reports.read_kv_reports(spark, str(folder)).collect()}
    assert (rows["s1"].contigs, rows["s1"].n50, rows["s1"].total_length, rows["s1"].gc_percent) == ("12", "4000", "90000", "51.2")
    assert rows["s1"].total_sequences is None
    assert (rows["s2"].total_sequences, rows["s2"].estimated_coverage) == ("1500", "31.5")


def test_small_files_are_as_spark_names_and_fills_them(spark, scratch, monkeypatch):
    names = ["a", "ä b", "x=1/2", "50%", "q\"'?*[]{}^:#\\", "tab\there", "", None]  # made-up ids
    rows = spark.createDataFrame([(n, f"s{i}", g, f"é {g}") for i, n in enumerate(names) for g in ("g2", "g1")], "run_name string, wgs_id string, gene_symbol string, product_name string")
    found = []
    for name in ("tasks", "spark", "tasks"):  # the second time over the first
        out.write_gene_reports(rows, f"{scratch}/{name}")
        found.append({str(f.parent.relative_to(f"{scratch}/{name}")): f.read_text() for f in Path(scratch, name).glob("*/*/part-*")})
        assert Path(scratch, name, "_SUCCESS").exists()
        monkeypatch.setattr(out, "_local_folder", lambda *_: None) if name == "tasks" else monkeypatch.undo()
    assert found[0] == found[1] == found[2]
    assert len(found[0]) == len(names)
    assert found[0]["run_name=a/wgs_id=s0"] == "Gene_symbol\tproduct_name\ng1\té g1\ng2\té g2\n"


def test_reports_on_disk_start_no_process_for_each_file(spark, scratch):
    rows = spark.range(3).selectExpr("'r' AS run_name", "concat('s', id) AS wgs_id", "'g' AS gene_symbol", "'p' AS product_name")
    out.write_gene_reports(rows, f"{scratch}/reports")
    # Spark's writer, which starts some, leaves a checksum file beside each of its own
    assert len(list(Path(scratch).glob("reports/*/*/part-*"))) == 3
    assert not list(Path(scratch).glob("reports/*/*/.*"))


def _tsv_files(folder):
    return sorted(p for p in Path(folder).rglob("part-*") if not p.name.endswith(".crc"))


def test_jobs_write_their_outputs(spark, data_root, scratch):
    from isolake.plans import jobs

    d = f"{data_root}/odd"
    m = jobs.assembly_manifest(spark, d, out_dir=f"{scratch}/asm")
    back = spark.read.option("sep", "\t").option("header", True).csv(f"{scratch}/asm/folders")
    assert sorted(back.select("folder", "run_name", "wgs_id").collect()) == sorted(m.collect())
    for f in _tsv_files(f"{scratch}/asm/folders"):
        rows = [tuple(ln.split("\t")) for ln in f.read_text().splitlines()[1:]]
        assert rows == sorted(rows)

    sheet = jobs.read_file_intake(spark, d, out_dir=f"{scratch}/intake")
    got_q = []
    for f in _tsv_files(f"{scratch}/intake/quarantine"):
        lines = f.read_text().splitlines()
        assert lines[0] == "path\tlength"
        run = f.parent.name.split("=", 1)[1]
        got_q += [(run, ln.split("\t")[0], int(ln.split("\t")[1])) for ln in lines[1:]]
    want_q = intake.undersized_read_files(read_table(spark, d, "read_files"))
    assert sorted(got_q) == sorted((r.run_name, r.path, r.length) for r in want_q.collect())
    sheets = spark.read.option("sep", "\t").option("header", True).csv(f"{scratch}/intake/sheets")
    assert sorted(sheets.select("run_name", "sample", "fastq_1", "fastq_2").collect()) == sorted(sheet.collect())

    meta = jobs.submission_metadata(spark, d, out_dir=f"{scratch}/sub", year=2025)
    written = spark.read.option("sep", "\t").option("header", True).csv(f"{scratch}/sub/metadata")
    assert written.count() == meta.count()
    assert {"filename3", "filename4", "assembly", "fasta_file", "library_ID"} <= set(written.columns)
    attrs = spark.read.option("sep", "\t").option("header", True).csv(f"{scratch}/sub/attributes")
    assert "*sample_name" in attrs.columns
    assert {r[0] for r in attrs.select("`*sample_name`").collect()} <= {r.sample_name for r in meta.collect()}

    dist = jobs.snp_distance_matrix(spark, d, out_dir=f"{scratch}/snp")
    mat = spark.read.json(f"{scratch}/snp/matrix").collect()
    pairs = {(r.cluster, r.sample_a, r.sample_b): r.snps for r in dist.collect()}
    for row in mat:
        # JSON schema inference reads the maps as one struct over all samples: drop the
        # fields of samples from other clusters
        row_map = {k: v for k, v in row.snps.asDict().items() if v is not None}
        assert row_map[row.sample] == 0
        for other, v in row_map.items():
            if other != row.sample:
                key = (row.cluster, min(row.sample, other), max(row.sample, other))
                assert pairs[key] == v


def test_genome_size_table_round_trip(spark, data_root, scratch):
    sizes = read_table(spark, f"{data_root}/odd", "genome_sizes")
    lines = ["Organism_ID\tncbi_median_genome_size\tncbi_GC_%"]
    lines += [f"{r.organism}\t{r.median_genome_size}\t{'' if r.median_gc_percent is None else r.median_gc_percent}"
              for r in sizes.collect()]
    lines.append("Made-up organism\tunknown\tNA")  # sizes that are not numbers read as NULL
    Path(f"{scratch}/genome_size.txt").write_text("\n".join(lines) + "\n")
    back = src.read_genome_size_table(spark, f"{scratch}/genome_size.txt")
    want = {(r.organism, r.median_genome_size, r.median_gc_percent) for r in sizes.collect()}
    want.add(("Made-up organism", None, None))
    assert {tuple(r) for r in back.collect()} == want


def test_sample_report_html_holds_each_passed_sample_gene_table(spark, data_root):
    import html
    import re

    from isolake.plans import jobs

    d = f"{data_root}/odd"
    docs = {(r.run_name, r.wgs_id): r.html for r in jobs.sample_report_html(spark, d, report_date="2025-01-31").collect()}
    rep = {}
    for r in jobs.gene_report(spark, d).collect():
        rep.setdefault((r.run_name, r.wgs_id), []).append((r.gene_symbol, r.product_name))
    assert set(docs) == set(rep)
    for key, doc in docs.items():
        assert "<dd>2025-01-31</dd>" in doc and f"<dt>Sample</dt><dd>{html.escape(key[1], quote=True)}</dd>" in doc
        assert not re.search("<dd>(NA|N/A|nan|)</dd>", doc)
        cells = re.findall(r"<tr><td>(.*?)</td><td>(.*?)</td></tr>", doc)
        assert [(html.unescape(a), html.unescape(b)) for a, b in cells] == sorted(rep[key]), key
        assert doc.endswith("</footer>\n</article>")


def test_gff_attribute_values_are_decoded(spark, scratch):
    # made-up annotation lines: escaped separators, a literal '+', a bare '%' and an undefined source
    lines = [
        "##gff-version 3",
        "ctg1\tann\tCDS\t1\t90\t.\t+\t0\tID=x1;locus_tag=x1;gene=abc;product=efflux pump%2C subunit A%3B putative",
        "ctg1\t.\tCDS\t100\t190\t.\t-\t0\tID=x2;locus_tag=x2;product=50% identity C+ rich",
    ]
    Path(f"{scratch}/s1.gff").write_text("\n".join(lines) + "\n")
    got = [tuple(r) for r in src.read_gff(spark, f"{scratch}/s1.gff").orderBy("start").collect()]
    assert got == [
        ("s1", "ctg1", "ann", "CDS", 1, 90, "+", "abc", "efflux pump, subunit A; putative", "x1"),
        ("s1", "ctg1", None, "CDS", 100, 190, "-", None, "50% identity C+ rich", "x2"),
    ]


def test_fasta_with_windows_line_endings(spark, scratch):
    Path(f"{scratch}/s2.fa").write_bytes(b">c1 len=8\r\nACGT\r\nacgt\r\n>c2\r\nNNAC\r\n")
    got = sorted(tuple(r) for r in src.read_fasta(spark, f"{scratch}/s2.fa").collect())
    assert got == [("s2", "c1", "ACGTacgt"), ("s2", "c2", "NNAC")]
