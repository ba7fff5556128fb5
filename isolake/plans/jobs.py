"""Named jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the tables (one Parquet dataset
per table, ``<folder>/<table>.parquet``) and returns a DataFrame. Jobs whose work
includes files for people or downstream tools (gene reports, sample sheets,
submission files, manifests, matrices) and jobs that keep a stored table (upsert,
append, replace) write under ``out_dir`` (by default a fresh folder below the
session's shared store folder) and return the table they wrote, so the files and the
returned rows come from one computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isolake.functions.ids import wgs_id
from isolake.operators import assembly, cleaning, genes, genome, intake, kmers, matching, outbreaks, pangenome, qc, reads, refs, report
from isolake.operators import snp, submission, summaries, summary, surveillance, taxa, typing
from isolake.sinks import files as out_files
from isolake.sinks import stores
from isolake.sources.tables import read_optional, read_table, require_nonempty
from isolake.streaming import reports as arriving


#: Tables that a lab may not have, with the columns the jobs read.
OPTIONAL = {
    "sample_manifest": "hai_wgs_id string, specimen_key string, source_site string, submitter string, sheet_name string, loaded_at timestamp_ntz",
    "genome_sizes": "organism string, median_genome_size long",
    "seq_reads": "sample string, run_name string, mate int, idx long, read_name string, seq string, qual string",
    "contigs": "sample string, contig_id string, seq string",
    "gene_hits": "sample string, contig_id string, start long, stop long, strand string, gene_symbol string, sequence_name string, element_type string, class_name string, method string, coverage_pct double, identity_pct double, closest_name string",
    "ref_hits": "sample string, tool string, reference string, distance double, p_value double, shared_hashes string, ani double, matched_frags long, total_frags long",
    "taxa_reports": "sample string, line_no int, percent string, clade_reads long, direct_reads long, rank_code string, name string",
}


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    """A table of the folder. Without an optional one, or one of its columns, jobs go on with their defaults."""
    return read_optional(spark, d, name, OPTIONAL[name]) if name in OPTIONAL else read_table(spark, d, name)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else stores.new_store_path(spark, name)


# --- QC table and summaries -------------------------------------------------------

def run_qc_table(spark: SparkSession, d: str) -> DataFrame:
    """The QC table of every run with specimen keys and carbapenemase flags."""
    return qc.run_qc_table(_t(spark, d, "run_summaries"), _t(spark, d, "gene_catalog"), _t(spark, d, "sample_manifest"))


def canonical_sample_ids(spark, d):
    return summaries.canonical_ids(_t(spark, d, "run_summaries"))


def archived_sample_ids(spark, d):
    return summaries.archived_ids(_t(spark, d, "run_summaries"))


def carbapenemase_flags(spark, d):
    return summaries.carbapenemase_flags(_t(spark, d, "run_summaries"))


def coverage_status(spark, d):
    return summaries.coverage_status(_t(spark, d, "run_summaries"))


def sample_gene_rows(spark, d):
    return summaries.sample_gene_rows(_t(spark, d, "run_summaries"))


def sequence_type_labels(spark, d):
    return summaries.sequence_type_labels(_t(spark, d, "run_summaries"))


def instrument_models(spark, d):
    from isolake.functions.runs import instrument_field, instrument_model
    runs = _t(spark, d, "run_summaries").select("run_name").distinct()
    return runs.select("run_name", instrument_field("run_name").alias("instrument_field"),
                       instrument_model("run_name").alias("instrument_model"))


def project_accessions(spark, d):
    from isolake.functions.rules import bioproject
    sp = _t(spark, d, "run_summaries").select("species").distinct()
    return sp.select("species", bioproject("species").alias("bioproject_accession"))


# --- genes --------------------------------------------------------------------------

def gene_report(spark, d, out_dir=None):
    """Gene report rows of every passed sample; writes one tab-separated report per run
    and sample (``reports/run_name=…/wgs_id=…``), ordered by gene symbol."""
    o = _out(spark, out_dir, "gene_report")
    rep = stores.stored(genes.gene_report(_t(spark, d, "run_summaries"), _t(spark, d, "gene_catalog")), f"{o}/table")
    out_files.write_gene_reports(rep, f"{o}/reports")
    return rep


def catalog_family_flags(spark, d):
    return genes.catalog_family_flags(_t(spark, d, "run_summaries"), _t(spark, d, "gene_catalog"))


def uncatalogued_symbols(spark, d):
    rows = summaries.sample_gene_rows(_t(spark, d, "run_summaries"))
    return genes.uncatalogued_symbols(rows, _t(spark, d, "gene_catalog"))


def hit_catalog_annotation(spark, d):
    return genes.hit_catalog_annotation(_t(spark, d, "gene_hits"), _t(spark, d, "gene_catalog"))


def gene_lists(spark, d):
    return genes.gene_lists(_t(spark, d, "gene_hits"))


def gene_prevalence_by_species(spark, d):
    s = _t(spark, d, "run_summaries")
    samples = surveillance.passed_latest_samples(s, ["species"]).select("run_name", "id", "wgs_id", "species")
    return genes.gene_prevalence(samples, summaries.sample_gene_rows(s))


def sample_report_html(spark, d, report_date=None):
    s = _t(spark, d, "run_summaries")
    rep = genes.gene_report(s, _t(spark, d, "gene_catalog"))
    date = F.current_date() if report_date is None else F.lit(report_date)
    return report.sample_report_html(rep, s, _t(spark, d, "sample_manifest"), date)


# --- submission ---------------------------------------------------------------------

def submission_metadata(spark, d, out_dir=None, year=None):
    """Repository metadata rows; writes the metadata and attribute file of every run
    (``metadata/run_name=…``, ``attributes/run_name=…``)."""
    o = _out(spark, out_dir, "submission")
    s = _t(spark, d, "run_summaries")
    meta = stores.stored(submission.submission_metadata(s, _t(spark, d, "read_files")), f"{o}/table")
    y = F.year(F.current_date()) if year is None else F.lit(int(year))
    attrs = submission.submission_attributes(s, _t(spark, d, "sample_manifest"), y)
    # attribute rows only for samples that made it into the metadata file
    attrs = attrs.join(meta.select("run_name", F.col("sample_name")), ["run_name", "sample_name"], "left_semi")
    out_files.write_submission(meta, attrs, o)
    return meta


def submission_rejects(spark, d):
    return submission.submission_rejects(_t(spark, d, "run_summaries"), _t(spark, d, "read_files"))


def submission_attributes(spark, d, year=None):
    y = F.year(F.current_date()) if year is None else F.lit(int(year))
    return submission.submission_attributes(_t(spark, d, "run_summaries"), _t(spark, d, "sample_manifest"), y)


def read_transfer_manifest(spark, d):
    return submission.read_transfer_manifest(
        _t(spark, d, "run_summaries"), _t(spark, d, "read_files"), _t(spark, d, "sample_manifest")
    )


def assembly_manifest(spark, d, out_dir=None):
    """Passed samples by genus_species folder; writes the manifest partitioned by folder
    (``folders/folder=…``)."""
    o = _out(spark, out_dir, "assembly_manifest")
    m = stores.stored(submission.assembly_manifest(_t(spark, d, "run_summaries")), f"{o}/table")
    out_files.write_assembly_manifest(m, f"{o}/folders")
    return m


def submission_file_list(spark, d):
    return submission.submission_file_list(_t(spark, d, "read_files"))


# --- read files ---------------------------------------------------------------------

def read_file_intake(spark, d, out_dir=None):
    """The intake of landed read files: fails when there is none, writes the quarantine
    log of undersized files with their sizes (``quarantine/run_name=…``) and the sample
    sheet of each run sorted by sample (``sheets/run_name=…``); returns the sheet rows."""
    o = _out(spark, out_dir, "read_intake")
    files = _t(spark, d, "read_files")
    require_nonempty(intake.classify_read_files(files), "no read file found")
    out_files.write_quarantine(intake.undersized_read_files(files), f"{o}/quarantine")
    sheet = stores.stored(intake.paired_read_files(files), f"{o}/table")
    out_files.write_sample_sheets(sheet, f"{o}/sheets")
    return sheet


def sample_sheet(spark, d, out_dir=None):
    """Distinct sample sheet rows; writes one sheet per run sorted by sample."""
    o = _out(spark, out_dir, "sample_sheet")
    sheet = stores.stored(intake.sample_sheet(_t(spark, d, "read_files")), f"{o}/table")
    out_files.write_sample_sheets(sheet, f"{o}/sheets")
    return sheet


def undersized_read_files(spark, d):
    return intake.undersized_read_files(_t(spark, d, "read_files"))


def unpaired_read_files(spark, d):
    return intake.unpaired_read_files(_t(spark, d, "read_files"))


def lost_specimens(spark, d):
    """Specimens missing from their run's read files, summary or specimen sheet; all of them when there is no sheet."""
    return intake.lost_specimens(*(_t(spark, d, n) for n in ("read_files", "run_summaries", "sample_manifest")))


def run_intake_summary(spark, d):
    return intake.run_intake_summary(_t(spark, d, "read_files"))


# --- reads, assemblies, annotation -----------------------------------------------------

def resolved_genome_length(spark, d):
    return genome.resolved_genome_length(_t(spark, d, "run_summaries"), _t(spark, d, "genome_sizes"))


def read_counts(spark, d):
    return reads.read_counts(_t(spark, d, "seq_reads"))


def read_metrics(spark, d):
    return reads.read_metrics(_t(spark, d, "seq_reads"), resolved_genome_length(spark, d))


def read_pair_filter(spark, d):
    return reads.read_pair_filter(_t(spark, d, "seq_reads"))


def cleaned_reads(spark, d, out_dir=None):
    """Reads ready for assembly: control-genome pairs dropped, adapters and poor ends cut away, both mates still long
    enough. Writes reads left without a usable mate (``single_reads``) and the pairs kept per sample (``pair_counts``)."""
    o = _out(spark, out_dir, "cleaned_reads")
    pairs = stores.stored(cleaning.clean_pairs(_t(spark, d, "raw_reads"), _t(spark, d, "screen_sequences")), f"{o}/pairs")
    cleaning.single_reads(pairs).write.parquet(f"{o}/single_reads")
    out_files.write_sorted_table(cleaning.pair_counts(pairs), f"{o}/pair_counts", "sample")
    return cleaning.kept_pairs(pairs)


def assembly_stats(spark, d):
    return assembly.assembly_stats(_t(spark, d, "contigs"))


def contig_records(spark, d):
    return assembly.contig_records(_t(spark, d, "contigs"))


def annotation_counts(spark, d):
    return assembly.annotation_counts(_t(spark, d, "gene_features"))


def gene_presence_absence(spark, d):
    return pangenome.gene_presence_absence(_t(spark, d, "gene_features"))


def core_genes(spark, d):
    return pangenome.core_genes(_t(spark, d, "gene_features"))


def pan_genome_summary(spark, d):
    return pangenome.pan_genome_summary(_t(spark, d, "gene_features"))


# --- references and classification -------------------------------------------------------

def nearest_reference(spark, d):
    return refs.nearest_reference(_t(spark, d, "ref_hits"))


def genus_group_flags(spark, d):
    return refs.genus_group_flags(_t(spark, d, "ref_hits"))


def top_ani_hit(spark, d):
    return refs.top_ani_hit(_t(spark, d, "ref_hits"))


def hit_reference_organism(spark, d):
    return refs.hit_reference_organism(_t(spark, d, "ref_hits"))


def organism_option_match(spark, d):
    return refs.organism_option_match(refs.nearest_reference(_t(spark, d, "ref_hits")))


def top_classified_species(spark, d):
    return taxa.top_classified_species(_t(spark, d, "taxa_reports"))


def contamination_top_share(spark, d):
    return taxa.contamination_top_share(_t(spark, d, "taxa_reports"))


def species_id_agreement(spark, d):
    latest = summaries.latest_per_specimen(qc.qc_store_rows(_t(spark, d, "run_summaries")))
    return taxa.species_id_agreement(latest, taxa.top_classified_species(_t(spark, d, "taxa_reports")))


def sample_metrics_summary(spark, d, out_dir=None):
    """The wide per-sample summary of every tool; fails when there are no reads,
    assemblies or annotations, and writes the table sorted by sample (``summary``)."""
    r, c, h, t, g = (_t(spark, d, n) for n in ("seq_reads", "contigs", "ref_hits", "taxa_reports", "gene_hits"))
    if r.isEmpty() and c.isEmpty() and g.isEmpty():
        raise ValueError("no reads, assemblies or annotations found")
    o = _out(spark, out_dir, "sample_summary")
    out_files.write_sorted_table(summary.sample_metrics_summary(r, c, h, t, g, resolved_genome_length(spark, d)),
                                 f"{o}/summary", "sample")
    return spark.read.parquet(f"{o}/summary")


# --- typing reports -------------------------------------------------------------------

def _report(spark, d, tool):
    """Lines of one tool's reports, all samples together."""
    return _t(spark, d, "tool_reports").filter(F.col("tool") == tool).select(F.col("tool").alias("file"), "sample", "line_no", "line")


def serotype_labels(spark, d):
    """Serotype of each reported sample; NA where the report has no line after its header."""
    result = F.when(F.col("line_no") > 1, F.col("line")).otherwise("")
    return typing.serotype_labels(_report(spark, d, "serotype").withColumn("line", result))


def antigen_lists(spark, d):
    return typing.antigen_lists(_report(spark, d, "antigen").filter("line_no > 1"))


def shigella_predictions(spark, d):
    return typing.shigella_predictions(_report(spark, d, "shigella"), _report(spark, d, "shigella_log"))


def klebsiella_scores(spark, d):
    """Virulence score and sequence type, wherever the tool's version puts their columns."""
    return typing.report_columns(_report(spark, d, "klebsiella"), ["virulence_score", "ST"]).withColumnRenamed("ST", "sequence_type")


def typing_summary(spark, d, out_dir=None):
    """One row of typing results per sample from all tools' reports; writes the serotype and the Klebsiella reports as one
    file each (``serotype/reports.tsv``, ``klebsiella/reports.tsv``)."""
    o = _out(spark, out_dir, "typing")
    reports = _t(spark, d, "tool_reports")
    for tool in ("serotype", "klebsiella"):
        out_files.write_merged_reports(reports.filter(F.col("tool") == tool), f"{o}/{tool}")
    return typing.typing_summary(reports)


def typing_worklist(spark, d):
    """Which samples go to which typing tool, and whether it gets their reads or their assembly."""
    return typing.typing_worklist(genus_group_flags(spark, d), _t(spark, d, "seq_reads"), _t(spark, d, "contigs"))


def tool_metrics_stream(spark, d, store=None):
    """The tools' metrics of each sample, taken as a stream into the table at ``store`` (by default a new one)."""
    path = _out(spark, store, "tool_metrics")
    source = f"{d.rstrip('/')}/tool_reports.parque[t]"  # as a pattern it may be a single file, too
    arriving.assemble_tool_metrics(spark, source, path, f"{path}/checkpoint", _t(spark, d, "tool_reports").schema)
    return arriving.current_metrics(spark, path)


# --- k-mers, SNPs ---------------------------------------------------------------------

def kmer_sketch(spark, d):
    return kmers.kmer_sketch(_t(spark, d, "seq_reads"))


def sketch_genome_size(spark, d):
    return kmers.sketch_genome_size(_t(spark, d, "seq_reads"))


def sketch_distance(spark, d):
    r = _t(spark, d, "seq_reads")
    return kmers.sketch_distance(r.select("sample"), kmers.kmer_sketch(r, s=kmers.SKETCH_SIZE))


def nearest_assemblies(spark, d):
    """The assembled genomes nearest to each sample's reads, to identify isolates and find swapped samples."""
    return matching.nearest_assemblies(_t(spark, d, "seq_reads"), _t(spark, d, "contigs"))


def variable_sites(spark, d):
    return snp.variable_sites(_t(spark, d, "core_alignment"))


def snp_distance_matrix(spark, d, out_dir=None):
    """Pairwise SNP distances per cluster; writes the wide matrix of every cluster as a
    side output (``matrix/cluster=…``)."""
    o = _out(spark, out_dir, "snp_distances")
    dist = stores.stored(snp.snp_distance_matrix(_t(spark, d, "core_alignment")), f"{o}/table")
    out_files.write_matrix(snp.distance_matrix_rows(dist, _t(spark, d, "core_alignment").select("cluster", "sample")), f"{o}/matrix")
    return dist


def snp_clusters(spark, d):
    patterns = stores.cut_lineage(snp.variable_patterns(_t(spark, d, "core_alignment")), "snp-patterns")
    return snp.snp_clusters(snp.close_pairs(patterns), samples=patterns.select("cluster", F.explode("samples").alias("sample")))


def outbreak_groups(spark, d, out_dir=None):
    """Groups of closely related isolates within each outbreak request, with their spread over facilities, sites
    and time; writes the line list of every request's groups (``line_list/request=…``)."""
    o = _out(spark, out_dir, "outbreaks")
    members, widest = outbreaks.group_members(_t(spark, d, "request_alignment").withColumnRenamed("request", "cluster"))
    lines = stores.stored(outbreaks.line_list(members, _t(spark, d, "sample_manifest"), _t(spark, d, "run_summaries")), f"{o}/table")
    out_files.write_line_lists(lines.withColumnRenamed("cluster", "request"), f"{o}/line_list")
    return outbreaks.outbreak_groups(lines, widest).withColumnRenamed("cluster", "request")


# --- surveillance ---------------------------------------------------------------------

def run_qc_rollup(spark, d):
    return surveillance.run_qc_rollup(_t(spark, d, "run_summaries"))


def carbapenemase_by_species_month(spark, d):
    return surveillance.carbapenemase_by_species_month(_t(spark, d, "run_summaries"), _t(spark, d, "gene_catalog"))


def qc_failure_reasons(spark, d):
    return surveillance.qc_failure_reasons(_t(spark, d, "run_summaries"))


def facility_detections(spark, d):
    """Which carbapenemase families each submitting facility has had, since when, and in how many isolates."""
    return surveillance.facility_detections(*(_t(spark, d, n) for n in ("run_summaries", "gene_catalog", "sample_manifest")))


def archived_qc_table(spark, d):
    """The QC table in the lab's archived layout, with eight carbapenemase families."""
    return surveillance.archived_qc_table(_t(spark, d, "run_summaries"), _t(spark, d, "gene_catalog"))


def sequence_type_counts(spark, d):
    return surveillance.sequence_type_counts(_t(spark, d, "run_summaries"))


def approx_distinct_samples(spark, d):
    return surveillance.approx_distinct_samples(_t(spark, d, "run_summaries"))


def coverage_quantiles_by_species(spark, d):
    return surveillance.coverage_quantiles_by_species(_t(spark, d, "run_summaries"))


def resequenced_samples(spark, d):
    return surveillance.resequenced_samples(_t(spark, d, "run_summaries"))


def late_summary_rows(spark, d):
    return surveillance.late_summary_rows(_t(spark, d, "run_summaries"))


def run_pass_counts(spark, d):
    return surveillance.run_pass_counts(_t(spark, d, "run_summaries"))


def manifest_audit(spark, d):
    return surveillance.manifest_audit(_t(spark, d, "sample_manifest"), _t(spark, d, "run_summaries"))


# --- stored tables ----------------------------------------------------------------------

def qc_store_upsert(spark, d, store=None):
    """Apply the landed summary rows as one load to the QC store at ``store`` (by default a new one), then
    return its current rows."""
    path = _out(spark, store, "qc_store")
    stores.upsert_qc_store(spark, path, qc.qc_store_rows(_t(spark, d, "run_summaries")))
    return stores.read_version(spark, path)


def results_append(spark, d, analysis_date=None, store=None):
    """Append every run's distinct QC rows to the results table at ``store`` (by default a new one); runs
    it already holds are refused. Returns the table."""
    path = _out(spark, store, "results")
    date = F.current_date() if analysis_date is None else F.lit(analysis_date).cast("date")
    rows = _t(spark, d, "run_summaries").distinct().select(
        wgs_id("id").alias("wgs_id"), "run_name", "id", "auto_qc_outcome", "species", date.alias("analysis_date")
    )
    stores.append_runs(spark, path, rows)
    return stores.read_runs(spark, path)


def manifest_replace(spark, d, store=None):
    """Replace the specimen manifest at ``store`` (by default a new one) by the sheet written last."""
    path = _out(spark, store, "manifest")
    stores.replace_table(surveillance.last_written_sheet(_t(spark, d, "sample_manifest")), path)
    return stores.read_replaced(spark, path)
