"""Cross-run surveillance reports over the run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isolake.functions import genes as G
from isolake.functions.ids import archived_sample_id, is_control, wgs_id
from isolake.functions.runs import run_date, run_month, run_year
from isolake.functions.text import na_null, to_bigint, to_double
from isolake.operators.genes import gene_report, oxa_flags
from isolake.operators.summaries import coverage_status, latest_per_specimen, newest_per_run_id

# Rank accuracy of approximate quantiles: 1 / accuracy of the rows (0.01%).
QUANTILE_ACCURACY = 10_000


# Columns that choose a specimen's newest row and its outcome.
LATEST_KEYS = ["id", "run_name", "landed_at", "auto_qc_outcome"]


def latest_samples(summaries: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per non-control wgs_id its newest summary row.

    ``cols`` names the summary columns the caller needs; only those (with the ordering
    keys) are scanned and carried through the shuffle on wgs_id, since the newest row
    travels as one struct whose fields the optimizer cannot prune."""
    if cols is not None:
        summaries = summaries.select(*LATEST_KEYS, *[c for c in cols if c not in LATEST_KEYS])
    rows = summaries.distinct().withColumn("wgs_id", wgs_id("id")).filter(~is_control("wgs_id"))
    return latest_per_specimen(rows)


def passed_latest_samples(summaries: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Surveillance sample set: per non-control wgs_id its newest row, kept when PASS."""
    return latest_samples(summaries, cols).filter(F.col("auto_qc_outcome") == "PASS")


UNSPECIFIED_REASON = "unspecified"


def qc_failure_reasons(summaries: DataFrame) -> DataFrame:
    """Why isolates fail QC: every failure reason of each failed specimen (its newest
    row FAIL, controls excluded) counted once per specimen and species, beside the
    species' failed total. A reason field may list several reasons split by ',' or
    ';'; a failed row without any reason counts as 'unspecified'."""
    s = latest_samples(summaries, ["species", "auto_qc_failure_reason"]).filter(F.col("auto_qc_outcome") == "FAIL")
    items = F.filter(F.transform(F.split(F.coalesce(na_null("auto_qc_failure_reason"), F.lit("")), "[,;]"),
                                 lambda x: F.trim(x)), lambda x: x != "")
    reasons = F.when(F.size(items) > 0, items).otherwise(F.array(F.lit(UNSPECIFIED_REASON)))
    per = s.select("species", "wgs_id", F.explode(reasons).alias("reason")).distinct()
    counts = per.groupBy("species", "reason").agg(F.count(F.lit(1)).alias("n_samples"))
    totals = s.groupBy(F.col("species").alias("sp")).agg(F.count(F.lit(1)).alias("n_failed"))
    j = counts.join(totals, counts.species.eqNullSafe(totals.sp), "inner")
    return j.select("species", "reason", "n_samples", "n_failed",
                    (F.col("n_samples") / F.col("n_failed")).alias("share"))


def carbapenemase_by_species_month(summaries: DataFrame, catalog: DataFrame) -> DataFrame:
    samples = passed_latest_samples(summaries, ["species", "beta_lactam_genes"])
    bl = G.list_or_sentinel("beta_lactam_genes")
    oxa = oxa_flags(gene_report(summaries, catalog))
    s = samples.select(
        "run_name", "wgs_id", "species",
        *[G.prefix_flag(bl, f).alias(G.safe_name(f)) for f in G.PREFIX_FAMILIES],
    ).join(oxa, ["run_name", "wgs_id"], "left")
    fams = [G.safe_name(f) for f in G.CARB_FAMILIES]
    s = s.select(
        "species",
        run_month("run_name").alias("month"),
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in fams],
    )
    positive = F.lit(False)
    for f in fams:
        positive = positive | F.col(f)
    return s.groupBy("species", "month").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(positive).alias("n_positive"),
        F.count_if(F.col("blaKPC")).alias("n_kpc"),
        F.count_if(F.col("blaNDM")).alias("n_ndm"),
        F.count_if(F.col("blaVIM")).alias("n_vim"),
        F.count_if(F.col("blaIMP")).alias("n_imp"),
        F.count_if(F.col("blaOXA_48")).alias("n_oxa48"),
    )


def sequence_type_counts(summaries: DataFrame) -> DataFrame:
    s = passed_latest_samples(summaries, ["species", "mlst_scheme_1", "mlst_1"])
    st = na_null("mlst_1")
    st = F.when(st.isNull() | (st == "-"), F.lit("none")).otherwise(st)
    return s.select("species", "mlst_scheme_1", st.alias("st")).groupBy("species", "mlst_scheme_1", "st").agg(
        F.count(F.lit(1)).alias("n_samples")
    )


def approx_distinct_samples(summaries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct non-control specimens per (species, year)."""
    s = summaries.select("species", "run_name", wgs_id("id").alias("wgs_id")).filter(~is_control("wgs_id"))
    return s.groupBy("species", run_year("run_name").alias("year")).agg(
        F.approx_count_distinct("wgs_id", rsd).alias("est_samples")
    )


def coverage_quantiles_by_species(summaries: DataFrame) -> DataFrame:
    rows = summaries.distinct().select(
        "species",
        to_double("estimated_coverage").alias("cov"),
        to_double("genome_length").alias("len"),
    ).filter(F.col("cov").isNotNull() & F.col("len").isNotNull())
    q = F.percentile_approx("cov", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.groupBy("species").agg(
        F.count(F.lit(1)).alias("n_rows"),
        q.alias("q"),
        F.percentile_approx("len", 0.5, QUANTILE_ACCURACY).alias("len_p50"),
    ).select(
        "species",
        "n_rows",
        F.col("q")[0].alias("cov_p25"),
        F.col("q")[1].alias("cov_p50"),
        F.col("q")[2].alias("cov_p75"),
        "len_p50",
    )


def run_qc_rollup(summaries: DataFrame) -> DataFrame:
    """Counts and coverage by (run, species, outcome) with run and grand subtotals."""
    rows = summaries.distinct().select(
        "run_name", "species", "auto_qc_outcome", to_double("estimated_coverage").alias("coverage")
    )
    agg = rows.rollup("run_name", "species", "auto_qc_outcome").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("coverage").alias("mean_coverage"),
        F.percentile_approx("coverage", 0.5, QUANTILE_ACCURACY).alias("median_coverage"),
    )
    level = (
        F.when(F.col("gid") == 0, "outcome")
        .when(F.col("gid") == 1, "species")
        .when(F.col("gid") == 3, "run")
        .otherwise("all")
    )
    return agg.select(
        level.alias("level"), "run_name", "species", "auto_qc_outcome", "n_rows", "mean_coverage",
        F.col("median_coverage").cast("double").alias("median_coverage"),
    )


def resequenced_samples(summaries: DataFrame) -> DataFrame:
    rows = summaries.distinct().withColumn("wgs_id", wgs_id("id")).filter(~is_control("wgs_id"))
    g = rows.groupBy("wgs_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("run_name").alias("n_runs"),
        F.count_if(F.col("auto_qc_outcome") == "PASS").alias("n_pass"),
        F.count_distinct("run_name", "id").alias("n_keys"),
        F.array_join(F.array_sort(F.collect_set("run_name")), ",").alias("runs"),
    )
    return g.filter(F.col("n_keys") > 1).select("wgs_id", "n_rows", "n_runs", "n_pass", "runs")


def late_summary_rows(summaries: DataFrame, max_days: int = 7) -> DataFrame:
    rows = summaries.select("run_name", "id", "landed_at").distinct()
    start = run_date("run_name").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start, F.col("landed_at"))
    day = 86_400_000_000
    rows = rows.withColumn("us", micros)
    return rows.filter(F.col("us") > F.lit(max_days * day)).select(
        "run_name", "id", "landed_at", F.floor(F.col("us") / F.lit(day)).cast("int").alias("days_late")
    )


def run_pass_counts(summaries: DataFrame) -> DataFrame:
    rows = summaries.distinct()
    passed = F.col("auto_qc_outcome") == "PASS"
    return rows.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(passed).alias("n_pass"),
        F.count_distinct(F.when(passed, wgs_id("id"))).alias("n_pass_samples"),
    )


def manifest_audit(manifest: DataFrame, summaries: DataFrame) -> DataFrame:
    """Manifest ids that break specimen matching: repeated, without key, or unknown."""
    g = manifest.groupBy("hai_wgs_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("specimen_key").isNull()).alias("n_null"),
    )
    known = summaries.select(wgs_id("id").alias("k")).distinct()
    g = g.join(known, g.hai_wgs_id == known.k, "left")
    problem = (
        F.when(F.col("n_rows") > 1, "duplicate")
        .when(F.col("n_null") > 0, "null_key")
        .when(F.col("k").isNull(), "unmatched")
    )
    return g.select("hai_wgs_id", problem.alias("problem"), "n_rows").filter(F.col("problem").isNotNull())


def last_written_sheet(manifest: DataFrame) -> DataFrame:
    """Rows of the sheet written last (greatest loaded_at, ties greatest sheet_name)."""
    last = manifest.groupBy("sheet_name").agg(F.max("loaded_at").alias("t")).agg(
        F.max_by("sheet_name", F.struct("t", "sheet_name")).alias("sheet")
    )
    return manifest.join(last, manifest.sheet_name == last.sheet, "left_semi")


def isolate_families(summaries: DataFrame, catalog: DataFrame) -> DataFrame:
    """(run_name, id, family): the carbapenemase families (CARB_FAMILIES) among the beta-lactam genes of summary rows.
    A symbol that the catalogue lists as an allele of an OXA family belongs to that; any other goes by its prefix."""
    oxa = G.oxa_family("product_name")
    alleles = catalog.filter("allele is not null").select("allele", oxa.alias("oxa")).filter("oxa is not null").distinct()
    rows = summaries.select("run_name", "id", F.explode(F.array_distinct(G.symbols(G.list_or_sentinel("beta_lactam_genes")))).alias("symbol")).distinct()
    prefix = F.coalesce(*[F.when(F.col("symbol").startswith(f), F.lit(f)) for f in G.PREFIX_FAMILIES])
    found = rows.join(alleles, F.col("symbol") == F.col("allele"), "left").select("run_name", "id", F.coalesce("oxa", prefix).alias("family"))
    return found.filter("family is not null").distinct()


def facility_detections(summaries: DataFrame, catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """(submitter, family, n_isolates, first_run, first_isolate): the carbapenemase families that passed isolates of each
    submitting facility have had, and since when. Isolates without a submitter on their sheet count as 'missing'."""
    passed = summaries.filter((F.col("auto_qc_outcome") == "PASS") & ~is_control(wgs_id("id")))
    # an isolate is reduced to its first run before it meets its facilities
    isolates = isolate_families(passed, catalog).groupBy("family", wgs_id("id").alias("wgs_id")).agg(F.min(run_date("run_name")).alias("run"))
    sheet = manifest.filter("submitter is not null").select(F.col("hai_wgs_id").alias("wgs_id"), "submitter").distinct()
    of_facility = isolates.join(sheet, "wgs_id", "left").withColumn("submitter", F.coalesce("submitter", F.lit("missing")))
    first = F.min(F.when(F.col("run").isNotNull(), F.struct("run", "wgs_id")))
    return of_facility.groupBy("submitter", "family").agg(F.count(F.lit(1)).alias("n_isolates"), first.alias("first")).select(
        "submitter", "family", "n_isolates", F.col("first.run").alias("first_run"), F.col("first.wgs_id").alias("first_isolate"))


def archived_qc_table(summaries: DataFrame, catalog: DataFrame) -> DataFrame:
    """The QC table in the lab's archived layout: a row per summary row (run_name, id), the newest where they repeat, with
    coverage status, warning tag and a column for each of the eight carbapenemase families."""
    families = isolate_families(newest_per_run_id(summaries.select("run_name", "id", "landed_at", "beta_lactam_genes")), catalog)
    flags = families.groupBy("run_name", "id").agg(*[F.bool_or(F.col("family") == f).alias(f"family_{i}") for i, f in enumerate(G.CARB_FAMILIES)])
    columns = ["species", "genome_length", "gc_percent", "hypervirulence_genes", "mlst_1"]
    rows = newest_per_run_id(summaries.select("run_name", "id", "landed_at", *columns))
    both = rows.join(coverage_status(summaries), ["run_name", "id"]).join(flags, ["run_name", "id"], "left")
    return both.select(
        archived_sample_id("id").alias("sample_id"), "run_name", "id", na_null(F.trim("species")).alias("species"), F.col("status").alias("Status"), F.col("qc_tag").alias("QCtag"),
        "coverage", "contigs", to_bigint("genome_length").alias("length"), to_double("gc_percent").alias("gc_pct"),
        *[G.detected(F.coalesce(f"family_{i}", F.lit(False))).alias(f) for i, f in enumerate(G.CARB_FAMILIES)],
        F.coalesce(na_null("hypervirulence_genes"), F.lit("none")).alias("virulence_genes"), na_null("mlst_1").alias("mlst"))
