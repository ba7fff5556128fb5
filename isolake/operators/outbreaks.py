"""Outbreak investigations: groups of closely related isolates and how far each has spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isolake.functions import genes as G
from isolake.functions.ids import wgs_id
from isolake.functions.runs import run_date
from isolake.operators import snp
from isolake.sinks.stores import cut_lineage


def group_members(alignment: DataFrame, max_snps: int = snp.MAX_SNPS) -> tuple[DataFrame, DataFrame]:
    """The groups of two or more samples of ``alignment`` (cluster, sample, aligned): their members (cluster, sample,
    group_id, group_size), and each group's widest_snps."""
    patterns = cut_lineage(snp.variable_patterns(alignment), "snp-patterns")
    samples = patterns.select("cluster", F.explode("samples").alias("sample"))
    groups = snp.snp_clusters(snp.close_pairs(patterns, max_snps), max_snps, samples)
    members = cut_lineage(groups.filter("group_size > 1"), "outbreak-members")
    return members, snp.widest_distances(patterns, members)


def line_list(members: DataFrame, manifest: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each member with what is known about the isolate: its submitters and sites, its first and last run date and
    whether a run found a carbapenemase gene."""
    sheet = manifest.groupBy(F.col("hai_wgs_id").alias("sample")).agg(
        F.array_sort(F.collect_set("submitter")).alias("submitters"), F.array_sort(F.collect_set("source_site")).alias("sites"))
    genes = G.list_or_sentinel("beta_lactam_genes")
    found = G.prefix_flag(genes, G.PREFIX_FAMILIES[0])
    for family in G.PREFIX_FAMILIES[1:]:
        found = found | G.prefix_flag(genes, family)
    runs = summaries.groupBy(wgs_id("id").alias("sample")).agg(
        F.min(run_date("run_name")).alias("first_run"), F.max(run_date("run_name")).alias("last_run"), F.bool_or(found).alias("carbapenemase"))
    return members.join(sheet, "sample", "left").join(runs, "sample", "left").select(
        "cluster", "group_id", "sample", "submitters", "sites", "first_run", "last_run", F.coalesce("carbapenemase", F.lit(False)).alias("carbapenemase"))


def outbreak_groups(lines: DataFrame, widest: DataFrame) -> DataFrame:
    """A row per group of a line list: its size and width, and its spread over submitters, sites and time."""
    distinct = lambda c: F.size(F.array_distinct(F.flatten(F.collect_list(c)))).cast("long")
    groups = lines.groupBy("cluster", "group_id").agg(
        F.count(F.lit(1)).alias("n_samples"), distinct("submitters").alias("n_submitters"), distinct("sites").alias("n_sites"),
        F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"), F.count_if("carbapenemase").alias("n_carbapenemase"))
    return groups.join(widest, ["cluster", "group_id"]).select(
        "cluster", "group_id", "n_samples", "widest_snps", "n_submitters", "n_sites", "first_run", "last_run", "n_carbapenemase")
