"""Nearest-reference reductions of sketch and whole-genome identity hits.

Top-1 choices are partial aggregates (min_by/max_by over a total order), so no
per-sample sort is needed; top-10 uses a ranked window that Spark limits per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isolake.functions.rules import GENUS_GROUPS, organism_option, reference_organism

MAX_DIST = 0.5
MAX_P = 0.0


def _qualifies(max_dist: float, max_p: float):
    return F.coalesce((F.col("distance") <= max_dist) & (F.col("p_value") <= max_p), F.lit(False))


def sketch_hits(ref_hits: DataFrame) -> DataFrame:
    return ref_hits.filter(F.col("tool") == "sketch").select("sample", "reference", "distance", "p_value")


def nearest_reference(ref_hits: DataFrame, max_dist: float = MAX_DIST, max_p: float = MAX_P) -> DataFrame:
    """Closest sketch hit per sample among qualifying hits, else among all its hits."""
    h = sketch_hits(ref_hits).withColumn("q", _qualifies(max_dist, max_p))
    order = F.struct(~F.col("q"), F.col("distance").isNull(), F.col("distance"), F.col("reference"))
    g = h.groupBy("sample").agg(
        F.min_by(F.struct("reference", "distance", "p_value"), order).alias("b"),
        F.max("q").alias("any_q"),
    )
    return g.select(
        "sample",
        F.col("b.reference").alias("mash_reference"),
        F.col("b.distance").alias("mash_distance"),
        F.col("b.p_value").alias("mash_p_value"),
        reference_organism("b.reference").alias("mash_organism"),
        (~F.col("any_q")).alias("fallback"),
    )


def nearest_hit_set(ref_hits: DataFrame, max_dist: float = MAX_DIST, max_p: float = MAX_P) -> DataFrame:
    """The hit set nearest_reference chooses from: qualifying hits, else all."""
    h = sketch_hits(ref_hits).withColumn("q", _qualifies(max_dist, max_p))
    anyq = h.groupBy("sample").agg(F.max("q").alias("any_q"))
    return h.join(anyq, "sample").filter(F.col("q") | ~F.col("any_q")).drop("q", "any_q")


def genus_group_flags(ref_hits: DataFrame, k: int = 10) -> DataFrame:
    """Whether a sample's ``k`` nearest references include each genus group."""
    h = nearest_hit_set(ref_hits)
    w = Window.partitionBy("sample").orderBy(F.col("distance").asc_nulls_last(), F.col("reference"))
    top = h.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= k)
    aggs = []
    for name, words in GENUS_GROUPS:
        cond = None
        for wd in words:
            c = F.col("reference").contains(wd)
            cond = c if cond is None else (cond | c)
        aggs.append(F.when(F.max(cond), F.lit("found")).otherwise(F.lit("not")).alias(name))
    return top.groupBy("sample").agg(*aggs)


def top_ani_hit(ref_hits: DataFrame) -> DataFrame:
    """Greatest identity per sample, ties by more matched fragments, then reference."""
    h = ref_hits.filter(F.col("tool") == "ani")
    order = F.struct(
        F.col("ani").isNull(), -F.col("ani"), F.col("matched_frags").isNull(), -F.col("matched_frags"), F.col("reference")
    )
    g = h.groupBy("sample").agg(F.min_by(F.struct("reference", "ani", "matched_frags", "total_frags"), order).alias("b"))
    pct = F.when(F.col("b.total_frags") != 0, F.try_divide(F.col("b.matched_frags") * 100.0, F.col("b.total_frags")))
    return g.select(
        "sample",
        F.col("b.reference").alias("ani_reference"),
        F.col("b.ani").cast("double").alias("ani_score"),
        pct.alias("ani_pct_aligned"),
    )


def hit_reference_organism(ref_hits: DataFrame) -> DataFrame:
    r = ref_hits.select("reference").distinct()
    return r.select("reference", reference_organism("reference").alias("organism"))


def organism_option_match(nearest: DataFrame) -> DataFrame:
    """Gene-search organism option for each sample's nearest-reference organism."""
    genus = F.split_part(F.col("mash_organism"), F.lit(" "), F.lit(1))
    species = F.split_part(F.col("mash_organism"), F.lit(" "), F.lit(2))
    n = nearest.select("sample", genus.alias("genus"), species.alias("species"))
    return n.select("sample", "genus", "species", organism_option("genus", "species").alias("organism_option"))
