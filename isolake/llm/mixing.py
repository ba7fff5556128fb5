"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is its source's
target repetition rate. The number comes from inverting the distribution at a uniform value
hashed from the document's id and a seed, so a rerun or a retried task gives the same mixture.
The copies then get a place in one global random order.

A source's rate is its target weight times the corpus size (in characters) over the source's
size. Null sources form one source. Rows that repeat an id get the same count. Null and empty
texts weigh nothing and are repeated at their source's rate. A source of only such rows, or an
empty table, has nothing to weigh: its rows get rate 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.sinks.stores import cut_lineage


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """(source, rate, cdf): the mean number of copies of each source's documents and the
    distribution function of that Poisson law.

    ``weights`` gives each source's share of the mixture (a source it lacks gets 0); without
    it a source's share is its size to the power ``flatten``, which lifts small sources."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(flatten))
    else:
        share = F.lit(0.0)
        for source, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(share)
    sizes = cut_lineage(sizes.withColumn("share", share), "source-sizes")
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0.0)).alias("size"), F.coalesce(F.sum("share"), F.lit(0.0)).alias("share")).first()
    if total["size"] > 0 and total["share"] > 0:
        rate = F.when(F.col("size") > 0, F.col("share") / total["share"] * total["size"] / F.col("size")).otherwise(1.0)
    else:
        rate = F.lit(1.0)
    return cut_lineage(sizes.select("source", rate.alias("rate")).withColumn("cdf", poisson_cdf(F.col("rate"))), "source-rates")


def poisson_cdf(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where the rest is below rounding. A rate of 0 gives 1."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    first = F.struct(F.array(F.exp(-rate)).alias("cdf"), (-rate).alias("log_p"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate) - F.log(k)
        return F.struct(F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + F.exp(log_p))).alias("cdf"), log_p.alias("log_p"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), first, step)["cdf"]).otherwise(F.array(F.lit(1.0)))


def uniform(*keys: Column) -> Column:
    """A value in [0, 1) hashed from the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.7, seed: int = 17) -> DataFrame:
    """``docs`` (with doc_id, text and source) repeated and shuffled, with two more columns: copy
    (from 1) and place, the value in [0, 1) that orders the mixture. Columns of ``docs`` by these names
    are replaced.

    The rates are a written table of one row for each source, which Spark broadcasts if its
    size allows; otherwise adaptive execution splits the join of a hot source."""
    rates = repetition_rates(docs, weights, flatten).select("source", "cdf")
    # the documents' own columns stay apart in ``row``, whatever their names
    rows = docs.drop("copy", "place").select(F.struct("*").alias("row"))
    count = F.size(F.filter("cdf", lambda p: p <= uniform(F.col("row.doc_id"), F.lit(seed))))
    out = rows.join(rates, F.col("row.source").eqNullSafe(F.col("source"))).select("row", count.alias("count")).filter("count > 0")
    out = out.select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    out = out.select("row.*", "copy", uniform(F.col("row.doc_id"), F.col("copy"), F.lit(seed + 1)).alias("place"))
    return out.repartitionByRange("place").sortWithinPartitions("place")
