"""Connected components of a link table, found with a few joins a round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isolake.sinks.stores import drop_made, new_store_path, stored


class _Tables:
    """Tables written by one iteration; those that the result doesn't need are deleted."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = new_store_path(self.spark, name)
        out = stored(df, path)
        self.paths.append(path)
        return out

    def drop(self, keep: int = 0) -> None:
        """Delete all but the ``keep`` newest tables."""
        n = len(self.paths) - keep
        for path in self.paths[:n]:
            drop_made(self.spark, path)
        self.paths = self.paths[n:]


def _settle(tables: _Tables, hooks: DataFrame) -> DataFrame:
    """Follow chains node -> smaller node to their end; each jump halves every chain."""
    hooks = tables.keep(hooks, "component-hooks")
    while True:
        nxt = hooks.select(F.col("node").alias("root"), F.col("root").alias("further"))
        jumped = tables.keep(hooks.join(nxt, "root", "left").select("node", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "component-hooks")
        hooks = jumped.select("node", "root")
        if jumped.filter("moved").isEmpty():
            return hooks


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), of any type that has an order; the component
    is its smallest node. Links may repeat, point either way or join a node to itself; a link with a null end counts
    for neither.

    In each round every node hooks onto its smallest neighbour if that is smaller, chains of hooks
    are followed to their end, and links are rewritten onto the ends. The larger end of every
    link that is left stops being a node, so the rounds end; their number grows with the
    logarithm of a component's size. Rounds are tables in the shared store folder."""
    tables = _Tables(links.sparkSession)
    links = tables.keep(links.filter("a is not null and b is not null"), "component-input")  # read twice
    edges = tables.keep(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links")
    labels = tables.keep(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node")), "component-labels")
    while not edges.isEmpty():
        # b < a, so each a has a smaller neighbour
        root = _settle(tables, edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
        one, other = (root.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b"))
        moved = edges.join(one, "a", "left").join(other, "b", "left").select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
        edges = tables.keep(moved.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links")
        named = root.select(F.col("node").alias("component"), "root")
        labels = tables.keep(labels.join(named, "component", "left").select("node", F.coalesce("root", "component").alias("component")), "component-labels")
    newest = tables.paths.pop() if tables.paths[-1].split("/")[-2] == "component-labels" else None
    tables.drop()
    if newest:
        tables.paths.append(newest)
    return labels
