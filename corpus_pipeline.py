"""The corpus pipeline: from the ``documents`` table to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes it as Parquet in the shared
store folder and reads it back as the next stage's documents, so a lost executor never costs a finished stage.
All stages but the last return the columns of their documents. Extra columns pass through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isolake.llm import mixing, packing, personal_data, similar_documents, toxicity
from isolake.llm.tokens import tokenizer_path
from isolake.sinks.stores import cut_lineage
from isolake.sources.tables import read_table

#: Documents with this probability of being toxic or more are rejected.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, doesn't find toxic. Null and
    empty texts stay."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    empty = F.coalesce(F.length("text"), F.lit(0)) == 0
    return docs.filter(empty | (model.score(F.col("text")) < TOXIC))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences: the one with the
    smallest id. Documents without words or without an id stay, as do rows that repeat the id of one that stays."""
    groups = similar_documents.similar_documents(docs, n=5, percent=80)
    copies = cut_lineage(groups.filter("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with marks such as <EMAIL> in place of personal data. Null texts stay null."""
    masked = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024, one row for each piece of a document."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
