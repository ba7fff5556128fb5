"""Named jobs over the tables ``documents``, ``pages`` and ``labels``: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isolake.llm import decontamination, language_model, mixing, packing, personal_data, quality_rules, similar_documents, token_files, toxicity, vector_codes, whitening
from isolake.llm.tokens import tokenizer_path
from isolake.sinks.stores import cut_lineage, new_store_path
from isolake.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold (0 to folds - 1) that a document's id falls in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document, with counts by kind and a digest of the first four kinds."""
    spans = personal_data.personal_data(F.col("text"))
    found = read_table(spark, tables_dir, "documents").select("doc_id", spans.alias("found"))
    base = personal_data.KINDS[:4]
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    digest = F.sha2(_listed(F.filter("found", lambda s: s["kind"].isin(*base))), 256)
    return found.select("doc_id", *counts[:4], digest.alias("base_sha256"), _listed(F.col("found")).alias("spans"), *counts[4:])


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated and shuffled so that small sources weigh more."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept: by fixed bounds on length and
    repetition, then by cutoffs set on the labelled documents of its language."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    measured = docs.select("doc_id", F.col("lang").alias("stratum"), quality_rules.measures(F.col("text")).alias("m"))
    # texts are measured once; all that follows reads their counts
    measured = cut_lineage(measured.select("doc_id", "stratum", "m.*"), "quality-measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cut = quality_rules.cutoffs(measured.filter(~failed).join(labels, "doc_id", "left")).withColumnRenamed("stratum", "of")
    cut = cut_lineage(cut, "quality-cutoffs")  # Spark then knows its size and sends it to the documents
    return measured.join(cut, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & quality_rules.passes({r: F.col(r) for r in quality_rules.RULES})).alias("kept"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of three folds out of four."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    labels = read_table(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a language model learned from six folds out of seven."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold(7) == 2
    return language_model.score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word sequences: their groups and how many others each is linked with."""
    groups = similar_documents.similar_documents(read_table(spark, tables_dir, "documents"), n=3, percent=90, links=True)
    return groups.withColumnRenamed("n_ngrams", "n_shingles")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens: where each piece lies."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024, end=0).drop("ids")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    path = new_store_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words lie in ten-word passages of benchmark items, and which items those are."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.benchmark_spans(docs, items, size=10)
    n_hit = decontamination.words_hit(F.col("spans"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code of eight half-bytes, its error and that of all vectors with its label."""
    found, books = vector_codes.encode_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    digest = sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    found = cut_lineage(found.select("row.vec_id", "row.label", code.alias("code"), "error"), "vector-codes")
    of_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight strongest directions of all, in standard deviations: a row for each direction."""
    found = cut_lineage(whitening.whiten(read_table(spark, tables_dir, "embeddings"), "embedding", components=8), "whitened-vectors")
    places = found.select(F.col("row.vec_id").alias("vec_id"), "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on"))
    return places.crossJoin(F.broadcast(whitening.identity_error(found))).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error")
