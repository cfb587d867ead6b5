"""Corpus jobs over the raw tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import words
from tidemark.llm.inner_products import top_inner_products
from tidemark.llm.language_codes import learn_languages
from tidemark.llm.link_trust import judge_urls
from tidemark.llm.near_copies import similar_texts
from tidemark.llm.nearest_lists import nearest_neighbours
from tidemark.llm.ranked_terms import best_documents
from tidemark.llm.repeated_passages import without_repeats
from tidemark.llm.sequence_packing import pack_documents
from tidemark.llm.source_mixing import mix_sources
from tidemark.llm.token_counts import with_token_counts
from tidemark.llm.toxicity import train_toxicity
from tidemark.llm.vectors import is_finite
from tidemark.llm.whitening import whiten
from tidemark.session import scratch_path
from tidemark.tables import read_table

TOXIC_FROM = 0.3  # score from which a document counts as toxic
TOKEN_LIMIT = 1024
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: str) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def scored_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted`` to documents, learning from labels outside the held-out quarter."""
    model = train_toxicity(documents, labels.where(~is_held_out("doc_id")))
    return model.score(documents).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return scored_toxicity(documents, read_table(spark, root, "labels")).select(
        "doc_id", F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted")


def largest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256."""
    table = read_table(spark, root, "embeddings").where(is_finite("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(table.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, k=5)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    table = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 words and more that stand anywhere else."""
    cleaned = without_repeats(read_table(spark, root, "documents").select("doc_id", "text"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share four fifths of their five-word n-grams."""
    return similar_texts(read_table(spark, root, "documents").select("doc_id", "text"), n=5, threshold=0.8)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by url rules and by the links between hosts."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of sources weighing 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, root, "documents"), F.size(words("text")))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted through a cache that starts empty."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    documents = read_table(spark, root, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    counted = with_token_counts(documents, tokenizer_file(), scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file(), capacity=2048)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Project all embeddings, in steps of 1/64, on 16 whitened directions."""
    table = read_table(spark, root, "embeddings").where(is_finite("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1000000)
    return whiten(table.select("vec_id", steps.alias("vector")), components=16)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from four fifths of them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return model.predict(documents.select("doc_id", held_out.alias("held_out"), "text")).drop("text")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its terms."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)
