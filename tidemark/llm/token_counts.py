"""Token counts of whole texts through a cache keyed by content and tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tokenizers
from tidemark.llm.common import stored

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; empty if nothing was ever stored at the path."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def with_token_counts(documents: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """Replace the ``text`` of documents by its number of tokens, ``n_tokens``.

    Texts are looked up by the digest of their content and of the tokenizer
    file.  Only distinct texts without a stored count are encoded, and their
    counts are appended to the Parquet dataset at ``cache``, so another run
    over the same texts encodes nothing.  A null text counts as empty; an
    empty table gives an empty result; repeated rows stay repeated.  All other
    columns pass through, but an old ``n_tokens`` is replaced.  Two runs that
    append the same text at once do no harm: a digest's rows are equal.
    """
    spark = documents.sparkSession
    tokenizer = tokenizers.version(tokenizer_file)
    keyed = documents.drop("n_tokens").withColumn(
        "_content", F.sha2(F.coalesce("text", F.lit("")), 256))

    def stored_counts() -> DataFrame:
        rows = read_cache(spark, cache).where(F.col("tokenizer") == tokenizer)
        return rows.groupBy(F.col("content").alias("_content")).agg(F.max("n_tokens").alias("n_tokens"))

    # One text per digest: copies are reduced to one before the shuffle.
    misses = (keyed.groupBy("_content").agg(F.first(F.coalesce("text", F.lit(""))).alias("text"))
              .join(stored_counts(), "_content", "left_anti"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizers.encoder(tokenizer_file)
        for batch in batches:
            counts = [len(encode(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_content"), pa.array([tokenizer] * len(counts), pa.string()),
                 pa.array(counts, pa.int64())], names=["content", "tokenizer", "n_tokens"])

    misses.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Stored, so that Spark can split the rows of a text with very many copies in the join.
    counts = stored(stored_counts(), "token-counts")
    return keyed.drop("text").join(counts, "_content").drop("_content")
