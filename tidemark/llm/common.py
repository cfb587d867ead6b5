"""Helpers that the corpus operators share: words, row keys, stored intermediates, ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

# Words are what stands between ASCII white space; other spaces belong to words.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """The words of a text, unchanged; none for null or blank text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_hashes(text: str | Column) -> Column:
    """A 64-bit hash of each word of a text."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def row_key(*columns: str) -> list[Column]:
    """Two hashes, ``_key_a`` and ``_key_b``, that together identify a row's content.

    They serve as join keys where an id may be null or repeated: rows equal in
    the columns share the keys, all others differ.
    """
    return [F.xxhash64(F.lit(1), *columns).alias("_key_a"),
            F.xxhash64(F.lit(2), *reversed(columns)).alias("_key_b")]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_rank(df: DataFrame, keys: list[str], order: list[str], rank: str, slices: int = 256) -> DataFrame:
    """Number the rows of each key from 0, in a fixed but arbitrary order.

    One key may hold most rows, so a key's rows are numbered in ``slices``
    independent slices (by a hash of ``order``), and each slice starts where
    the slices before it end.  ``order`` must tell rows apart; rows that are
    equal in it are interchangeable.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    sizes = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_in_slice"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_slice").alias("_of_slice"),
        F.coalesce(F.sum("_in_slice").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    numbered = sliced.withColumn("_row", F.row_number().over(within) - 1)
    same = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    joined = numbered.join(starts, [*same, F.col("_slice") == F.col("_of_slice")])
    return joined.select(*df.columns, (F.col("_start") + F.col("_row")).alias(rank))


def hash_share(column: str, share: float) -> Column:
    """True for about this share of the values, chosen by their hash: reruns choose the same."""
    parts = 1 << 30
    return F.pmod(F.xxhash64(F.lit("share"), column), F.lit(parts)) < int(min(1.0, share) * parts)
