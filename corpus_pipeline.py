"""From raw documents to packed training sequences.

``run(spark, root)`` applies the stages to the table ``documents`` under
``root``.  Each stage takes all that the one before it kept; its result is
written to the cluster's shared folder and read again.  Every stage but the
last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, words
from tidemark.llm.jobs import scored_toxicity, tokenizer_file
from tidemark.llm.near_copies import similar_texts
from tidemark.llm.repeated_passages import without_repeats
from tidemark.llm.sequence_packing import pack_documents
from tidemark.llm.source_mixing import mix_sources
from tidemark.tables import read_table


def _bare(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in ``_others``, where no added column can clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def _with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart where ids are null or repeated, and sorts by id (null first)."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("lang", "source", "text").alias("digest")))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the table ``labels``, does not call toxic."""
    clean = scored_toxicity(_bare(docs), read_table(spark, root, "labels")).where("predicted = 0")
    return clean.select("doc_id", "text", "_others.*").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Repeated rows are copies of each other.  A null id is the smallest, and an
    id that several texts share stands for each of them.  Documents without
    words all stay.
    """
    rows = _with_row(docs)
    groups = stored(similar_texts(rows.select(F.col("_row").alias("doc_id"), "text")), "near-copy-groups")
    fates = groups.groupBy(F.col("doc_id").alias("_row")).agg(
        (F.first("doc_id") == F.first("group_id")).alias("stays"),
        ((F.count(F.lit(1)) > 1) & (F.max("copies") > 1)).alias("repeated"))
    fates = stored(fates.where("repeated or not stays"), "near-copy-fates")
    single = rows.join(fates, "_row", "left_anti")
    repeated = rows.join(fates.where("stays"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(repeated).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that stand in several places; texts without any stay as they are."""
    cleaned = without_repeats(_bare(docs))
    changed = F.col("n_removed") > 0
    whole = cleaned.select(F.when(changed, F.col("kept")).otherwise(F.col("text")).alias("_text"), changed.alias("_changed"),
                           "doc_id", "_others.*")
    return (whole.withColumnRenamed("_text", "text")
            .withColumn("n_chars", F.when(F.col("_changed"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as its source's share of the mix asks for."""
    rows = _with_row(docs)
    chosen = mix_sources(rows.select(F.col("_row").alias("doc_id"), "source", "text"), F.size(words("text")))
    # Equal rows may differ in copies: each takes part in their mean.
    times = (chosen.groupBy(F.col("doc_id").alias("_row")).agg(F.round(F.avg("copies")).cast("int").alias("_copies"))
             .where("_copies > 0"))
    repeated = rows.join(times, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 2048 tokens: one row for each piece of a document."""
    return pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
