"""Joining texts whose sets of word n-grams are similar."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import shingles
from tidemark.llm.common import row_key, shuffle_partitions, stored, word_hashes, words
from tidemark.llm.components import connected_components

CELL_WORDS = 1_000_000  # words compared in one task at a time
CELL_TEXTS = 2_000


def choose_bands(threshold: float, recall: float, chance: float = 0.35) -> tuple[int, int]:
    """Numbers of bands and of rows in a band.

    A pair of similarity s shares a band of r rows with probability s ** r.
    The bands are as many as a pair at the threshold needs to share one with
    probability ``recall``.  The rows are the fewest for which a pair of half
    the threshold becomes a candidate with probability ``chance`` at most.
    """
    rows = 0
    while True:
        rows += 1
        bands = ceil(log(1 - recall) / log(1 - threshold ** rows))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= chance:
            return bands, rows


def padded(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fill texts of fewer than ``length`` words up: they have one n-gram, the whole text."""
    counts = np.diff(offsets)
    missing = np.where(counts > 0, np.maximum(0, length - counts), 0)
    if missing.any():
        hashes = np.insert(hashes, np.repeat(offsets[1:], missing), np.uint64(0))
        offsets = np.concatenate([[0], np.cumsum(counts + missing)])
    return hashes, offsets


def band_hashes(grams: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash signatures by band, one row per text; ``first`` is where each text's n-grams start."""
    random = np.random.default_rng(2_718_281)
    out = np.zeros((len(first), bands), dtype=np.uint64)
    for band in range(bands):
        for _ in range(rows):
            factor, salt = random.integers(1, 1 << 63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((grams ^ salt) * (factor | np.uint64(1)), first)
            out[:, band] = shingles.mixed(out[:, band] * shingles.BASE + least)
    return out


def _signatures(hashed: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Texts with words get ``bands`` and ``size``, their number of words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = padded(*shingles.flat(batch.column("hashes")), n)
            position, text = shingles.starts(offsets, n)
            own, first = np.unique(text, return_index=True)
            if len(own):
                signed = band_hashes(shingles.runs(hashes, n)[position], first, bands, rows)
                signed = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * bands, signed.ravel().view(np.int64))
                rest = [batch.column(c).take(pa.array(own)) for c in ("_key_a", "_key_b", "content")]
                yield pa.RecordBatch.from_arrays([*rest, signed, pa.array(np.diff(offsets)[own])],
                                                 names=["_key_a", "_key_b", "content", "bands", "size"])

    return hashed.mapInArrow(sign, "_key_a long, _key_b long, content long, bands array<long>, size long")


def _candidates(classes: DataFrame) -> DataFrame:
    """The cells in which each class meets others that share a band with it.

    Buckets of different bands with the same members are one.  The members of
    a bucket above the size of a cell are dealt into parts, and each pair of
    parts is a cell.
    """
    banded = classes.select("content", "size", F.posexplode("bands").alias("band", "value"))
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "content")).alias(f"m{seed}") for seed in (1, 2)]
    buckets = (banded.groupBy("band", "value")
               .agg(F.count(F.lit(1)).alias("texts"), F.sum("size").alias("words"), *members).where("texts > 1")
               .groupBy("m1", "m2", "texts", "words").agg(F.min(F.struct("band", "value")).alias("bucket"))
               .select("bucket.*", F.greatest(F.ceil(F.col("texts") / CELL_TEXTS), F.ceil(F.col("words") / CELL_WORDS))
                       .cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("content"), "parts").cast("int")
    met = banded.join(buckets, ["band", "value"]).withColumn("part", part)
    return met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "content", "size", "band", "part",
        F.xxhash64("band", "value", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        (F.col("part") != F.col("other")).alias("across"))


def linked(grams: list[np.ndarray], threshold: float) -> np.ndarray:
    """Pairs of sets with a Jaccard similarity from ``threshold`` on, as a square of booleans."""
    sizes = np.array([len(g) for g in grams])
    if len(grams) == 2:
        shared = len(np.intersect1d(*grams, assume_unique=True))
        common = np.array([[sizes[0], shared], [shared, sizes[1]]])
    else:
        _, column, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(grams)), sizes)
        again = count[column] > 1
        row, column = row[again], (np.cumsum(count > 1) - 1)[column[again]]
        common = np.zeros((len(grams), len(grams)), dtype=np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        width = 4096  # n-grams multiplied at a time
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, [start, start + width])
            block = np.zeros((len(grams), width), dtype=np.float32)
            block[row[low:high], column[low:high] - start] = 1
            common += block @ block.T
    similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _labels(similar: np.ndarray) -> np.ndarray:
    """The first text that each text is connected to."""
    label = np.arange(len(similar))
    while True:
        least = np.minimum(label, np.where(similar, label, len(label)).min(1))
        if (least == label).all():
            return label
        label = least


def similar_texts(documents: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Find all texts that share enough of their word n-grams.

    ``documents`` has ``doc_id`` and ``text``.  Returns for every row its
    ``doc_id``; ``group_id``, the smallest id among the documents that links
    connect it with; ``copies``, the number of documents with the same words;
    and ``links``, the number of other documents with a Jaccard similarity of
    ``threshold`` or more, copies included.

    A text of fewer than ``n`` words has one n-gram, the whole text.  A text
    without words is like no other: it is its own group, with no links.
    Repeated rows count as copies.  Words are compared by 64-bit hashes.

    Texts meet where they share a band of their MinHash signature, and are
    compared there on their full n-gram sets.  A pair counts in the first band
    that it shares.  Only counts and one edge for each text leave a task, so
    a group of many near copies gives no list of pairs.
    """
    bands, rows = choose_bands(threshold, recall)
    keyed = documents.select("doc_id", "text", *row_key("doc_id", "text"))
    hashed = keyed.select("_key_a", "_key_b", F.xxhash64(words("text")).alias("content"), word_hashes("text").alias("hashes"))
    signed = stored(_signatures(hashed, n, bands, rows), "signatures")
    classes = stored(signed.groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("_key_a", "_key_b")).alias("one"),
        F.first("bands").alias("bands"), F.first("size").alias("size")), "text-classes")
    cells = stored(_candidates(classes), "candidate-cells")
    total = cells.agg(F.sum("size")).first()[0] or 0
    tasks = max(shuffle_partitions(documents.sparkSession), total // CELL_WORDS + 1)
    wanted = (cells.withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("content")
              .agg(F.collect_list(F.struct("task", "cell", "band", "part", "across")).alias("cells"))
              .join(classes.select("content", "copies", "bands", "one"), "content"))
    texts = (keyed.select("_key_a", "_key_b", "text")
             .join(wanted.select("one.*", "content", "copies", "bands", "cells"), ["_key_a", "_key_b"])
             .select("content", "copies", "bands", "text", F.explode("cells").alias("at"))
             .select("at.*", "content", "copies", "bands", word_hashes("text").alias("hashes")))

    def compare(table: pa.Table) -> pa.Table:
        return compare_cells(table, n, threshold)

    found = stored(texts.groupBy("task").applyInArrow(compare, "content long, links long, label long"), "text-links")
    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("content").alias("a"), F.col("label").alias("b")))
    described = (classes.select("content", "copies").join(links, "content", "left")
                 .join(groups.withColumnRenamed("node", "content"), "content", "left")
                 .select("content", "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                         F.coalesce("component", "content").alias("component")))
    with_class = (keyed.select("doc_id", F.when(F.size(words("text")) > 0, F.xxhash64(words("text"))).alias("content"))
                  .join(described, "content", "left"))
    with_class = stored(with_class, "classified")
    # Stored, so that Spark can split the rows of a large group in the join.
    least = stored(with_class.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("group_id")),
                   "group-ids")
    return with_class.join(least, "component", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("links", F.lit(0)).alias("links"))


def compare_cells(table: pa.Table, n: int, threshold: float) -> pa.Table:
    """Compare the texts of each cell: (content, links, label) for each text with links."""
    hashes, offsets = padded(*shingles.flat(table.column("hashes").combine_chunks()), n)
    position, text = shingles.starts(offsets, n)
    grams = shingles.runs(hashes, n)[position]
    first = np.searchsorted(text, np.arange(table.num_rows + 1))
    content, copies, cell, band, part = (table.column(c).to_numpy() for c in ("content", "copies", "cell", "band", "part"))
    across = table.column("across").to_pylist()
    signed = table.column("bands").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    order = np.lexsort((content, cell))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for own in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        own = own[np.unique(content[own], return_index=True)[1]]  # a repeated row is there twice
        if len(own) < 2:
            continue
        similar = linked([np.unique(grams[first[i]: first[i + 1]]) for i in own], threshold)
        if across[own[0]]:
            similar &= part[own][:, None] != part[own]
        for earlier in range(band[own[0]]):
            similar &= signed[own, earlier][:, None] != signed[own, earlier]
        some = similar.any(1)
        links = similar @ copies[own]
        out.append((content[own][some], links[some], content[own][_labels(similar)][some]))
    content, links, label = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
    return pa.table({"content": content, "links": links.astype(np.int64), "label": label})
