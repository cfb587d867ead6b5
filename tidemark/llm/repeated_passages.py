"""Removing passages that repeat anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.llm import shingles
from tidemark.llm.common import row_key, shuffle_partitions, stored, word_hashes

ANCHOR = 10  # words of a minimiser
BUCKET = 20_000  # packed strings compared together
RUN_SCHEMA = "_key_a long, _key_b long, anchor long, digest long, start int, windows int"


def super_runs(hashes: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut texts into runs of consecutive windows that share a minimiser.

    A window's minimiser is its leftmost run of ``anchor`` words with the
    least hash.  Returns for each run its text, its first position, its number
    of windows, its minimiser's hash and a digest of its words.
    """
    position, text = shingles.starts(offsets, window)
    if not len(position):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    least = shingles.runs(hashes, anchor)
    where = np.arange(len(least))
    span, width = window - anchor + 1, 1
    while width < span:  # the least of `width` runs from each position, doubled until it covers a window
        step = min(width, span - width)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        where = np.where(right, where[step:], where[:-step])
        width += step
    where = where[position]
    new = np.flatnonzero(np.diff(where, prepend=-1) | np.diff(text, prepend=-1))
    count = np.diff(new, append=len(position))
    first = position[new]
    # The hash of any stretch of words is a difference of running sums, shifted back to a common start.
    powers = np.cumprod(np.full(len(hashes) + 1, shingles.BASE))
    back = np.cumprod(np.full(len(hashes) + 1, np.uint64(pow(int(shingles.BASE), -1, 1 << 64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    digest = shingles.mixed((sums[first + count + window - 1] - sums[first]) * back[first] + count.astype(np.uint64))
    return text[new], first - offsets[text[new]], count, least[position[new]], digest


def _runs(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, start, count, least, digest = super_runs(*shingles.flat(batch.column("hashes")), window, anchor)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key_a").take(rows), batch.column("_key_b").take(rows), pa.array(least.view(np.int64)),
                 pa.array(digest.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["_key_a", "_key_b", "anchor", "digest", "start", "windows"])

    return documents.select("_key_a", "_key_b", word_hashes("text").alias("hashes")).mapInArrow(cut, RUN_SCHEMA)


def _windows(batch: pa.RecordBatch | pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of packed strings: the row, the place in its run and the hash of each window."""
    column = batch.column("hashes")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    hashes, offsets = shingles.flat(column)
    position, row = shingles.starts(offsets, window)
    return row, position - offsets[row], shingles.runs(hashes, window)[position]


def _repeated_in_buckets(strings: DataFrame, window: int, buckets: int) -> DataFrame:
    """Compare the packed strings of each minimiser in its bucket: bits of windows that occur twice."""
    def count(table: pa.Table) -> pa.Table:
        # A repeated document gives its strings again; one of each is enough.
        own = table.column("anchor").to_numpy() ^ table.column("digest").to_numpy()
        table = table.take(pa.array(np.unique(own, return_index=True)[1]))
        row, place, content = _windows(table, window)
        content ^= shingles.mixed(table.column("anchor").to_numpy().view(np.uint64))[row]
        order = np.argsort(content, kind="stable")
        new = np.flatnonzero(np.diff(content[order], prepend=~content[order[:1]]))
        copies = np.add.reduceat(table.column("copies").to_numpy()[row[order]], new) if len(new) else np.zeros(0, int)
        twice = np.zeros(len(row), dtype=bool)
        twice[order] = np.repeat(copies > 1, np.diff(new, append=len(row)))
        bits = np.zeros(table.num_rows, dtype=np.int64)
        np.bitwise_or.at(bits, row[twice], np.int64(1) << place[twice])
        return pa.table({"anchor": table.column("anchor"), "digest": table.column("digest"), "bits": bits})

    return (strings.withColumn("bucket", F.pmod("anchor", F.lit(buckets))).groupBy("bucket")
            .applyInArrow(count, "anchor long, digest long, bits long"))


def _repeated_one_by_one(strings: DataFrame, window: int) -> DataFrame:
    """The same result for minimisers with too many strings for a bucket: windows are counted as rows."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, content = _windows(batch, window)
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in ("anchor", "digest", "copies")),
                 pa.array(place.astype(np.int32)), pa.array(content.view(np.int64))],
                names=["anchor", "digest", "copies", "place", "content"])

    spread_out = strings.mapInArrow(spread, "anchor long, digest long, copies long, place int, content long")
    twice = (spread_out.groupBy("anchor", "content").agg(F.sum("copies").alias("copies")).where("copies > 1")
             .select("anchor", "content"))
    return (spread_out.join(twice, ["anchor", "content"]).groupBy("anchor", "digest")
            .agg(F.sum(F.expr("shiftleft(1L, place)")).alias("bits")))


def _packed(documents: DataFrame, strings: DataFrame, window: int) -> DataFrame:
    """One packed string of words for each (anchor, digest), cut from a text that holds it."""
    fields = ("anchor", "digest", "copies")
    wanted = strings.groupBy("one._key_a", "one._key_b").agg(
        F.collect_list(F.struct(*fields, "one.start", "one.windows")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column("text"), batch.column("runs"), strict=True):
                own = text.as_py().encode().split()
                found = found.as_py()
                strings = [b" ".join(own[r["start"]: r["start"] + r["windows"] + window - 1]) for r in found]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([r[f] for r in found], pa.int64()) for f in fields), pa.array(strings).cast(pa.string())],
                    names=[*fields, "packed"])

    return documents.join(wanted, ["_key_a", "_key_b"]).select("text", "runs").mapInArrow(
        cut, "anchor long, digest long, copies long, packed string")


def repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Where windows start that occur more than once: ``_key_a``, ``_key_b``, ``start``, ``bits``.

    ``documents`` has ``_key_a``, ``_key_b`` and ``text``.  Bit i of ``bits``
    stands for the window at ``start`` + i.
    """
    anchor = min(window, max(ANCHOR, window - 61))  # a run's windows fit into the bits of a long
    runs = stored(_runs(documents, window, anchor), "window-runs")
    # Equal windows have equal minimisers, so a minimiser seen once has no repeated window.
    # Stored before the join: Spark can then split the rows of a hot minimiser.
    seen = stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    shared = stored(runs.join(seen, "anchor"), "shared-runs")
    different = shared.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("_key_a", "_key_b", "start", "windows")).alias("one"))
    kinds = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    different = stored(different.join(kinds, "anchor"), "different-runs")
    # Where all runs of a minimiser are equal, every window repeats.
    equal = different.where("kinds = 1").select(
        "anchor", "digest", F.expr("shiftleft(1L, one.windows) - 1").alias("bits"))

    # Otherwise each different run travels once, as a packed string.
    few = different.where((F.col("kinds") > 1) & (F.col("kinds") <= BUCKET))
    many = different.where(F.col("kinds") > BUCKET)
    buckets = max(shuffle_partitions(documents.sparkSession), few.count() // BUCKET + 1)
    hashed = ["anchor", "digest", "copies", word_hashes("packed").alias("hashes")]
    found = equal.unionByName(_repeated_in_buckets(_packed(documents, few, window).select(*hashed), window, buckets))
    if not many.isEmpty():
        alone = _packed(documents, many, window).dropDuplicates(["anchor", "digest"])
        found = found.unionByName(_repeated_one_by_one(alone.select(*hashed), window))
    return shared.join(found.where("bits != 0"), ["anchor", "digest"]).select("_key_a", "_key_b", "start", "bits")


def without_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts anywhere else.

    ``documents`` has ``doc_id`` and ``text``.  Windows are judged on the input:
    all places of a repeated passage lose it, in the same text too.  Adds
    ``n_words``, ``n_removed`` and ``kept``, the words left joined by single
    spaces; other columns pass through.  A null text has no words.  Repeated
    rows are each other's copies.

    Texts are cut into runs of windows that share a minimiser.  Only runs whose
    minimiser occurs again are compared: as packed strings in the minimiser's
    bucket, where sorting counts the windows.  Words are compared by 64-bit
    hashes.
    """
    keyed = documents.drop("n_words", "n_removed", "kept").select("*", *row_key("doc_id", "text"))
    spans = repeated_windows(keyed.select("_key_a", "_key_b", "text"), window).groupBy("_key_a", "_key_b").agg(
        F.collect_list(F.struct("start", "bits")).alias("_spans"))
    joined = keyed.join(spans, ["_key_a", "_key_b"], "left").drop("_key_a", "_key_b")
    schema = StructType([*(f for f in joined.schema if f.name != "_spans"), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept", StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("_spans"), strict=True):
                own = (text.as_py() or "").encode().split()
                total = len(own)
                if spans.is_valid:
                    covered = covered_words(total, spans.as_py(), window)
                    own = [w for w, gone in zip(own, covered.tolist(), strict=True) if not gone]
                totals.append(total)
                removed.append(total - len(own))
                kept.append(b" ".join(own))
            rest = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "_spans"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    return joined.mapInArrow(cut, schema)


def covered_words(total: int, spans: list[dict[str, int]], window: int) -> np.ndarray:
    """Which words lie inside a marked window."""
    start = np.array([s["start"] for s in spans])
    bits = np.array([s["bits"] for s in spans])
    run, place = np.nonzero(bits[:, None] >> np.arange(63) & 1)
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, start[run] + place, 1)
    np.add.at(change, start[run] + place + window, -1)
    return np.cumsum(change)[:total] > 0
