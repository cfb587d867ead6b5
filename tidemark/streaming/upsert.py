"""Keyed upserts from a stream of change rows, safe under restart and replay.

Spark's file sinks only append, and a Parquet folder cannot be rewritten
while it is read.  Each micro-batch is therefore merged into a state table
partitioned by a bucket of the key:

1. the batch's rejected rows go to ``quarantine/batch_id=N`` (overwritten on
   replay, so a replayed batch is not counted twice);
2. the stored rows of the buckets the batch touches are combined with the
   batch and reduced to one row per key (the greatest ``order`` wins, or the
   least with ``pick="min"``); deletes stay in the state as tombstones, so a
   late older change cannot revive a key;
3. the result is checkpointed to the shared checkpoint folder and the touched
   bucket partitions are overwritten.

The reduction is a maximum, which is idempotent and order-free: replaying a
batch, or feeding rows in any order and batching, gives the same table.  A
job that dies between steps is simply replayed by Spark from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.merge import BUCKET, KeyedState, current_rows, merge_batch, rebuild_touched

__all__ = ["BUCKET", "KeyedState", "current_rows", "merge_batch", "upsert_stream", "history_stream",
           "append_stream", "without_repeats"]


def upsert_stream(changes: DataFrame, prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]],
                  target: str, checkpoint: str, state: KeyedState,
                  quarantine: str | None = None, available_now: bool = True,
                  audit: Callable[[DataFrame | None, DataFrame], None] | None = None) -> StreamingQuery:
    """Start a stream that merges every micro-batch into ``target``.

    ``prepare`` turns a raw batch into (accepted rows, rejected rows or None).
    Offsets and committed batches live in ``checkpoint``; a restarted query
    resumes after the last committed batch and replays an uncommitted one.
    ``audit`` is called in every merge as in ``merge_batch``, to keep tables
    that follow from this one.
    """
    return _each_batch(changes, prepare, checkpoint, quarantine, available_now,
                       lambda accepted, batch_id: merge_batch(accepted, target, state, audit=audit))


def history_stream(changes: DataFrame, prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]],
                   log: str, target: str, checkpoint: str, state: KeyedState,
                   build: Callable[[DataFrame], DataFrame], quarantine: str | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start a stream that keeps a version history (SCD type 2) in ``target``.

    Every micro-batch joins the change log, and ``build`` makes the versions of
    the touched buckets anew from it, so late rows find the changes around
    them.  Read the table with ``merge.rebuilt_rows``.
    """
    return _each_batch(changes, prepare, checkpoint, quarantine, available_now,
                       lambda accepted, batch_id: rebuild_touched(accepted, log, target, state, build, str(batch_id)))


def _each_batch(changes: DataFrame, prepare: Callable, checkpoint: str, quarantine: str | None, available_now: bool,
                apply: Callable[[DataFrame, int], None]) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = prepare(batch)
        if quarantine is not None and rejected is not None:
            (rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
        apply(accepted, batch_id)

    writer = changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def without_repeats(rows: DataFrame, keys: Sequence[str], time: str, lookback: str) -> DataFrame:
    """A stream without the repeats that re-reading an overlap brings: one row per key within ``lookback``.

    ``time`` names a timestamp column.  Keys are forgotten once the stream is
    ``lookback`` past them, so the state stays bounded; rows that come later
    than that are dropped.  Use it before ``append_stream``; streams whose late
    rows must all count belong into ``upsert_stream``.
    """
    return rows.withWatermark(time, lookback).dropDuplicatesWithinWatermark(list(keys))


def append_stream(rows: DataFrame, target: str, checkpoint: str, partition_by: Sequence[str] = (),
                  available_now: bool = True) -> StreamingQuery:
    """Append every row of a stream to Parquet files, with no key logic.

    The file sink records committed files in its own log, so a restarted or
    replayed batch does not add rows twice.
    """
    writer = rows.writeStream.format("parquet").option("path", target).option(
        "checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
