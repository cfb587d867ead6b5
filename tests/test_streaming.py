"""Streaming upserts: restart and replay give the batch result."""

import glob
import os

from pyspark.sql import functions as F

from tidemark.operators.cdc import apply_changes
from tidemark.session import scratch_path
from tidemark.streaming.upsert import KeyedState, append_stream, current_rows, upsert_stream, without_repeats

SCHEMA = "k string, seq long, v string, is_delete boolean"
STATE = KeyedState(keys=("k",), order=("seq", "is_delete", "v"), bucket_rows=2)


def _prepare(batch):
    return batch.filter(F.col("k").isNotNull()), batch.filter(F.col("k").isNull())


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_and_replay_converge_to_the_batch_state(spark):
    base = scratch_path(spark, "stream-test")
    landing, target, ckpt, quarantine = (f"{base}/{n}" for n in ("in", "out", "ckpt", "bad"))
    # Made-up change rows: three batches, a row without a key, a late older
    # change after a delete.
    batches = [
        [("a", 1, "x", False), ("b", 1, "y", False), (None, 1, "no key", False)],
        [("a", 3, None, True), ("c", 2, "z", False)],
        [("a", 2, "late", False), ("b", 2, "y2", False)],
    ]
    for rows in batches[:2]:
        _land(spark, rows, landing)

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        upsert_stream(stream, _prepare, target, ckpt, STATE, quarantine).awaitTermination()

    run()
    _land(spark, batches[2], landing)
    run()
    # Forget the last commit: the restarted query replays that batch.
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(ckpt, "commits", f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    got = sorted((r.k, r.v) for r in current_rows(spark, target, "is_delete").collect())
    everything = spark.createDataFrame([r for b in batches for r in b], SCHEMA).filter("k IS NOT NULL")
    want = sorted((r.k, r.v) for r in apply_changes(everything, ["k"], "seq", "is_delete",
                                                       [F.col("v")]).collect())
    assert got == want == [("b", "y2"), ("c", "z")]
    assert spark.read.parquet(quarantine).count() == 1


def test_overlapping_reads_are_appended_once(spark):
    base = scratch_path(spark, "appends")
    # Made-up reads: the second overlaps the first, with one new row that is late but within the look-back.
    reads = ([("a", "10:00"), ("b", "10:20"), ("b", "10:20")], [("b", "10:20"), ("c", "10:05"), ("d", "10:40")])
    for read in reads:
        rows = spark.createDataFrame(read, "k string, t string").selectExpr("k", "to_timestamp('2024-01-01 ' || t) AS t")
        rows.write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(rows.schema).parquet(f"{base}/in")
        append_stream(without_repeats(stream, ["k"], "t", "1 hour"), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert sorted(r["k"] for r in spark.read.parquet(f"{base}/out").collect()) == ["a", "b", "c", "d"]
