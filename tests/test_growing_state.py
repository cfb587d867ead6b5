"""Stored tables whose buckets split as they fill."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import (SLOTS, KeyedState, bucket_of, current_rows, dealt, hashed_share, merge_batch,
                                      parent_bucket, rebuild_touched, rebuilt_rows)
from tidemark.session import scratch_path


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 11, 64])
def test_slots_stay_in_place_unless_their_bucket_splits(spark, count):
    more = count + 3
    placed = spark.range(SLOTS).select(bucket_of(F.col("id"), count).alias("old"), bucket_of(F.col("id"), more).alias("new"))
    moved = {(r["old"], r["new"]) for r in placed.distinct().collect()}
    assert {new for _, new in moved} == set(range(more))
    assert all(old == new or (new >= count and old == parent_bucket(new, count)) for old, new in moved)
    sizes = {r["old"]: r["count"] for r in placed.groupBy("old").count().collect()}
    assert sizes == {b: SLOTS * hashed_share(b, count) for b in range(count)}


def files(path):
    """The Parquet files below a local path."""
    path = path.removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_small_batch_rewrites_a_small_share_of_a_large_table(spark):
    state = KeyedState(keys=("k",), order=("n",), bucket_rows=100)
    target = f"{scratch_path(spark, 'growing')}/table"
    merge_batch(spark.range(20000).select(F.col("id").alias("k"), F.lit(1).alias("n")), target, state)
    before = files(target)
    assert len(before) >= 200
    merge_batch(spark.range(10).select((F.col("id") * 7).alias("k"), F.lit(2).alias("n")), target, state)
    assert len(before - files(target)) <= 20  # ten keys touch ten buckets; a few more may split
    rows = current_rows(spark, target)
    assert rows.count() == 20000 and rows.where("n = 2").count() == 10


def test_any_batching_gives_the_same_rows_while_buckets_split(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(400), i) for i in range(1500)]
    state = KeyedState(keys=("k",), order=("n",), bucket_rows=3)
    want = sorted({k: n for k, n in rows}.items())
    for sizes in ((1500,), (5, 60, 400, 1035)):
        folder, start = scratch_path(spark, "batches"), 0
        shuffled = rng.sample(rows, len(rows))
        for i, size in enumerate(sizes):
            batch = spark.createDataFrame(shuffled[start:start + size], "k long, n long")
            start += size
            merge_batch(batch, f"{folder}/current", state)
            for _ in range(2):  # the second time changes nothing
                rebuild_touched(batch, f"{folder}/log", f"{folder}/history", state, lambda df: df, str(i))
        assert sorted(map(tuple, current_rows(spark, f"{folder}/current").select("k", "n").collect())) == want
        assert sorted(map(tuple, rebuilt_rows(spark, f"{folder}/history").select("k", "n").collect())) == sorted(rows)


def test_a_task_holds_the_rows_of_one_bucket(spark):
    state = KeyedState(keys=("a", "b"), order=("a",))
    rows = spark.range(2000).select((F.col("id") % 50).cast("string").alias("a"), F.col("id").alias("b"))
    placed = dealt(rows, 2000, state.keys, task_rows=200).select(F.spark_partition_id(), state.bucket_expr(6)).distinct().collect()
    assert len(placed) == len({task for task, _ in placed}) == 16
