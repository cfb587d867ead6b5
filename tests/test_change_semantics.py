"""Change application on small hand-built change logs."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.cdc import apply_changes, apply_history, diff_snapshot, snapshot_history

SCHEMA = "k string, seq long, v string, is_delete boolean"


def _changes(spark, rows):
    return spark.createDataFrame([("a", s, v, d) for v, s, d in rows], SCHEMA)


def _current(spark, rows):
    out = apply_changes(_changes(spark, rows), ["k"], "seq", is_delete="is_delete",
                        tiebreak=[F.col("v")]).collect()
    return [r.v for r in out]


def _history(spark, rows):
    out = apply_history(_changes(spark, rows), ["k"], "seq", ["v"], is_delete="is_delete",
                        tiebreak=[F.col("v")]).orderBy("valid_from").collect()
    return [(r.v, r.valid_from, r.valid_to) for r in out]


U, D = False, True

# (changes in arrival order as (value, sequence, is_delete), SCD 1 result, SCD 2 result)
CASES = {
    "late row": ([("a", 1, U), ("c", 3, U), ("b", 2, U)], ["c"],
                 [("a", 1, 2), ("b", 2, 3), ("c", 3, None)]),
    "replay and no-op": ([("a", 1, U), ("a", 1, U), ("a", 2, U)], ["a"], [("a", 1, None)]),
    "late row inside a no-op": ([("a", 1, U), ("a", 3, U), ("b", 2, U)], ["a"],
                                [("a", 1, 2), ("b", 2, 3), ("a", 3, None)]),
    "late row before a delete": ([("a", 1, U), (None, 3, D), ("b", 2, U)], [],
                                 [("a", 1, 2), ("b", 2, 3)]),
    "re-insert": ([("a", 1, U), (None, 2, D), ("a", 3, U)], ["a"], [("a", 1, 2), ("a", 3, None)]),
    "tie with a delete": ([("a", 1, U), ("b", 2, U), (None, 2, D)], [], [("a", 1, 2)]),
    "delete of an unknown key": ([(None, 1, D)], [], []),
}


@pytest.mark.parametrize("case", list(CASES))
def test_scd1(spark, case):
    rows, want, _ = CASES[case]
    assert _current(spark, rows) == want


@pytest.mark.parametrize("case", list(CASES))
def test_scd2(spark, case):
    rows, _, want = CASES[case]
    assert _history(spark, rows) == want


change = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 6), st.booleans())


@settings(max_examples=25, deadline=None)
@given(st.lists(change, min_size=1, max_size=12), st.randoms())
def test_any_order_or_batching_gives_the_same_tables(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    assert _current(spark, rows) == _current(spark, shuffled)
    assert _history(spark, rows) == _history(spark, shuffled)
    # Applying in two batches: the first batch's state (with its tombstones)
    # unioned with the second batch gives the one-batch state.
    cut = len(shuffled) // 2
    first = apply_changes(_changes(spark, shuffled[:cut]), ["k"], "seq", tiebreak=[F.col("v")])
    merged = apply_changes(first.unionByName(_changes(spark, shuffled[cut:])), ["k"], "seq",
                           is_delete="is_delete", tiebreak=[F.col("v")])
    assert [r.v for r in merged.collect()] == _current(spark, rows)


def test_snapshot_diff_classifies_every_key(spark):
    prev = spark.createDataFrame([("1", "x"), ("2", "y"), ("3", None)], "id string, a string")
    cur = spark.createDataFrame([("2", "y2"), ("3", None), ("4", "z")], "id string, a string")
    got = {r.id: (r.change, r.a) for r in diff_snapshot(prev, cur, ["id"], ["a"]).collect()}
    assert got == {"1": ("delete", "x"), "2": ("update", "y2"), "3": ("unchanged", None),
                   "4": ("insert", "z")}


def test_snapshot_history_restarts_a_vanished_key(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [("1", t[0], "x"), ("1", t[1], "x"), ("1", t[3], "x"),  # gone at t2, back at t3
            ("2", t[0], "y"), ("2", t[1], "y2"), ("2", t[2], "y2"), ("2", t[3], "y2")]
    df = spark.createDataFrame(rows, "id string, at timestamp, a string")
    got = sorted((r.id, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.a)
                 for r in snapshot_history(df, ["id"], "at", ["a"]).collect())
    assert got == [("1", 1, 3, "x"), ("1", 4, None, "x"), ("2", 1, 2, "y"), ("2", 2, None, "y2")]
