"""Coercion, incremental and series operators on literal cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import coerce as C
from tidemark.operators import incremental as W
from tidemark.operators import series as S


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text,want", [("123", 123), ("3.7", 3), ("-100", -100), ("", None),
                                       ("abc", None), (None, None)])
def test_to_long(spark, text, want):
    assert _one(spark, C.to_long, text) == want


@pytest.mark.parametrize("text,want", [("1.5e-3", 0.0015), ("-99.99", -99.99), ("NaN", None),
                                       ("Shutdown", None), (" 4 ", 4.0)])
def test_to_double(spark, text, want):
    assert _one(spark, C.to_double, text) == want


@pytest.mark.parametrize("text,want", [("random_string", True), ("0", False), ("YES", True),
                                       ("n", False), (" t ", True), (None, None)])
def test_to_bool(spark, text, want):
    assert _one(spark, C.to_bool, text) == want


@pytest.mark.parametrize("text", ["2024-01-15", "01/15/2024", "15-01-2024", "2024/01/15"])
def test_to_date_any(spark, text):
    assert _one(spark, C.to_date_any, text) == dt.date(2024, 1, 15)


def test_to_date_any_rejects_junk(spark):
    assert _one(spark, C.to_date_any, "not-a-date") is None


@pytest.mark.parametrize("text,want", [
    ("2024-01-15T10:30:00", dt.datetime(2024, 1, 15, 10, 30)),
    ("2024-01-15T10:30:00Z", dt.datetime(2024, 1, 15, 10, 30)),
    ("2024-01-15T10:30:00+05:00", dt.datetime(2024, 1, 15, 5, 30)),
    ("2024-01-15 10:30:00", dt.datetime(2024, 1, 15, 10, 30)),
    ("1705314600.5", dt.datetime(2024, 1, 15, 10, 30, 0, 500000)),
])
def test_to_timestamp_seconds(spark, text, want):
    got = spark.createDataFrame([(text,)], "x string").select(
        F.date_format(C.to_timestamp_seconds("x"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("y")).first().y
    assert got == want.strftime("%Y-%m-%d %H:%M:%S.%f")


@pytest.mark.parametrize("text,want", [("SGVsbG8gV29ybGQ=", b"Hello World"), ("48656c6c6f", b"Hello"),
                                       ("plain text!", b"plain text!")])
def test_to_bytes(spark, text, want):
    assert bytes(_one(spark, C.to_bytes, text)) == want


def _points(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("t", t0, 0.0), ("t", t0 + dt.timedelta(seconds=10), 10.0),
            ("t", t0 + dt.timedelta(seconds=40), 10.0)]
    return spark.createDataFrame(rows, "tag string, ts timestamp, value double"), t0


def test_summary_example(spark):
    pts, t0 = _points(spark)
    r = S.range_summary(pts, "tag", "ts", "value", t0, t0 + dt.timedelta(hours=1)).first()
    assert (r.point_count, r.total, r.time_average) == (3, 350.0, 8.75)
    assert r.event_average == pytest.approx(20 / 3)


def test_value_at_five_seconds(spark):
    pts, t0 = _points(spark)
    grid = S.grid_values(pts, "tag", "ts", "value", t0 + dt.timedelta(seconds=5),
                         t0 + dt.timedelta(seconds=5), dt.timedelta(seconds=1))
    assert grid.first().value == 5.0
    probes = spark.createDataFrame([("t", t0 + dt.timedelta(seconds=5))], "tag string, at timestamp")
    asof = S.asof_backward(probes, pts, "tag", "at", "ts", ["value"]).first()
    assert asof.value == 0.0 and asof.point_time == t0


def test_batch_boundary_keeps_cursor_ties_together(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,)], "c long")
    first = W.next_batch(df, "c", 0, 2)
    assert sorted(r.c for r in first.collect()) == [1, 2, 2]
    nxt = first.first().next_cursor
    assert [r.c for r in W.next_batch(df, "c", nxt, 2).collect()] == [3]


def test_date_chunks_cover_every_day_once(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 3, 1))], "a date, b date")
    got = [(r.chunk_start, r.chunk_end) for r in W.date_chunks(df, "a", "b", 60).orderBy("chunk_start").collect()]
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 2, 29)), (dt.date(2024, 3, 1), dt.date(2024, 3, 1))]


def test_recorded_boundaries(spark):
    # Made-up points at 0 s, 10 s, 40 s and 60 s.
    t0 = dt.datetime(2024, 1, 1)
    pts = spark.createDataFrame([("t", t0 + dt.timedelta(seconds=s), float(v))
                                 for s, v in ((0, 0), (10, 10), (40, 10), (60, 30))],
                                "tag string, ts timestamp, value double")
    lo, hi = t0 + dt.timedelta(seconds=5), t0 + dt.timedelta(seconds=50)

    def got(boundary):
        return sorted((int((r.ts - t0).total_seconds()), r.value)
                      for r in S.recorded(pts, "tag", "ts", "value", lo, hi, boundary).collect())
    assert got("inside") == [(10, 10.0), (40, 10.0)]
    assert got("outside") == [(0, 0.0), (10, 10.0), (40, 10.0), (60, 30.0)]
    assert got("interpolated") == [(5, 5.0), (10, 10.0), (40, 10.0), (50, 20.0)]
