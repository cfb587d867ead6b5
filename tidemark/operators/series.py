"""Time-series operators over a long table of points ``(key, time, value)``.

A series may be very unevenly spread: one tag can hold a large share of all
points.  Operators that need a point's neighbours therefore never partition a
window by the series key alone.  They cut each series into time buckets,
work inside ``(key, bucket)`` partitions, and carry the edge points of each
bucket across with a small per-bucket summary (one row per non-empty bucket),
whose window partitioned by the key only sees bucket counts, not point counts.

Semantics: linear interpolation between consecutive points, or a held value
for step series; no extrapolation before the first or after the last point.
Time-weighted totals are integrals in value-seconds.  Buckets are ``[lo, hi)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY_US = 86_400 * MICROS
HOUR_US = 3_600 * MICROS
# Time bucket of the neighbour windows: a hot series is split into hours, so
# no window partition holds more than one hour of one series.
BUCKET_US = HOUR_US


def micros(c) -> Column:
    """Microseconds since the epoch of a timestamp (zone-less ones read as UTC)."""
    return F.unix_micros((F.col(c) if isinstance(c, str) else c).cast("timestamp"))


def instant_us(value: dt.datetime) -> int:
    """Microseconds since the epoch for a naive UTC or aware datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp()) * MICROS + value.microsecond


def _us_to_ts(c: Column) -> Column:
    return F.timestamp_micros(c)


def with_neighbors(points: DataFrame, key: str, time: str, carry: Sequence[str],
                   bucket_us: int = BUCKET_US) -> DataFrame:
    """Add ``prev`` and ``next``: structs (t, *carry) of the adjacent points.

    ``t`` is the point time in microseconds.  Times must be unique per key.
    """
    return _neighbors(points, key, time, carry, bucket_us)[0]


def _neighbors(points: DataFrame, key: str, time: str, carry: Sequence[str],
               bucket_us: int = BUCKET_US) -> tuple[DataFrame, DataFrame]:
    """``with_neighbors`` plus the per-bucket edge summary
    (key, __b, __first, __last) it was built from."""
    pt = F.struct(micros(time).alias("t"), *[F.col(c) for c in carry])
    staged = points.withColumn("__pt", pt).withColumn(
        "__b", F.floor(F.col("__pt.t") / F.lit(bucket_us)))
    inner = Window.partitionBy(key, "__b").orderBy("__pt.t")
    staged = staged.withColumn("__lag", F.lag("__pt").over(inner)).withColumn(
        "__lead", F.lead("__pt").over(inner))
    # Edge carry: the last point of the previous non-empty bucket and the
    # first point of the next one.
    summary = staged.groupBy(key, "__b").agg(
        F.min("__pt").alias("__first"), F.max("__pt").alias("__last"))
    across = Window.partitionBy(key).orderBy("__b")
    edges = summary.select(
        key, "__b",
        F.lag("__last").over(across).alias("__carry_prev"),
        F.lead("__first").over(across).alias("__carry_next"),
    )
    out = staged.join(edges, [key, "__b"])
    out = out.withColumn("prev", F.coalesce("__lag", "__carry_prev")).withColumn(
        "next", F.coalesce("__lead", "__carry_next")).drop(
        "__pt", "__b", "__lag", "__lead", "__carry_prev", "__carry_next")
    return out, summary


def segments(points: DataFrame, key: str, time: str, value: str,
             step: str | None = None, bucket_us: int = BUCKET_US) -> DataFrame:
    """One row per pair of consecutive points: (key, t0, v0, t1, v1, is_step).

    t0 and t1 are microseconds.  ``step`` names a boolean column: true holds
    v0 until t1 instead of interpolating.
    """
    return _segments(points, key, time, value, step, bucket_us)[0]


def _segments(points: DataFrame, key: str, time: str, value: str, step: str | None = None,
              bucket_us: int = BUCKET_US) -> tuple[DataFrame, DataFrame]:
    """``segments`` plus each series' first time and last (t, value)."""
    carry = [value] + ([step] if step else [])
    nb, summary = _neighbors(points, key, time, carry, bucket_us)
    span = summary.groupBy(key).agg(F.min(F.col("__first.t")).alias("__first"),
                                    F.max("__last").alias("__lastpt")).select(
        key, "__first", F.struct(F.col("__lastpt.t").alias("t"),
                                 F.col(f"__lastpt.{value}").alias("v")).alias("__last"))
    seg = nb.filter(F.col("next").isNotNull()).select(
        key,
        micros(time).alias("t0"), F.col(value).alias("v0"),
        F.col("next.t").alias("t1"), F.col(f"next.{value}").alias("v1"),
        (F.coalesce(F.col(step), F.lit(False)) if step else F.lit(False)).alias("is_step"),
    )
    return seg, span


def value_in_segment(t: Column) -> Column:
    """Value of a segment row at instant ``t`` (microseconds) within [t0, t1]."""
    frac = (t - F.col("t0")) / (F.col("t1") - F.col("t0"))
    linear = F.col("v0") + (F.col("v1") - F.col("v0")) * frac
    return F.when(F.col("is_step") | (t == F.col("t0")), F.col("v0")).otherwise(linear)


def integral(a: Column, b: Column) -> Column:
    """Integral of a segment's signal over [a, b] (microseconds) in value-seconds."""
    va, vb = value_in_segment(a), value_in_segment(b)
    width = (b - a) / F.lit(MICROS)
    return F.when(F.col("is_step"), F.col("v0") * width).otherwise((va + vb) / 2 * width)


def grid_values(points: DataFrame, key: str, time: str, value: str, start: dt.datetime,
                end: dt.datetime, every: dt.timedelta, step: str | None = None,
                out_time: str = "grid_time") -> DataFrame:
    """Values of every series at instants start, start+every, ... <= end.

    A point exactly at an instant gives its value; otherwise the value is
    interpolated (or held, for step series) between the nearest points before
    and after; null where either is missing.

    Points are first reduced to the first and last point of each (series,
    grid interval), with earlier and later points folded into one interval
    on each side; that is an aggregation, combined map-side, so a hot series
    costs no more than any other.  The nearest points of each instant are
    then carried across empty intervals by windows over those few rows per
    series (one per grid instant).
    """
    s_us, e_us, d_us = instant_us(start), instant_us(end), int(every.total_seconds() * MICROS)
    n = (e_us - s_us) // d_us + 1
    t = micros(time)
    j = F.least(F.greatest(F.floor((t - s_us) / F.lit(d_us)), F.lit(-1)), F.lit(n)).cast("long")
    flag = F.coalesce(F.col(step), F.lit(False)) if step else F.lit(False)
    pt = F.struct(t.alias("t"), F.col(value).alias("v"), flag.alias("s"))
    summary = points.groupBy(key, j.alias("__j")).agg(F.min(pt).alias("__first"), F.max(pt).alias("__last"))
    skeleton = summary.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("__j"),
        F.lit(None).cast(summary.schema["__first"].dataType).alias("__first"),
        F.lit(None).cast(summary.schema["__last"].dataType).alias("__last"))
    rows = summary.unionByName(skeleton).groupBy(key, "__j").agg(
        F.min("__first").alias("__first"), F.max("__last").alias("__last"))
    before = Window.partitionBy(key).orderBy("__j").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy("__j").rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("__prev", F.last("__last", ignorenulls=True).over(before)).withColumn(
        "__next", F.first("__first", ignorenulls=True).over(after))
    g = F.lit(s_us) + F.col("__j") * d_us
    at = F.col("__first")["t"] == g
    prev = F.when(at, F.col("__first")).otherwise(F.col("__prev"))
    nxt = F.coalesce(F.col("__first"), F.col("__next"))
    frac = (g - prev["t"]) / (nxt["t"] - prev["t"])
    val = (F.when(prev.isNull() | nxt.isNull(), F.lit(None).cast("double"))
           .when(prev["t"] == g, prev["v"])
           .when(prev["s"], prev["v"])
           .otherwise(prev["v"] + (nxt["v"] - prev["v"]) * frac))
    grid = rows.filter((F.col("__j") >= 0) & (F.col("__j") < n))
    return grid.select(key, _us_to_ts(g).alias(out_time), val.alias(value))


def with_adjacent(points: DataFrame, key: str, time: str, carry: Sequence[str], start: dt.datetime,
                  end: dt.datetime) -> DataFrame:
    """Points in [start, end) and, per series, the last one before ``start`` and
    the first one at or after ``end``: columns key, time and ``carry``."""
    columns = [time, *carry]
    before, after = F.col(time) < F.lit(start), F.col(time) >= F.lit(end)
    point = F.struct(*columns)
    nearest = points.filter(before | after).groupBy(key).agg(
        F.max(F.when(before, point)).alias("__before"), F.min(F.when(after, point)).alias("__after"))
    adjacent = nearest.select(key, F.explode(F.array("__before", "__after")).alias("__p")).filter(
        F.col("__p").isNotNull()).select(key, *[F.col("__p")[c].alias(c) for c in columns])
    return points.filter(~before & ~after).select(key, *columns).unionByName(adjacent)


def bucket_integrals(points: DataFrame, key: str, time: str, value: str, start: dt.datetime,
                     end: dt.datetime, width: dt.timedelta, step: str | None = None) -> DataFrame:
    """Time-weighted total and covered seconds per series and bucket in [start, end).

    Segments are split at bucket edges; the signal is undefined outside the
    first..last points of a series.  Of the points outside the range only the
    nearest on each side matter, so the rest are folded away before any window.
    """
    s_us, e_us, w_us = instant_us(start), instant_us(end), int(width.total_seconds() * MICROS)
    near = with_adjacent(points, key, time, [value] + ([step] if step else []), start, end)
    seg = segments(near, key, time, value, step)
    lo = F.greatest(F.col("t0"), F.lit(s_us))
    hi = F.least(F.col("t1"), F.lit(e_us))
    seg = seg.filter(lo < hi)
    b_lo = F.floor((lo - s_us) / F.lit(w_us))
    b_hi = F.ceil((hi - s_us) / F.lit(w_us)) - 1
    parts = seg.select("*", F.explode(F.sequence(b_lo.cast("long"), b_hi.cast("long"))).alias("__b"))
    a = F.greatest(F.col("t0"), F.lit(s_us) + F.col("__b") * w_us, F.lit(s_us))
    b = F.least(F.col("t1"), F.lit(s_us) + (F.col("__b") + 1) * w_us, F.lit(e_us))
    parts = parts.filter(a < b).select(
        key, "__b", integral(a, b).alias("__int"), ((b - a) / F.lit(MICROS)).alias("__cov"))
    agg = parts.groupBy(key, "__b").agg(
        F.sum("__int").alias("total"), F.sum("__cov").alias("covered_seconds"))
    return agg.filter(F.col("covered_seconds") > 0).select(
        key, _us_to_ts(F.lit(s_us) + F.col("__b") * w_us).alias("bucket_start"),
        "total", "covered_seconds",
        (F.col("total") / F.col("covered_seconds")).alias("time_average"))


def range_summary(points: DataFrame, key: str, time: str, value: str, start: dt.datetime,
                  end: dt.datetime, step: str | None = None) -> DataFrame:
    """Per series over points in [start, end): count, minimum, maximum, event and
    time-weighted averages and the time-weighted total between those points."""
    inside = points.filter((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)))
    stats = inside.groupBy(key).agg(
        F.count(F.lit(1)).alias("point_count"), F.min(value).alias("minimum"),
        F.max(value).alias("maximum"), F.avg(value).alias("event_average"),
        F.min(micros(time)).alias("__first"), F.max(micros(time)).alias("__last"))
    seg = segments(inside, key, time, value, step)
    tot = seg.groupBy(key).agg(F.sum(integral(F.col("t0"), F.col("t1"))).alias("total"))
    out = stats.join(tot, key, "left")
    span = (F.col("__last") - F.col("__first")) / F.lit(MICROS)
    return out.select(
        key, "point_count", "minimum", "maximum", "event_average",
        F.coalesce("total", F.lit(0.0)).alias("total"),
        F.when(F.col("point_count") >= 2, F.coalesce("total", F.lit(0.0)) / span).alias("time_average"))


def plot_points(points: DataFrame, key: str, time: str, value: str, start: dt.datetime,
                end: dt.datetime, intervals: int = 300) -> DataFrame:
    """Least and greatest point per series and each of ``intervals`` equal
    intervals of [start, end); ties go to the earliest point.  One row per
    distinct picked point."""
    s_us, e_us = instant_us(start), instant_us(end)
    w_us = (e_us - s_us) // intervals
    inside = points.filter((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)))
    idx = F.floor((micros(time) - s_us) / F.lit(w_us))
    pt = F.struct(F.col(time).alias("t"), F.col(value).alias("v"))
    per = inside.withColumn("__i", idx).groupBy(key, "__i").agg(
        F.min_by(pt, F.struct(F.col(value), micros(time))).alias("__lo"),
        F.max_by(pt, F.struct(F.col(value), -micros(time))).alias("__hi"))
    picks = per.select(key, "__i", F.explode(F.array_distinct(F.array("__lo", "__hi"))).alias("__p"))
    return picks.select(
        key, _us_to_ts(F.lit(s_us) + F.col("__i") * w_us).alias("interval_start"),
        F.col("__p.t").alias(time), F.col("__p.v").alias(value))


def interval_average(points: DataFrame, key: str, time: str, value: str,
                     width: dt.timedelta) -> DataFrame:
    """Plain mean and count of points per series and ``width`` interval aligned to the epoch."""
    w_us = int(width.total_seconds() * MICROS)
    start = _us_to_ts(F.floor(micros(time) / F.lit(w_us)) * w_us)
    return points.groupBy(key, start.alias("interval_start")).agg(
        F.avg(value).alias("average"), F.count(F.lit(1)).alias("point_count"))


def latest(points: DataFrame, key: str, time: str, carry: Sequence[str]) -> DataFrame:
    """The point with the greatest time per series, with ``carry`` columns."""
    w = F.max_by(F.struct(F.col(time), *[F.col(c) for c in carry]), F.col(time))
    return points.groupBy(key).agg(w.alias("__w")).select(
        key, F.col(f"__w.{time}").alias(time), *[F.col(f"__w.{c}").alias(c) for c in carry])


def asof_backward(probes: DataFrame, points: DataFrame, key: str, probe_time: str,
                  point_time: str, carry: Sequence[str], bucket_us: int = BUCKET_US) -> DataFrame:
    """As-of join: for each probe row the point of its series with the greatest
    time at or before the probe time.  Adds ``point_time`` and ``carry``
    columns (null when no point precedes the probe).

    Probes and points are unioned and scanned in ``(key, bucket)`` windows; a
    probe with no earlier point in its bucket takes the last point of the
    nearest earlier non-empty bucket from a per-bucket summary.
    """
    pcols = probes.columns
    pt = F.struct(micros(point_time).alias("t"), *[F.col(c) for c in carry])
    left = probes.select(
        F.col(key).alias("__key"), micros(probe_time).alias("__t"), F.lit(1).alias("__kind"),
        F.struct(*pcols).alias("__probe"), F.lit(None).cast(
            points.select(pt.alias("x")).schema["x"].dataType).alias("__pt"))
    right = points.select(
        F.col(key).alias("__key"), micros(point_time).alias("__t"), F.lit(0).alias("__kind"),
        F.lit(None).cast(probes.select(F.struct(*pcols).alias("x")).schema["x"].dataType).alias("__probe"),
        pt.alias("__pt"))
    both = left.unionByName(right).withColumn("__b", F.floor(F.col("__t") / F.lit(bucket_us)))
    w = Window.partitionBy("__key", "__b").orderBy("__t", "__kind").rowsBetween(
        Window.unboundedPreceding, 0)
    scanned = both.withColumn("__hit", F.last("__pt", ignorenulls=True).over(w)).filter(
        F.col("__kind") == 1)
    # Per-bucket last point, carried forward to later buckets.
    last_pt = both.filter(F.col("__kind") == 0).groupBy("__key", "__b").agg(
        F.max("__pt").alias("__lastpt"))
    need = scanned.filter(F.col("__hit").isNull()).select("__key", "__b").distinct()
    marks = need.select("__key", "__b", F.lit(0).alias("__o"),
                        F.lit(None).cast(last_pt.schema["__lastpt"].dataType).alias("__lastpt"))
    marks = marks.unionByName(last_pt.select("__key", "__b", F.lit(1).alias("__o"), "__lastpt"))
    cw = Window.partitionBy("__key").orderBy("__b", "__o").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.withColumn("__carry", F.last("__lastpt", ignorenulls=True).over(cw)).filter(
        F.col("__o") == 0).select("__key", "__b", "__carry")
    joined = scanned.join(carried, ["__key", "__b"], "left")
    hit = F.coalesce("__hit", "__carry")
    return joined.select(
        *[F.col(f"__probe.{c}").alias(c) for c in pcols],
        _us_to_ts(hit["t"]).alias("point_time"),
        *[hit[c].alias(c) for c in carry])


def recorded(points: DataFrame, key: str, time: str, value: str, start: dt.datetime,
             end: dt.datetime, boundary: str = "inside") -> DataFrame:
    """Stored points in [start, end).

    ``boundary="outside"`` adds, per series, the last point before ``start``
    and the first point at or after ``end``; ``"interpolated"`` adds the
    interpolated values at ``start`` and ``end`` instead (where defined),
    unless a point sits exactly there.
    """
    inside = points.filter((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end))).select(key, time, value)
    if boundary == "inside":
        return inside
    if boundary == "interpolated":
        edges = [grid_values(points, key, time, value, at, at, dt.timedelta(seconds=1), out_time=time)
                 for at in (start, end)]
        extra = edges[0].unionByName(edges[1]).filter(F.col(value).isNotNull())
        return inside.unionByName(extra).dropDuplicates([key, time])
    if boundary == "outside":
        return with_adjacent(points, key, time, [value], start, end)
    raise ValueError(f"unknown boundary {boundary!r}")
