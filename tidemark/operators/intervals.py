"""Joins of intervals with intervals, and the time that intervals cover together.

Intervals are half-open, in microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def overlapping_pairs(left: DataFrame, right: DataFrame, on: Sequence[str], width: int = DAY) -> DataFrame:
    """All pairs of a left and a right row that are equal in ``on`` and share some time.

    Both sides have ``start_us`` and ``end_us``; those of the right side come
    out as ``other_start_us`` and ``other_end_us``, and its other columns must
    have names of their own.  Rows that don't end after they start pair with
    nothing.  A null end is still open, a null start has always been.

    Rows meet in bins of ``width`` microseconds, so this is an equi-join that
    spreads a busy key over its bins.  A pair is reported in the first bin
    that both are in, and so only once.  Open ends stop at the other side's
    outermost times.
    """
    bounds = [df.agg(F.min(F.least("start_us", "end_us")), F.max(F.greatest("start_us", "end_us"))).first() for df in (left, right)]
    first = min((b[0] for b in bounds if b[0] is not None), default=0)
    last = max((b[1] for b in bounds if b[1] is not None), default=0) + 1

    def binned(df: DataFrame, prefix: str) -> DataFrame:
        start, end = F.coalesce("start_us", F.lit(first)), F.coalesce("end_us", F.lit(last))
        spans = df.withColumn("_from", start).withColumn("_to", end).where("_from < _to")
        lowest = F.floor(F.col("_from") / width)
        bins = spans.withColumn("_lowest", lowest).withColumn(
            "_bin", F.explode(F.sequence("_lowest", F.floor((F.col("_to") - 1) / width))))
        return bins.withColumnsRenamed({c: prefix + c for c in ("_from", "_to", "_lowest")})

    others = binned(right, "other").withColumnsRenamed({"start_us": "other_start_us", "end_us": "other_end_us"})
    shared = binned(left, "own").join(others, [*on, "_bin"])
    return shared.where((F.col("own_from") < F.col("other_to")) & (F.col("other_from") < F.col("own_to"))
                        & (F.col("_bin") == F.greatest("own_lowest", "other_lowest"))).drop(
        "_bin", *[f"{side}{c}" for side in ("own", "other") for c in ("_from", "_to", "_lowest")])


def covered_time(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Microseconds (``covered_us``) that the spans of each key cover, overlaps counted once."""
    before = Window.partitionBy(*keys).orderBy("start_us", "end_us").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end_us") - F.greatest("start_us", F.coalesce(F.max("end_us").over(before), "start_us")))
    return spans.withColumn("_new", new).groupBy(*keys).agg(F.sum("_new").alias("covered_us"))
