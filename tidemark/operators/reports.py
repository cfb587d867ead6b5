"""Dimensional reports over an event table: dimensions x metrics over a date
range, with filters before and after grouping.

Metrics come from a registry over caller-mapped columns.  Distinct counts and
ratios are computed per group from the events themselves, never summed across
days or groups.

Users and sessions are counted by grouping: events become one row per session,
sessions one per user, and users are counted.  So each event is shuffled once,
whatever the number of metrics, and sums and counts need no list of ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DIMENSIONS = 9
MAX_METRICS = 10

# Event names counted as key events, in the lower-case form used by reports.
KEY_EVENTS = ("purchase", "sign up")


def _when(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def _revenue() -> Column:
    return F.coalesce(F.col("revenue"), F.lit(0.0))


# What each event adds to a summed metric.  Columns used: event_name, revenue.
SUMS: dict[str, Callable[[], Column]] = {
    "event_count": lambda: F.lit(1),
    "page_views": lambda: _when(F.col("event_name") == "page viewed"),
    "key_events": lambda: _when(F.col("event_name").isin(*KEY_EVENTS)),
    "revenue": _revenue,
    "purchase_revenue": lambda: F.when(F.col("event_name") == "purchase", _revenue()).otherwise(F.lit(0.0)),
}
# Metrics over sessions (a user and a session id; session_engaged tells whether
# a session was engaged) and over users (first_date is a user's first day).
OF_SESSIONS: dict[str, Callable[[], Column]] = {
    "sessions": lambda: F.sum("_sessions"),
    "engaged_sessions": lambda: F.sum("_engaged"),
    "engagement_rate": lambda: F.try_divide(F.sum("_engaged"), F.sum("_sessions")),
}
OF_USERS: dict[str, Callable[[], Column]] = {
    "active_users": lambda: F.count("user_id"),
    "new_users": lambda: F.count(F.when(F.col("_new") == 1, F.col("user_id"))),
}
METRICS = (*SUMS, *OF_SESSIONS, *OF_USERS)


def _grouped(df: DataFrame, dimensions: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """The metrics of each group: by way of sessions and users where some are counted."""
    sums = [m for m in metrics if m in SUMS]
    added = {m: SUMS[m]() for m in sums}  # over events at first, then over the rows of the level before

    def level(df: DataFrame, keys: Sequence[str], *extra: Column) -> DataFrame:
        out = df.groupBy(*dict.fromkeys([*dimensions, *keys])).agg(*[F.sum(c).alias(f"_{m}") for m, c in added.items()], *extra)
        added.update({m: F.col(f"_{m}") for m in sums})
        return out

    is_new = F.max(_when(F.col("date") == F.col("first_date"))) if "new_users" in metrics else F.lit(0)
    if any(m in OF_SESSIONS for m in metrics):
        engaged = F.max(_when(F.col("session_engaged"))) if {"engaged_sessions", "engagement_rate"} & set(metrics) else F.lit(0)
        df = level(df, ["user_id", "session_id"], engaged.alias("_engaged"), is_new.alias("_new"))
        df = level(df, ["user_id"], F.count(F.lit(1)).alias("_sessions"), F.sum("_engaged").alias("_engaged"), F.max("_new").alias("_new"))
    elif any(m in OF_USERS for m in metrics):
        df = level(df, ["user_id"], is_new.alias("_new"))
    counted = {**OF_SESSIONS, **OF_USERS}
    zero = {m: F.lit(0.0) if "revenue" in m else F.lit(0) for m in sums}
    return df.groupBy(*dimensions).agg(*[
        (F.coalesce(F.sum(added[m]), zero[m]) if m in sums else counted[m]()).alias(m) for m in metrics])


def report(events: DataFrame, dimensions: Sequence[str], metrics: Sequence[str],
           dates: tuple | None = None, dimension_filter: Column | None = None,
           metric_filter: Column | None = None) -> DataFrame:
    """Group ``events`` by ``dimensions`` and compute ``metrics``.

    ``dates`` is an inclusive (first, last) pair on the ``date`` column;
    ``dimension_filter`` applies before grouping and ``metric_filter`` after.
    At most nine dimensions and ten metrics; unknown names fail.
    """
    if len(dimensions) > MAX_DIMENSIONS:
        raise ValueError(f"at most {MAX_DIMENSIONS} dimensions, got {len(dimensions)}")
    if len(metrics) > MAX_METRICS:
        raise ValueError(f"at most {MAX_METRICS} metrics, got {len(metrics)}")
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}")
    missing = [d for d in dimensions if d not in events.columns]
    if missing:
        raise ValueError(f"unknown dimensions: {missing}")
    df = events
    if dates is not None:
        df = df.filter(F.col("date").between(F.lit(dates[0]), F.lit(dates[1])))
    if dimension_filter is not None:
        df = df.filter(dimension_filter)
    out = _grouped(df, dimensions, metrics)
    if metric_filter is not None:
        out = out.filter(metric_filter)
    return out
