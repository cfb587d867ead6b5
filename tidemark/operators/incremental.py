"""Incremental reads: cursors, look-back, bounded batches, time slices,
backfill chunks, per-scope cursors, report restatement and task balance.

Each operator is a filter or a small aggregation over a change table, so
successive runs neither lose nor repeat rows: a cursor only moves to values
that were actually read, and a batch never splits rows sharing a cursor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def since(df: DataFrame, cursor: str, after, inclusive: bool = False) -> DataFrame:
    """Rows whose cursor is after ``after`` (strictly unless ``inclusive``),
    with ``next_cursor`` = the greatest selected cursor on every row.

    An empty selection gives no rows, so the stored cursor stays put.
    """
    c = F.col(cursor)
    sel = df.filter(c >= F.lit(after) if inclusive else c > F.lit(after))
    top = sel.select(F.max(cursor)).scalar()
    return sel.withColumn("next_cursor", top)


def up_to(df: DataFrame, cursor: str, after, run_start) -> DataFrame:
    """Rows with after < cursor <= run_start; later rows wait for the next run.

    ``next_cursor`` is the least of the run start and the greatest selected
    cursor.
    """
    c = F.col(cursor)
    sel = df.filter((c > F.lit(after)) & (c <= F.lit(run_start)))
    top = sel.select(F.max(cursor)).scalar()
    return sel.withColumn("next_cursor", F.least(F.lit(run_start), top))


def with_lookback(df: DataFrame, cursor: str, after: dt.datetime, lookback: dt.timedelta,
                  keys: Sequence[str], first: str | None = None) -> DataFrame:
    """Re-read rows after ``after - lookback``; repeats collapse on ``keys``.

    ``first`` names a column kept at its least value among collapsed rows.
    """
    sel = df.filter(F.col(cursor) > F.lit(after - lookback))
    if first is None:
        return sel.dropDuplicates(list(keys))
    return sel.groupBy(*keys).agg(F.min(first).alias(first))


def next_batch(df: DataFrame, cursor: str, after, max_records: int) -> DataFrame:
    """The oldest ``max_records`` rows after the cursor, rounded up to the end
    of the last cursor tie, with ``next_cursor`` = the batch boundary.

    The boundary is the ``max_records``-th cursor value in order (or the
    greatest if fewer rows exist), found by a distributed top-k.
    """
    cand = df.filter(F.col(cursor) > F.lit(after))
    smallest = cand.select(cursor).orderBy(cursor).limit(max_records)
    bound = smallest.select(F.max(cursor)).scalar()
    return cand.filter(F.col(cursor) <= bound).withColumn("next_cursor", bound)


def time_slices(df: DataFrame, cursor: str, start: dt.datetime, end: dt.datetime,
                width: dt.timedelta) -> DataFrame:
    """Assign rows to adjacent windows (start + k*width, start + (k+1)*width],
    the last clipped at ``end``.  Rows outside (start, end] are left out."""
    s_us = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) \
        if start.tzinfo is None else int(start.timestamp() * 1_000_000)
    w_us = int(width.total_seconds() * 1_000_000)
    c = F.col(cursor)
    sel = df.filter((c > F.lit(start)) & (c <= F.lit(end)))
    k = F.ceil((F.unix_micros(c) - s_us) / F.lit(w_us)) - 1
    lo = F.timestamp_micros(F.lit(s_us) + k * w_us)
    hi = F.least(F.timestamp_micros(F.lit(s_us) + (k + 1) * w_us), F.lit(end).cast("timestamp"))
    return sel.withColumn("window_start", lo).withColumn("window_end", hi)


def date_chunks(ranges: DataFrame, first: str, last: str, days: int,
                start_name: str = "chunk_start", end_name: str = "chunk_end") -> DataFrame:
    """Split each row's inclusive date range into chunks of ``days`` days.

    Chunk k starts at first + k*days and ends at the earlier of its start +
    days - 1 and ``last``; every day is covered exactly once.
    """
    n = F.floor(F.datediff(F.col(last), F.col(first)) / F.lit(days))
    exploded = ranges.withColumn("__k", F.explode(F.sequence(F.lit(0), n.cast("int"))))
    begin = F.date_add(F.col(first), F.col("__k") * days)
    return exploded.withColumn(start_name, begin).withColumn(
        end_name, F.least(F.date_add(begin, days - 1), F.col(last))).drop("__k")


def advance_cursors(scopes: DataFrame, scope: str, old: str, rows: DataFrame,
                    cursor: str, failed: str) -> DataFrame:
    """One cursor per scope: the greatest cursor read after the old one, or the
    old one when nothing is new.  A failed scope keeps its old cursor and
    reads nothing."""
    joined = rows.select(scope, cursor).join(scopes.select(scope, old, failed), scope)
    fresh = joined.filter(F.col(cursor) > F.col(old)).groupBy(scope).agg(
        F.count(F.lit(1)).alias("rows_read"), F.max(cursor).alias("__top"))
    out = scopes.join(fresh, scope, "left")
    return out.select(
        scope,
        F.when(F.col(failed), F.col(old)).otherwise(F.coalesce("__top", F.col(old))).alias("cursor"),
        F.when(F.col(failed), F.lit(0)).otherwise(F.coalesce("rows_read", F.lit(0))).cast("long").alias("rows_read"),
        F.col(failed).alias("failed"))


def restate(stored: DataFrame, fresh: DataFrame, date: str, first_day: dt.date,
            last_day: dt.date) -> DataFrame:
    """Replace the stored rows of the trailing days with fresh rows.

    Stored rows dated inside [first_day, last_day] are dropped even when the
    fresh report has no row for their key; older rows stay untouched.
    """
    inside = (F.col(date) >= F.lit(first_day)) & (F.col(date) <= F.lit(last_day))
    return stored.filter(~inside).unionByName(fresh.filter(inside))


def balance(parents: DataFrame, key: str, weight: str, tasks: int = 8, parts: int = 1024) -> DataFrame:
    """Assign each parent to one of ``tasks`` tasks by weight (0 counts as 1).

    Picture the parents end to end on a line, each as long as its weight, and
    the line cut into ``tasks`` equal stretches: a parent goes to the stretch
    in which it starts.  So every task's total stays within the mean load plus
    the greatest single weight.  The line is laid out in hashed ``parts``, so
    that no task sorts all parents: only the lengths of the parts are summed
    in one place.
    """
    w = F.greatest(F.coalesce(F.col(weight), F.lit(0)), F.lit(1))
    placed = parents.withColumn(weight, w.cast("long")).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    lengths = placed.groupBy("_part").agg(F.sum(weight).alias("_length"))
    line = Window.orderBy("_part")
    starts = lengths.select("_part", (F.sum("_length").over(line) - F.col("_length")).alias("_part_start"),
                            F.sum("_length").over(Window.partitionBy()).alias("_total"))
    inside = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("_part_start") + F.sum(weight).over(inside) - F.col(weight)
    return placed.join(starts, "_part").withColumn("_start", start).withColumn(
        "task", F.expr(f"int(_start * {tasks} div _total)")).drop("_part", "_part_start", "_total", "_start")
