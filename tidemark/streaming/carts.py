"""Shopping carts that users filled and left without buying, for reminders.

The stream keeps the event table, one row per event.  What changes there in
additions to carts and in purchases goes on to a log by user, and the carts of
the users it names are made anew from their part of the log.  So a purchase
that arrives late withdraws the cart that it paid for.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.merge import KeyedState, current_rows, rebuild_touched, rebuilt_rows
from tidemark.plans.product_events_sql import with_events
from tidemark.session import scratch_path
from tidemark.streaming.feeds import event_stream
from tidemark.tables import stream_table

USER_STATE = KeyedState(keys=("distinct_id",), order=("event_time",))
LINE = ["distinct_id", "event_key", "file_name", "line_number"]
PATIENCE = dt.timedelta(hours=24)

ABANDONED_CARTS = with_events("""
, additions AS (
  SELECT user_id, event_time, item_id, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous
  FROM ev WHERE event_name = 'add to cart' AND user_id IS NOT NULL),
purchases AS (SELECT DISTINCT user_id, event_time FROM ev WHERE event_name = 'purchase'),
carts AS (
  SELECT *, count(*) FILTER (previous IS NULL OR event_time > previous + INTERVAL 24 HOURS OR EXISTS (
      SELECT 1 FROM purchases p WHERE p.user_id = a.user_id AND p.event_time >= a.previous AND p.event_time < a.event_time))
    OVER (PARTITION BY user_id ORDER BY event_time) AS cart
  FROM additions a),
filled AS (
  SELECT user_id, min(event_time) AS started_at, max(event_time) AS last_added_at, count(*) AS additions,
    coalesce(list_sort(list(DISTINCT item_id) FILTER (item_id IS NOT NULL)), []) AS item_ids
  FROM carts GROUP BY user_id, cart)
SELECT user_id AS distinct_id, started_at, last_added_at, additions, item_ids FROM filled f
WHERE last_added_at + INTERVAL 24 HOURS <= (SELECT max(event_time) FROM ev) AND NOT EXISTS (
  SELECT 1 FROM purchases p WHERE p.user_id = f.user_id AND p.event_time BETWEEN last_added_at AND last_added_at + INTERVAL 24 HOURS)
""")


def cart_events(events: DataFrame) -> DataFrame:
    """The additions to carts and purchases of known users in rows of the event table."""
    name = F.lower(F.trim("event"))
    return events.where(name.isin("add to cart", "purchase") & F.col("distinct_id").isNotNull()).select(
        *LINE, "event_time", (name == "purchase").alias("is_purchase"), "item_id")


def unpaid_carts(log: DataFrame) -> DataFrame:
    """The carts without a purchase within 24 hours of their last addition, from the log of their users.

    A line of the log may come repeatedly; one that was withdrawn doesn't
    count.  A purchase at the time of an addition comes after it.
    """
    withdrawn = log.where("is_delete").select(*LINE).distinct()
    events = log.where("not is_delete").dropDuplicates(LINE).join(withdrawn, LINE, "left_anti")
    order = Window.partitionBy("distinct_id").orderBy("event_time", "is_purchase")

    def beside(offset: int, name: str):
        return F.lag(name, offset).over(order)

    follows = ~beside(1, "is_purchase") & (F.col("event_time") <= beside(1, "event_time") + F.lit(PATIENCE))
    pays = beside(-1, "is_purchase") & (beside(-1, "event_time") <= F.col("event_time") + F.lit(PATIENCE))
    marked = events.withColumns({"_begins": (~F.coalesce(follows, F.lit(False))).cast("int"),
                                 "_paid": F.coalesce(pays, F.lit(False))})
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("_cart", F.sum("_begins").over(running)).where("not is_purchase").groupBy(
        "distinct_id", "_cart").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("last_added_at"),
        F.count(F.lit(1)).alias("additions"), F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.bool_or("_paid").alias("_paid")).where("not _paid").drop("_cart", "_paid")


def cart_stream(lines: DataFrame, events: str, log: str, carts: str, checkpoint: str) -> StreamingQuery:
    """Keep the tables ``events``, ``log`` and ``carts`` from a stream of raw export lines."""
    def update_carts(before: DataFrame | None, after: DataFrame) -> None:
        now = cart_events(after)
        changes = now.withColumn("is_delete", F.lit(False))
        if before is not None:
            old = cart_events(before)
            changes = now.join(old, LINE, "left_anti").withColumn("is_delete", F.lit(False)).unionByName(
                old.join(now, LINE, "left_anti").withColumn("is_delete", F.lit(True)))
        # A batch that is repeated after a fault may find part of its changes
        # stored already, so it must not replace what it logged before.
        rebuild_touched(changes, log, carts, USER_STATE, unpaid_carts, uuid.uuid4().hex)

    return event_stream(lines, events, checkpoint, audit=update_carts)


def abandoned_carts(spark: SparkSession, events: str, carts: str) -> DataFrame:
    """The stored carts that are decided: their last addition lies 24 hours before the latest event or earlier."""
    latest = current_rows(spark, events).select(F.max("event_time")).scalar()
    return rebuilt_rows(spark, carts).where(F.col("last_added_at") + F.lit(PATIENCE) <= latest).select(
        "distinct_id", "started_at", "last_added_at", "additions", "item_ids")


def abandoned_carts_stream(spark: SparkSession, root: str) -> DataFrame:
    """The abandoned carts after streaming all export lines into new tables."""
    base = scratch_path(spark, "carts")
    cart_stream(stream_table(spark, root, "product_events"), f"{base}/events", f"{base}/log", f"{base}/carts",
                f"{base}/checkpoint").awaitTermination()
    return abandoned_carts(spark, f"{base}/events", f"{base}/carts")
