"""User activity as a change feed: each user's current state.

The ``events`` table is read as a change feed keyed by ``user_id`` and
sequenced by ``(ts, event_id)``; an 'error' event is a delete.  The current
state is the user's last change unless that change is a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import apply_changes
from tidemark.tables import read_table


def user_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest event, unless it is an error (a delete)."""
    ev = read_table(spark, root, "events").filter(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    staged = ev.withColumn("__seq", F.struct("ts", "event_id")).withColumn(
        "__del", F.col("event_type") == "error")
    cur = apply_changes(staged, ["user_id"], "__seq", is_delete="__del")
    return cur.select("user_id", "event_id", "ts", "event_type", "value")


USER_CURRENT_STATE_SQL = r"""
SELECT user_id, event_id, ts, event_type, value
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1 AND event_type IS DISTINCT FROM 'error'
"""
