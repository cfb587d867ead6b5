"""Helpdesk tickets from an incremental export that pages by time.

The export returns tickets changed in [``start_time``, ``end_time``) in
numbered pages.  A chain of pages is serial, so parallelism comes from
reading several time slices at once.  Tickets are then applied as a change
feed (latest ``updated_at`` wins).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import utc_instant
from tidemark.operators.cdc import apply_changes
from tidemark.sources.pages import Paging, Retry, Transport, fetch_pages, page_items

PAGED = Paging(kind="page_number", items="tickets", param="page", size_param="per_page", size=100, first=1)
TICKET_FIELDS = "id string, subject string, status string, priority string, updated_at string, created_at string"


def slice_requests(spark: SparkSession, url: str, start: dt.datetime, end: dt.datetime,
                   width: dt.timedelta) -> DataFrame:
    """One export request per time slice [lo, hi) of the range, as epoch seconds."""
    n = int((end - start) / width) + 1
    lo0 = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    step = int(width.total_seconds())
    stop = int(end.replace(tzinfo=dt.timezone.utc).timestamp())
    return spark.range(n).select(
        F.concat(F.lit("slice-"), F.col("id").cast("string")).alias("request_id"),
        F.lit(url).alias("url"),
        F.to_json(F.struct(
            F.least(F.lit(lo0) + (F.col("id") + 1) * step, F.lit(stop)).alias("end_time"),
            (F.lit(lo0) + F.col("id") * step).alias("start_time"))).alias("params"))


def read_tickets(requests: DataFrame, transport: Transport, retry: Retry = Retry()) -> DataFrame:
    """Ticket versions from every time slice."""
    pages = fetch_pages(requests, transport, PAGED, retry, tasks=8)
    return page_items(pages, "tickets", TICKET_FIELDS)


def current_tickets(versions: DataFrame) -> DataFrame:
    """The latest version of every ticket."""
    staged = versions.withColumn("seq", utc_instant("updated_at")).filter(
        F.col("id").isNotNull() & F.col("seq").isNotNull())
    cur = apply_changes(staged, ["id"], "seq", tiebreak=[F.col("status"), F.col("subject")])
    return cur.select("id", "subject", "status", "priority", utc_instant("created_at").alias("created_at"),
                      F.col("seq").alias("updated_at"))
