"""Monthly loads of several feeds into stored tables, with a log of what every run changed.

Each feed is kept by its own mode: events are appended, channel listings
replace each other, messages and responses keep their current rows, and CRM
objects their version history.  A run merges only its own new rows.  A
repeated run changes neither the tables nor the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cdc import diff_snapshot, split_rejected
from tidemark.operators.merge import KeyedState, merge_batch, read_if_written, rebuild_touched
from tidemark.plans import chat, crm, product_events, surveys
from tidemark.session import scratch_path
from tidemark.streaming import feeds
from tidemark.tables import read_table

LOG = "table_name string, run_month date, inserted long, updated long, deleted long"
Audit = Callable[[DataFrame | None, DataFrame], None]


@dataclass(frozen=True)
class StoredFeed:
    """How a feed's rows arrive, are split into accepted and rejected ones, stored and published.

    ``keys`` and ``values`` are the columns of the published table, over its
    stored rows.
    """

    arrived: Callable[[], Column]
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    apply: Callable[[DataFrame, str, str, Audit], None]
    keys: Sequence[str]
    values: Callable[[], list[Column]]
    is_delete: str | None = None

    def published(self, stored: DataFrame) -> DataFrame:
        """The keys of the published rows and a digest ``row`` of all their values, nulls included."""
        if self.is_delete is not None:
            stored = stored.where(~F.coalesce(F.col(self.is_delete), F.lit(False)))
        text = F.to_json(F.struct(*self.values()), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
        return stored.select(*self.keys, F.unhex(F.sha2(text, 256)).alias("row"))


def keep_current(accepted: DataFrame, path: str, run: str, audit: Audit, state: KeyedState) -> None:
    merge_batch(accepted, path, state, audit=audit)


def keep_history(accepted: DataFrame, path: str, run: str, audit: Audit, state: KeyedState,
                 build: Callable[[DataFrame], DataFrame]) -> None:
    rebuild_touched(accepted, f"{path}-changes", path, state, build, run, audit, by_key=True)


def keep_listing(accepted: DataFrame, path: str, run: str, audit: Audit, version: str) -> None:
    """Replace the stored listing by the run's last one, unless the stored one is as new."""
    stored = read_if_written(accepted.sparkSession, path)
    last = accepted.agg(F.max(version)).first()[0]
    newest = stored.agg(F.max(version)).first()[0] if stored is not None else None
    if last is None or (newest is not None and newest >= last):
        return
    listing = accepted.where(F.col(version) == last).distinct().checkpoint()
    audit(stored, listing)
    listing.write.mode("overwrite").parquet(path)


def split_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    events, malformed = feeds.event_lines(raw)
    return events, malformed.withColumn("reject_reason", F.lit("malformed line"))


def channel_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_rejected(raw, {"missing key": F.col("channel_id").isNull()})


def event_values() -> list[Column]:
    properties = F.array_sort(F.map_entries("custom_properties"))
    return [properties if c == "custom_properties" else F.col(c) for c in product_events.INGEST_COLUMNS]


def fetched() -> Column:
    return F.col("fetched_at")


FEEDS = {
    "crm_changes": StoredFeed(
        fetched, crm.split_feed, partial(keep_history, state=crm.CURRENT_STATE, build=crm.build_history),
        ("object_type", "id", "valid_from"), lambda: [F.col(c) for c in ("valid_to", "properties", "associations")]),
    "chat_messages": StoredFeed(
        fetched, chat.message_feed, partial(keep_current, state=chat.MESSAGE_STATE),
        ("channel_id", "id"), chat.message_fields, "is_delete"),
    "survey_responses": StoredFeed(
        fetched, surveys.response_feed, partial(keep_current, state=surveys.RESPONSE_STATE), ("id",), surveys.response_fields),
    "chat_channels": StoredFeed(
        lambda: F.col("snapshot_at"), channel_rows, partial(keep_listing, version="snapshot_at"),
        ("channel_id",), lambda: [F.col(c) for c in chat.CHANNEL_ATTRIBUTES]),
    "product_events": StoredFeed(
        lambda: F.regexp_extract("file_name", r"(\d{4}-\d\d-\d\d)", 1).try_cast("timestamp"), split_events,
        partial(keep_current, state=feeds.EVENT_STATE), ("event_key",), event_values),
}


def count_changes(before: DataFrame | None, after: DataFrame, feed: StoredFeed) -> tuple[int, int, int]:
    """How many published rows are new, changed and gone."""
    new = feed.published(after)
    old = feed.published(before if before is not None else after.limit(0))
    kinds = {r["change"]: r["count"] for r in diff_snapshot(old, new, feed.keys, ["row"]).groupBy("change").count().collect()}
    return kinds.get("insert", 0), kinds.get("update", 0), kinds.get("delete", 0)


def load_month(name: str, raw: DataFrame, folder: str, month: dt.date) -> None:
    """Merge one feed's rows of a month into its stored table, and log the run.

    The log is written before the table changes and only once, so it stays
    right if the run fails after that and is repeated.
    """
    spark, feed = raw.sparkSession, FEEDS[name]
    log = read_if_written(spark, f"{folder}/log")
    logged = log is not None and not log.where((F.col("table_name") == name) & (F.col("run_month") == month)).isEmpty()

    def note(changes: tuple[int, int, int]) -> None:
        nonlocal logged
        if not logged:
            spark.createDataFrame([(name, month, *changes)], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
            logged = True

    accepted, rejected = feed.split(raw)
    (rejected.withColumn("run_month", F.lit(month)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_month").parquet(f"{folder}/rejected/{name}"))
    feed.apply(accepted, f"{folder}/tables/{name}", month.isoformat(),
               lambda before, after: None if logged else note(count_changes(before, after, feed)))
    note((0, 0, 0))  # where nothing was merged


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """What every run inserted, updated and deleted, and how many rows each table held after it."""
    so_far = Window.partitionBy("table_name").orderBy("run_month")
    return spark.read.parquet(f"{folder}/log").withColumn("stored", F.sum(F.col("inserted") - F.col("deleted")).over(so_far))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rejected rows per table, run and reason."""
    counts = [spark.createDataFrame([], "table_name string, run_month date, reject_reason string, row_count long")]
    for name in FEEDS:
        rejected = read_if_written(spark, f"{folder}/rejected/{name}")
        if rejected is not None:
            counts.append(rejected.groupBy(F.lit(name).alias("table_name"), "run_month", "reject_reason").agg(
                F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def load_by_month(raw: dict[str, DataFrame], folder: str) -> None:
    """Load each feed month by month, by the time its rows arrived; rows without one belong to the first month."""
    for name, rows in raw.items():
        month = F.to_date(F.trunc(FEEDS[name].arrived(), "month"))
        months = sorted(r[0] for r in rows.select(month).distinct().collect() if r[0] is not None)
        for i, start in enumerate(months):
            own = month == start
            load_month(name, rows.where(own | month.isNull() if i == 0 else own), folder, start)


def load_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Load five feeds into new stored tables, month by month, and report what every run changed."""
    folder = scratch_path(spark, "monthly")
    load_by_month({name: read_table(spark, root, name) for name in FEEDS}, folder)
    return run_log(spark, folder)
