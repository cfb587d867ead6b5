"""Streaming versions of the change-feed jobs.

Each function starts a query that merges a stream of raw rows into a keyed
state table (see ``upsert``), and a companion function reads the table's
current rows in the same shape as the batch job, so a finished stream and a
batch run over the same rows give equal tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.json import with_lineage
from tidemark.operators.merge import rebuilt_rows
from tidemark.plans import chat, crm, crm_modules, historian, product_events
from tidemark.session import scratch_path
from tidemark.streaming.upsert import (KeyedState, append_stream, current_rows, history_stream, upsert_stream,
                                       without_repeats)
from tidemark.tables import stream_table

CRM_STATE = crm.CURRENT_STATE
CHAT_STATE = chat.MESSAGE_STATE
# Series rows are bucketed by the day of their timestamp: late reads rewrite
# only the days they touch.
SERIES_STATE = KeyedState(keys=(historian.KEY, historian.TIME), order=historian.SERIES_ORDER,
                          bucket=lambda: F.to_date(historian.TIME), few_per_key=True,
                          task_rows=500_000)
# The earliest (file, line) of an event wins; lines without an insert id are
# keyed by their own position.
EVENT_STATE = KeyedState(keys=("event_key",), order=("file_name", "line_number"), pick="min", few_per_key=True)


def crm_upsert_stream(changes: DataFrame, target: str, checkpoint: str,
                      quarantine: str | None = None) -> StreamingQuery:
    """Merge a stream of raw CRM change rows into the current-object state."""
    return upsert_stream(changes, crm.split_feed, target, checkpoint, CRM_STATE, quarantine)


def crm_current_from_state(spark: SparkSession, target: str) -> DataFrame:
    return crm.read_current(spark, target)


def chat_sync_stream(messages: DataFrame, target: str, checkpoint: str,
                     quarantine: str | None = None) -> StreamingQuery:
    """Merge a stream of raw chat message changes into the message state."""
    return upsert_stream(messages, chat.message_feed, target, checkpoint, CHAT_STATE, quarantine)


def chat_current_from_state(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(spark, target, is_delete="is_delete").select(*chat.message_fields())


def _series_prepare(batch: DataFrame):
    return (batch.filter(F.col(historian.TIME).isNotNull()),
            batch.filter(F.col(historian.TIME).isNull()))


def series_stream(reads: DataFrame, target: str, checkpoint: str, quarantine: str | None = None,
                  audit: Callable[[DataFrame | None, DataFrame], None] | None = None) -> StreamingQuery:
    """Merge a stream of raw historian reads into the series state, by day.

    Late reads are applied whenever they arrive; no watermark drops them.
    Reads without a timestamp are counted in the quarantine folder.
    """
    return upsert_stream(reads, _series_prepare, target, checkpoint, SERIES_STATE, quarantine, audit=audit)


def series_from_state(spark: SparkSession, target: str) -> DataFrame:
    return historian.series_columns(current_rows(spark, target)).select(*historian.SERIES_COLUMNS)


def event_lines(batch: DataFrame):
    lines = product_events.classify_lines(batch)
    ok = product_events.extract_events(lines).filter(F.col("status") == "ok").drop("status")
    keyed = ok.withColumn("event_key", F.coalesce(
        F.concat(F.lit("id:"), F.col("insert_id")),
        F.concat(F.lit("line:"), F.col("file_name"), F.lit(":"), F.col("line_number").cast("string"))))
    bad = lines.filter(F.col("status") == "malformed").select("file_name", "line_number", "line")
    return keyed, bad


def event_stream(lines: DataFrame, target: str, checkpoint: str, quarantine: str | None = None,
                 audit: Callable[[DataFrame | None, DataFrame], None] | None = None) -> StreamingQuery:
    """Merge a stream of raw export lines into the event table, one row per
    insert id (its earliest line), across batches and restarts."""
    return upsert_stream(lines, event_lines, target, checkpoint, EVENT_STATE, quarantine, audit=audit)


def events_from_state(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(spark, target).select(*product_events.INGEST_COLUMNS)


def module_history_stream(records: DataFrame, landed: DataFrame, log: str, target: str, checkpoint: str,
                          quarantine: str | None = None) -> StreamingQuery:
    """Merge the streams of module records and of their deletions into one version history."""
    changes = crm_modules.record_changes(records).unionByName(crm_modules.deletion_changes(landed))
    return history_stream(changes, crm_modules.split_changes, log, target, checkpoint, crm_modules.RECORD_STATE,
                          crm_modules.record_versions, quarantine)


# Each job below streams a whole raw table into new stored tables, up to the
# rows present at its start, and returns the stored result.

def _finished(spark: SparkSession, root: str, table: str, start: Callable[..., StreamingQuery]) -> str:
    base = scratch_path(spark, f"stream-{table}")
    start(stream_table(spark, root, table), f"{base}/target", f"{base}/checkpoint", f"{base}/quarantine").awaitTermination()
    return f"{base}/target"


def measurements_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The series table, kept by a stream of historian reads."""
    return series_from_state(spark, _finished(spark, root, "measurements", series_stream))


def crm_objects_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current CRM objects, kept by a stream of changes."""
    return crm_current_from_state(spark, _finished(spark, root, "crm_changes", crm_upsert_stream))


def chat_messages_stream_sync(spark: SparkSession, root: str) -> DataFrame:
    """The current chat messages, kept by a stream of changes."""
    return chat_current_from_state(spark, _finished(spark, root, "chat_messages", chat_sync_stream))


def product_events_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The event table, kept by a stream of export lines."""
    return events_from_state(spark, _finished(spark, root, "product_events", event_stream))


def crm_module_history_stream(spark: SparkSession, root: str) -> DataFrame:
    """The version history of module records, kept by the streams of records and of deletions."""
    base = scratch_path(spark, "stream-modules")
    module_history_stream(stream_table(spark, root, "module_records"), stream_table(spark, root, "landed_records"),
                          f"{base}/log", f"{base}/target", f"{base}/checkpoint", f"{base}/quarantine").awaitTermination()
    return rebuilt_rows(spark, f"{base}/target")


def mail_log_stream(spark: SparkSession, root: str, lookback: str = "1 day") -> DataFrame:
    """The mailbox change logs as one append-only table, kept by a stream.

    Each fetch reads an overlap again; a record that comes once more within
    ``lookback`` of its fetch is left out, and older records are forgotten, so
    the stream's memory stays bounded.  Rows name the table they come from.
    """
    base = scratch_path(spark, "stream-mail-log")
    records = stream_table(spark, root, "mail_history").select(
        "mailbox", "history_id", F.col("messages_added.message.id").alias("added_ids"),
        F.col("messages_deleted.message.id").alias("deleted_ids"), "fetched_at")
    once = without_repeats(records, ["mailbox", "history_id"], "fetched_at", lookback)
    append_stream(with_lineage(once, source="mail_history"), f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/log")
