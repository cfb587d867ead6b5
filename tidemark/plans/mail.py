"""Mailbox change log: added and deleted messages and label changes per
mailbox, ordered by a history id that rises per mailbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import changes_from_log
from tidemark.operators.merge import KeyedState, current_rows, merge_batch, rebuild_touched
from tidemark.session import scratch_path
from tidemark.tables import read_table

# Order of events inside one log record: an add, then label additions, then
# label removals, then a delete.
ADD, LABEL_ADD, LABEL_REMOVE, DELETE = 0, 1, 2, 3


def mail_message_changes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct added and deleted message ids per mailbox, each with the first
    log record that shows the change."""
    log = read_table(spark, root, "mail_history")
    out = changes_from_log(log, ["mailbox"], "history_id",
                           {"added": "messages_added", "deleted": "messages_deleted"},
                           entity="message.id", carry=["message.thread_id"])
    return out.select("mailbox", F.col("entity_id").alias("message_id"), "change",
                      "history_id", "thread_id")


def message_events(log: DataFrame) -> DataFrame:
    """Every per-message event of the log: (mailbox, message_id, history_id,
    kind, thread_id, label_ids, label)."""
    def side(col, kind):
        e = log.select("mailbox", "history_id", F.explode(col).alias("__e"))
        cols = ["mailbox", F.col("__e.message.id").alias("message_id"), "history_id",
                F.lit(kind).alias("kind"), F.col("__e.message.thread_id").alias("thread_id")]
        no_labels = F.lit(None).cast("array<string>").alias("label_ids")
        no_label = F.lit(None).cast("string").alias("label")
        if kind == ADD:
            return e.select(*cols, F.col("__e.message.label_ids").alias("label_ids"), no_label)
        if kind == DELETE:
            return e.select(*cols, no_labels, no_label)
        return e.select(*cols, no_labels, F.explode("__e.label_ids").alias("label"))
    parts = [side("messages_added", ADD), side("labels_added", LABEL_ADD),
             side("labels_removed", LABEL_REMOVE), side("messages_deleted", DELETE)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("message_id").isNotNull())


def mail_messages_current(spark: SparkSession, root: str) -> DataFrame:
    """The live messages of each mailbox with their current labels."""
    return current_messages(read_table(spark, root, "mail_history"))


# Stored state of the mailbox jobs: messages are rebuilt per mailbox bucket
# from the retained log; the cursor keeps the greatest history id.
MAILBOX_STATE = KeyedState(keys=("mailbox",), order=("history_id",))


def write_messages(log_batch: DataFrame, log: str, target: str, cursors: str, batch_id: str) -> None:
    """Add a batch of log records: rebuild the messages of the mailboxes it
    touches from the retained log, and store each mailbox's next cursor."""
    rebuild_touched(log_batch, log, target, MAILBOX_STATE, current_messages, batch_id)
    _write_cursors(log_batch, cursors)


def _write_cursors(log_batch: DataFrame, cursors: str) -> None:
    merge_batch(log_batch.groupBy("mailbox").agg(F.max("history_id").alias("history_id")), cursors, MAILBOX_STATE)


def current_messages(log: DataFrame) -> DataFrame:
    """Live messages with current labels from log records.

    A message is live when its last add-or-delete is an add.  Its labels start
    from that add and then follow later label changes in log order; each
    label's final state is decided by its own last change after the add, so
    no message's history is gathered in one place.
    """
    ev = message_events(log)
    keys = ["mailbox", "message_id"]
    pos = F.struct(F.col("history_id"), F.col("kind"))
    state = ev.groupBy(*keys).agg(
        F.max("history_id").alias("last_history_id"),
        F.max_by(F.struct("kind", "thread_id", "label_ids", "history_id"),
                 F.when(F.col("kind").isin(ADD, DELETE), pos)).alias("__last"))
    live = state.filter(F.col("__last.kind") == ADD).select(
        *keys, "last_history_id", F.col("__last.thread_id").alias("thread_id"),
        F.col("__last.label_ids").alias("__start"), F.col("__last.history_id").alias("__add_at"))
    changes = ev.filter(F.col("kind").isin(LABEL_ADD, LABEL_REMOVE)).join(
        live.select(*keys, "__add_at"), keys).filter(F.col("history_id") >= F.col("__add_at"))
    final = changes.groupBy(*keys, "label").agg(F.max_by("kind", pos).alias("__k"))
    initial = live.select(*keys, F.explode("__start").alias("label")).withColumn("__init", F.lit(True))
    labels = initial.join(final, [*keys, "label"], "full_outer").filter(
        F.when(F.col("__k").isNotNull(), F.col("__k") == LABEL_ADD).otherwise(F.col("__init")))
    sets = labels.filter(F.col("label").isNotNull()).groupBy(*keys).agg(
        F.array_sort(F.collect_set("label")).alias("label_ids"))
    out = live.join(sets, keys, "left")
    return out.select(*keys, "thread_id", "last_history_id",
                      F.coalesce("label_ids", F.array().cast("array<string>")).alias("label_ids"))


def thread_states(log: DataFrame) -> DataFrame:
    """The threads of each mailbox from log records; ``is_delete`` marks those without a live message.

    A message belongs to the thread of its last add, also once it is deleted;
    messages that were never added belong to none.
    """
    keys = ["mailbox", "message_id"]
    added = F.when(F.col("kind") == ADD, F.struct("history_id", "thread_id"))
    seen = message_events(log).groupBy(*keys).agg(
        F.max("history_id").alias("history_id"), F.max(added)["thread_id"].alias("thread_id")).where("thread_id is not null")
    messages = seen.join(current_messages(log).select(*keys, "label_ids"), keys, "left")
    threads = messages.groupBy("mailbox", "thread_id").agg(
        F.count("label_ids").alias("message_count"),
        F.count_if(F.array_contains("label_ids", "UNREAD")).alias("unread_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("label_ids")))).alias("label_ids"),
        F.max("history_id").alias("last_history_id"))
    return threads.withColumn("is_delete", F.col("message_count") == 0)


def write_threads(log_batch: DataFrame, log: str, target: str, cursors: str, batch_id: str) -> None:
    """Add a batch of log records to the thread table, and store each mailbox's next cursor.

    A thread that lost its last message stays in the table as a delete.
    """
    rebuild_touched(log_batch, log, target, MAILBOX_STATE, thread_states, batch_id)
    _write_cursors(log_batch, cursors)


def read_threads(spark: SparkSession, target: str) -> DataFrame:
    """The threads of a stored table that have live messages."""
    return current_rows(spark, target, "is_delete").drop("is_delete")


def mail_threads_current(spark: SparkSession, root: str) -> DataFrame:
    """The conversations that each mailbox holds, with their size, unread messages and labels,
    written to a new thread table and read from it."""
    base = scratch_path(spark, "threads")
    write_threads(read_table(spark, root, "mail_history"), f"{base}/log", f"{base}/threads", f"{base}/cursors", "first")
    return read_threads(spark, f"{base}/threads")


def mail_cursor_replay(spark: SparkSession, root: str,
                       stored_before: dt.datetime = dt.datetime(2024, 2, 15)) -> DataFrame:
    """Changes strictly after each mailbox's stored history cursor, with the
    next cursor.  The stored cursor stands in as the greatest history id
    fetched before ``stored_before`` (0 when none)."""
    log = read_table(spark, root, "mail_history")
    cut = F.lit(stored_before.replace(tzinfo=dt.timezone.utc))
    cursors = log.groupBy("mailbox").agg(
        F.coalesce(F.max(F.when(F.col("fetched_at") < cut, F.col("history_id"))), F.lit(0)).alias("__cursor"))
    taken = log.join(cursors, "mailbox").filter(F.col("history_id") > F.col("__cursor")).select(
        "mailbox", "history_id", F.size("messages_added").cast("int").alias("added_count"),
        F.size("messages_deleted").cast("int").alias("deleted_count")).dropDuplicates(["mailbox", "history_id"])
    nxt = taken.groupBy("mailbox").agg(F.max("history_id").alias("next_cursor"))
    return taken.join(nxt, "mailbox").select("mailbox", "history_id", "added_count",
                                             "deleted_count", "next_cursor")
