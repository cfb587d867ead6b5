"""Several change feeds kept current run by run.

A run merges only its own new rows into the stored tables and notes which
records it changed.  Rejected rows are kept per run.  Any split of the feeds
into runs gives the same tables, and a repeated run changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import CHANGED_IN_RUN, KeyedState, current_rows, merge_batch, read_if_written
from tidemark.plans import chat, crm, surveys
from tidemark.session import scratch_path
from tidemark.tables import read_table


@dataclass(frozen=True)
class Feed:
    """How a feed's raw rows are split into accepted and rejected ones, stored and published."""

    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    state: KeyedState
    published: Callable[[], list[Column]]
    is_delete: str | None = None


FEEDS = {
    "crm_changes": Feed(crm.split_feed, crm.CURRENT_STATE, crm.object_fields, "archived"),
    "chat_messages": Feed(chat.message_feed, chat.MESSAGE_STATE, chat.message_fields, "is_delete"),
    "survey_responses": Feed(surveys.response_feed, surveys.RESPONSE_STATE, surveys.response_fields),
}


def load_run(new_rows: Mapping[str, DataFrame], folder: str, run: int) -> None:
    """Merge a run's new raw rows, by feed name, into the tables below ``folder``."""
    for name, raw in new_rows.items():
        feed = FEEDS[name]
        accepted, rejected = feed.split(raw)
        (rejected.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(f"{folder}/rejected/{name}"))
        deleted = [F.coalesce(F.col(feed.is_delete), F.lit(False)).alias("_deleted")] if feed.is_delete else []
        merge_batch(accepted, f"{folder}/tables/{name}", feed.state, run, [*feed.published(), *deleted])


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rejected rows per table, run and reason."""
    counts = [spark.createDataFrame([], "table_name string, run int, reject_reason string, row_count long")]
    for name in FEEDS:
        rejected = read_if_written(spark, f"{folder}/rejected/{name}")
        if rejected is not None:
            counts.append(rejected.groupBy(F.lit(name).alias("table_name"), "run", "reject_reason").agg(
                F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def changed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the stored tables with the run that last changed it."""
    parts = [current_rows(spark, f"{folder}/tables/{name}", feed.is_delete).select(
        F.lit(name).alias("table_name"), F.concat_ws("/", *feed.state.keys).alias("record_key"), CHANGED_IN_RUN)
        for name, feed in FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


def incremental_ingest(spark: SparkSession, root: str, second_run: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """Load all feeds in two runs, cut at the fetch time ``second_run`` (UTC), into new stored tables."""
    folder = scratch_path(spark, "incremental")
    early = F.coalesce(F.col("fetched_at") < F.lit(second_run.replace(tzinfo=dt.timezone.utc)), F.lit(False))
    raw = {name: read_table(spark, root, name) for name in FEEDS}
    for run, chosen in ((1, early), (2, ~early)):
        load_run({name: rows.where(chosen) for name, rows in raw.items()}, folder, run)
    return changed_records(spark, folder)
