"""Code-host records: current issues, pull requests, comments, commits, reviews and repositories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import latest_per_key
from tidemark.operators.medians import with_medians
from tidemark.tables import read_table

HOUR = 3600
REPOSITORY = ("repository_owner", "repository_name")


def current_records(versions: DataFrame) -> DataFrame:
    """The last version of every record of the incremental feed.

    Repositories come as full listings, so only the latest listing counts: a
    repository that it lacks is gone.
    """
    is_listing = F.col("resource") == "repositories"
    listed = versions.where(is_listing)
    latest = listed.agg(F.max("fetched_at").alias("fetched_at"))
    changed = latest_per_key(versions.where(~is_listing), ["resource", "record_id"],
                             [F.col("updated_at"), F.col("fetched_at")])
    return changed.select(*versions.columns).unionByName(
        listed.join(latest, "fetched_at", "left_semi").dropDuplicates(["record_id"]))


def code_host_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current records of all resources of the code host."""
    return current_records(read_table(spark, root, "code_host_records"))


def code_review_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """How fast pull requests are reviewed and merged, per repository and week opened.

    A review counts if somebody known other than the author gave it after the
    pull request was created.
    """
    current = code_host_ingest(spark, root)
    opened = current.where("resource = 'pull_requests'").select(
        "record_id", *REPOSITORY, "number", "author", "created_at", "merged_at")
    reviews = current.where("resource = 'reviews' and author is not null").select(
        *REPOSITORY, "number", F.col("author").alias("reviewer"), F.col("created_at").alias("reviewed_at"))
    counted = (F.col("reviewed_at") >= F.col("created_at")) & ~F.coalesce(F.col("reviewer") == F.col("author"), F.lit(False))
    first = (opened.join(reviews, [*REPOSITORY, "number"]).where(counted)
             .groupBy("record_id").agg(F.min("reviewed_at").alias("reviewed_at")))

    def hours(end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros("created_at")) / (HOUR * 1_000_000)

    week = F.to_date(F.date_trunc("week", "created_at"))
    requests = opened.join(first, "record_id", "left").select(
        *REPOSITORY, week.alias("week_start"), "reviewed_at", "merged_at",
        hours("reviewed_at").alias("median_review_hours"), hours("merged_at").alias("median_merge_hours"))
    keys = [*REPOSITORY, "week_start"]
    weeks = requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("opened"), F.count("reviewed_at").alias("reviewed"), F.count("merged_at").alias("merged"))
    return with_medians(weeks, requests, keys, ["median_review_hours", "median_merge_hours"])
