"""Declarations of the raw tables for the ingestion entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import utc_instant
from tidemark.pipeline import TableSpec, ingest
from tidemark.session import scratch_path
from tidemark.tables import read_table


def raw_table_specs(spark: SparkSession, root: str) -> list[TableSpec]:
    """How each raw table is kept current."""
    def load(name):
        return lambda: read_table(spark, root, name)

    def with_version(df: DataFrame) -> DataFrame:
        return df.withColumn("listing_version", F.lit(0))

    return [
        TableSpec("measurements", load("measurements"), "cdc", ("tag_webid", "timestamp"),
                  cursor_field="ingestion_timestamp", tiebreak=("value",),
                  prepare=lambda df: df.filter(F.col("timestamp").isNotNull())),
        TableSpec("pi_points", load("pi_points"), "snapshot", ("point_webid",),
                  version="listing_version", prepare=with_version),
        TableSpec("asset_elements", load("asset_elements"), "snapshot", ("element_webid",),
                  version="listing_version", prepare=with_version),
        TableSpec("event_frames", load("event_frames"), "cdc", ("event_frame_webid",),
                  cursor_field="ingestion_timestamp"),
        TableSpec("crm_changes", load("crm_changes"), "cdc", ("object_type", "id"), sequence_by="seq",
                  delete_when=lambda: F.col("archived"), scd_type=2,
                  payload=("properties", "associations"), tiebreak=("properties", "associations"),
                  prepare=lambda df: df.withColumn("seq", utc_instant("updated_at"))),
        TableSpec("crm_properties", load("crm_properties"), "snapshot", ("object_type", "name"),
                  version="listing_version", prepare=with_version),
        TableSpec("chat_channels", load("chat_channels"), "snapshot", ("channel_id",),
                  version="snapshot_at", scd_type=2,
                  payload=("team_id", "team_name", "channel_name", "description", "membership_type",
                           "created_at", "is_archived")),
        TableSpec("chat_messages", load("chat_messages"), "cdc", ("channel_id", "id"), sequence_by="seq",
                  delete_when=lambda: F.col("removed_reason").isNotNull() | F.col("deleted_at").isNotNull(),
                  tiebreak=("body_content",),
                  prepare=lambda df: df.withColumn("seq", utc_instant("last_modified_at"))),
        TableSpec("product_events", load("product_events"), "append"),
        TableSpec("survey_questions", load("survey_questions"), "snapshot", ("question_id",),
                  version="listing_version", prepare=with_version),
        TableSpec("survey_responses", load("survey_responses"), "cdc", ("id",), sequence_by="seq",
                  prepare=lambda df: df.withColumn("seq", utc_instant("date_modified"))),
        TableSpec("mail_history", load("mail_history"), "append"),
    ]


def ingest_all_tables(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Ingest every raw table by its declared mode and summarise what was written."""
    target = target_root or scratch_path(spark, "ingest")
    return ingest(spark, raw_table_specs(spark, root), target)
