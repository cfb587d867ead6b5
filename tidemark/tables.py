"""Reading the raw tables.  Each table is one Parquet dataset below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import use_utc

RAW_TABLES = (
    "asset_elements", "chat_channels", "chat_messages", "crm_changes",
    "crm_properties", "event_frames", "mail_history", "measurements",
    "pi_points", "product_events", "survey_questions", "survey_responses",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet``; zone-less timestamps become UTC instants."""
    use_utc(spark)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return to_instants(df)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The same table as a stream of its files."""
    use_utc(spark)
    root = root.rstrip("/")
    schema = spark.read.parquet(f"{root}/{name}.parquet").schema
    # As a glob, the path may name a single file as well as a folder.
    return to_instants(spark.readStream.schema(schema).parquet(f"{root}/{{{name}.parquet}}"))


def to_instants(df: DataFrame) -> DataFrame:
    """Cast top-level ``timestamp_ntz`` columns to UTC ``timestamp`` columns."""
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if f.dataType.typeName() == "timestamp_ntz"
    }
    return df.withColumns(casts) if casts else df
