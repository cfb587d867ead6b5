"""The free-form attributes of event frames as typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.conform import conform
from tidemark.functions.nested import blanks_to_null, snake_case_fields
from tidemark.plans.historian import FRAME_KEY, current_frames

# The attributes that operators fill in, under the names of the entry form.
ATTRIBUTES = T.StructType([
    T.StructField("Reason", T.StringType()), T.StructField("Shift", T.StringType()),
    T.StructField("Peak Value", T.DoubleType()), T.StructField("Limits", T.ArrayType(T.DoubleType())),
    T.StructField("Operator Note", T.StringType()),
    T.StructField("Batch", T.StructType([
        T.StructField("id", T.StringType(), False), T.StructField("grade", T.StringType()), T.StructField("yield", T.DoubleType())])),
])

EVENT_FRAME_DETAILS = """
WITH frames AS (
  SELECT event_frame_webid, attributes FROM event_frames
  QUALIFY row_number() OVER (PARTITION BY event_frame_webid ORDER BY ingestion_timestamp DESC, end_time DESC NULLS LAST) = 1)
SELECT event_frame_webid, nullif(attributes->>'$.Reason', '') AS reason, nullif(attributes->>'$.Shift', '') AS shift,
  CAST(attributes->>'$."Peak Value"' AS DOUBLE) AS peak_value, CAST(attributes->'$.Limits' AS DOUBLE[]) AS limits,
  nullif(attributes->>'$."Operator Note"', '') AS operator_note, attributes->>'$.Batch.id' AS batch_id,
  attributes->>'$.Batch.grade' AS batch_grade, CAST(attributes->>'$.Batch.yield' AS DOUBLE) AS batch_yield,
  CASE WHEN attributes IS NULL THEN 'payload is not JSON' END AS error
FROM frames
"""


def typed_attributes(frames: DataFrame) -> DataFrame:
    """One row per frame with its typed attributes; a frame whose attributes
    don't conform keeps its row, with the ``error`` and nulls."""
    good, bad = conform(frames, "attributes", ATTRIBUTES, keep=(FRAME_KEY,))
    rows = good.unionByName(bad.drop("attributes"), allowMissingColumns=True)
    clean = blanks_to_null(snake_case_fields(rows))
    batch = [F.col(f"batch.{name}").alias(f"batch_{name}") for name in ("id", "grade", "yield")]
    return clean.select(FRAME_KEY, "reason", "shift", "peak_value", "limits", "operator_note", *batch, "error")


def event_frame_details(spark: SparkSession, root: str) -> DataFrame:
    """The typed attributes of every current event frame."""
    return typed_attributes(current_frames(spark, root))
