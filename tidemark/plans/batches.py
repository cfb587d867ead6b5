"""What disturbed production batches: trips, alarms and stops of their equipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.intervals import covered_time, overlapping_pairs
from tidemark.operators.relate import references
from tidemark.plans.historian import FRAME_KEY, current_frames
from tidemark.tables import read_table

HOUR_US = 3_600_000_000

BATCH_DISTURBANCES = r"""
WITH frames AS (
  SELECT *, coalesce(end_time, (SELECT max(ingestion_timestamp) FROM event_frames)) AS ends FROM event_frames
  QUALIFY row_number() OVER (PARTITION BY event_frame_webid ORDER BY ingestion_timestamp DESC) = 1),
spans AS (SELECT * FROM frames WHERE start_time < ends AND template_name IS NOT NULL),
elements AS (
  SELECT event_frame_webid AS id, primary_element_webid AS element FROM spans WHERE primary_element_webid IS NOT NULL
  UNION SELECT event_frame_webid, unnest(referenced_element_webids) FROM spans),
hits AS (
  SELECT DISTINCT b.event_frame_webid AS id, d.event_frame_webid AS other, greatest(b.start_time, d.start_time) AS lo,
    least(b.ends, d.ends) AS hi
  FROM spans b JOIN elements x ON x.id = b.event_frame_webid JOIN elements y ON y.element = x.element
  JOIN spans d ON d.event_frame_webid = y.id AND d.start_time < b.ends AND b.start_time < d.ends
  WHERE b.template_name = 'Batch' AND d.template_name <> 'Batch'),
fresh AS (
  SELECT id, other, epoch_us(hi) - epoch_us(greatest(lo, coalesce(max(hi) OVER (
    PARTITION BY id ORDER BY lo, hi, other ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), lo))) AS us FROM hits)
SELECT event_frame_webid, (epoch_us(any_value(ends)) - epoch_us(any_value(start_time))) / 3.6e9 AS batch_hours,
  count(other) AS disturbance_count, coalesce(sum(greatest(us, 0)), 0) / 3.6e9 AS disturbed_hours
FROM spans LEFT JOIN fresh ON id = event_frame_webid WHERE template_name = 'Batch' GROUP BY ALL
"""


def batch_disturbances(spark: SparkSession, root: str) -> DataFrame:
    """Per production batch, the disturbances of its equipment while it ran and the hours they covered.

    A disturbance is any other event frame that shares an element and some
    time with the batch.  Frames still open end at the last read.
    """
    last_read = read_table(spark, root, "event_frames").select(F.max("ingestion_timestamp")).scalar()
    frames = current_frames(spark, root).where("template_name IS NOT NULL").withColumn(
        "start_us", F.unix_micros("start_time")).withColumn(
        "end_us", F.unix_micros(F.coalesce("end_time", last_read))).where("start_us < end_us")
    elements = references(frames, FRAME_KEY, "primary_element_webid", "referenced_element_webids").select(FRAME_KEY, "element_webid")
    is_batch = F.col("template_name") == "Batch"
    spans = frames.select(FRAME_KEY, "start_us", "end_us", is_batch.alias("is_batch")).join(elements, FRAME_KEY)
    batches = frames.where(is_batch).select(FRAME_KEY, "start_us", "end_us")
    hits = overlapping_pairs(
        spans.where("is_batch").drop("is_batch"),
        spans.where("NOT is_batch").drop("is_batch").withColumnRenamed(FRAME_KEY, "disturbance"), ["element_webid"])
    shared = hits.select(FRAME_KEY, "disturbance", F.greatest("start_us", "other_start_us").alias("start_us"),
                         F.least("end_us", "other_end_us").alias("end_us")).distinct()
    counts = shared.groupBy(FRAME_KEY).agg(F.count(F.lit(1)).alias("disturbance_count"))
    return batches.join(counts, FRAME_KEY, "left").join(covered_time(shared, [FRAME_KEY]), FRAME_KEY, "left").select(
        FRAME_KEY, ((F.col("end_us") - F.col("start_us")) / HOUR_US).alias("batch_hours"),
        F.coalesce("disturbance_count", F.lit(0)).alias("disturbance_count"),
        (F.coalesce("covered_us", F.lit(0)) / HOUR_US).alias("disturbed_hours"))
