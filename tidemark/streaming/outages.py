"""Outages of historian tags: from when to when a tag delivered no usable value.

The stream keeps two tables by day: the series of reads, and its runs, that
is, the stretches of usable or of unusable points of each tag.  A late or
revised read rewrites the runs of its day only.  Reading the outage log joins
the runs that meet at midnight; there are far fewer of them than points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.merge import dealt
from tidemark.plans.historian import KEY, TIME, series_columns
from tidemark.session import scratch_path
from tidemark.streaming.feeds import series_stream
from tidemark.tables import stream_table

TAG_OUTAGES = """
WITH points AS (
  SELECT tag_webid, "timestamp" AS ts, value, coalesce(good, true) AND TRY_CAST(value AS DOUBLE) IS NOT NULL AS usable
  FROM measurements WHERE "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tag_webid, "timestamp" ORDER BY ingestion_timestamp DESC, value DESC NULLS LAST,
                             good DESC NULLS LAST) = 1),
ends AS (SELECT *, min(ts) FILTER (usable) OVER (PARTITION BY tag_webid ORDER BY ts
                                                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at,
           count(*) FILTER (usable) OVER (PARTITION BY tag_webid ORDER BY ts) AS before
         FROM points)
SELECT tag_webid, min(ts) AS started_at, ended_at, count(*) AS point_count,
  first(CASE WHEN TRY_CAST(value AS DOUBLE) IS NULL THEN value END ORDER BY ts) AS first_state
FROM ends WHERE NOT usable GROUP BY tag_webid, before, ended_at
"""


def point_runs(series: DataFrame) -> DataFrame:
    """The longest stretches of points of one tag and day that are all usable or all unusable.

    A point is usable if it is good and has a numeric value.
    """
    points = series.select(KEY, F.to_date(TIME).alias("day"), F.col(TIME).alias("started_at"),
                           (F.col("good") & F.col("value").isNotNull()).alias("usable"),
                           F.lit(1).cast("long").alias("point_count"), F.col("state").alias("first_state"))
    return _joined(points, [KEY, "day"])


def _joined(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join adjoining runs of one kind within each of ``keys``.

    The rows are sorted once: a joined run takes its start from its first row
    and its number of points from the running totals at its first and last.
    """
    order = Window.partitionBy(*keys).orderBy("started_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = dealt(runs, runs.count(), keys, task_rows=500_000).withColumns({
        "_begins": ~F.lag("usable").over(order).eqNullSafe(F.col("usable")),
        "_ends": ~F.lead("usable").over(order).eqNullSafe(F.col("usable")),
        "_total": F.sum("point_count").over(so_far)}).where("_begins OR _ends")
    last = F.when(F.col("_ends"), F.col("_total")).otherwise(F.lead("_total").over(order))
    return edges.withColumn("_last", last).where("_begins").withColumn(
        "point_count", F.col("_last") - F.col("_total") + F.col("point_count")).drop("_begins", "_ends", "_total", "_last")


def outages(runs: DataFrame) -> DataFrame:
    """One row per outage, from runs by day; ``ended_at`` is null while none of the later points is usable."""
    following = F.lead("started_at").over(Window.partitionBy(KEY).orderBy("started_at"))
    return _joined(runs, [KEY]).withColumn("ended_at", following).where("not usable").select(
        KEY, "started_at", "ended_at", "point_count", "first_state")


def outage_stream(reads: DataFrame, series: str, runs: str, checkpoint: str) -> StreamingQuery:
    """Keep the tables ``series`` and ``runs`` from a stream of raw historian reads.

    The runs of a day are written before its reads are, so a batch that breaks
    off between the two is simply repeated.
    """
    def write_runs(_: DataFrame | None, touched: DataFrame) -> None:
        (point_runs(series_columns(touched)).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(runs))

    return series_stream(reads, series, checkpoint, audit=write_runs)


def tag_outage_stream(spark: SparkSession, root: str) -> DataFrame:
    """The outage log after streaming all historian reads into new tables."""
    base = scratch_path(spark, "outages")
    outage_stream(stream_table(spark, root, "measurements"), f"{base}/series", f"{base}/runs",
                  f"{base}/checkpoint").awaitTermination()
    return outages(spark.read.parquet(f"{base}/runs"))
