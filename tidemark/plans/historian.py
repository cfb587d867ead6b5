"""Process historian: measurements, tag catalogue, asset tree and event frames.

Raw reads arrive with re-sent pages, late re-reads and revised values.  The
series table keeps one point per (tag, timestamp): the latest read wins, then
the greater value text.  Queries over "good" points drop non-numeric values
(digital states) and points flagged bad.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.coerce import blank_to_null, to_double
from tidemark.operators import series as S
from tidemark.operators.cdc import latest_per_key
from tidemark.operators.incremental import date_chunks
from tidemark.operators.merge import KeyedState, current_rows, merge_batch, read_if_written, rebuild_touched
from tidemark.operators.relate import ancestors, flatten_tree, map_to_rows, references
from tidemark.session import checkpoint_root
from tidemark.tables import read_table

KEY, TIME = "tag_webid", "timestamp"
# The analysis window used by the range queries: the first week of February.
WEEK_START = dt.datetime(2024, 2, 1)
WEEK_END = dt.datetime(2024, 2, 8)

SERIES_COLUMNS = ("tag_webid", "timestamp", "value", "state", "good", "questionable",
                  "substituted", "annotated", "units", "ingestion_timestamp")


SERIES_ORDER = ("ingestion_timestamp", "value")


def latest_reads(raw: DataFrame) -> DataFrame:
    """One raw read per (tag, timestamp): the greatest ingestion time wins, then
    the greater value text (null lowest).  Rows without a timestamp are dropped."""
    kept = raw.filter(F.col(TIME).isNotNull())
    # (tag, timestamp) is nearly unique, so a window per key beats a map-side
    # partial aggregation that would reduce nothing.
    return latest_per_key(kept, [KEY, TIME], [F.col(c) for c in SERIES_ORDER], method="window")


def series_columns(reads: DataFrame) -> DataFrame:
    """Winning raw reads to series columns.

    ``value`` is the number or null, ``state`` the text of a non-numeric value;
    a null ``good`` means good and other null flags mean false; units are
    trimmed, blank as null.
    """
    num = to_double("value")
    return reads.select(
        KEY, TIME, num.alias("value"),
        F.when(num.isNull(), F.col("value")).alias("state"),
        F.coalesce("good", F.lit(True)).alias("good"),
        F.coalesce("questionable", F.lit(False)).alias("questionable"),
        F.coalesce("substituted", F.lit(False)).alias("substituted"),
        F.coalesce("annotated", F.lit(False)).alias("annotated"),
        blank_to_null("units").alias("units"),
        "ingestion_timestamp")


def typed_series(raw: DataFrame) -> DataFrame:
    """Raw reads to the typed series table: one row per (tag, timestamp)."""
    return series_columns(latest_reads(raw))


def to_measurements(streams: DataFrame, payload: str = "payload",
                    ingested: str = "ingestion_timestamp") -> DataFrame:
    """Nested tag streams (``{"WebId", "Items": [{"Timestamp", "Value",
    "Good", "Questionable", "Substituted", "Annotated", "UnitsAbbreviation"}]}``)
    to raw read rows: one per item with a timestamp.  A digital-state value
    (an object with a ``Name``) keeps its name as the value text."""
    schema = ("struct<WebId: string, Items: array<struct<Timestamp: string, Value: string, "
              "Good: string, Questionable: string, Substituted: string, Annotated: string, "
              "UnitsAbbreviation: string>>>")
    doc = F.from_json(payload, schema)
    items = streams.select(doc["WebId"].alias(KEY), F.col(ingested).alias("ingestion_timestamp"),
                           F.explode(doc["Items"]).alias("i"))
    value = F.coalesce(F.get_json_object(F.col("i.Value"), "$.Name"), F.col("i.Value"))
    from tidemark.functions.coerce import to_bool, utc_instant
    return items.select(
        KEY, utc_instant(F.col("i.Timestamp")).alias(TIME), value.alias("value"),
        to_bool(F.col("i.Good"), None).alias("good"), to_bool(F.col("i.Questionable"), None).alias("questionable"),
        to_bool(F.col("i.Substituted"), None).alias("substituted"),
        to_bool(F.col("i.Annotated"), None).alias("annotated"),
        F.col("i.UnitsAbbreviation").alias("units"), "ingestion_timestamp").filter(F.col(TIME).isNotNull())


def good_points(series: DataFrame) -> DataFrame:
    """Numeric points whose quality is good."""
    return series.filter(F.col("value").isNotNull() & F.col("good"))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return good_points(typed_series(read_table(spark, root, "measurements")))


def _with_step(spark: SparkSession, root: str, points: DataFrame) -> DataFrame:
    """Attach the catalogue's step flag to every point (catalogue is small)."""
    tags = read_table(spark, root, "pi_points").select(
        F.col("point_webid").alias(KEY), F.col("step").alias("is_step_tag"))
    return points.join(tags, KEY, "left")


# ---------------------------------------------------------------- ingestion

def measurements_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed, de-duplicated series table from the raw reads."""
    return typed_series(read_table(spark, root, "measurements")).select(*SERIES_COLUMNS)


def dropped_without_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Count of raw reads dropped for a missing timestamp."""
    raw = read_table(spark, root, "measurements")
    return raw.agg(F.count_if(F.col(TIME).isNull()).alias("dropped_rows"))


def write_series(series: DataFrame, target: str) -> None:
    """Write (or merge into) the series table, partitioned by day.

    Only the days present in ``series`` are rewritten: the new rows are
    merged with the stored rows of those days, the latest read winning, and
    the touched day partitions are overwritten in place.
    """
    spark = series.sparkSession
    staged = series.withColumn("day", F.to_date(TIME))
    stored = read_if_written(spark, target)
    if stored is not None:
        days = staged.select("day").distinct()
        old = stored.join(days, "day", "left_semi")
        merged = latest_per_key(
            old.unionByName(staged).drop("day"), [KEY, TIME],
            # As plain decimals, numbers compare as the texts they were read from.
            [F.col("ingestion_timestamp"),
             F.coalesce(F.col("value").try_cast("decimal(38,12)").cast("string"), F.col("value").cast("string"), F.col("state"))])
        staged = merged.withColumn("day", F.to_date(TIME))
        # Materialise in the shared checkpoint folder before overwriting the
        # partitions it was read from.
        checkpoint_root(spark)
        staged = staged.checkpoint()
    (staged.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))


# ------------------------------------------------------------ tag queries

def tag_recorded_values(spark: SparkSession, root: str) -> DataFrame:
    """Stored good points of every tag inside the analysis week."""
    pts = _points(spark, root)
    inside = (F.col(TIME) >= F.lit(WEEK_START)) & (F.col(TIME) < F.lit(WEEK_END))
    return pts.filter(inside).select(KEY, TIME, "value")


def tag_interpolated_grid(spark: SparkSession, root: str) -> DataFrame:
    """Hourly values of every tag over the analysis week (169 instants)."""
    pts = _with_step(spark, root, _points(spark, root))
    return S.grid_values(pts, KEY, TIME, "value", WEEK_START, WEEK_END,
                         dt.timedelta(hours=1), step="is_step_tag", out_time="grid_time")


def tag_value_at_times(spark: SparkSession, root: str) -> DataFrame:
    """Value of every tag at noon UTC of each day of the first quarter of 2024."""
    pts = _with_step(spark, root, _points(spark, root))
    return S.grid_values(pts, KEY, TIME, "value", dt.datetime(2024, 1, 1, 12),
                         dt.datetime(2024, 3, 31, 12), dt.timedelta(days=1),
                         step="is_step_tag", out_time="probe_time")


def tag_plot_downsample(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest point per tag in each of 300 intervals of the week."""
    return S.plot_points(_points(spark, root), KEY, TIME, "value", WEEK_START, WEEK_END, 300)


def tag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-tag statistics and time-weighted figures over the analysis week."""
    pts = _with_step(spark, root, _points(spark, root))
    return S.range_summary(pts, KEY, TIME, "value", WEEK_START, WEEK_END, step="is_step_tag")


def tag_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted total and average per tag and hour of the analysis week."""
    pts = _with_step(spark, root, _points(spark, root))
    return S.bucket_integrals(pts, KEY, TIME, "value", WEEK_START, WEEK_END,
                              dt.timedelta(hours=1), step="is_step_tag")


def tag_calculated_interval(spark: SparkSession, root: str) -> DataFrame:
    """Average of stored points per tag and 15-minute interval."""
    return S.interval_average(_points(spark, root), KEY, TIME, "value", dt.timedelta(minutes=15))


def tag_daily_calculations(spark: SparkSession, root: str) -> DataFrame:
    """Least, greatest, range, count and standard deviation of the points per
    tag and UTC day, one row for each; gaps between points don't matter."""
    daily = _points(spark, root).groupBy(KEY, F.to_date(TIME).alias("day")).agg(
        F.min("value").alias("Minimum"), F.max("value").alias("Maximum"),
        F.count(F.lit(1)).cast("double").alias("Count"), F.stddev_pop("value").alias("StdDev"))
    daily = daily.withColumn("Range", F.col("Maximum") - F.col("Minimum"))
    return daily.unpivot([KEY, "day"], ["Minimum", "Maximum", "Range", "Count", "StdDev"], "calculation_type", "value")


def tag_latest_value(spark: SparkSession, root: str) -> DataFrame:
    """The newest good point of every tag, with its units."""
    return S.latest(_points(spark, root), KEY, TIME, ["value", "units"])


def tag_value_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per tag from a mergeable sketch.

    ``accuracy`` bounds the rank error to 1/accuracy of the series length.
    """
    pts = _points(spark, root)
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return pts.groupBy(KEY).agg(F.count(F.lit(1)).alias("point_count"), q.alias("__q")).select(
        KEY, "point_count", F.col("__q")[0].alias("approx_median"),
        F.col("__q")[1].alias("approx_p95"))


def backfill_date_chunks(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """Per tag, its inclusive date range of readings split into backfill chunks."""
    raw = read_table(spark, root, "measurements").filter(F.col(TIME).isNotNull())
    ranges = raw.groupBy(KEY).agg(F.min(F.to_date(TIME)).alias("__first"),
                                  F.max(F.to_date(TIME)).alias("__last"))
    return date_chunks(ranges, "__first", "__last", days).select(KEY, "chunk_start", "chunk_end")


# ------------------------------------------------------ catalogue and tree

def point_type_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Tag counts by the descriptor's first word and by trimmed units."""
    pts = read_table(spark, root, "pi_points")
    desc = F.trim(F.col("descriptor"))
    kind = F.when(desc.isNull() | (desc == ""), F.lit("Unknown")).otherwise(
        F.substring_index(desc, " ", 1))
    units = F.coalesce(F.trim(F.col("engineering_units")), F.lit(""))
    return pts.groupBy(kind.alias("point_type"), units.alias("engineering_units")).agg(
        F.count(F.lit(1)).alias("count_points")).orderBy(
        F.col("count_points").desc(), "point_type", "engineering_units")


def _tree(spark: SparkSession, root: str):
    checkpoint_root(spark)
    nodes = read_table(spark, root, "asset_elements")
    return flatten_tree(nodes, "element_webid", "parent_webid", "name")


def asset_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Depth, path and root of every asset reachable from a root."""
    flat, _ = _tree(spark, root)
    return flat


def asset_hierarchy_left_out(spark: SparkSession, root: str) -> DataFrame:
    """Assets left out of the tree, with the reason."""
    _, left_out = _tree(spark, root)
    return left_out


# ------------------------------------------------------------ event frames

FRAME_KEY = "event_frame_webid"


def current_frames(spark: SparkSession, root: str) -> DataFrame:
    """The latest read of every event frame (rows equal in both are copies)."""
    frames = read_table(spark, root, "event_frames")
    return latest_per_key(frames, [FRAME_KEY], [F.col("ingestion_timestamp")])


def event_frames_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Frame table: latest state per frame, open flag and duration."""
    fr = current_frames(spark, root)
    dur = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000)
    return fr.select(
        FRAME_KEY, "name", "template_name", "start_time", "end_time",
        F.col("end_time").isNull().alias("is_open"), dur.alias("duration_seconds"),
        "primary_element_webid", "severity", "ingestion_timestamp")


# Stored frames: the latest read of each frame wins.
FRAME_STATE = KeyedState(keys=(FRAME_KEY,), order=("ingestion_timestamp",))


def write_event_frames(raw: DataFrame, frames: str, frames_log: str, references_target: str,
                       batch_id: str) -> None:
    """Upsert a batch of frame reads: a frame seen again (for example closed
    since) replaces its stored row, and its referenced elements are rebuilt."""
    merge_batch(raw, frames, FRAME_STATE)

    def refs(rows: DataFrame) -> DataFrame:
        latest = latest_per_key(rows, [FRAME_KEY], [F.col("ingestion_timestamp")])
        return references(latest, FRAME_KEY, "primary_element_webid", "referenced_element_webids")

    rebuild_touched(raw, frames_log, references_target, FRAME_STATE, refs, batch_id)


def read_event_frames(spark: SparkSession, frames: str) -> DataFrame:
    """Stored frames in the shape of ``event_frames_ingest``."""
    fr = current_rows(spark, frames)
    dur = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000)
    return fr.select(
        FRAME_KEY, "name", "template_name", "start_time", "end_time",
        F.col("end_time").isNull().alias("is_open"), dur.alias("duration_seconds"),
        "primary_element_webid", "severity", "ingestion_timestamp")


def event_frames_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Frames overlapping the analysis week; an open frame is still running."""
    fr = current_frames(spark, root)
    hit = (F.col("start_time").isNotNull() & (F.col("start_time") < F.lit(WEEK_END))
           & (F.col("end_time").isNull() | (F.col("end_time") > F.lit(WEEK_START))))
    return fr.filter(hit).select(FRAME_KEY, "start_time", "end_time", "primary_element_webid")


def _merged_stops(stops: DataFrame) -> DataFrame:
    """Overlapping and adjoining stops of an element within one day as one stop."""
    by_start = Window.partitionBy("element_webid", "day").orderBy("start_us", "end_us")
    reached = F.max("end_us").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("start_us") > reached)).cast("int")
    return stops.withColumn("_opens", opens).withColumn("_stop", F.sum("_opens").over(by_start)).groupBy(
        "element_webid", "day", "_stop").agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")).drop("_stop")


def asset_downtime_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Downtime frames and hours per asset, with everything below it.

    Stops are cut at midnight, so that overlaps are resolved per asset and
    day: an asset at the top gathers one day of stops in a task, never all.
    They are merged per asset before they are copied to the assets above.
    """
    frames = current_frames(spark, root).where("template_name = 'Downtime' and start_time is not null")
    last_read = read_table(spark, root, "event_frames").select(F.max("ingestion_timestamp")).scalar()
    frames = frames.select(F.col("primary_element_webid").alias("element_webid"), F.unix_micros("start_time").alias("start_us"),
                           F.unix_micros(F.coalesce("end_time", last_read)).alias("end_us")).where("end_us >= start_us")
    tree = asset_hierarchy(spark, root)
    above = ancestors(tree, "element_webid", "parent_webid")

    def lifted(rows: DataFrame) -> DataFrame:
        return rows.join(above, "element_webid").drop("element_webid").withColumnRenamed("ancestor", "element_webid")

    counts = lifted(frames.groupBy("element_webid").agg(F.count(F.lit(1)).alias("frames"))).groupBy(
        "element_webid").agg(F.sum("frames").alias("frame_count"))
    day_us = 86_400 * S.MICROS
    days = F.sequence(F.floor(F.col("start_us") / day_us), F.floor(F.col("end_us") / day_us))
    pieces = frames.withColumn("day", F.explode(days)).select(
        "element_webid", "day", F.greatest("start_us", F.col("day") * day_us).alias("start_us"),
        F.least("end_us", (F.col("day") + 1) * day_us).alias("end_us"))
    hours = _merged_stops(lifted(_merged_stops(pieces))).groupBy("element_webid").agg(
        (F.sum(F.col("end_us") - F.col("start_us")) / (3600 * S.MICROS)).alias("downtime_hours"))
    return tree.select("element_webid", "name", "depth").join(counts, "element_webid").join(hours, "element_webid")


def event_frame_references(spark: SparkSession, root: str) -> DataFrame:
    """Every element a frame references, labelled primary or referenced."""
    return references(current_frames(spark, root), FRAME_KEY, "primary_element_webid",
                      "referenced_element_webids")


def event_frame_attribute_rows(spark: SparkSession, root: str) -> DataFrame:
    """One text row per top-level attribute of each frame."""
    return map_to_rows(current_frames(spark, root), [FRAME_KEY], "attributes")


def _typed_at(v, path: str, kind: str):
    """Value at a variant path when its JSON type is ``kind`` ('text' or 'number')."""
    item = F.try_variant_get(v, path, "variant")
    t = F.schema_of_variant(item)
    if kind == "text":
        return F.when(t == "STRING", item.cast("string"))
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, item.cast("double"))


def event_frame_attribute_paths(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields projected from the attribute JSON by path."""
    fr = current_frames(spark, root).select(FRAME_KEY, F.try_parse_json("attributes").alias("__v"))
    v = F.col("__v")
    return fr.select(
        FRAME_KEY,
        _typed_at(v, "$.Batch.id", "text").alias("batch_id"),
        _typed_at(v, "$.Batch.yield", "number").alias("batch_yield"),
        _typed_at(v, "$['Peak Value']", "number").alias("peak_value"),
        _typed_at(v, "$.Shift", "text").alias("shift"))


def _frame_tags(spark: SparkSession, root: str, closed: bool) -> DataFrame:
    """(frame, tag, start, end) for each tag on a frame's primary asset."""
    fr = current_frames(spark, root).filter(
        F.col("start_time").isNotNull() & F.col("primary_element_webid").isNotNull())
    if closed:
        fr = fr.filter(F.col("end_time").isNotNull())
    tags = read_table(spark, root, "pi_points").select(
        F.col("point_webid").alias(KEY), F.col("element_webid").alias("primary_element_webid"))
    return fr.join(tags, "primary_element_webid").select(
        FRAME_KEY, KEY, "start_time", "end_time")


def tag_recorded_at_frame_start(spark: SparkSession, root: str) -> DataFrame:
    """As-of join: each frame and tag on its primary asset, with the stored
    point at or before the frame start."""
    probes = _frame_tags(spark, root, closed=False).select(
        FRAME_KEY, KEY, F.col("start_time").alias("probe_time"))
    hit = S.asof_backward(probes, _points(spark, root), KEY, "probe_time", TIME, ["value"])
    return hit.select(FRAME_KEY, KEY, "probe_time", "point_time", "value")


def event_frame_tag_statistics(spark: SparkSession, root: str,
                               bucket: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Statistics of every tag on a closed frame's primary asset during the frame.

    A range join: frames are cut into time buckets and joined to points on
    (tag, bucket), then the exact interval test keeps points inside.
    """
    b_us = int(bucket.total_seconds() * S.MICROS)
    ft = _frame_tags(spark, root, closed=True).filter(F.col("end_time") >= F.col("start_time"))
    ft = ft.withColumn("__b", F.explode(F.sequence(
        F.floor(S.micros("start_time") / b_us), F.floor(S.micros("end_time") / b_us))))
    pts = _points(spark, root).select(KEY, TIME, "value").withColumn(
        "__b", F.floor(S.micros(TIME) / b_us))
    hits = ft.join(pts, [KEY, "__b"]).filter(
        (F.col(TIME) >= F.col("start_time")) & (F.col(TIME) <= F.col("end_time")))
    return hits.groupBy(FRAME_KEY, KEY).agg(
        F.count(F.lit(1)).alias("point_count"), F.min("value").alias("minimum"),
        F.max("value").alias("maximum"), F.avg("value").alias("average"))
