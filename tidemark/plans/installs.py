"""Mobile install attribution: install, in-app and uninstall report rows.

The reports export whole days, and some days again with corrected values, so
a row is identified by app, report, device, event time and event name, and its
latest export counts.  Reads go back a look-back before the wanted range, so
rows that the source files late are picked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import to_double, utc_instant
from tidemark.operators.cdc import latest_per_key
from tidemark.session import scratch_path
from tidemark.tables import read_table

# Typed columns of an install report file; other columns stay text.
REPORT_CASTS = {"event_time": utc_instant, "event_revenue": to_double}
REPORT_KEY = ["app_id", "report", "install_id", "event_time", "event_name"]
INSTALL_REPORTS = ("installs_report", "organic_installs_report")
IN_APP_REPORTS = ("in_app_events_report", "organic_in_app_events_report")
UNINSTALL_REPORTS = ("uninstall_events_report", "organic_uninstall_events_report")


def current_reports(exported: DataFrame) -> DataFrame:
    """One typed row per report row: its latest export, with empty text as null."""
    text = [f.name for f in exported.schema if f.dataType.typeName() == "string" and f.name not in REPORT_KEY]
    latest = latest_per_key(exported, REPORT_KEY, [F.col("exported_at")], method="window")
    return latest.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text}).withColumn(
        "event_revenue", to_double("event_revenue"))


def in_range(reports: DataFrame, start: dt.datetime, end: dt.datetime,
             lookback: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Report rows with start - lookback < event_time <= end (UTC)."""
    lo, hi = ((t.replace(tzinfo=dt.timezone.utc)) for t in (start - lookback, end))
    return reports.where((F.col("event_time") > F.lit(lo)) & (F.col("event_time") <= F.lit(hi)))


def app_list(landed: DataFrame) -> DataFrame:
    """The listed apps, one row each."""
    return landed.where("app is not null").select("app.*").dropDuplicates(["app_id"])


def install_attribution_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of every report, with the name and platform of their app.

    Apps that the app list lacks keep their rows, with nulls for both.
    """
    apps = app_list(read_table(spark, root, "landed_records")).select("app_id", "app_name", "platform")
    return current_reports(read_table(spark, root, "install_reports")).join(apps, "app_id", "left")


def install_retention(spark: SparkSession, root: str) -> DataFrame:
    """Devices per app, install day and media source, and how many of them used
    the app exactly 1, 7 and 30 days after their install.

    A device's first install row decides its day and source.  Rows of a device
    are first reduced to that row and to the days with in-app events.
    """
    rows = current_reports(read_table(spark, root, "install_reports"))
    is_install = F.col("report").isin(*INSTALL_REPORTS)
    install = F.struct("event_time", "report", "event_name", "media_source")  # the paid report sorts first
    devices = rows.where(is_install | F.col("report").isin(*IN_APP_REPORTS)).groupBy("app_id", "install_id").agg(
        F.min(F.when(is_install, install)).alias("first"),
        F.collect_set(F.when(~is_install, F.to_date("event_time"))).alias("days")).where("first is not null")
    day = F.to_date("first.event_time")
    returned = {f"retained_day_{n}": F.count_if(F.array_contains("days", F.date_add("install_date", n)))
                for n in (1, 7, 30)}
    return devices.select("app_id", day.alias("install_date"), "days", F.coalesce(
        "first.media_source", F.lit("organic")).alias("media_source")).groupBy(
        "app_id", "install_date", "media_source").agg(
        F.count(F.lit(1)).alias("installs"), *[count.alias(name) for name, count in returned.items()])


def overview(apps: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per app that is listed, reporting or both, from the app list and current report rows.

    Rows are first reduced to one per app and device, so that a busy app's
    devices are counted without gathering its rows.
    """
    def reported(*names: str) -> Column:
        return F.coalesce(F.bool_or(F.col("report").isin(*names)), F.lit(False))

    in_dollars = F.when(F.col("event_revenue_currency") == "USD", F.col("event_revenue"))
    devices = reports.groupBy("app_id", "install_id").agg(
        reported(*INSTALL_REPORTS).alias("installed"), reported(INSTALL_REPORTS[1]).alias("organic"),
        reported(*UNINSTALL_REPORTS).alias("uninstalled"), F.sum(in_dollars).alias("revenue"),
        F.max(F.when(F.col("report").isin(*IN_APP_REPORTS), F.col("event_time"))).alias("used_at"))
    totals = devices.groupBy("app_id").agg(
        F.count_if("installed").alias("installs"), F.count_if("organic").alias("organic_installs"),
        F.count_if("uninstalled").alias("uninstalls"), F.sum("revenue").alias("revenue_usd"), F.max("used_at").alias("used_at"))
    listed = apps.select("app_id", "app_name", "platform", "status", "time_zone", F.lit(True).alias("is_listed"))
    local = F.from_utc_timestamp("used_at", F.coalesce("time_zone", F.lit("UTC")))
    return listed.join(totals, "app_id", "full").select(
        "app_id", F.coalesce("is_listed", F.lit(False)).alias("is_listed"), "app_name", "platform", "status",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("installs", "organic_installs", "uninstalls")],
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"), F.to_date(local).alias("last_used"))


def app_overview(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the app list as a table to ``target`` (by default a new scratch folder), and sum up
    the installs, uninstalls, revenue and last day of use of every app."""
    target = target or scratch_path(spark, "apps")
    app_list(read_table(spark, root, "landed_records")).write.mode("overwrite").parquet(target)
    return overview(spark.read.parquet(target), current_reports(read_table(spark, root, "install_reports")))
