"""Vendor-computed analytics report pages.

A report page lists dimension and metric headers and rows of positional
values.  Values are paired with headers by position, which may differ between
requests.  A 'YYYYMMDD' date becomes a date, metrics become longs or doubles,
and a short, empty or unreadable value is null.  Values beyond the headers are
ignored.

Each request covers some days before it again.  The latest request for a day
replaces all rows of that day, also those that it no longer lists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import read_table

PAGE_SCHEMA = ("struct<dimensionHeaders: array<struct<name: string>>, "
               "metricHeaders: array<struct<name: string, type: string>>, "
               "rows: array<struct<dimensionValues: array<struct<value: string>>, "
               "metricValues: array<struct<value: string>>>>>")
DIMENSIONS = ("date", "country", "sessionSource")
METRICS = {"activeUsers": "long", "sessions": "long", "totalRevenue": "double", "averageSessionDuration": "double"}


def _value(headers: str, values: str, name: str) -> Column:
    """The value in the position of the named header; null if there is none or it is empty."""
    at = F.nullif(F.array_position(F.col(headers)["name"], name), F.lit(0)).cast("int")
    return F.nullif(F.try_element_at(F.col(values)["value"], at), F.lit(""))


def decode_report_rows(pages: DataFrame, dimensions: Sequence[str], metrics: Mapping[str, str],
                       body: str = "body") -> DataFrame:
    """One row per report row: the other columns of ``pages``, then the dimensions and metrics.

    ``metrics`` maps each metric to its type.
    """
    carried = [c for c in pages.columns if c != body]
    rows = pages.select(*carried, F.from_json(body, PAGE_SCHEMA).alias("_page")).select(
        *carried, F.col("_page.dimensionHeaders").alias("_dimensions"), F.col("_page.metricHeaders").alias("_metrics"),
        F.explode("_page.rows").alias("_row"))
    columns = []
    for name in dimensions:
        value = _value("_dimensions", "_row.dimensionValues", name)
        columns.append((F.try_to_timestamp(value, F.lit("yyyyMMdd")).cast("date") if name == "date" else value).alias(name))
    for name, kind in metrics.items():
        columns.append(_value("_metrics", "_row.metricValues", name).try_cast(kind).alias(name))
    return rows.select(*carried, *columns)


def latest_per_day(rows: DataFrame, scope: str = "property_id", requested: str = "requested_at") -> DataFrame:
    """The rows of the latest request that covers their day, in each scope.

    A request covers all days from the first to the last that it lists.  Rows
    without a date come from the latest request that has such rows.
    """
    spans = rows.groupBy(scope, requested).agg(F.min("date").alias("first"), F.max("date").alias("last"),
                                               F.count_if(F.col("date").isNull()).alias("undated"))
    days = F.coalesce(F.sequence("first", "last"), F.array().cast("array<date>"))
    undated = F.when(F.col("undated") > 0, F.array(F.lit(None).cast("date"))).otherwise(F.array().cast("array<date>"))
    winners = (spans.select(F.col(scope).alias("_scope"), requested, F.explode(F.concat(days, undated)).alias("_day"))
               .groupBy("_scope", "_day").agg(F.max(requested).alias("_latest")))
    same = (F.col(scope).eqNullSafe(F.col("_scope")) & F.col("date").eqNullSafe(F.col("_day"))
            & (F.col(requested) == F.col("_latest")))
    return rows.join(winners, same, "left_semi")


def analytics_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The current daily report of every property, from all landed pages."""
    landed = read_table(spark, root, "landed_records")
    pages = landed.where("report_page IS NOT NULL").select("report_page.*").dropDuplicates(
        ["property_id", "requested_at", "page_offset"]).drop("page_offset")
    return latest_per_day(decode_report_rows(pages, DIMENSIONS, METRICS, "response"))


ANALYTICS_REPORT = r"""
WITH pages AS (
  SELECT DISTINCT ON (report_page.property_id, report_page.requested_at, report_page.page_offset)
    report_page.property_id, report_page.requested_at, report_page.response AS r
  FROM landed_records WHERE report_page IS NOT NULL),
lines AS (
  SELECT property_id, requested_at, unnest(CAST(r->'rows' AS JSON[])) AS line,
    list_transform(CAST(r->'dimensionHeaders' AS JSON[]), lambda h: h->>'name') AS dims,
    list_transform(CAST(r->'metricHeaders' AS JSON[]), lambda h: h->>'name') AS mets FROM pages),
cells AS (
  SELECT *, list_transform(CAST(line->'dimensionValues' AS JSON[]), lambda v: nullif(v->>'value', '')) AS d,
    list_transform(CAST(line->'metricValues' AS JSON[]), lambda v: nullif(v->>'value', '')) AS m FROM lines),
typed AS (
  SELECT property_id, requested_at, CAST(try_strptime(d[list_position(dims, 'date')], '%Y%m%d') AS DATE) AS date,
    d[list_position(dims, 'country')] AS country, d[list_position(dims, 'sessionSource')] AS "sessionSource",
    TRY_CAST(m[list_position(mets, 'activeUsers')] AS BIGINT) AS "activeUsers",
    TRY_CAST(m[list_position(mets, 'sessions')] AS BIGINT) AS sessions,
    TRY_CAST(m[list_position(mets, 'totalRevenue')] AS DOUBLE) AS "totalRevenue",
    TRY_CAST(m[list_position(mets, 'averageSessionDuration')] AS DOUBLE) AS "averageSessionDuration" FROM cells),
spans AS (SELECT property_id AS p, requested_at AS asked, min(date) AS lo, max(date) AS hi FROM typed GROUP BY ALL)
SELECT * FROM typed t WHERE NOT EXISTS (
  FROM spans WHERE p = t.property_id AND asked > t.requested_at AND t.date BETWEEN lo AND hi)
"""
