"""Audiences over time, and traffic grouped into channels with its ad cost."""

from pyspark.sql import functions as F

from tidemark.plans import product_events as P
from tidemark.tables import read_table


def test_an_event_counts_once_in_each_audience_of_its_time(spark):
    members = spark.sql("""SELECT * FROM VALUES ('A', 'u', timestamp'2024-01-01', timestamp'2024-01-10'),
        ('A', 'u', timestamp'2024-01-05', null), ('B', 'u', timestamp'2024-01-01', timestamp'2024-01-06'),
        ('B', null, timestamp'2024-01-01', null) AS t(audience, user_id, joined_at, left_at)""")
    events = spark.sql("SELECT 'u' AS user_id, explode(array(timestamp'2024-01-05', timestamp'2024-01-06')) AS event_time")
    got = P.in_audiences(events, members).select(F.dayofmonth("event_time"), "audience").collect()
    assert sorted(map(tuple, got)) == [(5, "A"), (5, "B"), (6, "A")]


def test_the_first_fitting_rule_names_the_channel(spark):
    rules = spark.createDataFrame([(1, "search", "cpc", "Paid"), (2, "search", None, "Organic"), (3, None, "email", "Email")],
                                  "priority long, utm_source string, utm_medium string, channel string")
    rows = [("Search ", "CPC"), ("search", "email"), ("news", "email"), (None, "email"), (None, None)]
    traffic = spark.createDataFrame(rows, "utm_source string, utm_medium string")
    got = {(r["utm_source"], r["utm_medium"]): r["channel_group"] for r in P.with_channel(traffic, rules).collect()}
    assert [got[row] for row in rows] == ["Paid", "Organic", "Email", "Email", "Unassigned"]


def test_channels_keep_the_whole_latest_cost(spark, root):
    costs = read_table(spark, root, "landed_records").where("ad_cost is not null").select("ad_cost.*")
    total = P.current_costs(costs).agg(F.sum("cost")).first()[0]
    report = P.advertising_channels(spark, root)
    assert abs(report.agg(F.sum("ad_cost")).first()[0] - total) < 0.01
    assert report.groupBy("date", "channel_group").count().where("count > 1").isEmpty()
    assert not P.audience_performance(spark, root).isEmpty()
