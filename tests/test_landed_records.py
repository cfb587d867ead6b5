"""Jobs over landed records, intervals and payload checks; literal rows are made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_matches
from tidemark.functions.conform import conform
from tidemark.functions.times import resolve_time
from tidemark.operators.intervals import covered_time, overlapping_pairs
from tidemark.plans import analytics_reports, run_log, run_log_sql
from tidemark.session import scratch_path


def test_monthly_runs_match_tables_built_anew(spark, root):
    assert_matches(run_log.load_run_log(spark, root), root, run_log_sql.LOAD_RUN_LOG)


def test_a_repeated_month_changes_neither_table_nor_log(spark):
    rows = [("c1", "2024-01-05", "a"), ("c1", "2024-02-05", "b"), ("c2", "2024-02-05", "c"), (None, "2024-02-05", "d")]
    channels = spark.createDataFrame(rows, "channel_id string, day string, channel_name string").selectExpr(
        "*", "to_timestamp(day) AS snapshot_at", "'t' AS team_id", "'T' AS team_name", "'' AS description",
        "'standard' AS membership_type", "day AS created_at", "false AS is_archived")
    folder = scratch_path(spark, "months")
    for _ in range(2):
        run_log.load_by_month({"chat_channels": channels}, folder)
        log = [tuple(r)[2:] for r in run_log.run_log(spark, folder).orderBy("run_month").collect()]
        assert log == [(1, 0, 0, 1), (1, 1, 0, 2)]
        stored = spark.read.parquet(f"{folder}/tables/chat_channels").collect()
        assert {(r["channel_id"], r["channel_name"]) for r in stored} == {("c1", "b"), ("c2", "c")}
        assert [r["row_count"] for r in run_log.rejected_rows(spark, folder).collect()] == [1]


def test_runs_compare_short_digests_that_tell_all_values_apart(spark):
    feed = run_log.StoredFeed(None, None, None, ("k",), lambda: [F.col("a"), F.col("b"), F.col("t")])
    rows = spark.sql("""SELECT * FROM VALUES (1, 'x', null, timestamp'2024-01-01 00:00:00.000001'),
        (2, null, 'x', timestamp'2024-01-01 00:00:00.000001'), (3, 'x', null, timestamp'2024-01-01 00:00:00.000002'),
        (4, 'x', null, timestamp'2024-01-01 00:00:00.000001') AS r(k, a, b, t)""")
    digests = {r["k"]: bytes(r["row"]) for r in feed.published(rows).collect()}
    assert digests[1] == digests[4] and len(set(digests.values())) == 3
    assert {len(d) for d in digests.values()} == {32}


def test_overlapping_pairs_equal_brute_force(spark):
    rng = random.Random(4)

    def spans(n):
        rows = [(i, rng.choice("ab"), lo := rng.randrange(1000), lo + rng.choice([0, 1, 5, 80, 700])) for i in range(n)]
        return rows + [(n, "a", None, 300), (n + 1, "a", 500, None), (n + 2, "b", None, None), (n + 3, None, 1, 900), (n + 4, "b", 9, 3)]

    left, right = spans(120), spans(90)
    far = 10 ** 9
    want = sorted((a[0], b[0]) for a in left for b in right if a[1] == b[1] and a[1] is not None
                  and max(-far if a[2] is None else a[2], -far if b[2] is None else b[2])
                  < min(far if a[3] is None else a[3], far if b[3] is None else b[3])
                  and all(None in s[2:] or s[2] < s[3] for s in (a, b)))
    schema = "{} long, k string, start_us long, end_us long"
    pairs = overlapping_pairs(spark.createDataFrame(left, schema.format("a")), spark.createDataFrame(right, schema.format("b")),
                              ["k"], width=50)
    assert "NestedLoop" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["a"], r["b"]) for r in pairs.collect()) == want
    closed = [s for s in left if s[1] == "a" and None not in s[2:] and s[2] < s[3]]
    covered = covered_time(spark.createDataFrame(closed, schema.format("a")), ["k"]).first()["covered_us"]
    assert covered == len({t for s in closed for t in range(s[2], s[3])})


def report_page(rows, dimensions=("date", "country"), metrics=("sessions", "totalRevenue")):
    return json.dumps({"dimensionHeaders": [{"name": n} for n in dimensions], "metricHeaders": [{"name": n} for n in metrics],
                       "rows": [{"dimensionValues": [{"value": v} for v in d], "metricValues": [{"value": v} for v in m]}
                                for d, m in rows]})


def test_report_values_keep_their_digits_and_later_requests_replace_days(spark):
    first = report_page([(("20240101", "FR"), ("9007199254740993", "1.5", "surplus")), (("20240102", "FR"), ("7",)),
                         (("20240102", "DE"), ("x", ""))])
    second = report_page([(("IT", "20240102"), ("2.5", "3"))], ("country", "date"), ("totalRevenue", "sessions"))
    pages = spark.createDataFrame([("p", 1, first), ("p", 2, second)], "property_id string, requested_at int, body string")
    rows = analytics_reports.decode_report_rows(pages, ("date", "country"), {"sessions": "long", "totalRevenue": "double"})
    assert rows.count() == 4
    kept = analytics_reports.latest_per_day(rows).orderBy("date").collect()
    assert [(str(r["date"]), r["country"], r["sessions"], r["totalRevenue"]) for r in kept] == [
        ("2024-01-01", "FR", 9007199254740993, 1.5), ("2024-01-02", "IT", 3, 2.5)]


MAPS = T.StructType([T.StructField("m", T.MapType(T.IntegerType(), T.StructType([T.StructField("x", T.LongType(), False)])))])


@pytest.mark.parametrize("payload,error", [
    ('{"m": {"1": {"x": "5"}}}', None),
    ('{"m": {"abc": {"x": 1}}}', "$.m: unreadable or repeated key"),
    ('{"m": {"1": {"x": 1}, "1.0": {"x": 2}}}', "$.m: unreadable or repeated key"),
    ('{"m": {"1": {"y": 1}}}', "$.m{}.x: required field missing"),
    ('{"m": [1]}', "$.m: not an object"),
    ("[1]", "$: not an object"),
])
def test_maps_are_checked_like_fields(spark, payload, error):
    good, bad = conform(spark.createDataFrame([(payload,)], "payload string"), "payload", MAPS)
    assert [r["error"] for r in bad.collect()] == ([error] if error else [])
    assert [r["m"][1]["x"] for r in good.collect()] == ([] if error else [5])


def test_iso_dates_are_times(spark):
    import datetime as dt
    now = dt.datetime(2024, 4, 1)
    texts = ["2024-01-15", "2024-01-15T06:00:00Z", "*-1d", "last week"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.date_format(resolve_time("t", now), "yyyy-MM-dd HH").alias("r")).collect()
    assert [r["r"] for r in got] == ["2024-01-15 00", "2024-01-15 06", "2024-03-31 00", "2024-04-01 00"]
