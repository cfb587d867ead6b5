"""Payload conformance and JSON helpers on literal payloads (made up for the test)."""

import datetime as dt

from pyspark.sql import types as T

from tidemark.functions.conform import conform
from tidemark.functions.json import json_encode, project_paths, stringify_map, variant_path
from tidemark.plans.historian import to_measurements, typed_series

SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("active", T.BooleanType(), True),
    T.StructField("born", T.DateType(), True),
    T.StructField("tags", T.ArrayType(T.StringType(), True), True),
    T.StructField("scores", T.MapType(T.IntegerType(), T.DoubleType()), True),
    T.StructField("owner", T.StructType([T.StructField("login", T.StringType(), False)]), True),
])


def _run(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "n int, payload string")
    return conform(df, "payload", SCHEMA, keep=("n",))


def test_conform_types_and_rejects(spark):
    good, bad = _run(spark, [
        '{"id": "3.7", "name": 123, "active": "yes", "born": "01/15/2024", "tags": "solo", '
        '"scores": {"1": "2.5"}, "owner": {"login": "ann", "extra": 1}, "ignored": true}',
        '{"name": "no id"}',
        '{"id": 1, "owner": {}}',
        'not json',
        '{"id": 2}',
    ])
    g = {r.n: r for r in good.collect()}
    assert set(g) == {0, 4}
    r = g[0]
    assert (r.id, r.name, r.active, r.born, r.tags, r.scores, r.owner.login) == (
        3, "123", True, dt.date(2024, 1, 15), ["solo"], {1: 2.5}, "ann")
    assert (g[4].name, g[4].tags, g[4].owner) == (None, None, None)
    errors = {r.n: r.error for r in bad.collect()}
    assert set(errors) == {1, 2, 3}
    assert "required" in errors[1] and "empty object" in errors[2] and "not JSON" in errors[3]


def test_json_helpers(spark):
    df = spark.createDataFrame([('{"a": {"b": 2}, "c": null, "d": "x", "e": [1]}',)], "p string")
    row = df.select(variant_path("p", "$.a.b", "int").alias("b"), stringify_map("p").alias("m")).first()
    assert row.b == 2 and row.m == {"a": '{"b":2}', "c": "", "d": "x", "e": "[1]"}
    nested = spark.createDataFrame([(1, {"k": None}, [1, 2])], "id int, s map<string,string>, l array<int>")
    enc = json_encode(nested, ["s", "l"]).first()
    assert (enc.s, enc.l) == ('{"k":null}', "[1,2]")
    flat = project_paths(spark.createDataFrame([('{"user": {"login": ""}, "id": 5}',), ('{"x": 1}',)], "p string"),
                         "p", {"id": ["$.id"], "login": ["$.user.login", "$.user.name"]},
                         defaults={"login": "unknown"}, required=["id"])
    assert [(r.id, r.login) for r in flat.collect()] == [("5", "unknown")]


def test_nested_streams_to_series(spark):
    doc = ('{"WebId": "T1", "Items": [{"Timestamp": "2024-01-01T00:00:00Z", "Value": "1.5", "Good": null},'
           '{"Timestamp": null, "Value": "2"},'
           '{"Timestamp": "2024-01-01T00:01:00Z", "Value": {"Name": "Shutdown"}, "Good": "false"}]}')
    raw = spark.createDataFrame([(doc, dt.datetime(2024, 1, 2))], "payload string, ingestion_timestamp timestamp")
    got = typed_series(to_measurements(raw)).orderBy("timestamp").collect()
    assert [(r.value, r.state, r.good) for r in got] == [(1.5, None, True), (None, "Shutdown", False)]
