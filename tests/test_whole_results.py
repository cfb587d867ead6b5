"""Nothing is cut short, emptied tables are empty, and bad values are reported."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.coerce import to_bool, to_timestamp_seconds
from tidemark.functions.conform import conform
from tidemark.operators.merge import KeyedState, read_if_written, rebuild_touched, rebuilt_rows
from tidemark.operators.relate import flatten_tree
from tidemark.plans.survey_exports import normalize_responses, normalized_answers
from tidemark.session import scratch_path
from tidemark.sources.files import read_jsonl_export
from tidemark.sources.pages import Paging, Retry, fetch_chain


def test_trees_are_followed_to_the_last_level(spark):
    rows = [(str(i), str(i - 1) if i else None, f"n{i}") for i in range(70)]
    flat, left_out = flatten_tree(spark.createDataFrame(rows, "id string, parent string, name string"), "id", "parent", "name")
    assert flat.agg(F.max("depth"), F.count(F.lit(1))).first()[:] == (69, 70)
    assert left_out.isEmpty()


def test_a_bucket_loses_its_last_row(spark):
    base = scratch_path(spark, "emptied")
    state = KeyedState(keys=("k",), order=("n",), bucket_rows=2)

    def alive(log):
        last = log.groupBy("k").agg(F.max_by("gone", "n").alias("gone"), F.max("n").alias("n"))
        return last.where("not gone").select("k", "n")

    for n, rows in enumerate(([("a", 1, False), ("b", 1, False)], [("a", 2, True)])):
        batch = spark.createDataFrame(rows, "k string, n long, gone boolean")
        rebuild_touched(batch, f"{base}/log", f"{base}/rows", state, alive, f"run-{n}")
    assert [tuple(r) for r in rebuilt_rows(spark, f"{base}/rows").collect()] == [("b", 1)]


def test_a_fault_is_not_an_empty_table(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "part-0.parquet").write_bytes(b"damaged for the test")
    with pytest.raises(Exception, match="part-0.parquet"):
        read_if_written(spark, str(tmp_path))


SCHEMA = T.StructType([
    T.StructField("n", T.IntegerType(), False), T.StructField("money", T.DecimalType(20, 2)),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", T.LongType(), False)])))])


@pytest.mark.parametrize("payload, error", [
    ('{"n": "7", "money": "123456789012345678.91", "items": [{"id": 1}]}', None),
    ('{"n": "abc"}', "$.n: not a int"),
    ('{"n": 3000000000}', "$.n: not a int"),
    ('{"n": 1, "items": [{"id": 1}, {"x": 2}]}', "$.items[].id: required field missing"),
])
def test_bad_required_values_are_rejected(spark, payload, error):
    good, bad = conform(spark.createDataFrame([(payload,)], "payload string"), "payload", SCHEMA)
    assert [r["error"] for r in bad.collect()] == ([error] if error else [])
    if not error:
        assert str(good.first()["money"]) == "123456789012345678.91"


def test_blank_booleans_and_dates_with_slashes(spark):
    row = spark.range(1).select(to_bool(F.lit(" ")).alias("b"),
                                to_timestamp_seconds(F.lit("2031/02/03 04:05:06")).cast("string").alias("t")).first()
    assert tuple(row) == (False, "2031-02-03 04:05:06")


def test_every_survey_answer_lands_in_its_field(spark):
    # Made-up export record.
    record = {"responseId": "r", "surveyId": "s", "status": "0", "labels": {"q1": "Green"},
              "values": {"q1": "3", "q1_TEXT": "dark", "q2": "free words", "q3_TEXT": "alone", "ipAddress": "192.0.2.1"}}
    rows = spark.createDataFrame([(json.dumps(record), "f")], "record string, source_file string")
    got = {r["question_id"]: (r["choice_text"], r["choice_id"], r["text_entry"])
           for r in normalized_answers(normalize_responses(rows)).collect()}
    assert got == {"q1": ("Green", "3", "dark"), "q2": (None, None, "free words"), "q3": (None, None, "alone")}


def test_lines_end_at_line_feeds_alone(spark, tmp_path):
    lines = ['{"a": "x y"}', "", '{"b": 1}']
    (tmp_path / "part.jsonl").write_bytes("\r\n".join(lines).encode() + b"\n")
    got = read_jsonl_export(spark, str(tmp_path)).orderBy("line_number").collect()
    assert [r["line"] for r in got] == lines


def test_waits_are_honoured_in_full():
    answers = iter([(429, {"Retry-After": "90"}, None), (429, {"Retry-After": "Wed, 21 Oct 2015 07:28:00 GMT"}, None),
                    (503, {}, None), (200, {}, '{"items": []}')])
    waited = []
    pages = list(fetch_chain(lambda url, params: next(answers), "r", "u", {}, Paging(), Retry(), sleep=waited.append))
    assert waited == [90.0, 0.0, 2.0] and pages[0]["status"] == 200
