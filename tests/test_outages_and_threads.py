"""Tables that late records correct: outages of tags and threads of mailboxes."""

import pytest

from tests.oracle import assert_matches
from tidemark.plans import mail
from tidemark.session import scratch_path
from tidemark.streaming import outages as O


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_outage_log_matches_its_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(O.tag_outage_stream(spark, folder), folder, O.TAG_OUTAGES)


def test_late_reads_split_join_and_remove_outages(spark):
    base = scratch_path(spark, "late-reads")
    schema = ("tag_webid string, timestamp timestamp, value string, good boolean, questionable boolean, "
              "substituted boolean, annotated boolean, units string, ingestion_timestamp timestamp")

    def read(ingested, *points):
        """Land made-up reads, run the stream over them, and return the outage log."""
        rows = spark.createDataFrame([(f"2024-01-0{day}", value) for day, value in points], "t string, v string").selectExpr(
            "'tag' AS tag_webid", "timestamp(t) AS timestamp", "v AS value", "v <> '-1' AS good", "false AS questionable",
            "false AS substituted", "false AS annotated", "'' AS units", f"timestamp'{ingested}' AS ingestion_timestamp")
        rows.write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(schema).parquet(f"{base}/in")
        O.outage_stream(stream, f"{base}/series", f"{base}/runs", f"{base}/checkpoint").awaitTermination()
        log = O.outages(spark.read.parquet(f"{base}/runs")).orderBy("started_at").collect()
        return [(r["started_at"].day, r["ended_at"] and r["ended_at"].day, r["point_count"], r["first_state"]) for r in log]

    assert read("2024-01-08", ("1 10:00", "5"), ("2 10:00", "Shutdown"), ("2 11:00", "-1"), ("4 10:00", "Bad"),
                ("6 10:00", "7")) == [(2, 6, 3, "Shutdown")]
    assert read("2024-01-09", ("3 10:00", "1")) == [(2, 3, 2, "Shutdown"), (4, 6, 1, "Bad")]
    assert read("2024-01-10", ("3 10:00", "Lost"), ("6 10:00", "-1")) == [(2, None, 5, "Shutdown")]
    assert read("2024-01-11", *[(t, "1") for t in ("2 10:00", "2 11:00", "3 10:00", "4 10:00")]) == [(6, None, 1, None)]


def test_runs_of_points_are_joined_with_one_sort(spark):
    series = spark.sql("""SELECT 'tag' AS tag_webid, timestamp_seconds(id * 60) AS timestamp, id % 3 > 0 AS good,
        CAST(id AS double) AS value, CAST(null AS string) AS state FROM range(9)""")
    runs = O.point_runs(series)
    assert runs._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 0
    assert runs._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert [(r["usable"], r["point_count"]) for r in runs.orderBy("started_at").collect()] == [(False, 1), (True, 2)] * 3


def test_threads_empty_and_return(spark):
    base = scratch_path(spark, "mail-threads")
    one = "message: struct<id: string, thread_id: string, label_ids: array<string>>"
    listed, labelled = f"array<struct<{one}>>", f"array<struct<{one}, label_ids: array<string>>>"
    schema = (f"mailbox string, history_id long, messages_added {listed}, messages_deleted {listed}, "
              f"labels_added {labelled}, labels_removed {labelled}")

    def message(name, thread, *labels):
        return ((name, thread, list(labels)),)

    def load(batch, *records):
        """Add made-up log records and return all stored threads, deletes included."""
        log = spark.createDataFrame([("a@b", *record) for record in records], schema)
        mail.write_threads(log, f"{base}/log", f"{base}/threads", f"{base}/cursors", batch)
        stored = mail.current_rows(spark, f"{base}/threads").orderBy("thread_id").collect()
        live = {r["thread_id"] for r in mail.read_threads(spark, f"{base}/threads").collect()}
        assert live == {r["thread_id"] for r in stored if not r["is_delete"]}
        return [(r["thread_id"], r["message_count"], r["unread_count"], r["label_ids"], r["last_history_id"]) for r in stored]

    first = [(1, [message("m1", "t1", "INBOX", "UNREAD"), message("m2", "t1", "SENT"), message("m3", None)], [], [], []),
             (2, [message("m4", "t2")], [message("never", "t9")], [], [])]
    assert load("1", *first) == [("t1", 2, 1, ["INBOX", "SENT", "UNREAD"], 1), ("t2", 1, 0, [], 2)]
    assert load("2", (5, [], [message("m4", "t2"), message("m1", "t1")], [], [])) == [("t1", 1, 0, ["SENT"], 5), ("t2", 0, 0, [], 5)]
    late = (3, [], [], [(("m2", "t1", []), ["UNREAD"])], [])
    assert load("3", late, (7, [message("m4", "t2", "INBOX")], [], [], [])) == [
        ("t1", 1, 1, ["SENT", "UNREAD"], 5), ("t2", 1, 0, ["INBOX"], 7)]
    assert [r["history_id"] for r in mail.current_rows(spark, f"{base}/cursors").collect()] == [7]
