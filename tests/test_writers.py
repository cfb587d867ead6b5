"""Stored tables kept current across runs equal a single run over everything."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.merge import rebuilt_rows
from tidemark.plans import crm, historian
from tidemark.session import scratch_path
from tidemark.tables import read_table
from tests.oracle import assert_matches
from tidemark.plans import crm_sql, historian_sql

CUT = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def test_crm_current_and_history_in_two_runs(spark, root):
    raw = read_table(spark, root, "crm_changes")
    base = scratch_path(spark, "crm-writer")
    later, earlier = raw.filter(F.col("fetched_at") >= F.lit(CUT)), raw.filter(F.col("fetched_at") < F.lit(CUT))
    for i, part in enumerate((later, earlier)):  # later rows first: arrival order must not matter
        crm.write_current(part, f"{base}/current", f"{base}/quarantine")
        crm.write_history(part, f"{base}/log", f"{base}/history", f"run-{i}")
    assert_matches(crm.read_current(spark, f"{base}/current"), root, crm_sql.CRM_OBJECTS_CURRENT)
    hist = rebuilt_rows(spark, f"{base}/history")
    assert_matches(hist, root, crm_sql.CRM_OBJECTS_HISTORY)
    assert spark.read.parquet(f"{base}/quarantine").count() == crm.crm_quarantine(spark, root).count()


def test_event_frames_upserted_across_runs(spark, root):
    raw = read_table(spark, root, "event_frames")
    base = scratch_path(spark, "frames-writer")
    cut = F.lit(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    for i, part in enumerate((raw.filter(F.col("ingestion_timestamp") < cut),
                              raw.filter(F.col("ingestion_timestamp") >= cut))):
        historian.write_event_frames(part, f"{base}/frames", f"{base}/log", f"{base}/refs", f"run-{i}")
    assert_matches(historian.read_event_frames(spark, f"{base}/frames"), root, historian_sql.EVENT_FRAMES_INGEST)
    assert_matches(rebuilt_rows(spark, f"{base}/refs"), root, historian_sql.EVENT_FRAME_REFERENCES)


def test_mailbox_messages_and_cursors_in_two_runs(spark, root):
    from tidemark.plans import mail, mail_sql
    log = read_table(spark, root, "mail_history")
    base = scratch_path(spark, "mail-writer")
    cut = F.lit(dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc))
    for i, part in enumerate((log.filter(F.col("fetched_at") >= cut), log.filter(F.col("fetched_at") < cut))):
        mail.write_messages(part, f"{base}/log", f"{base}/messages", f"{base}/cursors", f"run-{i}")
    assert_matches(rebuilt_rows(spark, f"{base}/messages"), root, mail_sql.MAIL_MESSAGES_CURRENT)
    cursors = {r.mailbox: r.history_id for r in spark.read.parquet(f"{base}/cursors").collect()}
    want = {r.mailbox: r.m for r in log.groupBy("mailbox").agg(F.max("history_id").alias("m")).collect()}
    assert cursors == want


def test_survey_responses_and_answers_in_two_runs(spark, root):
    from tidemark.plans import surveys, surveys_sql
    raw = read_table(spark, root, "survey_responses")
    base = scratch_path(spark, "survey-writer")
    cut = F.lit(dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc))
    for i, part in enumerate((raw.filter(F.col("fetched_at") >= cut), raw.filter(F.col("fetched_at") < cut))):
        surveys.write_responses(part, f"{base}/responses", f"{base}/log", f"{base}/answers",
                                f"{base}/quarantine", f"run-{i}")
    got = spark.read.parquet(f"{base}/answers").drop("bucket", "id")
    assert_matches(got, root, surveys_sql.SURVEY_ANSWERS)


def test_events_appended_in_file_order(spark, root):
    from tidemark.plans import product_events, product_events_sql
    raw = read_table(spark, root, "product_events")
    base = scratch_path(spark, "events-writer")
    cut = F.lit("export/2024-02-15")
    for part in (raw.filter(F.col("file_name") < cut), raw.filter(F.col("file_name") >= cut)):
        product_events.append_new_events(part, f"{base}/events", f"{base}/bad", f"{base}/counts")
    assert_matches(spark.read.parquet(f"{base}/events"), root, product_events_sql.PRODUCT_EVENTS_INGEST)
    assert spark.read.parquet(f"{base}/counts").agg(F.sum("malformed_lines")).first()[0] == \
        spark.read.parquet(f"{base}/bad").count()


def test_series_in_two_runs(spark, odd_root):
    series = historian.measurements_ingest(spark, odd_root)
    target = scratch_path(spark, "series-writer")
    late = F.col("ingestion_timestamp") >= F.lit(CUT)
    for part in (series.where(late), series.where(~late)):
        historian.write_series(part, target)
    assert_matches(spark.read.parquet(target).drop("day"), odd_root, historian_sql.MEASUREMENTS_INGEST)
