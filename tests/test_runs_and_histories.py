"""Loads in runs, and histories kept by streams."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidemark.operators.merge import rebuilt_rows
from tidemark.plans import crm_modules, crm_modules_sql, incremental_load, incremental_load_sql
from tidemark.session import scratch_path
from tidemark.streaming import feeds
from tidemark.tables import read_table


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_two_runs_tell_which_one_changed_a_record(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(incremental_load.incremental_ingest(spark, folder), folder, incremental_load_sql.CHANGED_RECORDS)


def test_a_repeated_run_changes_nothing_and_reports_its_rejects_once(spark):
    # Made-up changes: one is stored, one has no time.
    rows = [("contacts", "1", "2024-01-01T00:00:00Z"), ("contacts", "2", None)]
    raw = spark.createDataFrame(rows, "object_type string, id string, updated_at string").selectExpr(
        "*", "updated_at as created_at", "false as archived", "'{}' as properties", "string(null) as associations")
    later = raw.withColumn("updated_at", F.lit("2024-01-02T00:00:00Z")).where("id = '1'")
    folder = scratch_path(spark, "runs")
    for run, batch in ((1, raw), (2, raw), (3, later), (3, later)):
        incremental_load.load_run({"crm_changes": batch}, folder, run)
        stored = spark.read.parquet(f"{folder}/tables/crm_changes").collect()
        assert [(r["id"], r["changed_in_run"]) for r in stored] == [("1", 3 if run == 3 else 1)]
    counts = incremental_load.rejected_rows(spark, folder).orderBy("run").collect()
    assert [(r["run"], r["row_count"]) for r in counts] == [(1, 1), (2, 1)]


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_streamed_module_history(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(feeds.crm_module_history_stream(spark, folder), folder, crm_modules_sql.CRM_MODULE_HISTORY)


def test_module_history_in_late_batches_and_after_a_restart(spark, root):
    base = scratch_path(spark, "late-modules")
    records, landed = read_table(spark, root, "module_records"), read_table(spark, root, "landed_records")
    landed.where("source = 'module_deletion'").write.parquet(f"{base}/landed")
    for part in ("fetched_at >= '2024-02-15'", "fetched_at < '2024-02-15'"):  # the later rows arrive first
        records.where(part).write.mode("append").parquet(f"{base}/records")
        streams = [spark.readStream.schema(df.schema).parquet(f"{base}/{name}")
                   for name, df in (("records", records), ("landed", landed))]
        feeds.module_history_stream(*streams, f"{base}/log", f"{base}/history", f"{base}/checkpoint").awaitTermination()
    assert_matches(rebuilt_rows(spark, f"{base}/history"), root, crm_modules_sql.CRM_MODULE_HISTORY)


def test_module_rows_cover_items_links_and_deletions(spark, root):
    rows = crm_modules.crm_module_ingest(spark, root)
    current = feeds.crm_module_history_stream(spark, root).where("is_current").select("module", "record_id")
    records = rows.where("kind = 'record' and module not in ('Roles', 'Profiles')").select("module", "record_id")
    assert sorted(map(tuple, records.collect())) == sorted(map(tuple, current.collect()))
    assert {r["kind"] for r in rows.select("kind").distinct().collect()} == {"record", "line_item", "link", "deletion"}
