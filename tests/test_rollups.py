"""Tables and rollups built from current rows, against SQL on clean and odd rows."""

import pytest

from tests.oracle import assert_matches
from tidemark.operators.relate import ancestors
from tidemark.plans import companies, crm, crm_sql, historian, historian_sql, installs, installs_sql

JOBS = [(crm.crm_contacts_table, crm_sql.CRM_CONTACTS_TABLE),
        (historian.asset_downtime_rollup, historian_sql.ASSET_DOWNTIME_ROLLUP),
        (historian.tag_daily_calculations, historian_sql.TAG_DAILY_CALCULATIONS),
        (installs.install_retention, installs_sql.INSTALL_RETENTION),
        (installs.app_overview, installs_sql.APP_OVERVIEW),
        (companies.crm_company_overview, companies.COMPANY_OVERVIEW)]


@pytest.mark.parametrize("tables", ["root", "odd_root"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_job_matches_its_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches(job(spark, folder), folder, sql)


def test_ids_of_associations_in_every_shape(spark):
    links = '{"companies": {"results": [{"id": "7"}, {"id": null}, {"id": "7"}]}, "deals": [5, {"id": "6"}, null]}'
    rows = [("contacts", "1", links), ("contacts", "2", None), ("contacts", "3", "{broken"), ("deals", "4", links)]
    objects = spark.createDataFrame(rows, "object_type string, id string, associations string").selectExpr(
        "*", "'{\"annualrevenue\": \"12.5\", \"email\": \"\"}' as properties", "now() as created_at", "now() as updated_at")
    got = {r["id"]: (r["company_ids"], r["deal_ids"], r["ticket_ids"], r["annualrevenue"], r["email"])
           for r in crm.contacts(objects).collect()}
    assert got == {"1": (["7", "7"], ["5", "6"], [], 12.5, None), "2": ([], [], [], 12.5, None), "3": ([], [], [], 12.5, None)}


def test_ancestors_of_a_deep_chain(spark):
    chain = spark.range(70).selectExpr("string(id) as n", "if(id = 0, '', string(id - 1)) as p")
    assert ancestors(chain, "n", "p").distinct().count() == ancestors(chain, "n", "p").count() == 70 * 71 // 2


def test_only_the_latest_export_of_a_report_row_counts(spark):
    rows = [("2024-01-02", "1.5"), ("2024-01-03", "2.5"), ("2024-01-03", "2.5")]
    exported = spark.createDataFrame(rows, "day string, event_revenue string").selectExpr(
        "'a' as app_id", "'installs_report' as report", "'d' as install_id", "timestamp'2024-01-01' as event_time",
        "'install' as event_name", "event_revenue", "'' as media_source", "timestamp(day) as exported_at")
    got = installs.current_reports(exported).collect()
    assert [(r["event_revenue"], r["media_source"]) for r in got] == [(2.5, None)]
