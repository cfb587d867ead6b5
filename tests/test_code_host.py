"""Code-host and deal-stage jobs against SQL, on clean and odd rows."""

import pytest

from tests.oracle import assert_matches
from tidemark.plans import code_host, code_host_sql, crm, crm_sql


@pytest.mark.parametrize("tables", ["root", "odd_root"])
@pytest.mark.parametrize("job, sql", [(code_host.code_review_turnaround, code_host_sql.CODE_REVIEW_TURNAROUND),
                                      (crm.deal_stage_durations, crm_sql.DEAL_STAGE_DURATIONS)])
def test_job_matches_its_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches(job(spark, folder), folder, sql)


def test_only_the_latest_listing_of_repositories_counts(spark):
    rows = [("a", "repositories", "2024-01-01"), ("b", "repositories", "2024-01-01"), ("a", "repositories", "2024-02-01"),
            ("a", "repositories", "2024-02-01"), ("i", "issues", "2024-01-01"), ("i", "issues", "2024-01-05")]
    versions = spark.createDataFrame(rows, "record_id string, resource string, day string").selectExpr(
        "record_id", "resource", "timestamp(day) as updated_at", "timestamp(day) as fetched_at")
    got = sorted((r["record_id"], str(r["updated_at"].date())) for r in code_host.current_records(versions).collect())
    assert got == [("a", "2024-02-01"), ("i", "2024-01-05")]
