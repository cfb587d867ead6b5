"""Which users belong to which audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.tables import read_table

COHORT_MEMBERSHIP = """
SELECT DISTINCT audience_member.audience AS cohort_id, audience_member.user_id AS distinct_id FROM landed_records
WHERE audience_member.user_id IS NOT NULL AND audience_member.audience IS NOT NULL AND audience_member.left_at IS NULL
"""


def cohort_membership(spark: SparkSession, root: str) -> DataFrame:
    """The present members of every audience, one row per audience and user.

    Memberships may overlap or repeat; a user belongs to an audience while any
    of them is open.
    """
    members = read_table(spark, root, "landed_records").where("audience_member IS NOT NULL").select("audience_member.*")
    present = members.where("left_at IS NULL AND user_id IS NOT NULL AND audience IS NOT NULL")
    return present.selectExpr("audience AS cohort_id", "user_id AS distinct_id").distinct()
