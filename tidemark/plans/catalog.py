"""Table-level facts about the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import RAW_TABLES, read_table


def table_row_counts(spark: SparkSession, root: str, tables=RAW_TABLES) -> DataFrame:
    """One row count per raw table, ordered by table name."""
    out = None
    for name in sorted(tables):
        c = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out.orderBy("table_name")


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in sorted(RAW_TABLES)
) + "\nORDER BY table_name"
