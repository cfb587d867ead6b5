"""Exact medians of groups of any size.

A group's median needs the order of its values, but only near the middle.  A
sketch first gives each large group a narrow range that holds its median.
Values outside of it are merely counted, so a group with a third of all rows
sends a few counts and the values of that range through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sketch misses a rank by at most 1 / ACCURACY of a group; the range
# reaches ten times as far to both sides.
ACCURACY = 10_000


def with_medians(groups: DataFrame, rows: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 accuracy: int = ACCURACY) -> DataFrame:
    """``groups`` (one row per ``keys``) with the exact median of each of the ``columns`` of ``rows``.

    The columns are doubles.  Nulls don't count; the median of an even number
    of values is the mean of the middle two, and null if there are none.
    Groups of up to ``accuracy`` values are counted value by value.
    """
    group = F.struct(*keys)  # compares null keys as equal
    each = ["_group", "_column"]
    values = rows.select(group.alias("_group"), *columns).unpivot(
        "_group", list(columns), "_column", "_value").where("_value is not null")
    reach = 10 / accuracy
    ranges = values.groupBy(*each).agg(
        F.count(F.lit(1)).alias("_total"),
        F.percentile_approx("_value", [0.5 - reach, 0.5 + reach], accuracy).alias("_range"))
    large, value = F.col("_total") > accuracy, F.col("_value")
    side = (F.when(large & (value < F.col("_range")[0]), -1)
            .when(large & (value > F.col("_range")[1]), 1).otherwise(0))
    counts = values.join(ranges, each).withColumn("_side", side).groupBy(
        *each, "_total", "_side", F.when(F.col("_side") == 0, value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy(*each).orderBy("_side", "_value"))

    def at(rank: str) -> Column:
        found = F.min_by("_value", F.when(F.col("_upto") >= F.expr(rank), F.col("_upto")))
        return F.coalesce(found, F.raise_error(F.lit("a median lies outside the range of its sketch")))

    medians = counts.withColumn("_upto", upto).groupBy(*each).agg(
        ((at("(_total + 1) div 2") + at("_total div 2 + 1")) / 2).alias("_median"))
    wide = medians.groupBy("_group").agg(
        *[F.max(F.when(F.col("_column") == c, F.col("_median"))).alias(c) for c in columns])
    return groups.withColumn("_group", group).join(wide, "_group", "left").drop("_group")
