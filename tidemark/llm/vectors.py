"""Helpers for searches over vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector that is not null and has only finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    return F.coalesce(usable, F.lit(False))


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """A list column as rows of doubles or integers; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype=values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def widest(vectors: DataFrame, column: str) -> int:
    """The largest number of components."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def ranked_matches(found: DataFrame, k: int, best_first: Column) -> DataFrame:
    """The ``k`` best of the partial results of each query, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
