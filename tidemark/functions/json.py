"""JSON helpers: paths into payloads, JSON text for nested fields, lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def variant_path(c, path: str, kind: str = "string") -> Column:
    """The value at a JSON path of a text column, typed; null when the path is
    missing or the value does not convert.  Keep a parsed column
    (``try_parse_json``) when several paths are read from one payload."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_variant_get(F.try_parse_json(col), path, kind)


def json_encode(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Store variable-shape objects and arrays as JSON text (null fields
    kept); scalars and nulls pass through."""
    out = df
    for f in fields:
        kind = df.schema[f].dataType.typeName()
        if kind in ("struct", "array", "map"):
            out = out.withColumn(f, F.to_json(F.col(f), {"ignoreNullFields": "false"}))
    return out


def project_paths(df: DataFrame, payload: str, mapping: dict[str, Sequence[str]],
                  defaults: dict | None = None, required: Sequence[str] = ()) -> DataFrame:
    """Flatten a JSON column: each output column takes the first non-empty
    value among its paths, else its default; rows missing a required output
    (an id) are dropped."""
    v = F.try_parse_json(payload)
    cols = []
    for name, paths in mapping.items():
        tries = [F.nullif(F.try_variant_get(v, p, "string"), F.lit("")) for p in paths]
        default = (defaults or {}).get(name)
        if default is not None:
            tries.append(F.lit(default))
        cols.append(F.coalesce(*tries).alias(name))
    out = df.select("*", *cols)
    for r in required:
        out = out.filter(F.col(r).isNotNull())
    return out


def with_lineage(df: DataFrame, **values) -> DataFrame:
    """Add constant lineage columns (scope, connection, ingestion time)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def stringify_map(c) -> Column:
    """Free-form cells as a string map: text as is, null as "", other values
    as JSON text."""
    m = F.try_variant_get(F.try_parse_json(F.col(c) if isinstance(c, str) else c), "$", "map<string,variant>")
    return F.transform_values(m, lambda _, x: F.when(F.is_variant_null(x), F.lit("")).when(
        F.schema_of_variant(x) == "STRING", x.cast("string")).otherwise(F.to_json(x)))
