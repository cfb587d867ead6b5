"""Cleaning typed columns at any depth: names in snake case, and nothing where there is no content."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.names import snake_case


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def snake_case_type(kind: T.DataType) -> T.DataType:
    """The same type with the fields of its structs in snake case; map keys are data and stay."""
    if isinstance(kind, T.StructType):
        names = [snake_case(f.name) for f in kind]
        if len(set(names)) < len(names):
            raise ValueError(f"fields that become equal in snake case: {', '.join(kind.names)}")
        return T.StructType([T.StructField(name, snake_case_type(f.dataType), f.nullable) for name, f in zip(names, kind)])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(snake_case_type(kind.elementType), kind.containsNull)
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, snake_case_type(kind.valueType), kind.valueContainsNull)
    return kind


def snake_case_fields(df: DataFrame) -> DataFrame:
    """Rename the columns and all nested fields to snake case."""
    renamed = snake_case_type(df.schema)
    return df.select(*[_column(old.name).cast(new.dataType).alias(new.name) for old, new in zip(df.schema, renamed)])


def _with_content(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.nullif(c, F.lit(""))
    if isinstance(kind, T.StructType):
        fields = [_with_content(c[f.name], f.dataType) for f in kind]
        filled = reduce(lambda a, b: a | b, [f.isNotNull() for f in fields], F.lit(False))
        return F.when(filled, F.struct(*[value.alias(f.name) for value, f in zip(fields, kind)]))
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda x: _with_content(x, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.when(F.size(c) > 0, F.transform_values(c, lambda _, x: _with_content(x, kind.valueType)))
    return c


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn empty text, empty maps and structs without any content into nulls, at any depth.

    Arrays keep their length, so positions in them stay valid.
    """
    return df.select(*[_with_content(_column(f.name), f.dataType).alias(f.name) for f in df.schema])
