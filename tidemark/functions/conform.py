"""Conforming JSON payloads to a declared schema with column expressions.

Rules, applied recursively from the payload (parsed once as a variant):

* fields absent from the schema are dropped;
* a missing nullable field is null; a missing (or null) required field, or
  ``{}`` given for a struct, is an error;
* a scalar given where an array is declared becomes a one-element array when
  the array allows nulls;
* map keys and values are coerced and checked like fields; keys that become
  equal are an error;
* anything but an object given for a struct or a map is an error;
* scalars are coerced leniently (numbers from text, boolean tokens, date and
  time layouts, base64 or hex bytes); strings keep JSON text for non-text
  values.

``conform`` returns (conformed rows, rejected rows with the error), landing
the conformed rows once, or fails the job on the first error, as chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.coerce import (
    is_decimal_text, to_bool, to_bytes, to_date_any, to_double, to_long, to_timestamp_seconds,
)
from tidemark.session import checkpoint_root

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text(v: Column) -> Column:
    """A variant scalar as text: strings unquoted, others as JSON."""
    return F.when(_kind(v) == "STRING", v.cast("string")).otherwise(F.to_json(v))


def _scalar(v: Column, dtype: T.DataType) -> Column:
    text = _text(v)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, _INTEGRAL):
        return to_long(text).try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.when(is_decimal_text(text), F.trim(text).try_cast(dtype))
    if isinstance(dtype, _FRACTIONAL):
        return to_double(text).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.when(_kind(v) == "BOOLEAN", v.cast("boolean")).otherwise(to_bool(text, default=True))
    if isinstance(dtype, T.DateType):
        return to_date_any(text)
    if isinstance(dtype, T.TimestampType):
        return to_timestamp_seconds(text)
    if isinstance(dtype, T.BinaryType):
        return to_bytes(text)
    if isinstance(dtype, T.VariantType):
        return v
    raise ValueError(f"no conversion to {dtype.simpleString()}")


def _value(v: Column, dtype: T.DataType, path: str, errors: list) -> Column:
    """Typed value of variant ``v``; appends (condition, message) errors."""
    missing = v.isNull() | F.is_variant_null(v)
    if isinstance(dtype, T.StructType):
        empty = _kind(v) == "OBJECT<>"
        errors.append((~missing & empty, F.lit(f"{path}: empty object")))
        errors.append((~missing & ~_kind(v).startswith("OBJECT"), F.lit(f"{path}: not an object")))
        fields = []
        for f in dtype.fields:
            child = F.try_variant_get(v, f"$['{f.name}']", "variant")
            fields.append(_field(child, f, f"{path}.{f.name}", errors, guard=~missing))
        return F.when(~missing, F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        arr = F.try_variant_get(v, "$", "array<variant>")

        def elem(x):
            return _value(x, dtype.elementType, f"{path}[]", [])

        def bad(x):
            return _first_error(x, dtype.elementType, dtype.containsNull, f"{path}[]")

        errors.append((~missing & F.exists(arr, lambda x: bad(x).isNotNull()),
                       F.get(F.filter(F.transform(arr, bad), lambda text: text.isNotNull()), F.lit(0))))
        wrapped = F.array(_value(v, dtype.elementType, f"{path}[]", []))
        is_arr = F.coalesce(_kind(v).startswith("ARRAY"), F.lit(False))
        single = wrapped if dtype.containsNull else F.lit(None).cast(dtype)
        if not dtype.containsNull:
            errors.append((~missing & ~is_arr, F.lit(f"{path}: scalar for an array of required values")))
        return F.when(missing, F.lit(None).cast(dtype)).when(is_arr, F.transform(arr, elem)).otherwise(single)
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
        keys = F.transform(entries, lambda e: _key(e["key"], dtype.keyType))
        good = ~F.exists(keys, lambda k: k.isNull()) & (F.size(F.array_distinct(keys)) == F.size(keys))

        def bad_value(e):
            return _first_error(e["value"], dtype.valueType, dtype.valueContainsNull, f"{path}{{}}")

        errors.append((~missing & ~_kind(v).startswith("OBJECT"), F.lit(f"{path}: not an object")))
        errors.append((~missing & ~good, F.lit(f"{path}: unreadable or repeated key")))
        errors.append((~missing & F.exists(entries, lambda e: bad_value(e).isNotNull()),
                       F.get(F.filter(F.transform(entries, bad_value), lambda text: text.isNotNull()), F.lit(0))))
        typed = F.transform(entries, lambda e: F.struct(
            _key(e["key"], dtype.keyType).alias("key"), _value(e["value"], dtype.valueType, f"{path}{{}}", []).alias("value")))
        return F.when(~missing & good, F.map_from_entries(typed))
    return F.when(~missing, _scalar(v, dtype))


def _first_error(v: Column, dtype: T.DataType, nullable: bool, path: str) -> Column:
    """The first error of an array element or map value, or null."""
    found: list = []
    _field(v, T.StructField("element", dtype, nullable), path, found, F.lit(True))
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), text) for cond, text in found], F.lit(None).cast("string"))


def _key(k: Column, dtype: T.DataType) -> Column:
    """Map keys arrive as text; coerce them to the declared key type."""
    if isinstance(dtype, T.StringType):
        return k
    if isinstance(dtype, _INTEGRAL):
        return to_long(k).try_cast(dtype)
    if isinstance(dtype, _FRACTIONAL):
        return to_double(k).try_cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return to_bool(k)
    if isinstance(dtype, T.DateType):
        return to_date_any(k)
    return k.try_cast(dtype)


def _field(v: Column, field: T.StructField, path: str, errors: list, guard: Column) -> Column:
    if not field.nullable:
        missing = v.isNull() | F.is_variant_null(v)
        errors.append((guard & missing, F.lit(f"{path}: required field missing")))
        if not isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            errors.append((guard & ~missing & _scalar(v, field.dataType).isNull(),
                           F.lit(f"{path}: not a {field.dataType.simpleString()}")))
    return _value(v, field.dataType, path, errors).alias(field.name)


def conform_column(c, schema: T.StructType) -> tuple[Column, Column]:
    """(conformed struct, first error message or null) for a variant column
    (parse JSON text with ``try_parse_json`` in an earlier projection, so it
    is parsed once per row)."""
    v = F.col(c) if isinstance(c, str) else c
    errors: list = [(v.isNull(), F.lit("payload is not JSON"))]
    body = _value(v, schema, "$", errors)
    msg = F.lit(None).cast("string")
    for cond, text in reversed(errors):
        msg = F.when(F.coalesce(cond, F.lit(False)), text).otherwise(msg)
    return body, msg


def conform(df: DataFrame, payload: str, schema: T.StructType, on_error: str = "reject",
            keep: tuple = ()) -> tuple[DataFrame, DataFrame | None]:
    """Conform a JSON column to ``schema``.

    ``on_error="reject"`` returns (good rows, rejected rows with ``error``);
    ``on_error="fail"`` raises on the first bad row when the result is
    computed and returns (rows, None).
    """
    parsed = df.select(*keep, payload, F.try_parse_json(payload).alias("__v"))
    body, msg = conform_column("__v", schema)
    staged = parsed.select(*keep, payload, body.alias("__body"), msg.alias("error"))
    if on_error == "fail":
        checked = staged.select(*keep, F.when(F.col("error").isNotNull(), F.raise_error(F.col("error")))
                                .otherwise(F.col("__body")).alias("__body"))
        return checked.select(*keep, "__body.*"), None
    # Land the conformed rows once in the shared checkpoint folder: both
    # outputs read them, and a filter on ``error`` pushed below the parse
    # would re-parse the payload for each of its conditions.
    checkpoint_root(df.sparkSession)
    staged = staged.checkpoint()
    good = staged.filter(F.col("error").isNull()).select(*keep, "__body.*")
    bad = staged.filter(F.col("error").isNotNull()).select(*keep, payload, "error")
    return good, bad
