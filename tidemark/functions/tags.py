"""Tagged JSON payloads (imaging metadata) decoded into columns.

A payload maps 8-hex-digit tags to ``{"vr": ..., "Value": [...]}``.  Tags
match in any case; a field takes the first value, except multi-valued ones
such as modalities which keep the whole list; a person name is its
Alphabetic component, else Ideographic, else Phonetic; a number that does
not parse is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common study-level tags: output column -> (tag, kind).  Kinds: 'text',
# 'date' (yyyyMMdd), 'name' (person name), 'number', 'list' (all values).
STUDY_TAGS = {
    "study_instance_uid": ("0020000D", "text"),
    "study_date": ("00080020", "date"),
    "study_time": ("00080030", "text"),
    "accession_number": ("00080050", "text"),
    "modalities_in_study": ("00080061", "list"),
    "study_description": ("00081030", "text"),
    "patient_name": ("00100010", "name"),
    "patient_id": ("00100020", "text"),
    "number_of_study_related_series": ("00201206", "number"),
    "number_of_study_related_instances": ("00201208", "number"),
}


def tag_map(c) -> Column:
    """The payload as a map from upper-case tag to its element (a variant)."""
    m = F.try_variant_get(F.try_parse_json(c), "$", "map<string,variant>")
    return F.transform_keys(m, lambda k, _: F.upper(k))


def _value(element: Column, kind: str) -> Column:
    first = F.try_variant_get(element, "$.Value[0]", "variant")
    if kind == "list":
        return F.try_variant_get(element, "$.Value", "array<string>")
    if kind == "name":
        return F.coalesce(*[F.try_variant_get(first, f"$.{p}", "string")
                            for p in ("Alphabetic", "Ideographic", "Phonetic")])
    if kind == "number":
        return F.coalesce(F.try_variant_get(first, "$", "double"),
                          F.trim(F.try_variant_get(first, "$", "string")).try_cast("double"))
    text = F.try_variant_get(first, "$", "string")
    if kind == "date":
        return F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")
    return text


def decode_tags(tag_map_col, tags: dict[str, tuple[str, str]] = STUDY_TAGS) -> list[Column]:
    """One column per entry of ``tags`` from a column made by ``tag_map``.

    Select the map in its own projection first, so the payload is parsed
    once per row rather than once per output column.
    """
    m = F.col(tag_map_col) if isinstance(tag_map_col, str) else tag_map_col
    return [_value(m[tag.upper()], kind).alias(name) for name, (tag, kind) in tags.items()]
