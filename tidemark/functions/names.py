"""Column and key naming: snake case for headers and property keys."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snake_case(name: str) -> str:
    """'Event Time' -> 'event_time', 'appsflyerId' -> 'appsflyer_id', '$os' -> 'os'."""
    s = name.replace("\ufeff", "")
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^A-Za-z0-9]", "_", s).lower()
    return re.sub(r"_+", "_", s).strip("_")


def snake_case_col(c) -> Column:
    """The same rule as ``snake_case`` as a column expression."""
    k = F.col(c) if isinstance(c, str) else c
    k = F.regexp_replace(k, r"([a-z0-9])([A-Z])", "$1_$2")
    k = F.lower(F.regexp_replace(k, r"[^A-Za-z0-9]", "_"))
    k = F.regexp_replace(k, r"_+", "_")
    return F.regexp_replace(k, r"^_|_$", "")


def header_name(name: str) -> str:
    """A report header as a column name: 'Event Time' -> 'event_time',
    'AppsFlyer ID' -> 'appsflyer_id' (words split on spaces and punctuation
    only, so brand names stay whole)."""
    s = name.replace("\ufeff", "").strip().lower()
    return re.sub(r"_+", "_", re.sub(r"[^a-z0-9]", "_", s)).strip("_")


def snake_case_columns(df: DataFrame, rule=snake_case) -> DataFrame:
    """Rename every top-level column by ``rule`` (snake case by default)."""
    return df.toDF(*[rule(c) for c in df.columns])


def snake_case_keys(c) -> Column:
    """Snake-case the keys of a map column."""
    return F.transform_keys(F.col(c) if isinstance(c, str) else c, lambda k, _: snake_case_col(k))
