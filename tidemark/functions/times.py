"""Relative and epoch time expressions resolved to UTC instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.coerce import utc_instant

# Units of relative expressions and their length in seconds.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}


def resolve_time(c, now: dt.datetime) -> Column:
    """'*' is ``now``; '*-10m', '*+2h', '*-7d' are offsets from it (units s,
    m, h, d, w); ISO text is read as a UTC instant, a date as its midnight; anything else resolves to
    ``now``, as a lenient query parameter does."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    base = F.lit(now.replace(tzinfo=now.tzinfo or dt.timezone.utc)).cast("timestamp")
    rel = r"^\*\s*([+-])\s*(\d+)\s*([smhdw])$"
    sign = F.when(F.regexp_extract(text, rel, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    amount = F.regexp_extract(text, rel, 2).try_cast("long")
    unit = F.regexp_extract(text, rel, 3)
    seconds = F.coalesce(*[F.when(unit == u, F.lit(s)) for u, s in UNIT_SECONDS.items()])
    offset = F.timestamp_micros(F.unix_micros(base) + sign * amount * seconds * 1_000_000)
    return (F.when(text == "*", base)
            .when(text.rlike(rel), offset)
            .otherwise(F.coalesce(utc_instant(text), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")), base)))
