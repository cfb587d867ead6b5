"""Imaging studies, series and instances.

Study metadata arrives as tagged JSON and is decoded with column
expressions.  Series and instances fill missing dates and ids from their
parent study.  Studies are read by study date in windows; instance files
are unwrapped from multipart bodies and stored under study/series folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tags import STUDY_TAGS, decode_tags, tag_map
from tidemark.operators.relate import inherit
from tidemark.sources.files import write_blobs


def decode_studies(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Study rows from tagged JSON payloads."""
    return raw.select(tag_map(payload).alias("__tags")).select(*decode_tags("__tags", STUDY_TAGS))


def inherit_from_study(children: DataFrame, studies: DataFrame,
                       columns=("study_date", "patient_id")) -> DataFrame:
    """Fill a series' or instance's missing study fields from its study."""
    parent = studies.select("study_instance_uid", *columns).dropDuplicates(["study_instance_uid"])
    return inherit(children, parent, ["study_instance_uid"], list(columns))


def studies_in_window(studies: DataFrame, start: dt.date, days: int, lookback_days: int = 1) -> DataFrame:
    """Studies dated in [start - lookback, start + days), the next read window."""
    lo = start - dt.timedelta(days=lookback_days)
    hi = start + dt.timedelta(days=days)
    return studies.filter((F.col("study_date") >= F.lit(lo)) & (F.col("study_date") < F.lit(hi)))


def with_read_window(studies: DataFrame, days: int, origin: dt.date = dt.date(1970, 1, 1)) -> DataFrame:
    """Tag each study with the start of its study-date read window of ``days``
    days (windows aligned to ``origin``); undated studies get null."""
    k = F.floor(F.datediff("study_date", F.lit(origin)) / days)
    return studies.withColumn("read_window_start", F.date_add(F.lit(origin), (k * days).cast("int")))


def store_instances(instances: DataFrame, root: str) -> DataFrame:
    """Write instance bodies as root/<study>/<series>/<instance>.dcm."""
    return write_blobs(instances, root, ["study_instance_uid", "series_instance_uid"],
                       "sop_instance_uid", body="body", content_type="content_type")
