"""Tagged imaging metadata, child fetches and failed pages, on made-up records and a made-up API."""

import datetime as dt
import json

import pytest

from tidemark.plans import imaging
from tidemark.sources.pages import Paging, Retry, fetch_children, page_items

ITEMS = Paging(kind="none", items="items")


def test_tags_become_columns_and_children_inherit(spark):
    study = {"0020000D": {"Value": ["1.2"]}, "00080020": {"Value": ["20240305"]}, "00080061": {"Value": ["CT", "MR"]},
             "00100010": {"Value": [{"Ideographic": "山田", "Phonetic": "yamada"}]}, "00201206": {"Value": ["3 "]},
             "0020000d": {"Value": ["1.2"]}, "00201208": {"Value": ["many"]}}
    del study["0020000D"]  # lower-case tags count as well
    studies = imaging.decode_studies(spark.createDataFrame([(json.dumps(study),)], "payload string"))
    row = studies.first()
    assert (row["study_instance_uid"], row["study_date"], row["modalities_in_study"], row["patient_name"]) == (
        "1.2", dt.date(2024, 3, 5), ["CT", "MR"], "山田")
    assert (row["number_of_study_related_series"], row["number_of_study_related_instances"]) == (3, None)
    series = spark.createDataFrame([("1.2", "a", None, "p"), ("1.2", "b", dt.date(2020, 1, 1), None), ("9", "c", None, None)],
                                   "study_instance_uid string, series string, study_date date, patient_id string")
    filled = {r["series"]: (r["study_date"], r["patient_id"]) for r in imaging.inherit_from_study(series, studies).collect()}
    assert filled == {"a": (dt.date(2024, 3, 5), "p"), "b": (dt.date(2020, 1, 1), None), "c": (None, None)}


def channels(url, params):
    if url == "/private/items":
        return 403, {}, None
    return 200, {}, json.dumps({"items": [{"id": url}]})


def test_children_carry_their_parent_and_failures_are_reported(spark):
    parents = spark.createDataFrame([("open",), ("private",)], "channel string")
    children, failed = fetch_children(parents, ["channel"], "/{channel}/items", channels, ITEMS, "items", "id string",
                                      Retry(base_delay=0.0))
    assert [(r["channel"], r["id"]) for r in children.collect()] == [("open", "/open/items")]
    assert [(r["channel"], r["status"]) for r in failed.collect()] == [("private", 403)]


def test_a_failed_page_is_an_error(spark):
    pages = spark.createDataFrame([("r", 0, 503, None, "HTTP 503")],
                                  "request_id string, page_index int, status int, body string, error string")
    with pytest.raises(Exception, match="page not fetched: r HTTP 503"):
        page_items(pages, "items", "id string").collect()
    assert page_items(pages, "items", "id string", skip_failed=True).isEmpty()
