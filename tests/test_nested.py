"""Names and blanks at any depth, and the typed attributes of event frames."""

import pytest

from tests.oracle import assert_matches
from tidemark.functions.nested import blanks_to_null, snake_case_fields
from tidemark.plans import frame_details


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_frame_details_match_their_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(frame_details.event_frame_details(spark, folder), folder, frame_details.EVENT_FRAME_DETAILS)


def test_frames_with_bad_attributes_keep_a_row(spark):
    # Made-up attributes: other types than declared, an empty object, a batch without its id, and broken text.
    texts = ['{"Reason": "", "Peak Value": "7.5", "Limits": 3, "Other": 1}', '{"Batch": {}}', '{"Batch": {"grade": "A"}}', "{broken", "{}"]
    frames = spark.createDataFrame(list(enumerate(texts)), "event_frame_webid int, attributes string")
    rows = {r["event_frame_webid"]: r for r in frame_details.typed_attributes(frames).collect()}
    assert (rows[0]["reason"], rows[0]["peak_value"], rows[0]["limits"], rows[0]["error"]) == (None, 7.5, [3.0], None)
    assert [rows[i]["error"] for i in range(1, 5)] == [
        "$.Batch: empty object", "$.Batch.id: required field missing", "payload is not JSON", "$: empty object"]


def test_nested_names_and_blanks(spark):
    schema = ("`User Name` string, `home.Address` struct<`Zip Code`: string, Geo: struct<`Lat N`: double>>, "
              "lineItems array<struct<`Item ID`: string>>, tags map<string, string>")
    rows = [("", ("", (None,)), [("",), ("x",)], {}), ("Ann", ("1", (2.0,)), [], {"Some Key": ""}), (None, None, None, None)]
    got = blanks_to_null(snake_case_fields(spark.createDataFrame(rows, schema)))
    assert got.schema.simpleString() == ("struct<user_name:string,home_address:struct<zip_code:string,geo:struct<lat_n:double>>,"
                                         "line_items:array<struct<item_id:string>>,tags:map<string,string>>")
    assert [tuple(r) for r in got.collect()] == [
        (None, None, [None, ("x",)], None), ("Ann", ("1", (2.0,)), [], {"Some Key": None}), (None, None, None, None)]


def test_fields_that_become_equal_are_an_error(spark):
    with pytest.raises(ValueError, match="become equal"):
        snake_case_fields(spark.createDataFrame([((1, 2),)], "a struct<`Item ID`: int, item_id: int>"))
