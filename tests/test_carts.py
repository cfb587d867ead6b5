"""Abandoned carts: against SQL, and with lines that arrive late."""

import json

import pytest

from tests.oracle import assert_matches
from tidemark.session import scratch_path
from tidemark.streaming import carts


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_abandoned_carts_match_their_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(carts.abandoned_carts_stream(spark, folder), folder, carts.ABANDONED_CARTS)


def test_late_lines_join_and_withdraw_carts(spark):
    base = scratch_path(spark, "late-carts")
    schema = "file_name string, line_number long, line string"

    def load(file, *events):
        """Land made-up export lines (insert id, user, event, hour, item), run the stream, and return the carts."""
        lines = [(file, i, json.dumps({"event": event, "properties": {
            "time": hour * 3600, "distinct_id": user, "$insert_id": name, "item_id": item}}))
            for i, (name, user, event, hour, item) in enumerate(events)]
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(schema).parquet(f"{base}/in")
        carts.cart_stream(stream, f"{base}/events", f"{base}/log", f"{base}/carts", f"{base}/checkpoint").awaitTermination()
        rows = carts.abandoned_carts(spark, f"{base}/events", f"{base}/carts").collect()
        return sorted((r["distinct_id"], int(r["started_at"].timestamp() // 3600), int(r["last_added_at"].timestamp() // 3600),
                       r["additions"], r["item_ids"]) for r in rows)

    assert load("b", ("1", "ann", "Add To Cart", 10, "x"), ("2", "ann", " add to cart", 60, "y"), ("3", "bob", "Add to Cart", 20, None),
                ("4", "bob", "Purchase", 44, None), ("5", "cy", "Add To Cart", 90, "z"), ("6", "cy", "Page Viewed", 100, None)) == [
        ("ann", 10, 10, 1, ["x"]), ("ann", 60, 60, 1, ["y"])]
    assert load("c", ("7", "ann", "Add To Cart", 34, "x"), ("8", "ann", "Add To Cart", 50, "w"), ("9", "cy", "Page Viewed", 114, None)) == [
        ("ann", 10, 60, 4, ["w", "x", "y"]), ("cy", 90, 90, 1, ["z"])]
    # The purchase of line 4 turns out to be Dee's: its earlier file arrives last.
    assert load("a", ("4", "dee", "Purchase", 44, None), ("10", "ann", "Purchase", 60, None)) == [
        ("bob", 20, 20, 1, []), ("cy", 90, 90, 1, ["z"])]
