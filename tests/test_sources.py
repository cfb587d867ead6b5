"""Paged fetches: paging kinds, retries, the data source in batch and stream."""

import json
import time

from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.sources import datasource
from tidemark.sources.pages import Paging, Retry, fetch_chain, fetch_pages, page_items

NUMBERED = Paging(kind="page_number", items="items", param="page", size_param="size", size=10)


def _ids(rows):
    return sorted(int(r["id"]) for p in rows for r in json.loads(p["body"])["items"])


def test_page_number_chain_retries_and_ends(spark):
    from tests.pages_fixture import numbered
    pages = list(fetch_chain(numbered({}), "r", "/x", {}, NUMBERED, Retry(base_delay=0.0),
                             sleep=lambda s: None))
    assert [p["page_index"] for p in pages] == [0, 1, 2]
    assert [p["attempts"] for p in pages] == [1, 2, 1]
    assert _ids(pages) == list(range(23))


def test_fetch_pages_spreads_requests(spark):
    reqs = spark.createDataFrame([(f"r{i}", f"/x{i}", "{}") for i in range(4)],
                                 "request_id string, url string, params string")
    from tests.pages_fixture import numbered
    pages = fetch_pages(reqs, numbered({}), NUMBERED, Retry(base_delay=0.0), tasks=4)
    items = page_items(pages, "items", "id string, t long")
    assert items.count() == 4 * 23
    assert items.select("request_id", "id").distinct().count() == 4 * 23


def test_data_source_batch_and_stream(spark):
    datasource.register(spark)
    reqs = json.dumps([{"request_id": "a", "url": "/a", "params": {}}])
    batch = (spark.read.format("tidemark_pages").option("transport", "tests.pages_fixture:numbered")
             .option("requests", reqs).option("paging", json.dumps(NUMBERED.__dict__)).load())
    assert _ids(r.asDict() for r in batch.collect()) == list(range(23))

    base = scratch_path(spark, "source-stream")
    stream = (spark.readStream.format("tidemark_pages").option("transport", "tests.pages_fixture:by_time")
              .option("requests", reqs).option("paging", json.dumps({"kind": "none", "items": "items"}))
              .option("start", "150").option("now", "260").load())
    q = stream.writeStream.format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/ckpt").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.read.parquet(f"{base}/out")
    ids = sorted(int(i) for r in got.collect() for i in [x["id"] for x in json.loads(r.body)["items"]])
    assert ids == [i for i in range(23) if 150 < 100 + 10 * i <= 260]


def test_request_filter_is_pushed_to_the_source(spark):
    datasource.register(spark)
    reqs = json.dumps([{"request_id": r, "url": f"/{r}", "params": {}} for r in ("a", "b", "c")])
    df = (spark.read.format("tidemark_pages").option("transport", "tests.pages_fixture:numbered")
          .option("requests", reqs).option("paging", json.dumps(NUMBERED.__dict__)).load()
          .filter(F.col("request_id") == "b"))
    assert {r.request_id for r in df.collect()} == {"b"}
    assert df.rdd.getNumPartitions() == 1


def live_feed(reader, **options):
    requests = json.dumps([{"request_id": r, "url": f"/{r}", "deletes_url": f"/deleted/{r}"} for r in ("a", "b")])
    return (reader.format("tidemark_pages").option("transport", "tests.pages_fixture:live").option("requests", requests)
            .option("paging", json.dumps({"kind": "none", "items": "items"})).options(**options).load())


def test_time_filters_reduce_the_calls(spark):
    datasource.register(spark)
    pages = live_feed(spark.read, start=0, now=1000, slice_seconds=100)
    assert pages.rdd.getNumPartitions() == 20
    some = pages.where((F.col("since") >= 300) & (F.col("until") < 600) & (F.col("request_id") == "a"))
    assert some.rdd.getNumPartitions() == 2
    assert sorted(int(r["id"]) for r in page_items(some, "items", "id long").collect()) == list(range(301, 501))
    deleted = live_feed(spark.read, start=0, now=5, deletes="true")
    assert {r["url"] for r in deleted.collect()} == {"/deleted/a", "/deleted/b"}


def test_a_continuous_stream_reads_what_arrives_after_its_start(spark):
    datasource.register(spark)
    base, first, seen = scratch_path(spark, "continuous"), int(time.time()) - 50, {}

    def note(batch, number):
        items = page_items(batch, "items", "id long").where("request_id = 'a'")
        seen[number] = [r["id"] for r in items.collect()]  # a replayed batch replaces itself

    for _ in range(2):  # the second stream goes on where the first one stopped
        begun = int(time.time())
        query = (live_feed(spark.readStream, start=first, slice_seconds=20).writeStream.foreachBatch(note)
                 .option("checkpointLocation", base).trigger(processingTime="1 second").start())
        while max(map(max, seen.values()), default=0) <= begun + 3 and time.time() < begun + 60:
            time.sleep(0.5)
        query.stop()
        found = sorted(i for batch in seen.values() for i in batch)
        assert found[-1] > begun + 3
        assert found == list(range(first + 1, found[-1] + 1))
