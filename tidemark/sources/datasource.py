"""Paged APIs as a Spark data source: ``spark.read.format("tidemark_pages")``.

Every request, or every time slice of one, is a partition whose page chain is
fetched on an executor.  The columns ``since`` and ``until`` hold the range of
times (epoch seconds) that a page was asked for; filters on them and on
``request_id`` are applied before anything is fetched.

Streaming reads follow the clock: each micro-batch covers the times from the
last one's end to now, so a continuous stream picks up later rows, and a run
that ends when all is read stops at the time it started.

Options (all text):

* ``transport``: ``"package.module:factory"``; the factory takes the options
  dict and returns a transport callable (url, params) -> (status, headers,
  body).  It is imported on the executors.
* ``requests``: JSON list of ``{"request_id", "url", "params"}``, and
  ``deletes_url`` where deleted records have a feed of their own.
* ``deletes``: ``"true"`` reads the feeds of deleted records instead.
* ``paging``: JSON object with ``Paging`` fields.
* ``start``: where the range of times begins; batch reads without it have none.
* ``now``: where it ends, instead of the present time.
* ``delay``: seconds that a stream stays behind, for records that appear late.
* ``slice_seconds``: the longest range of one partition, which bounds a task's
  work however long a stream was stopped.
* ``since_param`` / ``until_param``: request parameters that carry a range.
"""

from __future__ import annotations

import importlib
import json
import operator
import time

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, GreaterThan,
                                    GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.sources.pages import Paging, Retry, fetch_chain

SCHEMA = StructType([
    StructField("request_id", StringType()), StructField("page_index", IntegerType()),
    StructField("url", StringType()), StructField("params", StringType()),
    StructField("status", IntegerType()), StructField("attempts", IntegerType()),
    StructField("body", StringType()), StructField("error", StringType()),
    StructField("since", LongType()), StructField("until", LongType()),
])
_PAGE = [f.name for f in SCHEMA.fields if f.name not in ("since", "until")]
# Filters on the range columns that choose slices before they are fetched.
COMPARISONS = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge,
               LessThan: operator.lt, LessThanOrEqual: operator.le}


def _transport(options: dict):
    module, _, name = options["transport"].partition(":")
    return getattr(importlib.import_module(module), name)(options)


def _paging(options: dict) -> Paging:
    return Paging(**json.loads(options.get("paging", "{}")))


def _requests(options: dict) -> list[dict]:
    """The requests, or those for deleted records."""
    requests = json.loads(options["requests"])
    if options.get("deletes", "false").lower() != "true":
        return requests
    return [{**r, "url": r["deletes_url"]} for r in requests if "deletes_url" in r]


def _slices(options: dict, start: int, end: int) -> list[tuple[int, int]]:
    """(since, until] ranges that cover (start, end]."""
    width = int(options.get("slice_seconds", max(1, end - start)))
    return [(lo, min(lo + width, end)) for lo in range(start, end, width)]


def _read(options: dict, partition: InputPartition):
    """The rows of one request's pages for one range of times."""
    request, since, until = json.loads(partition.value)
    params = dict(request.get("params", {}))
    if since is not None:
        params |= {options.get("since_param", "since"): since, options.get("until_param", "until"): until}
    for page in fetch_chain(_transport(options), request["request_id"], request["url"], params, _paging(options), Retry()):
        yield (*(page[c] for c in _PAGE), since, until)


class PagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.only: set | None = None
        self.ranges: list = []

    def pushFilters(self, filters):
        """Filters on ``request_id`` choose requests, and comparisons of ``since``
        and ``until`` choose time slices, before anything is fetched (needs
        ``spark.sql.python.filterPushdown.enabled``); others stay with Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute == ("request_id",):
                wanted = set(f.value) if isinstance(f, In) else {f.value}
                self.only = wanted if self.only is None else self.only & wanted
            elif type(f) in COMPARISONS and f.attribute in (("since",), ("until",)):
                self.ranges.append((f.attribute[0] == "until", COMPARISONS[type(f)], f.value))
            else:
                yield f

    def partitions(self):
        requests = [r for r in _requests(self.options) if self.only is None or r["request_id"] in self.only]
        if "start" in self.options:
            slices = _slices(self.options, int(self.options["start"]), int(self.options.get("now", time.time())))
        else:
            slices = [(None, None)]
        chosen = [s for s in slices if all(s[at] is not None and holds(s[at], value) for at, holds, value in self.ranges)]
        return [InputPartition(json.dumps([r, *s])) for r in requests for s in chosen]

    def read(self, partition):
        yield from _read(self.options, partition)


class PagesStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self):
        return {"cursor": int(self.options.get("start", 0))}

    def latestOffset(self):
        now = int(self.options.get("now", time.time())) - int(self.options.get("delay", 0))
        return {"cursor": max(now, self.initialOffset()["cursor"])}

    def partitions(self, start, end):
        slices = _slices(self.options, start["cursor"], end["cursor"])
        return [InputPartition(json.dumps([r, *s])) for r in _requests(self.options) for s in slices]

    def read(self, partition):
        yield from _read(self.options, partition)

    def commit(self, end):
        pass


class PagesDataSource(DataSource):
    """Raw pages of a paged API, one partition per request and time slice."""

    @classmethod
    def name(cls):
        return "tidemark_pages"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagesReader(dict(self.options))

    def streamReader(self, schema):
        return PagesStreamReader(dict(self.options))


def register(spark) -> None:
    """Make ``format("tidemark_pages")`` available in this session, with
    filter pushdown to Python sources turned on (the reader prunes requests)."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagesDataSource)
