"""Turning a table of API requests into raw pages on the executors.

Each request row is fetched by one task: pages are followed by page number,
offset and limit, a next link, a continuation token or the last timestamp
seen, until the source says there is no more.  Throttled (429) and failed
(5xx) calls are retried with exponential backoff, honouring ``Retry-After``.
Parallelism comes from many requests (scopes and time slices), never from
the pages of one chain, which are serial by nature.

The HTTP client is the caller's ``transport``: a picklable callable taking
(url, params) and returning (status, headers, body text).  Fetches must be
read-only, because Spark may retry a task.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

PAGE_SCHEMA = ("request_id string, page_index int, url string, params string, status int, "
               "attempts int, body string, error string")

Transport = Callable[[str, dict], tuple]


@dataclass(frozen=True)
class Paging:
    """How a source pages its results.

    ``kind``: 'none', 'page_number', 'offset', 'next_link', 'token' or
    'last_timestamp'.  ``items`` is the JSON field holding the records;
    ``next`` the field with the next link, token or timestamp; ``param`` the
    request parameter that carries the page number, offset, token or time;
    ``size_param`` and ``size`` the page size.
    """

    kind: str = "none"
    items: str = "items"
    next: str | None = None
    param: str | None = None
    size_param: str | None = None
    size: int = 100
    first: int = 1


@dataclass(frozen=True)
class Retry:
    """Retry policy for throttled and failed calls."""

    attempts: int = 5
    base_delay: float = 0.5
    max_delay: float = 30.0  # between attempts without a Retry-After
    statuses: tuple = (429, 500, 502, 503, 504)


def _call(transport: Transport, url: str, params: dict, retry: Retry,
          sleep: Callable[[float], None]) -> tuple[int, str | None, int]:
    status, body = 0, None
    for attempt in range(1, retry.attempts + 1):
        status, headers, body = transport(url, params)
        if status not in retry.statuses:
            return status, body, attempt
        if attempt == retry.attempts:
            break
        wait = _retry_after((headers or {}).get("Retry-After"))
        sleep(min(retry.base_delay * 2 ** (attempt - 1), retry.max_delay) if wait is None else wait)
    return status, body, retry.attempts


def _retry_after(value: str | None) -> float | None:
    """Seconds to wait: the header gives seconds or a date; anything else is ignored."""
    if value is None:
        return None
    try:
        return max(0.0, float(value))
    except ValueError:
        pass
    try:
        return max(0.0, parsedate_to_datetime(value).timestamp() - time.time())
    except ValueError:
        return None


def _next_params(paging: Paging, params: dict, doc: dict, page_no: int,
                 count: int) -> tuple[str | None, dict | None]:
    """The next request (url or None to keep it, params) or (None, None) at the end."""
    if paging.kind == "page_number":
        if count < paging.size:
            return None, None
        return None, {**params, paging.param: paging.first + page_no + 1}
    if paging.kind == "offset":
        if count < paging.size:
            return None, None
        return None, {**params, paging.param: int(params.get(paging.param, 0)) + count}
    value = doc.get(paging.next) if paging.next else None
    if value in (None, "", []):
        return None, None
    if paging.kind == "next_link":
        return value, {}
    if paging.kind in ("token", "last_timestamp"):
        if paging.kind == "last_timestamp" and str(params.get(paging.param)) == str(value):
            return None, None  # no progress: the source repeats its last page
        return None, {**params, paging.param: value}
    return None, None


def fetch_chain(transport: Transport, request_id: str, url: str, params: dict, paging: Paging,
                retry: Retry,
                sleep: Callable[[float], None] = time.sleep) -> Iterator[dict]:
    """Follow one request's pages; yields one dict per page fetched."""
    params = dict(params)
    if paging.size_param:
        params[paging.size_param] = paging.size
    if paging.kind == "page_number":
        params.setdefault(paging.param, paging.first)
    page_no = 0
    while True:
        status, body, attempts = _call(transport, url, params, retry, sleep)
        row = {"request_id": request_id, "page_index": page_no, "url": url,
               "params": json.dumps(params, sort_keys=True), "status": status,
               "attempts": attempts, "body": body, "error": None}
        if status != 200:
            row["error"] = f"HTTP {status}"
            yield row
            return
        try:
            doc = json.loads(body) if body else {}
        except ValueError:
            row["error"] = "body is not JSON"
            yield row
            return
        yield row
        items = doc.get(paging.items) if isinstance(doc, dict) else doc
        count = len(items) if isinstance(items, list) else 0
        if paging.kind == "none" or not isinstance(doc, dict):
            return
        next_url, next_params = _next_params(paging, params, doc, page_no, count)
        if next_params is None:
            return
        url = next_url or url
        params = next_params
        page_no += 1


def fetch_pages(requests: DataFrame, transport: Transport, paging: Paging,
                retry: Retry = Retry(), tasks: int | None = None) -> DataFrame:
    """Raw pages for a table of requests (request_id, url, params JSON text).

    Requests are spread over ``tasks`` tasks (by default the current number
    of partitions); each task fetches its requests' page chains.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in PAGE_SCHEMA.split(", ")]
        for batch in batches:
            for r in batch.itertuples(index=False):
                params = json.loads(r.params) if r.params else {}
                for page in fetch_chain(transport, r.request_id, r.url, params, paging, retry):
                    yield pd.DataFrame([page], columns=columns)  # a page leaves as soon as it is there

    reqs = requests.select("request_id", "url", "params")
    if tasks:
        reqs = reqs.repartition(tasks, "request_id")
    return reqs.mapInPandas(run, PAGE_SCHEMA)


def page_items(pages: DataFrame, items: str, schema: str, skip_failed: bool = False) -> DataFrame:
    """Records of pages: one row per element of ``items``, parsed into
    ``schema``, with the request id and page index.

    A page that still failed after its retries is an error, because its
    records would be missing unseen; callers that report failed pages
    themselves skip them.
    """
    fetched = (F.col("status") == 200) & F.col("error").isNull()
    failure = F.raise_error(F.concat_ws(" ", F.lit("page not fetched:"), "request_id", "error"))
    ok = pages.filter(fetched if skip_failed else F.when(fetched, F.lit(True)).otherwise(failure.cast("boolean")))
    arr = F.from_json("body", f"struct<`{items}`: array<struct<{schema}>>>")
    return ok.select("request_id", "page_index", F.explode(arr[items]).alias("__r")).select(
        "request_id", "page_index", "__r.*")


def fetch_children(parents: DataFrame, keys: list[str], url_template: str, transport: Transport,
                   paging: Paging, items: str, schema: str, retry: Retry = Retry(),
                   tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch child records of every parent and stamp the parent keys on them.

    ``url_template`` is formatted with the parent's keys.  Returns (children,
    inaccessible): children carry the parent key columns (child fields with
    the same name win); inaccessible lists parents whose fetch failed, with
    the status and error.
    """
    rid = F.concat_ws("|", *[F.col(k) for k in keys])
    url = F.lit(url_template)
    for k in keys:
        url = F.replace(url, F.lit("{" + k + "}"), F.col(k))
    reqs = parents.select(*keys, rid.alias("request_id"), url.alias("url"),
                          F.lit("{}").alias("params")).dropDuplicates(["request_id"])
    # Land the raw pages once (in the shared checkpoint folder): both outputs
    # read them, and a remote API must not be called twice for one run.
    checkpoint_root(parents.sparkSession)
    pages = fetch_pages(reqs, transport, paging, retry, tasks).checkpoint()
    stamped = reqs.select("request_id", *keys)
    recs = page_items(pages, items, schema, skip_failed=True)
    child_fields = [c for c in recs.columns if c not in ("request_id", "page_index")]
    children = recs.join(stamped, "request_id").select(
        *[k for k in keys if k not in child_fields], *child_fields)
    failed = pages.filter(F.col("error").isNotNull()).join(stamped, "request_id").select(
        *keys, "status", "error")
    return children, failed
