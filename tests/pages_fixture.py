"""A made-up paged API for tests: 23 records served 10 a page, by page number,
and a time-cursor variant that serves the records whose time lies in
(since, until].  The first call for page 2 is throttled once."""

RECORDS = [{"id": str(i), "t": 100 + 10 * i} for i in range(23)]
_calls: dict = {}


def numbered(options):
    def transport(url, params):
        page, size = int(params.get("page", 1)), int(params.get("size", 10))
        key = (url, page)
        _calls[key] = _calls.get(key, 0) + 1
        if page == 2 and _calls[key] == 1:
            return 429, {"Retry-After": "0"}, None
        items = RECORDS[(page - 1) * size: page * size]
        import json
        return 200, {}, json.dumps({"items": items})
    return transport


def by_time(options):
    def transport(url, params):
        import json
        lo, hi = int(params.get("since", 0)), int(params.get("until", 10 ** 12))
        items = [r for r in RECORDS if lo < r["t"] <= hi]
        return 200, {}, json.dumps({"items": items})
    return transport


def live(options):
    """A made-up feed with one record for each second, whose id is its time."""
    def transport(url, params):
        import json
        return 200, {}, json.dumps({"items": [{"id": t, "url": url} for t in range(params["since"] + 1, params["until"] + 1)]})
    return transport
