"""Product analytics events from daily JSON-lines export files.

Each raw row is one line of an export file.  Blank lines are skipped; lines
that are not a JSON object with a text ``event`` and a numeric
``properties.time`` are malformed and set aside.  An event is identified by
``properties.$insert_id``; a re-sent event keeps its earliest line.

The report jobs share one event table: the event name trimmed and lower
case, its UTC date, the user (``distinct_id``) and the session
(user, ``session_id``), with a few properties as typed columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import read_if_written
from tidemark.operators.cdc import latest_per_key
from tidemark.operators.incremental import restate
from tidemark.operators.quality import json_paths, schema_drift
from tidemark.operators.reports import report
from tidemark.tables import read_table, to_instants

# Standard properties lifted into their own columns, and the columns' names.
STANDARD = {"$browser": "browser", "$os": "os", "mp_country_code": "country",
            "$current_url": "current_url"}
# Properties kept out of the custom-property map.
LIFTED = ("time", "distinct_id", "$insert_id")
# The declared schema of an event line, as field paths.
DECLARED_PATHS = ("event", "properties", "properties.time", "properties.distinct_id",
                  "properties.$insert_id", "properties.$browser", "properties.$os",
                  "properties.mp_country_code", "properties.$current_url")

_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _prop(v: Column, name: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, f"$.properties['{name}']", kind)


def _is_kind(item: Column, numeric: bool) -> Column:
    t = F.schema_of_variant(item)
    if numeric:
        return F.coalesce(t.isin(*_NUMERIC) | t.startswith("DECIMAL"), F.lit(False))
    return F.coalesce(t == "STRING", F.lit(False))


def classify_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with ``status`` ('blank', 'malformed' or 'ok') and the parsed
    ``v`` (a variant)."""
    v = F.try_parse_json("line")
    staged = raw.withColumn("v", v)
    is_obj = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    good = (is_obj & _is_kind(F.try_variant_get("v", "$.event", "variant"), numeric=False)
            & _is_kind(F.try_variant_get("v", "$.properties.time", "variant"), numeric=True))
    status = (F.when(F.trim(F.col("line")) == "", F.lit("blank"))
              .when(good, F.lit("ok")).otherwise(F.lit("malformed")))
    return staged.withColumn("status", status)


def _text_value(x: Column) -> Column:
    """A variant value as text: strings unquoted, others as JSON, null as null."""
    return (F.when(F.is_variant_null(x), F.lit(None).cast("string"))
            .when(F.schema_of_variant(x) == "STRING", x.cast("string"))
            .otherwise(F.to_json(x)))


def _first_line_per_event(lines: DataFrame) -> DataFrame:
    """One row per insert id (its earliest file and line) among well-formed
    lines; a well-formed line without an id is its own event.

    Lines of every status go through one ranking keyed so that only
    well-formed lines share keys, and the status filter runs after it.  A
    filter before it would be pushed into the scan with the JSON parse
    inlined into each of its conditions, parsing every line several times.
    Keys are nearly unique (re-sent lines only), so a window per key is used
    rather than a map-side aggregation.
    """
    pos = F.concat(F.col("file_name"), F.lit(":"), F.col("line_number").cast("string"))
    key = F.when(F.col("status") == "ok", F.coalesce(F.concat(F.lit("id:"), F.col("insert_id")),
                                                     F.concat(F.lit("line:"), pos))).otherwise(
        F.concat(F.lit("skip:"), pos))
    first = latest_per_key(lines.withColumn("__key", key), ["__key"],
                           [F.col("file_name"), F.col("line_number")], pick="min", method="window")
    return first.filter(F.col("status") == "ok").drop("status", "__key")


def parsed_events(raw: DataFrame, columns=None) -> DataFrame:
    """The typed, de-duplicated event table with custom properties as a map.

    ``columns`` restricts the extracted columns before de-duplication, so
    fields a job never reads are never built or shuffled.
    """
    events = extract_events(classify_lines(raw))
    if columns is not None:
        keep = list(dict.fromkeys(["insert_id", "file_name", "line_number", "status", *columns]))
        events = events.select(*keep)
    return _first_line_per_event(events)


def extract_events(lines: DataFrame) -> DataFrame:
    """Typed columns of classified lines (meaningful where status is 'ok')."""
    v = F.col("v")
    props = F.try_variant_get(v, "$.properties", "map<string,variant>")
    custom = F.transform_values(
        F.map_filter(props, lambda k, _: ~k.isin(*LIFTED)), lambda _, x: _text_value(x))
    secs = F.try_variant_get(v, "$.properties.time", "decimal(38,6)")
    events = lines.select(
        "file_name", "line_number", "status",
        _prop(v, "$insert_id").alias("insert_id"),
        F.variant_get(v, "$.event", "string").alias("event"),
        F.timestamp_micros((secs * 1_000_000).cast("long")).alias("event_time"),
        _prop(v, "distinct_id").alias("distinct_id"),
        *[_prop(v, k).alias(c) for k, c in STANDARD.items()],
        custom.alias("custom_properties"),
        # Report columns.
        _prop(v, "session_id").alias("session_id"),
        _prop(v, "utm_source").alias("utm_source"),
        _prop(v, "utm_medium").alias("utm_medium"),
        _prop(v, "device_category").alias("device_category"),
        _prop(v, "language").alias("language"),
        _prop(v, "page_title").alias("page_title"),
        _prop(v, "item_id").alias("item_id"),
        _prop(v, "item_name").alias("item_name"),
        _prop(v, "promotion_name").alias("promotion_name"),
        _prop(v, "quantity", "double").alias("quantity"),
        _prop(v, "revenue", "double").alias("revenue"),
        _prop(v, "engagement_time_msec", "double").alias("engagement_time_msec"),
    )
    return events


INGEST_COLUMNS = ["insert_id", "event", "event_time", "distinct_id", "browser", "os", "country",
                  "current_url", "custom_properties"]


def product_events_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed event table: one row per insert id."""
    return parsed_events(read_table(spark, root, "product_events"), INGEST_COLUMNS).select(*INGEST_COLUMNS)


def append_new_events(raw: DataFrame, target: str, quarantine: str, counts: str) -> None:
    """Append a batch of export lines: events whose insert id is not stored
    yet go to ``target`` (the earliest line wins within the batch; events
    without an id are appended), malformed lines to ``quarantine``, and the
    batch's blank and malformed counts per file to ``counts``.

    Batches must arrive in file order for the earliest line to win across
    batches, as export files do.
    """
    spark = raw.sparkSession
    events = parsed_events(raw, INGEST_COLUMNS).select(*INGEST_COLUMNS)
    stored = read_if_written(spark, target)
    if stored is not None:
        stored = stored.select("insert_id").filter(F.col("insert_id").isNotNull())
        # Null ids never match, so events without an id pass the anti join.
        events = events.join(stored, "insert_id", "left_anti")
    events.write.mode("append").parquet(target)
    lines = classify_lines(raw)
    lines.filter(F.col("status") == "malformed").select("file_name", "line_number", "line").write.mode(
        "append").parquet(quarantine)
    lines.groupBy("file_name").agg(
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
        F.count_if(F.col("status") == "malformed").alias("malformed_lines")).write.mode("append").parquet(counts)


def line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Blank and malformed line counts per export file."""
    lines = classify_lines(read_table(spark, root, "product_events"))
    return lines.groupBy("file_name").agg(
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
        F.count_if(F.col("status") == "malformed").alias("malformed_lines"))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines set aside with their file and line number."""
    lines = classify_lines(read_table(spark, root, "product_events"))
    return lines.filter(F.col("status") == "malformed").select("file_name", "line_number", "line")


# ------------------------------------------------------------------ reports

def url_path(c) -> Column:
    """The path of a URL: text after the host, before '?' or '#', '/' if empty."""
    path = F.regexp_extract(c, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    return F.when(F.col(c).isNotNull() if isinstance(c, str) else c.isNotNull(),
                  F.when(path == "", F.lit("/")).otherwise(path))


# Columns of the parsed event table that the reports read.
REPORT_SOURCE_COLUMNS = ("event", "event_time", "distinct_id", "session_id", "country", "browser", "os",
                         "current_url", "utm_source", "utm_medium", "device_category", "language",
                         "page_title", "item_id", "item_name", "promotion_name", "quantity", "revenue",
                         "engagement_time_msec")


def report_events(events: DataFrame) -> DataFrame:
    """Events in report form: lower-case name, UTC date, user and session."""
    return events.select(
        "insert_id", F.lower(F.trim("event")).alias("event_name"), "event_time",
        F.to_date("event_time").alias("date"), F.col("distinct_id").alias("user_id"),
        "session_id", "country", "browser", "os", "current_url", "utm_source", "utm_medium",
        "device_category", "language", "page_title", "item_id", "item_name", "promotion_name",
        "quantity", "revenue", "engagement_time_msec", "file_name")


def sessions(ev: DataFrame) -> DataFrame:
    """One row per session judged over all its events: engagement, duration,
    landing page and start date, key events and purchase revenue."""
    first = F.struct(F.col("event_time"), F.col("insert_id"), F.col("current_url"))
    return ev.groupBy("user_id", "session_id").agg(
        ((F.count_if(F.col("event_name") == "page viewed") >= 2)
         | (F.coalesce(F.sum("engagement_time_msec"), F.lit(0.0)) >= 10000)
         | (F.count_if(F.col("event_name") == "purchase") > 0)).alias("session_engaged"),
        ((F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))) / 1e6).alias(
            "session_seconds"),
        F.min(first).alias("__first"),
        F.count_if(F.col("event_name").isin("purchase", "sign up")).alias("session_key_events"),
        F.coalesce(F.sum(F.when(F.col("event_name") == "purchase",
                                F.coalesce("revenue", F.lit(0.0)))), F.lit(0.0)).alias("session_revenue"),
        F.min("date").alias("session_first_date"),
    ).select("user_id", "session_id", "session_engaged", "session_seconds",
             url_path(F.col("__first.current_url")).alias("landing_page"),
             F.to_date(F.col("__first.event_time")).alias("session_date"),
             "session_key_events", "session_revenue", "session_first_date")


def first_days_of(sess: DataFrame) -> DataFrame:
    """Each user's first event day from the session table (one pass over the
    events serves both)."""
    return sess.groupBy("user_id").agg(F.min("session_first_date").alias("first_date"))


def first_days(ev: DataFrame) -> DataFrame:
    """Each user's first event day over the whole table."""
    return ev.groupBy("user_id").agg(F.min("date").alias("first_date"))


def enriched(ev: DataFrame, with_sessions: bool = False, with_first_day: bool = False) -> DataFrame:
    """Events joined with their session flags and their user's first day.

    Joins are keyed by user (and session); adaptive execution splits the
    partition of a very active user.
    """
    out = ev
    sess = sessions(ev) if (with_sessions or with_first_day) else None
    if with_sessions:
        flags = sess.select("user_id", "session_id", "session_engaged", "session_seconds")
        out = _null_safe_join(out, flags, ["user_id", "session_id"], how="left")
    if with_first_day:
        out = _null_safe_join(out, first_days_of(sess), ["user_id"], how="left")
    return out


def _events(spark: SparkSession, root: str, lines_filter: Column | None = None) -> DataFrame:
    raw = read_table(spark, root, "product_events")
    if lines_filter is not None:
        raw = raw.filter(lines_filter)
    return report_events(parsed_events(raw, REPORT_SOURCE_COLUMNS))


def traffic(ev: DataFrame) -> DataFrame:
    return report(ev, ["date", "country"], ["active_users", "sessions", "page_views"])


def traffic_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users, sessions and page views per country."""
    return traffic(_events(spark, root))


def user_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions, users, new users and engagement rate per source and medium."""
    ev = enriched(_events(spark, root), with_sessions=True, with_first_day=True)
    out = report(ev, ["date", "utm_source", "utm_medium"],
                 ["sessions", "active_users", "new_users", "engagement_rate"])
    return out.select("date", F.col("utm_source").alias("source"), F.col("utm_medium").alias("medium"),
                      "sessions", "active_users", "new_users", "engagement_rate")


def events_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily event counts and active users per event name."""
    return report(_events(spark, root), ["date", "event_name"], ["event_count", "active_users"])


def page_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily page views, average session duration and bounce rate per page."""
    ev = _events(spark, root)
    sess = sessions(ev)
    views = ev.filter(F.col("event_name") == "page viewed").withColumn(
        "page_path", url_path("current_url"))
    dims = ["date", "page_path", "page_title"]
    counts = views.groupBy(*dims).agg(F.count(F.lit(1)).alias("page_views"))
    touched = _null_safe_join(views.select(*dims, "user_id", "session_id").dropDuplicates(
        [*dims, "user_id", "session_id"]), sess, ["user_id", "session_id"])
    per = touched.groupBy(*dims).agg(
        F.avg("session_seconds").alias("average_session_duration"),
        F.avg((~F.col("session_engaged")).cast("double")).alias("bounce_rate"))
    return _null_safe_join(counts, per, dims, how="left").select(
        *dims, "page_views", "average_session_duration", "bounce_rate")


def _null_safe_join(a: DataFrame, b: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on keys where nulls match each other; the keys come from ``a``."""
    bb = b.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                  *[c for c in b.columns if c not in keys])
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(bb[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return a.join(bb, cond, how).drop(*[f"__r_{k}" for k in keys])


def device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Daily users, sessions and engagement rate per device category and browser."""
    ev = enriched(_events(spark, root), with_sessions=True)
    return report(ev, ["date", "device_category", "browser"],
                  ["active_users", "sessions", "engagement_rate"])


def landing_page_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions, users, new users, key events and revenue per landing page."""
    ev = _events(spark, root)
    base = sessions(ev)
    sess = _null_safe_join(base, first_days_of(base), ["user_id"], how="left")
    out = sess.groupBy(F.col("session_date").alias("date"), "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("session_date") == F.col("first_date"), F.col("user_id"))).alias("new_users"),
        F.sum("session_key_events").cast("long").alias("key_events"),
        F.sum("session_revenue").alias("total_revenue"))
    return out


def _quantity_sum(name: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("event_name") == name,
                                   F.coalesce("quantity", F.lit(1.0)))), F.lit(0.0)).cast("long")


def ecommerce_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Daily items viewed, added to cart and purchased, and item revenue, per item."""
    ev = _events(spark, root).filter(F.col("item_id").isNotNull())
    return ev.groupBy("date", "item_name", "item_id").agg(
        _quantity_sum("product viewed").alias("items_viewed"),
        _quantity_sum("add to cart").alias("items_added_to_cart"),
        _quantity_sum("purchase").alias("items_purchased"),
        F.coalesce(F.sum(F.when(F.col("event_name") == "purchase", F.coalesce("revenue", F.lit(0.0)))),
                   F.lit(0.0)).alias("item_revenue"))


# Funnel steps, in order.
PURCHASE_STEPS = ("session start", "product viewed", "add to cart", "checkout started", "purchase")
CHECKOUT_STEPS = ("add to cart", "checkout started", "purchase")


def purchase_journey(spark: SparkSession, root: str) -> DataFrame:
    """Daily users and event counts for the purchase funnel steps."""
    return report(_events(spark, root), ["date", "event_name"], ["active_users", "event_count"],
                  dimension_filter=F.col("event_name").isin(*PURCHASE_STEPS))


def checkout_journey(spark: SparkSession, root: str) -> DataFrame:
    """Daily users and event counts for the checkout steps."""
    return report(_events(spark, root), ["date", "event_name"], ["active_users", "event_count"],
                  dimension_filter=F.col("event_name").isin(*CHECKOUT_STEPS))


def promotions_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily promotion views, clicks and attributed item revenue per promotion."""
    ev = _events(spark, root).filter(F.col("promotion_name").isNotNull())
    return ev.groupBy("date", "promotion_name").agg(
        F.count_if(F.col("event_name") == "promotion viewed").alias("items_viewed_in_promotion"),
        F.count_if(F.col("event_name") == "promotion clicked").alias("items_clicked_in_promotion"),
        F.coalesce(F.sum(F.when(F.col("event_name") == "purchase", F.coalesce("revenue", F.lit(0.0)))),
                   F.lit(0.0)).alias("item_revenue"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Daily users, sessions and engagement rate for new versus returning users."""
    ev = enriched(_events(spark, root), with_sessions=True, with_first_day=True)
    ev = ev.withColumn("new_vs_returning", F.when(F.col("date") == F.col("first_date"), F.lit("new"))
                       .otherwise(F.lit("returning")))
    return report(ev, ["date", "new_vs_returning"], ["active_users", "sessions", "engagement_rate"])


def demographic_details(spark: SparkSession, root: str) -> DataFrame:
    """Daily users, new users and engaged sessions per language and country."""
    ev = enriched(_events(spark, root), with_sessions=True, with_first_day=True)
    return report(ev, ["date", "language", "country"], ["active_users", "new_users", "engaged_sessions"])


def tech_details(spark: SparkSession, root: str) -> DataFrame:
    """Daily users, sessions and engagement rate per browser and operating system."""
    ev = enriched(_events(spark, root), with_sessions=True)
    out = report(ev, ["date", "browser", "os"], ["active_users", "sessions", "engagement_rate"])
    return out.select("date", "browser", F.col("os").alias("operating_system"), "active_users",
                      "sessions", "engagement_rate")


def in_audiences(ev: DataFrame, members: DataFrame) -> DataFrame:
    """Events with each audience that their user belongs to at that time, named once.

    A membership lasts from ``joined_at`` until before ``left_at`` (null: it goes on).
    """
    spells = members.where("user_id is not null").groupBy("user_id").agg(
        F.collect_set(F.struct("audience", "joined_at", "left_at")).alias("_spells"))
    lasting = F.filter("_spells", lambda m: (m["joined_at"] <= F.col("event_time")) & (
        m["left_at"].isNull() | (m["left_at"] > F.col("event_time"))))
    return ev.join(spells, "user_id").withColumn(
        "audience", F.explode(F.array_distinct(F.transform(lasting, lambda m: m["audience"])))).drop("_spells")


def _landed(spark: SparkSession, root: str, source: str) -> DataFrame:
    """The records of one small source, with its times as UTC instants."""
    landed = read_table(spark, root, "landed_records")
    return to_instants(landed.where(F.col(source).isNotNull()).select(f"{source}.*"))


def audience_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily users, sessions and key events per audience."""
    ev = in_audiences(_events(spark, root), _landed(spark, root, "audience_member"))
    return report(ev, ["date", "audience"], ["active_users", "sessions", "key_events"])


def with_channel(traffic_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``channel_group``: the channel of the first rule that fits source and medium.

    Case and outer spaces don't matter, and a null in a rule fits anything.
    Rows that no rule fits are 'Unassigned'.  Each distinct pair of source and
    medium looks up the four forms in which a rule can name it.
    """
    def clean(c: str) -> Column:
        return F.lower(F.trim(c))

    pair = ["_source", "_medium"]
    rows = traffic_rows.withColumns({"_source": clean("utm_source"), "_medium": clean("utm_medium")})
    anything = F.lit(None).cast("string")
    forms = F.array(*[F.struct(source.alias("utm_source"), medium.alias("utm_medium"))
                      for source in (F.col("_source"), anything) for medium in (F.col("_medium"), anything)])
    wanted = rows.select(*pair).distinct().select(*pair, F.explode(forms).alias("_form")).select(*pair, "_form.*")
    named = rules.select(clean("utm_source").alias("utm_source"), clean("utm_medium").alias("utm_medium"), "priority", "channel")
    channels = _null_safe_join(wanted, named, ["utm_source", "utm_medium"]).groupBy(*pair).agg(
        F.min_by("channel", "priority").alias("channel_group"))
    return _null_safe_join(rows, channels, pair, how="left").drop(*pair).fillna("Unassigned", ["channel_group"])


def current_costs(reported: DataFrame) -> DataFrame:
    """The latest report of each campaign's cost per day, source and medium."""
    clean = reported.withColumns({c: F.lower(F.trim(c)) for c in ("utm_source", "utm_medium")})
    return latest_per_key(clean, ["day", "utm_source", "utm_medium", "campaign"], [F.col("reported_at")])


def advertising_channels(spark: SparkSession, root: str) -> DataFrame:
    """Daily key events, ad cost and purchase revenue per channel group.

    Days with costs but no events, or the reverse, have nulls for the other.
    """
    rules = _landed(spark, root, "channel_rule")
    results = report(with_channel(_events(spark, root), rules), ["date", "channel_group"], ["key_events", "purchase_revenue"])
    costs = with_channel(current_costs(_landed(spark, root, "ad_cost")), rules).groupBy(
        F.col("day").alias("date"), "channel_group").agg(F.sum("cost").alias("ad_cost"))
    return results.join(costs, ["date", "channel_group"], "full_outer").select(
        "date", "channel_group", "key_events", "ad_cost", F.col("purchase_revenue").alias("revenue"))


def custom_event_report(spark: SparkSession, root: str,
                        dates: tuple = (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                        countries: tuple = ("DE", "FR", "US"), min_events: int = 5) -> DataFrame:
    """A caller-defined report: per date, country and event name, event count,
    active users and revenue, for chosen countries, keeping busy groups."""
    out = report(_events(spark, root), ["date", "country", "event_name"],
                 ["event_count", "active_users", "revenue"], dates=dates,
                 dimension_filter=F.col("country").isin(*countries),
                 metric_filter=F.col("event_count") >= min_events)
    return out


def report_restatement(spark: SparkSession, root: str,
                       stored_before_file: str = "export/2024-03-21",
                       days: tuple = (dt.date(2024, 3, 18), dt.date(2024, 3, 20))) -> DataFrame:
    """Refresh the trailing days of a stored daily traffic report.

    The stored report stands in as the one computed from the export files
    before ``stored_before_file``; the fresh one is computed from all files.
    """
    stored = traffic(_events(spark, root, F.col("file_name") < F.lit(stored_before_file)))
    fresh = traffic(_events(spark, root))
    return restate(stored, fresh, "date", days[0], days[1])


def daily_active_users_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per day and country from mergeable HLL sketches.

    Each group keeps a sketch of 2^lg_k registers; small groups stay exact
    (the sketch holds their hashes until it fills).
    """
    ev = _events(spark, root)
    return ev.groupBy("date", "country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_active_users"))


# -------------------------------------------------------------- key names

def snake_key(c) -> Column:
    """Snake case for a property key, for use as a column name."""
    k = F.col(c) if isinstance(c, str) else c
    k = F.regexp_replace(k, r"([a-z0-9])([A-Z])", "$1_$2")
    k = F.lower(F.regexp_replace(k, r"[^A-Za-z0-9]", "_"))
    k = F.regexp_replace(k, r"_+", "_")
    return F.regexp_replace(k, r"^_|_$", "")


def custom_property_key_names(spark: SparkSession, root: str) -> DataFrame:
    """Every property key with its snake-case column name and a collision flag."""
    lines = classify_lines(read_table(spark, root, "product_events"))
    is_obj = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    props = F.when(is_obj, F.try_variant_get("v", "$.properties", "map<string,variant>"))
    keys = lines.select(F.explode(F.map_keys(props)).alias("key")).distinct()
    named = keys.withColumn("snake_key", snake_key("key"))
    counts = named.groupBy("snake_key").agg(F.count(F.lit(1)).alias("__n"))
    return named.join(counts, "snake_key").select(
        "key", "snake_key", (F.col("__n") >= 2).alias("collides"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Field paths seen in the event lines against the declared event schema."""
    lines = read_table(spark, root, "product_events").filter(F.trim("line") != "")
    seen = json_paths(lines, "line")
    return schema_drift(seen, DECLARED_PATHS, ["properties"])
