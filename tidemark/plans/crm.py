"""CRM objects from an incremental change feed.

Each row of ``crm_changes`` is one version of a contact, company, deal or
ticket.  The key is (object_type, id) and the sequence is ``updated_at`` read
as a UTC instant.  An archived row is a delete.  At an equal sequence a
delete beats an upsert, then the greater properties text wins, then the
greater associations text.  Rows with no key or no readable sequence are
quarantined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.coerce import to_bool, to_double, to_timestamp_any, utc_instant
from tidemark.operators import incremental as W
from tidemark.operators.cdc import apply_changes, apply_history, split_rejected
from tidemark.operators.medians import with_medians
from tidemark.operators.merge import KeyedState, current_rows, merge_batch, rebuild_touched
from tidemark.operators.quality import check_contract, reconcile
from tidemark.session import scratch_path
from tidemark.tables import read_table

KEYS = ["object_type", "id"]
TIEBREAK = ("properties", "associations")


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc)


def change_feed(raw: DataFrame) -> DataFrame:
    """Raw change rows with ``seq`` (the UTC sequence instant)."""
    return raw.withColumn("seq", utc_instant("updated_at"))


def split_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) change rows; quarantined rows carry a reason."""
    return split_rejected(change_feed(raw), {
        "missing key": F.col("id").isNull() | F.col("object_type").isNull(),
        "missing or unreadable sequence": F.col("seq").isNull(),
    })


def object_fields() -> list[Column]:
    """The columns of ``crm_objects_current``, over rows of the object state."""
    return [*map(F.col, KEYS), utc_instant("created_at").alias("created_at"), F.col("seq").alias("updated_at"),
            F.col("properties"), F.col("associations")]


def current_objects(changes: DataFrame) -> DataFrame:
    """SCD type 1 over accepted change rows (with ``seq``)."""
    cur = apply_changes(changes, KEYS, "seq", is_delete="archived", tiebreak=[F.col(c) for c in TIEBREAK])
    return cur.select(*object_fields())


# Stored current state: one row per key, deletes kept as tombstones.
CURRENT_STATE = KeyedState(keys=("object_type", "id"),
                           order=("seq", "archived", "properties", "associations"))


def write_current(raw: DataFrame, target: str, quarantine: str | None = None) -> None:
    """Apply a batch of raw change rows to the stored current state.

    Rejected rows are appended to ``quarantine`` with their reason.  Any
    batching of the feed gives the same table as one batch.
    """
    accepted, rejected = split_feed(raw)
    if quarantine is not None:
        rejected.write.mode("append").parquet(quarantine)
    merge_batch(accepted, target, CURRENT_STATE)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The live objects of a stored current state, in the shape of ``crm_objects_current``."""
    rows = current_rows(spark, target, is_delete="archived")
    return rows.select(*object_fields())


def build_history(changes: DataFrame) -> DataFrame:
    """SCD type 2 versions from accepted change rows."""
    return apply_history(changes, KEYS, "seq", ["properties", "associations"],
                         is_delete="archived", tiebreak=[F.col(c) for c in TIEBREAK])


def write_history(raw: DataFrame, log: str, target: str, batch_id: str) -> None:
    """Add a batch to the retained change log and rebuild the history of the
    keys it touches (by bucket); other keys are not rewritten."""
    accepted, _ = split_feed(raw)
    rebuild_touched(accepted, log, target, CURRENT_STATE, build_history, batch_id)


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = split_feed(read_table(spark, root, "crm_changes"))
    return accepted


def crm_objects_current(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every CRM object; archived objects are absent."""
    return current_objects(_accepted(spark, root))


def crm_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Change rows set aside for a missing key or sequence, with the reason."""
    _, rejected = split_feed(read_table(spark, root, "crm_changes"))
    return rejected


def crm_objects_history(spark: SparkSession, root: str) -> DataFrame:
    """Version history (SCD type 2) with [valid_from, valid_to) intervals."""
    return build_history(_accepted(spark, root))


# Field catalogue types that get a typed column; other types stay text.
TYPED_KINDS = ("number", "bool", "date", "datetime", "enumeration")


def crm_property_values(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank property of current objects, typed from the catalogue."""
    cur = crm_objects_current(spark, root)
    props = cur.select(*KEYS, F.explode(F.from_json("properties", "map<string,string>")).alias(
        "name", "value_string")).filter(F.col("value_string").isNotNull() & (F.col("value_string") != ""))
    catalogue = read_table(spark, root, "crm_properties").select(
        "object_type", "name", F.col("type").alias("__type"), "multi_select").dropDuplicates(
        ["object_type", "name"])
    typed = props.join(catalogue, ["object_type", "name"], "left")
    kind = F.when(F.col("__type").isin(*TYPED_KINDS), F.col("__type")).otherwise(F.lit("string"))
    v = F.col("value_string")
    return typed.select(
        *KEYS, "name", kind.alias("type"), "value_string",
        F.when(kind == "number", to_double(v)).alias("value_double"),
        F.when(kind == "bool", to_bool(v) | (F.trim(v) == "")).alias("value_boolean"),
        F.when(kind.isin("date", "datetime"), to_timestamp_any(v)).alias("value_timestamp"),
        F.when((kind == "enumeration") & F.coalesce(F.col("multi_select"), F.lit(False)),
               F.split(v, ";")).alias("value_array"))


def crm_association_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows from current objects to their associated objects."""
    cur = crm_objects_current(spark, root)
    rel = cur.select(*KEYS, F.explode(F.try_variant_get(
        F.try_parse_json("associations"), "$", "map<string,variant>")).alias("to_type", "__v"))
    kind = F.schema_of_variant("__v")
    listed = F.when(kind.startswith("OBJECT"), F.try_variant_get(
        "__v", "$.results", "array<struct<id string, type string>>")).when(
        kind.startswith("ARRAY"), F.transform(F.try_variant_get("__v", "$", "array<string>"),
                                              lambda x: F.struct(x.alias("id"), F.lit(None).cast("string").alias("type"))))
    rows = rel.select(*KEYS, "to_type", F.explode(listed).alias("__t")).select(
        *KEYS, "to_type", F.col("__t.id").alias("to_id"), F.col("__t.type").alias("__type"))
    rows = rows.filter(F.col("to_id").isNotNull())
    out = rows.groupBy(*KEYS, "to_type", "to_id").agg(F.min("__type").alias("association_type"))
    return out.select(F.concat_ws("_", "id", "to_id").alias("junction_id"), *KEYS, "to_type",
                      "to_id", "association_type")


# Text properties of the contacts table, and its associations by column.
CONTACT_TEXTS = ("firstname", "lastname", "email", "lifecyclestage")
CONTACT_LINKS = {"company_ids": "companies", "deal_ids": "deals", "ticket_ids": "tickets"}


def _linked_ids(associations: Column, relation: str) -> Column:
    """Ids of one association, in order; an empty array where there are none."""
    entry = F.try_variant_get(associations, f"$.{relation}", "variant")
    entries = F.coalesce(F.try_variant_get(entry, "$.results", "array<variant>"), F.try_variant_get(entry, "$", "array<variant>"))
    ids = F.transform(entries, lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.try_variant_get(e, "$.id", "string"))
                      .otherwise(F.try_variant_get(e, "$", "string")))
    return F.coalesce(F.array_compact(ids), F.array().cast("array<string>"))


def contacts(objects: DataFrame) -> DataFrame:
    """Current objects to the flat table of contacts: typed fields, and an array of ids per association."""
    rows = objects.where("object_type = 'contacts'").withColumns({
        "_fields": F.from_json("properties", "map<string,string>"), "_links": F.try_parse_json("associations")})

    def field(name: str) -> Column:
        return F.nullif(F.col("_fields")[name], F.lit(""))

    return rows.select("id", "created_at", "updated_at", *[field(name).alias(name) for name in CONTACT_TEXTS],
                       to_double(field("annualrevenue")).alias("annualrevenue"),
                       *[_linked_ids(F.col("_links"), relation).alias(name) for name, relation in CONTACT_LINKS.items()])


def crm_contacts_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the table of current contacts to ``target`` (by default a new scratch folder) and read it."""
    target = target or scratch_path(spark, "contacts")
    contacts(crm_objects_current(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _cursor_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "crm_changes")
    return raw.select("object_type", "id", "archived", utc_instant("updated_at").alias("updated_at"),
                      "fetched_at").filter(F.col("updated_at").isNotNull())


_CURSOR_COLUMNS = ["object_type", "id", "archived", "updated_at", "fetched_at", "next_cursor"]


def crm_incremental_since(spark: SparkSession, root: str,
                          cursor: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """Change rows strictly after a stored cursor, with the next cursor."""
    return W.since(_cursor_rows(spark, root), "updated_at", _utc(cursor)).select(*_CURSOR_COLUMNS)


def crm_next_batch(spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 2, 1),
                   max_records: int = 1000) -> DataFrame:
    """The oldest bounded batch after the cursor, never splitting a cursor tie."""
    return W.next_batch(_cursor_rows(spark, root), "updated_at", _utc(cursor),
                        max_records).select(*_CURSOR_COLUMNS)


def crm_capped_run(spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 1),
                   run_start: dt.datetime = dt.datetime(2024, 3, 15)) -> DataFrame:
    """An incremental run bounded at its start time; later rows wait."""
    return W.up_to(_cursor_rows(spark, root), "updated_at", _utc(cursor),
                   _utc(run_start)).select(*_CURSOR_COLUMNS)


def crm_lookback_reread(spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 1),
                        lookback: dt.timedelta = dt.timedelta(seconds=300)) -> DataFrame:
    """Rows after cursor minus the look-back; repeats and re-reads collapse."""
    raw = read_table(spark, root, "crm_changes").withColumn("updated_at", utc_instant("updated_at"))
    keys = ["object_type", "id", "updated_at", "archived", "properties", "associations"]
    out = W.with_lookback(raw.filter(F.col("updated_at").isNotNull()), "updated_at", _utc(cursor),
                          lookback, keys, first="fetched_at")
    return out.select(*keys, "fetched_at")


def crm_time_slices(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2024, 1, 1),
                    end: dt.datetime = dt.datetime(2024, 3, 31, 12),
                    width: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Change rows assigned to adjacent (lo, hi] read windows, the last clipped."""
    rows = _cursor_rows(spark, root)
    return W.time_slices(rows, "updated_at", _utc(start), _utc(end), width).select(
        "object_type", "id", "updated_at", "window_start", "window_end")


def crm_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Counts of contract violations over the whole change feed."""
    raw = read_table(spark, root, "crm_changes")
    props = F.try_parse_json("properties")
    is_obj = F.coalesce(F.schema_of_variant(props).startswith("OBJECT"), F.lit(False))
    values = F.map_values(F.from_json("properties", "map<string,string>"))
    empty = F.forall(values, lambda x: x.isNull() | (x == ""))
    return check_contract(raw, {
        "null_key": F.col("id").isNull() | F.col("object_type").isNull(),
        "bad_sequence": utc_instant("updated_at").isNull(),
        "bad_payload": ~is_obj,
        "delete_without_time": F.col("archived") & utc_instant("archived_at").isNull()
        & utc_instant("updated_at").isNull(),
        "all_null_properties": is_obj & F.coalesce(empty, F.lit(False)),
    })


def crm_reconcile_missing(spark: SparkSession, root: str,
                          written_before: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """Current source objects missing from a destination under a column map.

    The destination stands in as the current state computed only from rows
    fetched before ``written_before``, with its own column names.
    """
    accepted = _accepted(spark, root)
    source = current_objects(accepted)
    dest = current_objects(accepted.filter(F.col("fetched_at") < F.lit(_utc(written_before)))).select(
        F.col("object_type").alias("kind"), F.col("id").alias("object_id"),
        F.col("updated_at").alias("modified"))
    return reconcile(source, dest, {"object_type": "kind", "id": "object_id", "updated_at": "modified"},
                     ["object_type", "id", "updated_at"])


def crm_tombstones(raw: DataFrame) -> DataFrame:
    """CRM changes in the common change shape: an archive is a delete whose
    sequence is its archive time (its update time when that is missing)."""
    seq = F.when(F.col("archived"), F.coalesce(F.col("archived_at"), F.col("updated_at"))).otherwise(
        F.col("updated_at"))
    return raw.select(F.lit("crm").alias("source"),
                      F.concat_ws(":", "object_type", "id").alias("entity_key"),
                      utc_instant(seq).alias("sequence"), F.col("archived").alias("is_delete"))


def change_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """CRM archives, chat soft deletes and chat removal markers in one change
    shape: (source, entity_key, sequence, is_delete), each distinct once."""
    from tidemark.plans.chat import chat_tombstones
    crm = crm_tombstones(read_table(spark, root, "crm_changes"))
    chat = chat_tombstones(read_table(spark, root, "chat_messages"))
    return crm.unionByName(chat).filter(F.col("sequence").isNotNull()).distinct()


def deal_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long deals stay in each sales stage.

    A stay is a run of adjoining versions with one stage: changes of other
    fields don't split it, a delete or another stage ends it.
    """
    stage = F.nullif(F.get_json_object("properties", "$.dealstage"), F.lit(""))
    versions = crm_objects_history(spark, root).where("object_type = 'deals'").select(
        "id", "valid_from", "valid_to", stage.alias("stage"))
    order = Window.partitionBy("id").orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(order) == F.col("valid_from")) & F.lag("stage").over(order).eqNullSafe(F.col("stage"))
    numbered = versions.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "_stay", F.sum("_starts").over(order))
    stays = numbered.where("stage is not null").groupBy("id", "_stay", "stage").agg(
        F.min("valid_from").alias("start"), F.max_by("valid_to", "valid_from").alias("end"))
    days = (F.unix_micros("end") - F.unix_micros("start")) / 86_400_000_000
    stages = stays.groupBy("stage").agg(
        F.count_distinct("id").alias("deals"), F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("end").isNull()).alias("open_stays"))
    return with_medians(stages, stays.withColumn("median_days", days), ["stage"], ["median_days"])
