"""Records of CRM modules, their line items and links, and deleted-record lists.

Modules are discovered from the records themselves.  Most modules are change
feeds sequenced by modification time; those without one (roles, profiles) come
as full listings, of which the latest counts.  Deletions arrive in a list of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import apply_changes, apply_history, latest_per_key, split_rejected
from tidemark.operators.merge import KeyedState
from tidemark.tables import read_table

KEYS = ["module", "record_id"]
# Modules without modification times.
LISTED_MODULES = ("Roles", "Profiles")
RECORD_STATE = KeyedState(keys=tuple(KEYS), order=("sequence",))
_DETAILS = ("name", "owner_id", "fields")


def record_changes(records: DataFrame) -> DataFrame:
    """Record versions of the modules with modification times, in the common change shape."""
    return records.where(~F.coalesce(F.col("module").isin(*LISTED_MODULES), F.lit(False))).select(
        *KEYS, F.col("modified_time").alias("sequence"), F.lit(False).alias("is_delete"), "name",
        F.col("owner.id").alias("owner_id"), "fields", "fetched_at")


def deletion_changes(landed: DataFrame) -> DataFrame:
    """The deleted-record list in the common change shape."""
    entry = landed.where("module_deletion is not null").select("module_deletion.*")
    return entry.where(~F.coalesce(F.col("module").isin(*LISTED_MODULES), F.lit(False))).select(
        *KEYS, F.col("deleted_time").cast("timestamp").alias("sequence"), F.lit(True).alias("is_delete"),
        *[F.lit(None).cast("string").alias(c) for c in _DETAILS], F.col("fetched_at").cast("timestamp").alias("fetched_at"))


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) changes; quarantined ones carry a reason."""
    return split_rejected(changes, {"missing key": F.col("module").isNull() | F.col("record_id").isNull(),
                                    "missing sequence": F.col("sequence").isNull()})


def record_versions(changes: DataFrame) -> DataFrame:
    """SCD type 2 versions; a version with the content of the one before stays a version."""
    return apply_history(changes, KEYS, "sequence", _DETAILS, is_delete="is_delete", tiebreak=[F.col("fetched_at")],
                         collapse=False)


def _current_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """The latest version of each record that still exists, with all its columns."""
    fed = records.where(~F.col("module").isin(*LISTED_MODULES)).select(
        "*", F.col("modified_time").alias("sequence"), F.lit(False).alias("is_delete"))
    deleted = deletion_changes(landed).select(*KEYS, "sequence", "is_delete", "fetched_at")
    accepted, _ = split_changes(fed.unionByName(deleted, allowMissingColumns=True))
    current = apply_changes(accepted, KEYS, "sequence", is_delete="is_delete", tiebreak=[F.col("fetched_at")])
    listed = records.where(F.col("module").isin(*LISTED_MODULES))
    newest = listed.groupBy("module").agg(F.max("fetched_at").alias("fetched_at"))
    listing = latest_per_key(listed.join(newest, ["module", "fetched_at"], "left_semi"), KEYS, [F.col("fetched_at")])
    return current.select(*records.columns).unionByName(listing.select(*records.columns))


def crm_module_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the tables that each module fills, with their content as JSON text.

    ``kind`` is ``record``, ``line_item`` (a row of a record's subform), ``link``
    (a related record) or ``deletion``; ``item_id`` tells the rows of a record apart.
    """
    landed = read_table(spark, root, "landed_records")
    current = _current_records(read_table(spark, root, "module_records"), landed)
    owner = [F.col("owner.id").alias("owner_id"), F.col("owner.name").alias("owner_name")]
    record = F.struct(F.lit("record").alias("kind"), F.lit(None).cast("string").alias("item_id"),
                      F.to_json(F.struct("name", *owner, "fields")).alias("content"))
    items = F.transform("line_items", lambda e: F.struct(F.lit("line_item").alias("kind"), e["id"].alias("item_id"),
                                                         F.to_json(e).alias("content")))
    links = F.transform("related", lambda e: F.struct(
        F.lit("link").alias("kind"), F.concat_ws("/", e["module"], e["id"]).alias("item_id"), F.to_json(e).alias("content")))
    parts = F.concat(F.array(record), F.coalesce(items, F.array()), F.coalesce(links, F.array()))
    rows = current.select(*KEYS, "modified_time", F.explode(parts).alias("part")).select(*KEYS, "modified_time", "part.*")
    deletions = landed.where("module_deletion is not null").select("module_deletion.*").groupBy(*KEYS).agg(
        F.max(F.struct("deleted_time", "type")).alias("last")).select(
        *KEYS, F.col("last.deleted_time").cast("timestamp").alias("modified_time"), F.lit("deletion").alias("kind"),
        F.lit(None).cast("string").alias("item_id"), F.to_json(F.struct("last.type")).alias("content"))
    return rows.unionByName(deletions).select(*KEYS, "kind", "item_id", "modified_time", "content")
