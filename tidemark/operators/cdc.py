"""Change application: current state (SCD type 1), history (SCD type 2) and
snapshots, with deletes.

Ordering rules, shared by every operator here:

* changes are ordered by their sequence; at an equal sequence a delete beats
  an upsert, and between upserts the caller's tie-break columns decide;
* exact repeats and re-reads of one change count once;
* a stored delete is kept, so a late, older upsert cannot revive its key.

Current state is an aggregation (``max_by`` over a packed struct), so Spark
combines partial winners on the map side and a hot key never gathers all of
its rows in one task.  History needs the order of a key's changes and uses a
window partitioned by the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WIN = "__winner"
_ORD = "__order"


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, keys, order: Sequence[Column], pick: str = "max",
                   method: str = "aggregate") -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (or least,
    with ``pick="min"``).

    The remaining columns follow as a deterministic tie-break, so copies that
    differ only in columns outside ``order`` still give one stable winner.

    ``method="aggregate"`` chooses with ``max_by``: partial winners combine
    map-side, so a key with very many rows never lands whole in one task.
    ``method="window"`` ranks rows in a window per key instead; it skips the
    map-side sort and suits keys that are nearly unique (a timestamp or an
    event id in the key), where partial aggregation reduces nothing.
    """
    keys = _names(keys)
    rest = [c for c in df.columns if c not in keys]
    if method == "window":
        orderable = [c for c in rest if _orderable(df, c)]
        ordering = [*order, *[F.col(c) for c in orderable]]
        ordering = [o.desc_nulls_last() if pick == "max" else o.asc_nulls_first() for o in ordering]
        w = Window.partitionBy(*keys).orderBy(*ordering)
        return df.withColumn("__rank", F.row_number().over(w)).filter(
            F.col("__rank") == 1).drop("__rank")
    packed = F.struct(*[F.col(c) for c in rest])
    orderable = [c for c in rest if _orderable(df, c)]
    ordering = F.struct(*order, *[F.col(c) for c in orderable])
    chooser = F.max_by if pick == "max" else F.min_by
    return (
        df.groupBy(*keys)
        .agg(chooser(packed, ordering).alias(_WIN))
        .select(*keys, *[F.col(f"{_WIN}.{c}").alias(c) for c in rest])
    )


def _orderable(df: DataFrame, name: str) -> bool:
    return "map<" not in df.schema[name].dataType.simpleString()


def split_rejected(df: DataFrame, checks: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted ones and rejected ones with a ``reject_reason``.

    ``checks`` maps a reason to a condition that is true for a bad row; the
    first failing check names the reason.
    """
    reason = F.lit(None).cast("string")
    for name, bad in reversed(list(checks.items())):
        reason = F.when(bad, F.lit(name)).otherwise(reason)
    tagged = df.withColumn("reject_reason", reason)
    accepted = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.filter(F.col("reject_reason").isNotNull())
    return accepted, rejected


def apply_changes(changes: DataFrame, keys, sequence: str, is_delete: str | None = None,
                  tiebreak: Sequence[Column] = ()) -> DataFrame:
    """SCD type 1: the last change per key decides; deleted keys are absent.

    ``sequence`` and ``is_delete`` name columns of ``changes``.  Rows with a
    null key or sequence must be split off first (``split_rejected``).
    """
    delete = F.col(is_delete) if is_delete else F.lit(False)
    order = [F.col(sequence), F.coalesce(delete, F.lit(False)), *tiebreak]
    current = latest_per_key(changes, keys, order)
    if is_delete:
        current = current.filter(~F.coalesce(F.col(is_delete), F.lit(False)))
    return current


def apply_history(changes: DataFrame, keys, sequence: str, payload: Sequence[str],
                  is_delete: str | None = None, tiebreak: Sequence[Column] = (), collapse: bool = True) -> DataFrame:
    """SCD type 2: one row per version with ``valid_from`` and ``valid_to``.

    Per key and sequence one change survives (a delete beats upserts, then the
    tie-break).  Each surviving upsert opens a version that lasts until the
    next surviving change; consecutive upserts with equal ``payload`` collapse
    into the earlier one unless ``collapse`` is false; a delete opens nothing.  ``is_current`` is true for
    the open version.
    """
    keys = _names(keys)
    delete = F.coalesce(F.col(is_delete), F.lit(False)) if is_delete else F.lit(False)
    staged = changes.select(
        *keys, F.col(sequence).alias("valid_from"), delete.alias("__del"),
        *[F.col(c) for c in payload], *[t.alias(f"__tb{i}") for i, t in enumerate(tiebreak)],
    )
    tb = [F.col(f"__tb{i}") for i in range(len(tiebreak))]
    per_seq = latest_per_key(staged, [*keys, "valid_from"], [F.col("__del"), *tb])
    by_key = Window.partitionBy(*keys).orderBy("valid_from")
    body = F.struct(F.col("__del"), *[F.col(c) for c in payload])
    prev = F.lag(body).over(by_key)
    kept = per_seq.withColumn(
        "__keep",
        F.lit(not collapse) | F.col("__del") | prev.isNull() | prev["__del"] | ~prev.eqNullSafe(body),
    ).filter("__keep")
    versions = kept.withColumn("valid_to", F.lead("valid_from").over(by_key))
    return versions.filter(~F.col("__del")).select(
        *keys, "valid_from", "valid_to", *payload,
        F.col("valid_to").isNull().alias("is_current"),
    )


def diff_snapshot(previous: DataFrame, current: DataFrame, keys, attributes: Sequence[str],
                  carry: Sequence[str] = ()) -> DataFrame:
    """Classify keys between two full listings as insert, update, delete or unchanged.

    Attribute comparison treats nulls as equal.  Output columns come from the
    current listing, or from the previous one for deletes.
    """
    keys = _names(keys)
    cols = list(dict.fromkeys([*attributes, *carry]))
    p = previous.select(*keys, F.struct(*cols).alias("__p"), F.lit(True).alias("__inp"))
    c = current.select(*keys, F.struct(*cols).alias("__c"), F.lit(True).alias("__inc"))
    joined = p.join(c, keys, "full_outer")
    same = F.struct(*[F.col(f"__p.{a}") for a in attributes]).eqNullSafe(
        F.struct(*[F.col(f"__c.{a}") for a in attributes]))
    change = (
        F.when(F.col("__inp").isNull(), F.lit("insert"))
        .when(F.col("__inc").isNull(), F.lit("delete"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    pick = F.when(F.col("__inc").isNull(), F.col("__p")).otherwise(F.col("__c"))
    return joined.select(*keys, change.alias("change"), pick.alias("__row")).select(
        *keys, "change", *[F.col(f"__row.{a}").alias(a) for a in cols])


def snapshot_history(listings: DataFrame, keys, version: str,
                     attributes: Sequence[str]) -> DataFrame:
    """SCD type 2 from successive full listings, one listing per ``version``.

    A version of a key starts where the key appears, or where its attributes
    differ from the previous listing that held it, and ends at the first later
    listing where the key is absent or changed.  A key that vanishes and comes
    back starts a new version.  Exact repeats within a listing count once.
    """
    keys = _names(keys)
    rows = listings.select(*keys, version, *attributes).dropDuplicates([*keys, version])
    # The listing order is a small table: one row per listing version.
    order = rows.select(version).distinct()
    seq_w = Window.orderBy(version)
    order = order.select(
        version,
        F.lag(version).over(seq_w).alias("__prev_listing"),
        F.lead(version).over(seq_w).alias("__next_listing"),
    )
    by_key = Window.partitionBy(*keys).orderBy(version)
    attrs = F.struct(*[F.col(a) for a in attributes])
    staged = rows.join(F.broadcast(order), version)
    staged = staged.withColumn("__prev_seen", F.lag(version).over(by_key)).withColumn(
        "__prev_attrs", F.lag(attrs).over(by_key))
    start = (
        F.col("__prev_seen").isNull()
        | ~F.col("__prev_seen").eqNullSafe(F.col("__prev_listing"))
        | ~F.col("__prev_attrs").eqNullSafe(attrs)
    )
    staged = staged.withColumn("__run", F.sum(start.cast("int")).over(
        by_key.rowsBetween(Window.unboundedPreceding, 0)))
    runs = staged.groupBy(*keys, "__run").agg(
        F.min_by(attrs, F.col(version)).alias("__a"),
        F.min(version).alias("valid_from"),
        F.max_by(F.col("__next_listing"), F.col(version)).alias("valid_to"),
    )
    return runs.select(*keys, "valid_from", "valid_to",
                       *[F.col(f"__a.{a}").alias(a) for a in attributes])


def changes_from_log(log: DataFrame, scope: Sequence[str], sequence: str,
                     feeds: dict[str, str], entity: str = "id",
                     carry: Sequence[str] = ()) -> DataFrame:
    """Distinct changed ids from nested log records, each with its first record.

    ``feeds`` maps a change name (for example 'added') to an array column of
    structs holding the entity; ``entity`` and ``carry`` are field paths inside
    one array element.  One row per scope, entity id and change, with the
    least ``sequence`` showing it and the carried fields of that entry.
    """
    parts = []
    for change, column in feeds.items():
        parts.append(
            log.select(*scope, sequence, F.explode(column).alias("__e")).select(
                *scope, sequence,
                F.col(f"__e.{entity}").alias("entity_id"),
                F.lit(change).alias("change"),
                *[F.col(f"__e.{c}").alias(c.split(".")[-1]) for c in carry],
            )
        )
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    events = events.filter(F.col("entity_id").isNotNull())
    carried = [c.split(".")[-1] for c in carry]
    first = F.min(F.struct(F.col(sequence), *[F.col(c) for c in carried]))
    return events.groupBy(*scope, "entity_id", "change").agg(first.alias("__f")).select(
        *scope, "entity_id", "change", F.col(f"__f.{sequence}").alias(sequence),
        *[F.col(f"__f.{c}").alias(c) for c in carried])
