"""Ingestion entry point: load several tables, each by its declared mode.

A table is declared by a ``TableSpec``: how its rows are keyed and sequenced
and how it is kept current.

* ``append``: every row is written as it comes;
* ``cdc``: a change feed applied as current state (SCD type 1) or as full
  history (SCD type 2), optionally with a delete condition;
* ``snapshot``: successive full listings identified by a version column; the
  target becomes the latest listing (type 1) or keeps listing history
  (type 2).

Defaults follow the usual connector conventions: the mode is ``cdc``, the
SCD type 1, and the sequence is the table's cursor column.  A user's keys and
sequence win over the declared ones, and ``append_only`` forces append.  One
Spark job runs per table; nothing is collected on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import apply_changes, apply_history, snapshot_history

MODES = ("append", "cdc", "snapshot")


@dataclass(frozen=True)
class TableSpec:
    """How one table is ingested.

    ``load`` returns the raw rows; ``prepare`` may add typed columns (for
    example a parsed sequence) before changes are applied.  ``delete_when`` is
    a boolean column naming deletes.  ``version`` names the listing version of
    a snapshot table.  ``payload`` lists the columns compared for SCD type 2
    (default: every non-key column).
    """

    name: str
    load: Callable[[], DataFrame]
    mode: str = "cdc"
    keys: Sequence[str] = ()
    sequence_by: str | None = None
    cursor_field: str | None = None
    delete_when: Callable[[], Column] | None = None
    scd_type: int = 1
    version: str | None = None
    payload: Sequence[str] | None = None
    tiebreak: Sequence[str] = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None
    append_only: bool = False
    options: dict = field(default_factory=dict)

    def resolved(self, keys: Sequence[str] | None = None, sequence_by: str | None = None) -> "TableSpec":
        """Apply user overrides and defaults, and check the declaration."""
        spec = replace(self, keys=tuple(keys) if keys else tuple(self.keys),
                       sequence_by=sequence_by or self.sequence_by or self.cursor_field)
        if spec.append_only:
            spec = replace(spec, mode="append")
        if spec.mode not in MODES:
            raise ValueError(f"{spec.name}: unknown mode {spec.mode!r}")
        if spec.scd_type not in (1, 2):
            raise ValueError(f"{spec.name}: SCD type must be 1 or 2")
        if spec.mode == "cdc" and (not spec.keys or not spec.sequence_by):
            raise ValueError(f"{spec.name}: a change feed needs keys and a sequence")
        if spec.mode == "snapshot" and (not spec.keys or not spec.version):
            raise ValueError(f"{spec.name}: a snapshot needs keys and a version column")
        return spec


def build_table(spec: TableSpec) -> DataFrame:
    """The table a spec declares, as a DataFrame (not yet written)."""
    df = spec.load()
    if spec.prepare is not None:
        df = spec.prepare(df)
    if spec.mode == "append":
        return df
    keys = list(spec.keys)
    tiebreak = [F.col(c) for c in spec.tiebreak]
    if spec.mode == "cdc":
        df = df.filter(F.col(spec.sequence_by).isNotNull())
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
        if spec.delete_when is not None:
            df = df.withColumn("__is_delete", F.coalesce(spec.delete_when(), F.lit(False)))
        delete = "__is_delete" if spec.delete_when is not None else None
        if spec.scd_type == 1:
            out = apply_changes(df, keys, spec.sequence_by, delete, tiebreak)
            return out.drop("__is_delete") if delete else out
        payload = list(spec.payload or [c for c in df.columns
                                        if c not in (*keys, spec.sequence_by, "__is_delete")])
        return apply_history(df, keys, spec.sequence_by, payload, delete, tiebreak)
    listing = df.dropDuplicates([*keys, spec.version])
    attrs = list(spec.payload or [c for c in df.columns if c not in (*keys, spec.version)])
    if spec.scd_type == 1:
        last = listing.select(F.max(spec.version)).scalar()
        return listing.filter(F.col(spec.version) == last)
    return snapshot_history(listing, keys, spec.version, attrs)


def ingest(spark: SparkSession, specs: Sequence[TableSpec], target_root: str,
           overrides: dict[str, dict] | None = None) -> DataFrame:
    """Write every declared table under ``target_root/<name>`` and return one
    row per table: name, mode, SCD type and the row count of what was written.

    ``overrides`` maps a table name to user ``keys`` and ``sequence_by``.
    """
    overrides = overrides or {}
    summary = None
    for spec in specs:
        spec = spec.resolved(**overrides.get(spec.name, {}))
        path = f"{target_root.rstrip('/')}/{spec.name}"
        build_table(spec).write.mode("overwrite").parquet(path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(spec.name).alias("table_name"), F.lit(spec.mode).alias("mode"),
            F.lit(spec.scd_type if spec.mode != "append" else None).cast("int").alias("scd_type"),
            "rows_written")
        summary = row if summary is None else summary.unionByName(row)
    return summary
