"""Keyed merges into bucketed Parquet state tables.

A state table holds one row per key (deletes stay as tombstones) and is
partitioned by a bucket of the key.  A merge combines the stored rows of the
buckets a batch touches with the batch, keeps the winning row per key, and
overwrites exactly those buckets.  The winner is a maximum (or minimum), so
merging is idempotent and independent of order and batching: a replayed or
late batch gives the same table.  Before overwriting, the merged rows are
checkpointed to the shared checkpoint folder, because Spark cannot rewrite a
folder it is reading.

Buckets keep their size as a table grows: by linear hashing, their number
follows the number of rows, and a merge splits as many buckets as the table
has outgrown.  So the share of a table that a small batch rewrites falls as
the table grows, and no merge ever rewrites the whole table to make room.

A merge shuffles its rows once.  Buckets and tasks are told by the same hash of
the keys, so the task that merges a key also writes its bucket.  The number of
tasks follows the number of rows, which bounds the memory of each.

Histories (SCD type 2) need a key's whole change list: ``rebuild_touched``
appends a batch to a change log, rebuilds the touched buckets from the log and
overwrites them in the target.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import latest_per_key
from tidemark.session import checkpoint_root

BUCKET = "bucket"
SLOTS = 1 << 16  # hash values that buckets share out, and so the most buckets
CHANGED_IN_RUN = "changed_in_run"


@dataclass(frozen=True)
class KeyedState:
    """How a state table is keyed, ordered and bucketed.

    ``order`` names the columns whose tuple decides the winning row per key.
    Rows are spread over buckets of about ``bucket_rows`` rows by a hash of
    their keys, unless ``bucket`` gives an expression for the partition.
    ``few_per_key`` tells that a batch has few rows of any one key; otherwise
    they are combined before they meet the stored rows.  A task merges about
    ``task_rows`` rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    pick: str = "max"
    bucket_rows: int = 500_000
    bucket: Callable[[], Column] | None = field(default=None)
    few_per_key: bool = False
    task_rows: int = 100_000

    def slot(self) -> Column:
        return F.pmod(F.hash(*[F.col(k) for k in self.keys]), F.lit(SLOTS))

    def bucket_expr(self, count: int) -> Column:
        """The bucket of a row in a table of ``count`` buckets."""
        return self.bucket() if self.bucket is not None else bucket_of(self.slot(), count)


def dealt(rows: DataFrame, count: int, keys: Sequence[str], task_rows: int) -> DataFrame:
    """The ``count`` rows with those of a key together, in tasks of up to about ``task_rows`` rows.

    Spark deals rows by ``hash``, as buckets do.  As the number of tasks is a
    power of two, each bucket's rows are in few tasks, or each task's in few buckets.
    """
    return rows.repartition(1 << (count // task_rows).bit_length(), *keys)


def bucket_of(slot: Column, count: int) -> Column:
    """Linear hashing: a slot's remainder by the next power of two, or by half of it if there is no such bucket yet."""
    whole = 1 << (count - 1).bit_length()
    return F.when(slot % whole < count, slot % whole).otherwise(slot % max(1, whole // 2))


def parent_bucket(bucket: int, count: int) -> int:
    """Where the rows of a later ``bucket`` are while there are ``count`` buckets."""
    whole = 1 << (count - 1).bit_length()
    return bucket % whole if bucket % whole < count else bucket % max(1, whole // 2)


def hashed_share(bucket: int, count: int) -> float:
    """The share of all slots that fall into a bucket: split buckets have half as many as others."""
    whole = 1 << (count - 1).bit_length()
    split = bucket >= whole // 2 or bucket + whole // 2 < count
    return 1 / whole if split or whole == 1 else 2 / whole


def bucket_count(stored: DataFrame | None) -> int:
    """The number of buckets of a stored table, from its folder names.

    If the last buckets hold no rows, a smaller number places all others alike.
    """
    found = [re.search(rf"/{BUCKET}=(\d+)/", path) for path in stored.inputFiles()] if stored is not None else []
    return 1 + max((int(m[1]) for m in found if m), default=0)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None if nothing was ever written; other faults are raised.

    A storage fault must not look like an empty table: the next merge would
    then overwrite the stored rows with its batch alone.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _touched(staged: DataFrame) -> set:
    """The buckets of the rows of a batch."""
    return {row[0] for row in staged.select(BUCKET).distinct().collect()}


def merge_batch(batch: DataFrame, target: str, state: KeyedState, run: int | None = None,
                published: Sequence[Column] = (),
                audit: Callable[[DataFrame | None, DataFrame], None] | None = None) -> None:
    """Merge one batch of accepted change rows into the state table.

    With ``run``, the table also keeps in ``changed_in_run`` the run that last
    changed any of the ``published`` columns of a row.  Merging a run again
    changes nothing.  ``audit`` is given the rows of the touched buckets before
    (None for a new table) and after the merge, while both can still be read.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    stored = read_if_written(spark, target)
    count = bucket_count(stored) if state.bucket is None else 0
    staged = batch.withColumn(BUCKET, state.bucket_expr(count)).persist()
    keys, order = [*state.keys, BUCKET], [F.col(c) for c in state.order]
    touched, before, size = _touched(staged), None, staged.count()
    rows = staged if state.few_per_key else latest_per_key(staged, keys, order, pick=state.pick)
    if stored is not None:
        stored = stored.dropna("all", subset=list(state.keys))
        before = stored.where(F.col(BUCKET).isin(list(touched)))
        rows, size = before.select(*staged.columns).unionByName(rows), size + before.count()
    merged = latest_per_key(dealt(rows, size, state.keys, state.task_rows), keys, order, pick=state.pick, method="window")
    if run is not None:
        merged = _with_changing_run(merged, before, keys, run, F.struct(*published))
    merged = merged.checkpoint()
    staged.unpersist()
    if audit is not None:
        audit(before, merged)
    _overwrite_buckets(merged, touched, stored, target, state, count, by_key=state.bucket is None)


def _with_changing_run(merged: DataFrame, stored: DataFrame | None, keys: list[str], run: int,
                       published: Column) -> DataFrame:
    if stored is None:
        return merged.withColumn(CHANGED_IN_RUN, F.lit(run))
    before = stored.select(*keys, published.alias("_before"), F.col(CHANGED_IN_RUN).alias("_run"))
    same = F.col("_run").isNotNull() & published.eqNullSafe(F.col("_before"))
    return merged.join(before, keys, "left").withColumn(
        CHANGED_IN_RUN, F.when(same, F.col("_run")).otherwise(F.lit(run))).drop("_before", "_run")


def rebuilt_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a stored table, without the bucket column."""
    return spark.read.parquet(target).drop(BUCKET).dropna(how="all")


def current_rows(spark: SparkSession, target: str, is_delete: str | None = None) -> DataFrame:
    """The live rows of a state table (tombstones dropped, bucket column removed)."""
    df = rebuilt_rows(spark, target)
    if is_delete:
        df = df.filter(~F.coalesce(F.col(is_delete), F.lit(False)))
    return df


def _overwrite_buckets(rows: DataFrame, touched: set, stored: DataFrame | None, target: str, state: KeyedState,
                       count: int, by_key: bool) -> None:
    """Replace the ``touched`` buckets by checkpointed ``rows``, and split buckets that the table has outgrown.

    With ``by_key``, the rows are dealt by key and are written where they are.

    The rows of the touched buckets tell the size of the whole table, because
    hashing fills all buckets alike.
    """
    spark = rows.sparkSession
    if state.bucket is None and touched:
        share = sum(hashed_share(b, count) for b in touched)
        wanted = min(SLOTS, int(rows.count() / share / state.bucket_rows) + 1)
        if wanted > count:
            split = {parent_bucket(b, count) for b in range(count, wanted)} - touched
            if stored is not None and split:
                others = stored.where(F.col(BUCKET).isin(list(split))).select(*rows.columns)
                rows = rows.unionByName(others.checkpoint())
            rows = rows.withColumn(BUCKET, state.bucket_expr(wanted))
            touched = touched | split
    # Overwriting leaves a bucket alone when it gets no rows, so one that lost
    # its last row gets a row of nulls, which readers leave out.
    emptied = [(b,) for b in touched - _touched(rows)] if stored is not None else []
    if emptied:
        kind = rows.schema[BUCKET].dataType.simpleString()
        blank = spark.createDataFrame(emptied, f"{BUCKET} {kind}")
        rows = rows.unionByName(blank.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != BUCKET], BUCKET))
    if not by_key:  # gather small buckets and split large ones over several tasks
        rows = rows.hint("rebalance", BUCKET)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(target))


def rebuild_touched(batch: DataFrame, log: str, target: str, state: KeyedState,
                    build: Callable[[DataFrame], DataFrame], batch_id: str,
                    audit: Callable[[DataFrame | None, DataFrame], None] | None = None, by_key: bool = False) -> None:
    """Append ``batch`` to the change log under ``batch_id`` (overwritten on a
    re-run of the same id), then rebuild every bucket it touches from the
    whole log with ``build`` and overwrite those buckets of ``target``.
    ``audit`` is given the touched buckets' rows before and after, as in ``merge_batch``.
    ``by_key`` says that ``build`` only brings rows of one key together, so
    that they are shuffled once; leave it out where a key may have very many."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    stored = read_if_written(spark, target)
    count = bucket_count(stored) if state.bucket is None else 0
    staged = batch.withColumn("batch_id", F.lit(batch_id)).persist()
    (staged.hint("rebalance").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log))
    touched = _touched(staged.select(state.bucket_expr(count).alias(BUCKET)))
    staged.unpersist()
    logged = read_if_written(spark, log)
    if logged is None or not touched:  # no batch had any row yet, or this one has none
        return
    rows = logged.where(state.bucket_expr(count).isin(list(touched))).drop("batch_id")
    rebuilt = build(dealt(rows, rows.count(), state.keys, state.task_rows) if by_key else rows).withColumn(BUCKET, state.bucket_expr(count)).checkpoint()
    before = None
    if stored is not None:
        stored = stored.dropna("all", subset=[c for c in stored.columns if c != BUCKET])
        before = stored.where(F.col(BUCKET).isin(list(touched)))
        rebuilt = rebuilt.select(*stored.columns)
    if audit is not None:
        audit(before, rebuilt)
    _overwrite_buckets(rebuilt, touched, stored, target, state, count, by_key and state.bucket is None)
