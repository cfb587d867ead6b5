"""Exact top-k search by inner product over norm-sorted vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import shuffle_partitions, stored
from tidemark.llm.vectors import as_matrix, ranked_matches, widest

BLOCK = 4096  # vectors that travel and are multiplied together
HEAD = 16  # rotated dimensions summed before the first bound
EXACT = 2.0 ** 53  # up to here doubles hold every integer
BLOCK_SCHEMA = "block long, longest double, ids binary, vectors binary"


def _blocks(vectors: DataFrame) -> DataFrame:
    """Pack (vec_id, vector) rows, in their order, into blocks of at most ``BLOCK`` vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), as_matrix(batch.column("vector"))
            for start in range(0, len(ids), BLOCK):
                part, own = rows[start: start + BLOCK], ids[start: start + BLOCK]
                length = float(np.sqrt((part.astype(float) ** 2).sum(1).max(initial=0)))
                yield pa.RecordBatch.from_pydict({
                    "block": [int(own[0])], "longest": [length],
                    "ids": [own.astype("<i8").tobytes()], "vectors": [part.astype("<i8").tobytes()]},
                    schema=pa.schema([("block", pa.int64()), ("longest", pa.float64()),
                                      ("ids", pa.binary()), ("vectors", pa.binary())]))

    return vectors.mapInArrow(pack, BLOCK_SCHEMA)


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, strongest first: a rotation that front-loads inner products.

    Every partition sums its outer products; only sums of width x width numbers reach the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = as_matrix(batch.column("vector"), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["row", "products"])

    summed = (vectors.select("vector").mapInArrow(products, "row int, products array<double>")
              .select("row", F.posexplode("products").alias("column", "product"))
              .groupBy("row", "column").agg(F.sum("product").alias("product")).collect())
    gram = np.zeros((width, width))
    for r in summed:
        gram[r["row"], r["column"]] = r["product"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all pairs; beyond 64 bits they stop at the type's ends."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if largest < EXACT:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    ends = np.iinfo(np.int64)
    return np.clip(queries.astype(object) @ rows.T.astype(object), ends.min, ends.max).astype(np.int64)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows for each query among those that may reach its ``floor``.

    ``rows`` come by descending length.  Length times length bounds a product,
    so for each query the rows end where that bound falls under its floor.
    Of the rest, the products over the first rotated dimensions plus the
    lengths of the remainders (Cauchy-Schwarz) leave the candidates.
    Returns positions of queries, ids and scores.
    """
    q, c = queries.astype(float) @ turn, rows.astype(float) @ turn
    q_length, c_length = np.sqrt((q ** 2).sum(1)), np.sqrt((c ** 2).sum(1))
    slack = 1e-9 * (1 + q_length * c_length.max(initial=0))  # for rounding in the bounds
    live = np.flatnonzero(q_length * c_length.max(initial=0) + slack >= floor)
    if not len(live):
        return (np.zeros(0, np.int64),) * 3
    reach = (q_length[live].max() * c_length + slack.max()) >= floor[live].min()
    end = int(np.flatnonzero(reach)[-1]) + 1 if reach.any() else 0
    q, c, rows, ids = q[live], c[:end], rows[:end], ids[:end]
    rest_q = np.sqrt((q[:, HEAD:] ** 2).sum(1))
    rest_c = np.sqrt((c[:, HEAD:] ** 2).sum(1))
    bound = q[:, :HEAD] @ c[:, :HEAD].T + np.outer(rest_q, rest_c)
    keep = bound + slack[live, None] >= floor[live, None]
    keep &= query_ids[live, None] != ids
    needed = np.flatnonzero(keep.any(0))
    if not len(needed):
        return (np.zeros(0, np.int64),) * 3
    scores, keep, ids = _products(queries[live], rows[needed]), keep[:, needed], ids[needed]
    at, found, score = [], [], []
    for i in range(len(live)):
        own = np.flatnonzero(keep[i])
        own = own[np.lexsort((ids[own], ~scores[i, own]))][:k]  # ~ turns the order round without overflow
        at.append(np.full(len(own), live[i]))
        found.append(ids[own])
        score.append(scores[i, own])
    return np.concatenate(at), np.concatenate(found), np.concatenate(score)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, itself excluded.

    ``vectors`` has a unique long ``vec_id`` and an integer array ``vector``.
    Rows that are null or hold a null take no part.  Shorter vectors count as
    ending in zeros.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query has fewer rows only if
    there are fewer candidates.

    Vectors are sorted by descending length over the cluster.  The longest
    block gives every query the score that its k-th match reaches at least;
    later blocks are searched only where their length lets them reach it.
    Queries and rows meet in blocks of fixed size, so memory is bounded.
    """
    usable = vectors.where(F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("_query"))
    usable = stored(usable, "search-vectors")
    width = widest(usable, "vector")
    turn = rotation(usable, width)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    parts = shuffle_partitions(vectors.sparkSession)
    by_length = usable.withColumn("_square", square).repartitionByRange(parts, F.desc("_square"), "vec_id")
    blocks = stored(_blocks(by_length.sortWithinPartitions(F.desc("_square"), "vec_id").select("vec_id", "vector")),
                    "vector-blocks")
    asked = usable.where("_query").select("vec_id", "vector")
    queries = stored(_blocks(asked.repartition(max(1, asked.count() // BLOCK), "vec_id")), "query-blocks")

    # One block of bounded size tells every query a score that its matches reach.
    first = blocks.orderBy(F.desc("longest"), "block").limit(1).collect()
    first_ids, first_rows = _unpacked(first[0], width) if first else (np.zeros(0, np.int64), np.zeros((0, width), np.int64))
    pairs = blocks.select(*[F.col(c).alias(f"c_{c}") for c in blocks.columns]).crossJoin(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, rows = _unpacked({"ids": row["c_ids"], "vectors": row["c_vectors"]}, width)
                query_ids, packed = _unpacked(row, width)
                if row["block"] not in floors:
                    floors = {row["block"]: kth_scores(query_ids, packed, first_ids, first_rows, k)}
                at, found, score = best_of_block(query_ids, packed, floors[row["block"]], ids, rows, turn, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), pa.array(found), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return ranked_matches(found, k, F.desc("score"))


def kth_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For each query the k-th best score among some rows; minus infinity if there are fewer."""
    scores = _products(queries, rows).astype(float)
    scores[query_ids[:, None] == ids] = -np.inf
    if scores.shape[1] < k:
        return np.full(len(queries), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]


def _unpacked(block, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], "<i8")
    rows = np.frombuffer(block["vectors"], "<i8")
    rows = rows.reshape(len(ids), -1) if len(ids) else np.zeros((0, width), np.int64)
    return ids, np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
