"""Approximate nearest neighbours over balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import hash_share, stored
from tidemark.llm.vectors import as_matrix, is_finite, ranked_matches, widest

SAMPLE = 65_536  # vectors that the lists' centroids are fitted on
LIST_SIZE = 128  # vectors a list should hold, while there are fewer than MOST_LISTS
MOST_LISTS = 8_192
PAGE = 32  # neighbouring lists that are searched together
SLICE = 8_192  # vectors of a page that are searched in one task
DEGREE = 24  # edges of a centroid in the graph


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of about ``lists`` groups of equal size.

    The sample is halved at the median along its main direction, again and
    again.  The groups stay in the order of the splits, so neighbours in that
    order are near each other.
    """
    groups = [np.arange(len(sample))]
    while len(groups) < lists and len(groups[0]) > 1:
        halves = []
        for group in groups:
            centred = sample[group] - sample[group].mean(0)
            values, directions = np.linalg.eigh(centred.T @ centred)
            order = np.argsort(centred @ directions[:, -1], kind="stable")
            middle = len(order) // 2
            halves += [group[order[:middle]], group[order[middle:]]]
        groups = [g for g in halves if len(g)]
    return np.stack([sample[g].mean(0) for g in groups])


@dataclass
class CentroidGraph:
    """Centroids with edges to their nearest and some far ones."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        count = len(centroids)
        near = np.stack([np.argsort(_squares(centroids[i: i + 1], centroids)[0], kind="stable")[: DEGREE + 1]
                         for i in range(count)])
        far = (np.arange(count)[:, None] + np.array([count // 3, count // 2, 2 * count // 3])) % count
        return cls(centroids, np.concatenate([near, far], axis=1))

    def within(self, rows: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (row, centroid, distance) with a distance up to ``ratio`` times the row's least.

        The search starts from evenly spaced centroids and follows the edges
        of every centroid within the ratio, for all rows at once.
        """
        count = len(self.centroids)
        entries = np.arange(0, count, max(1, count // 64))
        distance = np.full((len(rows), count), np.inf)
        distance[:, entries] = np.sqrt(_squares(rows, self.centroids[entries]))
        followed = np.zeros(distance.shape, dtype=bool)
        while True:
            row, node = np.nonzero((distance <= ratio * distance.min(1, keepdims=True)) & ~followed)
            if not len(row):
                break
            followed[row, node] = True
            open_ = np.zeros(distance.shape, dtype=bool)
            open_[np.repeat(row, self.edges.shape[1]), self.edges[node].ravel()] = True
            row, node = np.nonzero(open_ & np.isinf(distance))
            for start in range(0, len(row), 65_536):
                r, n = row[start: start + 65_536], node[start: start + 65_536]
                distance[r, n] = np.sqrt(((rows[r] - self.centroids[n]) ** 2).sum(1))
        row, node = np.nonzero(distance <= ratio * distance.min(1, keepdims=True))
        return row, node, distance[row, node]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T)


def _listed(vectors: DataFrame, graph: CentroidGraph, width: int, ratio: float, most: int | None) -> DataFrame:
    """Rows (vec_id, vector, list) for each list within ``ratio`` of the nearest, at most ``most``."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                row, node, distance = graph.within(as_matrix(part.column("vector"), width), ratio)
                order = np.lexsort((node, distance, row))
                row, node = row[order], node[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                chosen = place < (most or len(graph.centroids))
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row[chosen])).columns, pa.array(node[chosen].astype(np.int32))],
                    names=["vec_id", "vector", "list"])

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, list int")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, replicas: int = 2,
                       boundary: float = 1.1, search: float = 1.25) -> DataFrame:
    """About the ``k`` nearest rows by Euclidean distance for every query row, itself excluded.

    ``vectors`` has a unique long ``vec_id`` and an array ``vector``.  Vectors
    that are null, zero, empty or not finite take no part; shorter ones end in
    zeros.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    the distance in double precision; ties go to the smaller id.

    Centroids of equally filled lists are fitted on about ``SAMPLE``
    vectors at most; then every vector enters the list of its nearest centroid, and up
    to ``replicas`` lists if others are within ``boundary`` times that
    distance.  A query searches the lists within ``search`` times the distance
    of its nearest centroid: a higher ratio finds more and costs more.  A list
    that holds very many vectors, such as copies of one, is searched in slices.
    """
    double = F.col("vector").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), double.alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("_query")).where(
        is_finite("vector") & F.exists("vector", lambda x: x != 0))
    usable = stored(usable, "index-vectors")
    total, width = usable.count(), widest(usable, "vector")
    if not total:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    sampled = usable.where(hash_share("vec_id", SAMPLE / total)).select("vector").toArrow()
    lists = min(MOST_LISTS, max(1, total // LIST_SIZE))
    graph = CentroidGraph.build(balanced_centroids(as_matrix(sampled.column("vector"), width), lists))

    rows = usable.select("vec_id", "vector")
    page = F.floor(F.col("list") / PAGE).cast("int")
    postings = stored(_listed(rows, graph, width, boundary, replicas).withColumn("page", page), "posting-lists")
    slices = postings.groupBy("page").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    slices = F.broadcast(slices)  # at most MOST_LISTS / PAGE rows
    held = postings.join(slices, "page").withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices").cast("int")).drop("slices")
    asked = (_listed(usable.where("_query").select("vec_id", "vector"), graph, width, search, None)
             .withColumn("page", page).groupBy("vec_id", "page")
             .agg(F.first("vector").alias("vector"), F.collect_list("list").alias("lists"))
             .join(slices, "page").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices"))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_id, vec_id = queries.column("vec_id").to_numpy(), candidates.column("vec_id").to_numpy()
        out: list[tuple[int, int, float]] = []
        if len(query_id) and len(vec_id):
            points, inside = as_matrix(candidates.column("vector"), width), candidates.column("list").to_numpy()
            asked_lists = queries.column("lists").to_pylist()
            for start in range(0, len(query_id), 256):
                part = as_matrix(queries.column("vector").slice(start, 256), width)
                near = _squares(part, points)
                for i, wanted in enumerate(asked_lists[start: start + 256], start):
                    own = np.flatnonzero(np.isin(inside, wanted) & (vec_id != query_id[i]))
                    own = own[np.unique(vec_id[own], return_index=True)[1]]
                    # The fast squares are off by rounding, so their k-th value gets some room.
                    if len(own) > k:
                        squares = near[i - start, own]
                        own = own[squares <= np.partition(squares, k - 1)[k - 1] + 1e-9 * (1 + (part[i - start] ** 2).sum())]
                    exact = np.sqrt(((points[own] - part[i - start]) ** 2).sum(1))
                    best = np.lexsort((vec_id[own], exact))[:k]
                    out += [(int(query_id[i]), int(vec_id[own[b]]), float(exact[b])) for b in best]
        query, found, score = zip(*out, strict=True) if out else ((),) * 3
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = asked.groupBy("page", "slice").cogroup(held.groupBy("page", "slice")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    # A vector in several lists may be found more than once.
    return ranked_matches(found.distinct(), k, F.asc("score"))
