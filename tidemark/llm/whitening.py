"""Whitening of vectors: blockwise QR, bidiagonal form, qd singular values, twisted factorisations."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.vectors import as_matrix, widest

EPS = np.finfo(float).eps
FAN_IN = 32  # triangular factors that one task reduces to one
CLOSE = 1e-3  # relative gap of squared singular values below which directions are made orthogonal to each other


def upper_bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections turn a square matrix into upper bidiagonal form.

    Returns its diagonal, the entries above it, and the product of the
    reflections from the right.
    """
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential quotient-difference transformation; also returns its running differences.

    ``q`` and ``e`` are the squares of a bidiagonal matrix's two diagonals.
    """
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d[0] = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d[i] + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d[i + 1] = d[i] * ratio - shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling, to high relative accuracy.

    Shifted qd transformations drive the last off-diagonal entry to zero.
    Without a shift, the running differences are the inverses of the diagonal
    of the inverse product, so the inverse of their inverses' sum is below the
    least value: such a shift never turns a value negative.
    """
    q, e, total, found = diagonal ** 2, above ** 2, 0.0, []
    scale = max(q.max(initial=0), e.max(initial=0))
    while len(q):
        if len(q) == 1 or e[-1] <= EPS ** 2 * (total + q[-1]) or e[-1] <= np.finfo(float).tiny * scale:
            found.append(total + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        split = np.flatnonzero(e <= EPS ** 2 * (total + np.minimum(q[:-1], q[1:])))
        if len(split):  # the parts have values of their own
            at = split[-1] + 1
            found.extend(total + squared_singular_values(np.sqrt(q[at:]), np.sqrt(e[at:])))
            q, e = q[:at], e[:at - 1]
            continue
        new_q, new_e, d = qd_step(q, e, 0.0)
        if d.min() > 0:
            shift = (1 - 8 * len(q) * EPS) / (1 / d).sum()
            if total + shift > total:
                shifted = qd_step(q, e, shift)
                if shifted[2].min() >= 0:
                    (new_q, new_e, _), total = shifted, total + shift
        q, e = new_q, new_e
    return np.sort(found)[::-1]


def twisted_solver(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Factorise B'B - value from both ends to the row where the remainder is least.

    Returns that row and a function that solves with the factors.
    """
    n = len(diagonal)
    least = max(np.finfo(float).tiny, EPS ** 2 * max(value, (diagonal ** 2).max()))
    pivots, low = diagonal ** 2, above / np.where(diagonal[:-1] == 0, np.sqrt(least), diagonal[:-1])

    def safe(x: float) -> float:
        return x if abs(x) > least else np.copysign(least, x)

    down, s, d_down = np.empty(n - 1), np.empty(n), np.empty(n)  # from the first row
    s[0] = -value
    for i in range(n - 1):
        d_down[i] = safe(s[i] + pivots[i])
        down[i] = pivots[i] * low[i] / d_down[i]
        s[i + 1] = down[i] * low[i] * s[i] - value
    up, p, d_up = np.empty(n - 1), np.empty(n), np.empty(n)  # from the last row
    p[-1] = pivots[-1] - value
    for i in range(n - 2, -1, -1):
        d_up[i + 1] = safe(pivots[i] * low[i] ** 2 + p[i + 1])
        ratio = pivots[i] / d_up[i + 1]
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    rest = s + p + value
    twist = int(np.argmin(np.abs(rest)))
    middle = safe(rest[twist])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.astype(float)
        for i in range(twist):
            x[i + 1] -= down[i] * x[i]
        for i in range(n - 2, twist - 1, -1):
            x[i] -= up[i] * x[i + 1]
        # The twisted row took what came from both sides.
        x[:twist] /= d_down[:twist]
        x[twist + 1:] /= d_up[twist + 1:]
        x[twist] /= middle
        for i in range(twist - 1, -1, -1):
            x[i] -= down[i] * x[i + 1]
        for i in range(twist, n - 1):
            x[i + 1] -= up[i] * x[i]
        return x

    return twist, solve


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Right singular vectors, as columns, for the first ``count`` of the falling squared ``values``.

    One solve with a twisted factorisation gives a vector.  Vectors of close
    values are kept orthogonal to each other by further solves.
    """
    n, found = len(diagonal), []
    rng = np.random.default_rng(0)
    for i in range(count):
        start = i
        while start > 0 and values[start - 1] - values[start] <= CLOSE * values[start - 1]:
            start -= 1
        # Beside close values, a solve must not favour a direction that is known already.
        value = values[i] if start == i else values[i] * (1 - 1e-13)
        twist, solve = twisted_solver(diagonal, above, value) if n > 1 else (0, lambda b: b)
        close = np.array(found[start:i]).reshape(-1, n)
        x, solves = np.eye(n)[twist], 1 if start == i else 3
        while solves:
            x = solve(x)
            x /= np.linalg.norm(x)
            beside = x - close.T @ (close @ x)
            if np.linalg.norm(beside) < 1e-4:  # a direction that is known already: start from another
                beside = rng.normal(size=n)
            else:
                solves -= 1
            for _ in range(2):
                beside -= close.T @ (close @ beside)
                beside /= np.linalg.norm(beside)
            x = beside
        found.append(x)
    return np.array(found).reshape(count, n).T


def triangular_factor(fit: DataFrame, width: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The R of a QR factorisation of all centred rows.

    Each task reduces its rows block by block to one factor; factors are
    stacked and reduced again, ``FAN_IN`` at a time, until one is left.
    """
    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            rows = (n * as_matrix(batch.column("vector"), width) - sums) / n
            factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_pydict({"part": [zlib.crc32(factor.tobytes())], "factor": [factor.tobytes()]})

    def reduce_factors(group: pa.Table) -> pa.Table:
        stacked = np.vstack([np.frombuffer(f, float).reshape(-1, width) for f in group["factor"].to_pylist()])
        return pa.table({"part": [group["part"][0].as_py()], "factor": [np.linalg.qr(stacked, mode="r").tobytes()]})

    factors = stored(fit.mapInArrow(reduce_rows, "part long, factor binary"), "factors")
    left = factors.count()
    while left > 1:
        left = -(-left // FAN_IN)
        factors = stored(factors.groupBy(F.pmod(F.xxhash64("part"), F.lit(left))).applyInArrow(
            reduce_factors, "part long, factor binary"), "factors")
        left = factors.count()
    factor = np.frombuffer(factors.first()["factor"], float).reshape(-1, width)
    return np.vstack([factor, np.zeros((width - len(factor), width))])


def _summed(parts: DataFrame) -> np.ndarray:
    """Add up arrays of one length from all tasks, position by position."""
    rows = (parts.select(F.posexplode("sums").alias("position", "value"))
            .groupBy("position").agg(F.sum("value").alias("value")).orderBy("position").collect())
    return np.array([r["value"] for r in rows])


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Project every vector on the directions of most variance, each scaled to variance one.

    ``vectors`` has ``vec_id`` and an array of longs, ``vector``, without
    nulls; null vectors are left out, and shorter ones end in zeros.  The
    directions are fitted to the distinct vectors, so that copies don't count.
    Returns for each row and component, numbered from 1 by falling variance:

    * ``vec_id``, ``component``, and ``n``, the number of distinct vectors;
    * ``deviation``: the sum of (n * x - sum over all)^2 over the dimensions,
      exact, or null where it is beyond a long;
    * ``whitened``: the projection; ``explained``: the component's share of all
      variance;
    * ``identity_error``: the largest deviation of the projections' covariance
      from the identity, measured over the distinct vectors.

    Components without variance are left out, so equal vectors, a single one
    or an empty table give no rows.

    Sums, factors and covariances are reduced in the tasks; only arrays whose
    size depends on the vectors' width reach the driver.
    """
    given = stored(vectors.where(F.col("vector").isNotNull()).select("vec_id", F.col("vector").cast("array<long>").alias("vector")),
                   "vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = widest(given, "vector")
    fit = stored(given.select("vector").distinct(), "fit-vectors")
    n = fit.count()
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if not n or not width:
        return nothing

    def column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([as_matrix(batch.column("vector"), width).sum(0)])], names=["sums"])

    sums = _summed(fit.mapInArrow(column_sums, "sums array<long>"))
    diagonal, above, right = upper_bidiagonal(triangular_factor(fit, width, n, sums))
    values = squared_singular_values(diagonal, above)
    count = int(min(components, (values > (width * EPS) ** 2 * values[0]).sum()))
    if not count:
        return nothing
    projection = right @ directions(diagonal, above, values, count) / np.sqrt(values[:count] / n)
    explained = values[:count] / values.sum()

    def projected(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        centred = n * as_matrix(column, width) - sums
        return centred, (centred / n) @ projection

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = projected(batch.column("vector"))[1]
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([(own.T @ own).ravel(), own.sum(0)])])], names=["sums"])

    moments = _summed(fit.mapInArrow(products, "sums array<double>")) / n
    mean = moments[count * count:]
    covariance = moments[:count * count].reshape(count, count) - np.outer(mean, mean)
    error = float(np.abs(covariance - np.eye(count)).max())

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, own = projected(batch.column("vector"))
            fits = (centred.astype(float) ** 2).sum(1) < 2.0 ** 63
            deviation = pa.array((centred ** 2).sum(1), mask=~fits)
            rows = len(own)
            each = np.repeat(np.arange(rows), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1), rows), pa.int32()),
                pa.array(np.full(rows * count, n)), deviation.take(pa.array(each)), pa.array(own.ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.mapInArrow(rows_of, schema)
