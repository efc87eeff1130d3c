"""Whitening of embeddings: rotate and scale vectors so that their covariance is the identity.

Every partition reduces its centred rows to a small triangular factor, block by block, and the
factors are merged a few at a time, so no task sees more than its own rows. The last factor has the
singular values and right singular vectors of the whole table. It is made bidiagonal by Householder
reflections; shifted quotient-difference steps (dqds) find its singular values, also tiny ones, to
high relative accuracy; a twisted factorisation for each value gives its vector.

The covariance itself is never formed. That would square the ratio of largest to smallest singular
value and lose the small ones, and large means would swamp what varies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.sources.store import materialize

EPS = np.finfo(float).eps
MERGED = 8  # partial results that one task merges
ALIKE = 1e-7  # relative distance of values whose vectors are made orthogonal to each other
RESULT = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and ``w`` of ``r = u @ b @ w.T``: b bidiagonal without negative entries."""
    r, w = r.astype(float), np.eye(len(r))
    for k in range(len(r)):
        v = _mirror(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        v = _mirror(r[k, k + 1:])
        for rows in (r[k:, k + 1:], w[:, k + 1:]):
            rows -= 2 * np.outer(rows @ v, v)
    a, b = np.diag(r), np.diag(r, 1)
    # Flipping columns of u and w makes all entries positive.
    left, right = 1.0, [1.0]
    for x, y in zip(a, b):
        left = right[-1] * (-1.0 if x < 0 else 1.0)
        right.append(left * (-1.0 if y < 0 else 1.0))
    return np.abs(a), np.abs(b), w * np.array(right)


def _mirror(x: np.ndarray) -> np.ndarray:
    """The unit normal of the mirror that sends ``x`` to its first axis."""
    v = x.copy()
    if len(v):
        v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One shifted quotient-difference step. The last result is negative if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, x in enumerate(e):
        if d < 0:
            return q, e, -np.inf
        new_q.append(d + x)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(x * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of the bidiagonal matrix with diagonal ``a`` and superdiagonal ``b``, descending."""
    found = []
    parts = [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while parts:
        q, e, total = parts.pop()
        # Where an entry off the diagonal no longer counts, the matrix falls into two.
        cut = next((i for i, x in enumerate(e) if x <= (4 * EPS) ** 2 * (total + min(q[i], q[i + 1]))), None)
        if not e:
            found.append(q[0] + total)
        elif cut is not None:
            parts += [(q[:cut + 1], e[:cut], total), (q[cut + 1:], e[cut + 1:], total)]
        else:
            # The smaller eigenvalue of the last two rows is close to the smallest of all, from above.
            half, product = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
            shift = product / (half + np.sqrt(max(half * half - product, 0.0)))
            for attempt in range(4):
                new_q, new_e, last = _qd_step(q, e, shift)
                if last >= 0:
                    break
                # A step that fails only at its end tells how far the shift was off.
                shift = max(shift + last, 0.0) if np.isfinite(last) and not attempt else shift / 4 if attempt < 2 else 0.0
            parts.append((new_q, new_e, total + shift))
    return np.sort(np.array(found))[::-1]


def _twisted_solver(a: np.ndarray, b: np.ndarray, value: float) -> tuple[Callable[[np.ndarray], np.ndarray], int]:
    """A solver of ``(bᵀb - value) x = y`` by elimination from both ends, and the row where the ends meet."""
    n, tiny = len(a), EPS * value
    q, e, off = a * a, b * b, a[:-1] * b
    down, up, s, p = np.empty(n), np.empty(n), np.full(n, -value), q - value
    for i in range(n):
        down[i] = (s[i] + q[i]) or tiny
        if i + 1 < n:
            s[i + 1] = e[i] / down[i] * s[i] - value
    for i in range(n - 1, 0, -1):
        up[i] = (e[i - 1] + p[i]) or tiny
        p[i - 1] = p[i] * q[i - 1] / up[i] - value
    middle = s + p + value
    twist = int(np.argmin(np.abs(middle)))
    lower, upper = off / down[:-1], off / up[1:]
    pivots = np.concatenate([down[:twist], [middle[twist] or tiny], up[twist + 1:]])

    def solve(y: np.ndarray) -> np.ndarray:
        x = y.astype(float)
        for i in range(twist):
            x[i + 1] -= lower[i] * x[i]
        for i in range(n - 1, twist, -1):
            x[i - 1] -= upper[i - 1] * x[i]
        x /= pivots
        for i in range(twist, 0, -1):
            x[i - 1] -= lower[i - 1] * x[i]
        for i in range(twist, n - 1):
            x[i + 1] -= upper[i] * x[i]
        return x / np.linalg.norm(x)

    return solve, twist


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, of a bidiagonal matrix for some squared singular values."""
    found = np.zeros((len(a), len(values)))
    draw = np.random.default_rng(0)
    for j, value in enumerate(values):
        solve, twist = _twisted_solver(a, b, value)
        alike = found[:, :j][:, values[:j] - value <= ALIKE * value]
        if not alike.shape[1]:
            found[:, j] = solve(np.eye(1, len(a), twist)[0])
            continue
        # Equal values share a space of vectors: take one that is orthogonal to those already found.
        x = draw.normal(size=len(a))
        for turn in range(6):
            x -= alike @ (alike.T @ x)
            # The last turns only orthogonalise, since one pass can leave a trace.
            x = solve(x) if turn < 3 else x / np.linalg.norm(x)
        found[:, j] = x
    return found


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length, learned from ``n`` of them."""

    n: int
    sums: np.ndarray  # whole numbers, one per dimension
    directions: np.ndarray  # unit eigenvectors of the covariance, as columns
    values: np.ndarray  # eigenvalues, descending; 0 where nothing varies
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole-number vectors less the mean, without rounding the large part of either."""
        floor = self.sums // self.n
        return (x - floor) - (self.sums - floor * self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Centred vectors along the directions, scaled to unit variance; not a number where nothing varies."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(x) @ self.directions / np.sqrt(np.where(self.values > 0, self.values, np.nan))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The exact sum of ``(n * x - sums) ** 2`` over the dimensions, for each vector."""
        floor = self.sums // self.n
        off = self.n * (x - floor) - (self.sums - floor * self.n)
        if float(np.abs(off).max(initial=0)) ** 2 * x.shape[1] >= 2 ** 63:
            off = off.astype(object)
            return pa.array([*(off * off).sum(axis=1)], pa.decimal128(38, 0))
        return pa.array((off * off).sum(axis=1)).cast(pa.decimal128(38, 0))


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for rows in batches:
        if rows.num_rows:
            yield rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)


def _sums(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(x)], x.sum(axis=0)])


def _moments(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """Sums and products of whitened vectors, with a leading column of ones."""
    y = np.column_stack([np.ones(len(x)), fit.whitened(x)[:, fit.values > 0]])
    return y.T @ y


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _stacked(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return _triangle(np.vstack([x, y]))


def _partial(batches: Iterator[pa.RecordBatch], of_block: Callable, merge: Callable) -> Iterator[pa.RecordBatch]:
    yield from _state(map(of_block, _vectors(batches)), merge)


def _merged(batches: Iterator[pa.RecordBatch], merge: Callable) -> Iterator[pa.RecordBatch]:
    yield from _state((_array(row) for rows in batches for row in rows.to_pylist()), merge)


def _array(row: dict) -> np.ndarray:
    return np.frombuffer(row["state"], row["kind"]).reshape(-1, row["width"])


def _state(arrays: Iterable[np.ndarray], merge: Callable) -> Iterator[pa.RecordBatch]:
    arrays = iter(arrays)
    if (first := next(arrays, None)) is not None:
        whole = np.atleast_2d(reduce(merge, arrays, first))
        yield pa.RecordBatch.from_pylist([{"state": whole.tobytes(), "kind": whole.dtype.str, "width": whole.shape[1]}])


def reduced(vectors: DataFrame, of_block: Callable, merge: Callable) -> np.ndarray | None:
    """``merge`` over ``of_block`` of all blocks of vectors: within each partition, then a few partitions at a time."""
    schema, parts = "state binary, kind string, width long", vectors.rdd.getNumPartitions()
    states = vectors.select("vector").mapInArrow(partial(_partial, of_block=of_block, merge=merge), schema)
    while parts > 1:
        parts = -(-parts // MERGED)
        states = states.repartition(parts).mapInArrow(partial(_merged, merge=merge), schema)
    return next((_array(row) for row in states.toArrow().to_pylist()), None)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from all rows of ``vector``, whole-number arrays of one length; None for an empty table."""
    sums = reduced(vectors, _sums, np.add)
    if sums is None:
        return None
    n, sums = int(sums[0, 0]), sums[0, 1:]
    centre = Whitening(n, sums, np.empty(0), np.empty(0), 0.0)
    r = reduced(vectors, lambda x: _triangle(centre.centred(x)), _stacked)
    r = np.vstack([r, np.zeros((len(sums) - len(r), len(sums)))])
    scale = np.abs(r).max() or 1.0
    a, b, w = bidiagonal(r / scale)
    squares = squared_singular_values(a, b)
    top = squares[:components]
    # Below this share a value is what rounding leaves of zero.
    varying = top > (len(sums) * 8 * EPS) ** 2 * max(squares[0], np.finfo(float).tiny)
    directions = np.zeros((len(sums), len(top)))
    directions[:, varying] = w @ right_vectors(a, b, top[varying])
    values = np.where(varying, top, 0.0) * scale ** 2 / n
    return Whitening(n, sums, directions, values, float(squares.sum() * scale ** 2 / n))


def _whitened(batches: Iterator[pa.RecordBatch], fit: Whitening) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for x in _vectors([rows]):
            y = fit.whitened(x)
            flat = pa.array(y.ravel(), from_pandas=True)  # not a number becomes null
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), fit.deviations(x), lists],
                                             names=["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each row's ``vec_id``, its ``whitened`` vector of up to ``components`` entries, and figures of the fit.

    ``vector`` holds whole numbers below 2^40 in size, none of them null; rows without a vector, or
    with an empty one, are left out. Components are numbered by falling eigenvalue of the covariance
    (divisor ``n``). ``deviation`` is the exact sum over dimensions of ``(n * x - sum of x) ** 2``,
    ``explained`` each component's share of the variance, and ``identity_error`` the largest distance
    of an entry of the whitened vectors' covariance from the identity, measured over all rows.

    Vectors of different lengths are whitened apart, each length by its own fit. Along components in
    which nothing varies the result is null. Repeated and null ids are kept. Other columns are dropped.
    """
    rows = materialize(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
                                      F.size("vector").alias("length")).where("length > 0"), "vectors")
    results = []
    for length in sorted(r.length for r in rows.select("length").distinct().collect()):
        same = rows.where(F.col("length") == length).select("vec_id", "vector")
        fit = fit_whitening(same, components)
        moments = reduced(same, partial(_moments, fit=fit), np.add) / fit.n
        off = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(moments) - 1)
        explained = (fit.values / fit.trace).tolist() if fit.trace else [0.0] * len(fit.values)
        results.append(same.mapInArrow(partial(_whitened, fit=fit), "vec_id long, deviation decimal(38,0), whitened array<double>").select(
            "vec_id", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", F.lit(explained).alias("explained"),
            F.lit(float(np.abs(off).max(initial=0))).alias("identity_error")))
    return reduce(DataFrame.unionByName, results) if results else vectors.sparkSession.createDataFrame([], RESULT)


def by_component(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, numbered from 1, of what :func:`whiten` returns."""
    return whitened.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"),
        "identity_error")
