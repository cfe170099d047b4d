"""Whitening directions of embeddings, from a singular value decomposition in steps.

Centred rows are reduced block by block to one triangular matrix R (QR), whose
singular values and right singular vectors are those of all rows. Householder reflections bring
R to bidiagonal form, differential qd steps with shifts (Fernando and Parlett, 1994) find its singular values to
high relative accuracy, and twisted factorisations (Parlett and Dhillon, 1997) give a vector for each.
The covariance matrix is never formed, so small directions keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import packed, stored, unpacked

STEPS = 256
COMPONENTS = 4
# Triangular matrices that one task stacks and reduces.
FAN_IN = 32
EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and W of the form R = U B W', by Householder reflections from both sides."""
    b, w = np.array(r, float), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(len(b)):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < len(b) - 2:
            v = reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), w


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, falling, by qd steps with shifts."""
    found: list[float] = []
    open_ = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while open_:
        q, e, moved = open_.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (moved + max(q[i], q[i + 1]))), None)
            if cut is not None:
                open_.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
            if len(q) == 1:
                found.append(q[0] + moved)
                break
            if q[0] < q[-1]:  # small values converge at the end
                q, e = q[::-1], e[::-1]  # mirrored, the matrix has the same values
            root_q, root_e = np.sqrt(q), np.r_[0, np.sqrt(e), 0]
            bound = float(np.min(root_q - (root_e[1:] + root_e[:-1]) / 2))
            safe = max(0.0, bound) ** 2 * (1 - 8 * EPS * len(q))
            for shift in (max(safe, 0.9 * min(q[-1], q[-1] * q[-2] / (q[-2] + e[-1] + TINY))), safe, 0.0):
                stepped = _qd_step(q, e, shift)
                if stepped:
                    q, e = stepped
                    moved += shift
                    break
    return np.sort(found)[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform; None if the shift exceeds the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, x in enumerate(e):
        if d < 0:
            return None
        total = d + x
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(x * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix for a squared singular value.

    B'B - value is factorised from the top and from the bottom. The two meet where the
    remaining pivot is least, and the vector follows from there in both directions without a solve.
    """
    n = len(diagonal)
    d = np.maximum(diagonal**2, TINY / EPS)
    low = np.where(diagonal[:-1] == 0, upper / np.sqrt(TINY / EPS), upper / np.where(diagonal[:-1] == 0, 1, diagonal[:-1]))
    nonzero = lambda x: x if x else -EPS * value - TINY
    down, s = np.zeros(n - 1), np.full(n, -value)
    for i in range(n - 1):
        down[i] = d[i] * low[i] / nonzero(s[i] + d[i])
        s[i + 1] = down[i] * low[i] * s[i] - value
    up, p = np.zeros(n - 1), np.full(n, d[-1] - value)
    for i in range(n - 2, -1, -1):
        ratio = d[i] / nonzero(d[i] * low[i] ** 2 + p[i + 1])
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, falling, and the right singular vectors (columns) of the first `count`.

    Where the bidiagonal matrix falls apart, each part has its own vectors. Values of one part that lie too close for their
    vectors to come out at right angles get theirs by inverse iteration at right angles to the ones before.
    """
    diagonal, upper, w = bidiagonal(r)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    edges = np.r_[0, np.flatnonzero(np.abs(upper) <= EPS * scale) + 1, len(diagonal)]
    found = []
    for a, b in zip(edges, edges[1:], strict=False):
        found += [(value, a, b) for value in squared_singular_values(diagonal[a:b], upper[a : b - 1])]
    found.sort(key=lambda x: -x[0])
    vectors: list[np.ndarray] = []
    for value, a, b in found[:count]:
        z = np.zeros(len(diagonal))
        z[a:b] = twisted_vector(diagonal[a:b], upper[a : b - 1], value)
        if any(abs(z @ v) > 1e-12 for v in vectors):
            z[a:b] = _at_right_angles(diagonal[a:b], upper[a : b - 1], value, [v[a:b] for v in vectors])
        vectors.append(z)
    return np.array([v for v, _, _ in found]), w @ np.array(vectors).reshape(-1, len(diagonal)).T


def _at_right_angles(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    b = np.diag(diagonal) + np.diag(upper, 1)
    shifted = b.T @ b - value * (1 + 4 * EPS) * np.eye(len(b))
    z = np.random.default_rng(len(others)).normal(size=len(b))
    for _ in range(5):
        for _ in range(2):
            for v in others:
                z -= (z @ v) * v
        z = np.linalg.solve(shifted, z / np.linalg.norm(z))
    for _ in range(2):
        for v in others:
            z -= (z @ v) * v
    return z / np.linalg.norm(z)


@dataclass(frozen=True)
class Whitening:
    """What `fit` found: the number of distinct vectors and their sums, and per component its direction, variance and share of all variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates (rows by components) of integer vectors."""
        return _centred(x, self.n, self.sums) @ (self.directions / np.sqrt(self.variances))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return x - sums / n


def in_steps(vector: Column, steps: int = STEPS) -> Column:
    """The vector in whole steps of 1/`steps`, rounded down; null if it is null, empty or holds an entry that is null or not finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = (F.size(vector) > 0) & F.forall(vector, finite)
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _reduced(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One triangular matrix for all rows."""
    r = None
    for rows in batches:
        r = np.linalg.qr(rows if r is None else np.vstack([r, rows]), mode="r")
    if r is not None:
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])


def _summed(x: DataFrame, width: int, values) -> np.ndarray:
    """The sums over all rows of what `values` makes of each batch, added up in tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(values(_matrix(batch["x"], width)) for batch in batches if batch.num_rows)
        total = np.atleast_1d(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    kind = "long" if values(np.zeros((1, width), np.int64)).dtype.kind == "i" else "double"
    rows = x.mapInArrow(add, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()
    return rows["total"].to_numpy()


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The first `components` whitening directions over the distinct vectors of column `x` (array of long); None without any.

    Only sums and triangular matrices, whose size is set by the number of dimensions,
    reach the driver. Directions without variance are left out. If vectors
    differ in length, the greatest length counts.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    distinct = stored(vectors.where(F.size("x") == width).select("x").distinct(), "whitening-distinct")
    n = distinct.count()
    sums = _summed(distinct, width, lambda x: x.sum(axis=0))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduced(_centred(_matrix(b["x"], width), n, sums) for b in batches if b.num_rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduced(np.frombuffer(r.as_py()).reshape(-1, width) for b in batches for r in b["r"])

    factors = stored(distinct.mapInArrow(first, "r binary"), "whitening-factors")
    while (left := factors.count()) > 1:
        factors = stored(factors.repartition(-(-left // FAN_IN)).mapInArrow(again, "r binary"), "whitening-factors")
    r = np.zeros((width, width))
    top = np.frombuffer(factors.first()["r"]).reshape(-1, width)
    r[: len(top)] = top
    values, directions = right_vectors(r, components)
    kept = values[:components] > values[0] * (EPS * width) ** 2 * n if values[0] > 0 else np.zeros(len(values[:components]), bool)
    variances = values[:components][kept] / n
    model = Whitening(n, sums, directions[:, : len(kept)][:, kept], variances, values[:components][kept] / max(values.sum(), TINY), 0.0)
    k = len(variances)

    def products(x: np.ndarray) -> np.ndarray:
        w = model(x)
        return np.r_[w.sum(axis=0), (w.T @ w).ravel()]

    if k:
        total = _summed(distinct, width, products) / n
        error = np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max()
        model = Whitening(n, sums, model.directions, variances, model.explained, float(error))
    return model


def whiten(df: DataFrame, components: int = COMPONENTS, vector: str = "embedding", steps: int = STEPS) -> tuple[DataFrame, Whitening | None]:
    """The usable rows of `df` with `deviation` and `whitened`, and the fitted model.

    Vectors are taken in whole steps of 1/`steps`. Rows whose vector is null, empty, shorter than others or holds a null or an entry that is not finite
    are left out; repeated rows stay, but count once in the fit.
    `whitened` has a coordinate per component, of variance 1 and uncorrelated over the distinct vectors.
    `deviation` is the squared distance from the mean times the squared number of distinct vectors, an exact integer.
    An OverflowError tells if it does not fit 64 bits. Input columns named like a result are replaced.
    """
    usable = df.select(packed(df).alias("row"), in_steps(F.col(f"`{vector}`"), steps).alias("x")).where("x is not null")
    model = fit(usable, components)
    schema = usable.select("row").schema.add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"], width)
                if (np.abs(_centred(x, model.n, model.sums)) * model.n).max() ** 2 * width > 2**62:
                    raise OverflowError("the squared deviations from the mean do not fit 64 bits")
                away = model.n * x - model.sums
                whitened = model(x)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array((away * away).sum(axis=1)), lists], ["row", "deviation", "whitened"])

    if model is None:
        found = df.sparkSession.createDataFrame([], schema)
    else:
        width = len(model.sums)
        found = usable.where(F.size("x") == width).mapInArrow(apply, schema)
    return found.select(*unpacked(df, ("deviation", "whitened")), "deviation", "whitened"), model
