"""Whitening of embedding vectors by spectrum slicing.

The covariance of all distinct vectors is summed in the tasks, so only a
square matrix of the vectors' width reaches the driver. There the leading
eigenvalues are found one by one: the signs of the pivots of an LDL^T
factorisation of the shifted covariance tell how many eigenvalues lie above the
shift, so halving an interval isolates the one with a wanted number. Rayleigh
quotient iteration then converges on it cubically, and two more counts certify
that it is the one that was looked for.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from airprox.llm.texts import quoted, ship_package
from airprox.llm.vector_search import usable
from airprox.operators.graph import materialize

#: Scaled components are limited to this, so that their sums are exact.
LARGEST = 2.0**40
#: Components with a smaller share of the largest variance are rounding noise.
LEAST_SHARE = 1e-10
#: Tasks that add up the sums of all others.
MERGING = 16


# --- eigenvalues ------------------------------------------------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues
    of a symmetric one, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k:]
        rest -= 2 * np.outer(v, v @ rest)
        rest = a[k:, k + 1 :]
        rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the LDL^T
    factorisation of the tridiagonal matrix less ``shift``."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    found, pivot = 0, 1.0
    for d, square in zip((diagonal - shift).tolist(), [0.0, *(off * off).tolist()]):
        pivot = d - square / pivot
        if abs(pivot) < least:
            pivot = -least
        found += pivot > 0
    return found


def _iterate(matrix: np.ndarray, found: np.ndarray, start: np.ndarray, shift: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to
    the ``found`` ones: two steps with that shift, then Rayleigh quotients."""
    one, v, last = np.eye(len(matrix)), start, np.inf
    rounding = np.finfo(float).eps * np.abs(matrix).max()
    for step in range(12):
        v = v - found @ (found.T @ v)
        v = v / np.linalg.norm(v)
        quotient = float(v @ matrix @ v)
        if step > 3 and abs(quotient - last) <= 4 * rounding:
            break
        shift, last = (quotient if step > 1 else shift), quotient
        try:
            v = np.linalg.solve(matrix - shift * one, v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            v = np.linalg.solve(matrix - (shift + 8 * rounding) * one, v)
    return quotient, v


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit
    vectors as columns: ``most`` of them, or as many as are not just noise.

    Equal eigenvalues get some orthogonal vectors of their common space.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    values, vectors = [], np.zeros((len(matrix), 0))
    if size == 0:
        return np.zeros(0), vectors
    diagonal, off = tridiagonal(matrix)
    narrow = 8 * len(matrix) * np.finfo(float).eps * size
    starts = np.random.default_rng(1).normal(size=(most, len(matrix)))
    for k in range(1, min(most, len(matrix)) + 1):
        low = LEAST_SHARE * (values[0] if values else size / len(matrix))
        high = size + narrow
        if count_above(diagonal, off, low) < k:
            break
        while True:
            middle = (low + high) / 2
            if count_above(diagonal, off, middle) >= k:
                low = middle
            else:
                high = middle
            close = high - low <= narrow
            alone = count_above(diagonal, off, low) - count_above(diagonal, off, high) == 1
            if not (alone or close):
                continue
            value, vector = _iterate(matrix, vectors, starts[k - 1], (low + high) / 2)
            counts = [count_above(diagonal, off, value + d) for d in (-narrow, narrow)]
            if close or counts[1] < k <= counts[0]:
                break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


# --- over a table -------------------------------------------------------------------


@dataclass
class Whitening:
    """What is needed to whiten a vector ``x`` of whole numbers.

    ``rows`` distinct vectors add up to ``sums``. A column of ``axes`` is a
    component's unit vector over the root of its variance, ``variances`` and
    ``total`` are its variance and that of all dimensions together, and
    ``identity_error`` is how far the covariance of the whitened vectors is
    from the identity at most.
    """

    scale: float
    offset: int
    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def from_mean(self, x: np.ndarray) -> np.ndarray:
        """``rows`` times the distance from the mean, exactly."""
        if float(np.abs(x).max(initial=0)) * self.rows > 2.0**61:
            return x.astype(object) * self.rows - self.sums.astype(object)
        return x * self.rows - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (self.from_mean(x) / self.rows).astype(float) @ self.axes


def _whole(vector: str, scale: float, offset: int) -> Column:
    scaled = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(quoted(vector), lambda c: F.floor(scaled(c)).cast("long") + F.lit(offset).cast("long"))


def _filled(x: Column, width: int, offset: int) -> Column:
    """Vectors cut or filled up with zeros to one width."""
    return F.concat(F.slice(x, 1, width), F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size(x)))


def _rows(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(fit: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``values`` over all vectors. Each task adds up its own into
    one row, ``MERGING`` tasks add up these, and the driver the rest."""

    def adding(values):
        def run(batches):
            total = None
            for batch in batches:
                now = values(_rows(batch.column(0))) if len(batch) else 0
                total = now if total is None else total + now
            if total is not None:
                yield pa.RecordBatch.from_pydict({"total": [total]})

        return run

    ship_package(fit.sparkSession)
    sums = fit.mapInArrow(adding(values), f"total array<{kind}>").repartition(MERGING)
    sums = sums.mapInArrow(adding(lambda totals: totals.sum(axis=0)), sums.schema).toArrow()
    return _rows(sums.column("total").combine_chunks()).sum(axis=0)


def _covariance(fit: DataFrame, model: Whitening, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance of ``centred`` vectors of ``size`` entries, one triangle summed."""
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return (c.T @ c)[upper]

    out = np.zeros((size, size))
    out[upper] = _added(fit, products, "double") / model.rows
    return np.triu(out) + np.triu(out, 1).T


def fit_whitening(
    vectors: DataFrame, vector: str = "embedding", components: int = 16, scale: float = 64.0, offset: int = 1_000_000
) -> Whitening:
    """Fit on every distinct vector, each counted once.

    An entry ``c`` is read as the whole number ``floor(scale * c) + offset``.
    Rows whose vector is null or has a null or non-finite entry are left out;
    where widths differ, shorter vectors end in zeros. Fewer components than
    asked for are found where the rest have no variance, and none on an empty
    table.
    """
    fit = vectors.where(usable(F.col(quoted(vector)))).select(_whole(vector, scale, offset).alias("x"))
    fit = materialize(fit.distinct())
    rows, least, width = fit.agg(F.count("x"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if rows and least < width:
        fit = materialize(fit.select(_filled(F.col("x"), width, offset).alias("x")).distinct())
        rows = fit.count()
    if not width:
        return Whitening(scale, offset, rows, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)

    sums = _added(fit, lambda x: x.sum(axis=0), "long")
    model = Whitening(scale, offset, rows, sums, np.eye(width), np.zeros(0), 0.0)
    covariance = _covariance(fit, model, model.whitened, width)
    variances, axes = leading_eigenpairs(covariance, components)
    model = Whitening(scale, offset, rows, sums, axes / np.sqrt(variances), variances, float(np.trace(covariance)))
    if len(variances):
        found = _covariance(fit, model, model.whitened, len(variances))
        model.identity_error = float(np.abs(found - np.eye(len(variances))).max())
    return model


def whiten(
    vectors: DataFrame, model: Whitening, vector: str = "embedding", keep: list[str] | None = None, into: str = "white"
) -> DataFrame:
    """Whitened vectors: the ``keep`` columns (all by default) and a struct ``into``.

    It has ``whitened``, one number per component, and ``deviation``, the sum
    of squares of ``rows * x - sums``, exact, or null where that is no long. Rows
    without a usable vector are dropped; repeated rows each give a row.
    """
    keep = vectors.columns if keep is None else keep
    width = len(model.sums)
    x = _filled(_whole(vector, model.scale, model.offset), width, model.offset)
    sent = vectors.where(usable(F.col(quoted(vector)))).select(
        *(F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(keep)), x.alias("x")
    )
    made = T.StructType().add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))
    schema = T.StructType([*(vectors.schema[c] for c in keep), T.StructField(into, made)])

    def squares(x: np.ndarray) -> pa.Array:
        far = model.from_mean(x)
        if float(np.abs(far).max(initial=0)) ** 2 * width > 2.0**62:
            far = far.astype(object)
        total = (far * far).sum(axis=1).tolist()
        return pa.array([t if t < 2**63 else None for t in total], pa.int64())

    def run(batches):
        for batch in batches:
            *kept, column = batch.columns
            found = _rows(column) if width else np.zeros((len(column), 0), np.int64)
            white = pa.array(list(model.whitened(found)), to_arrow_type(made["whitened"].dataType))
            fields = pa.StructArray.from_arrays([squares(found), white], made.names)
            yield pa.RecordBatch.from_arrays([*kept, fields], schema.names)

    ship_package(vectors.sparkSession)
    return sent.mapInArrow(run, schema)
