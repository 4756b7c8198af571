"""Principal components of embeddings, scaled to unit variance.

The covariance is summed up over all partitions in whole numbers, so it is exact and does
not depend on how rows are spread.  Its eigenvectors are first found in single precision and
then corrected by Ogita-Aishima iterations, a few matrix products in extended precision each,
which double the correct digits every time.  Where eigenvalues lie too close together for
that, the few vectors concerned are turned by solving their own small problem first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.storage import stored
from starloom.tables import table_path

COMPONENTS = 16
#: Entries become whole numbers: so many steps to one, plus an offset that keeps them positive.
STEPS, OFFSET = 64, 1_000_000
ITERATIONS = 12
_WIDE = np.longdouble
_FOUND = "n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix, from rough ``vectors``."""
    matrix, vectors = matrix.astype(_WIDE), vectors.astype(_WIDE)
    size, error = len(matrix), np.inf
    for _ in range(ITERATIONS):
        lack = np.eye(size, dtype=_WIDE) - vectors.T @ vectors
        inner = vectors.T @ matrix @ vectors
        values = np.diag(inner) / (1 - np.diag(lack))
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        lack, inner = lack[np.ix_(order, order)], inner[np.ix_(order, order)]
        off = inner - np.diag(values)
        unsure = 2 * (np.linalg.norm(off.astype(float)) + np.abs(values).max(initial=0) * np.linalg.norm(lack.astype(float)))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unsure
        change = np.where(apart, (inner + lack * values[None, :]) / np.where(apart, gap, 1), lack / 2)
        last, error = error, float(np.abs(change).max(initial=0))
        vectors = vectors + vectors @ change
        groups = np.split(np.arange(size), 1 + np.flatnonzero(values[:-1] - values[1:] > unsure)) if size else []
        for group in groups:
            if len(group) > 1:
                vectors[:, group] = _solve_group(matrix, vectors[:, group])
        if error < 1e-17 or (error < 1e-12 and error >= last / 2):
            break
    vectors += vectors @ (np.eye(size, dtype=_WIDE) - vectors.T @ vectors) / 2
    return values, vectors / np.sqrt((vectors * vectors).sum(axis=0))


def _solve_group(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Turn vectors of nearly equal eigenvalues within their own space towards the single eigenvectors."""
    lack = np.eye(vectors.shape[1], dtype=_WIDE) - vectors.T @ vectors
    vectors = vectors + vectors @ lack / 2
    inner = vectors.T @ matrix @ vectors
    # Without what the eigenvalues have in common, their differences keep all digits.
    inner -= np.eye(len(inner), dtype=_WIDE) * np.trace(inner) / len(inner)
    scale = np.abs(inner).max()
    if not scale:
        return vectors
    return vectors @ np.linalg.eigh((inner / scale).astype(float))[1][:, ::-1].astype(_WIDE)


class Whitening(NamedTuple):
    """The leading components of vectors of one length."""

    count: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def _centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``rows`` without the whole part of the mean, and what that leaves of the sums."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        return rows - whole, np.array([s % self.count for s in self.sums], np.int64)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates of variance 1 along each component."""
        near, rest = self._centred(rows)
        return (near - rest / self.count) @ self.axes / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each row the sum of ``(count * x - sum)^2`` over all dimensions, exactly."""
        near, rest = self._centred(rows)
        gap = near * self.count - rest
        if gap.size and int(np.abs(gap).max()) ** 2 * gap.shape[1] >= 2**63:
            gap = gap.astype(object)
        return (gap * gap).sum(axis=1).tolist()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = pc.list_value_length(batch.column("x"))
        for length in pc.unique(lengths).to_pylist():
            yield length, batch.filter(pc.equal(lengths, length))


def _summed(rows: DataFrame, parts: Callable[[int, np.ndarray], np.ndarray], kind: type) -> dict[int, tuple[int, np.ndarray]]:
    """For vectors ``x`` of each length, their number and the sum of ``parts`` over blocks of them.

    Each task adds up its own rows; the tasks' sums are added in one more step.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for length, batch in _by_length(batches):
            total = totals.setdefault(length, [0, 0])
            total[0] += batch.num_rows
            total[1] = total[1] + parts(length, _matrix(batch.column("x")))
        yield from _packed(totals)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = totals.setdefault(row["length"], [0, 0])
            total[0] += row["count"]
            total[1] = total[1] + np.frombuffer(row["total"], kind)
        yield from _packed(totals)

    def _packed(totals: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for length, (count, total) in totals.items():
            yield pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()), "count": [count],
                                              "total": pa.array([np.asarray(total, kind).tobytes()], pa.binary())})

    schema = "length int, count bigint, total binary"
    found = rows.mapInArrow(add, schema).repartition("length").mapInArrow(merge, schema).collect()
    return {row["length"]: (row["count"], np.frombuffer(row["total"], kind)) for row in found}


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows of ``vectors`` as one struct ``row``, with ``x``, their vector's entries as whole numbers.

    Rows without a vector of finite entries are left out.
    """
    entries = vectors.select(F.struct(*vectors.columns).alias("row"), F.col(column).cast("array<double>").alias("entries"))
    finite = entries.where((F.size("entries") > 0) & ~F.exists(
        "entries", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    return finite.select("row", F.transform("entries", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Up to ``components`` leading components of the vectors ``x``, for each length of vector.

    Only sums leave the tasks: one square matrix for each.  Directions in which the vectors do not differ,
    up to rounding, have no component.
    """
    sums = {length: (count, total.tolist()) for length, (count, total) in
            _summed(distinct, lambda _, rows: rows.sum(axis=0), np.int64).items()}
    centres = {length: np.array([s // count for s in total], np.int64) for length, (count, total) in sums.items()}

    def products(length: int, rows: np.ndarray) -> np.ndarray:
        near = rows - centres[length]
        return np.concatenate([near.sum(axis=0)[None, :], near.T @ near]).ravel()

    fitted = {}
    for length, (count, total) in _summed(distinct, products, np.int64).items():
        first, *squares = total.reshape(-1, length).astype(object)
        # Whole numbers near the mean were multiplied; what the mean itself is off by is taken out exactly.
        covariance = ((np.array(squares) * count - np.outer(first, first)) / _WIDE(count) / _WIDE(count)).astype(_WIDE)
        values, axes = refine_eigenvectors(covariance, np.linalg.eigh(covariance.astype(np.float32))[1])
        kept = np.flatnonzero(values > max(values[0], 0) * length * 1e-15)[:components]
        fitted[length] = Whitening(count, sums[length][1], axes[:, kept].astype(float), values[kept].astype(float),
                                   (values[kept] / np.trace(covariance)).astype(float))
    return fitted


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Add the whitened coordinates of every vector to its row.

    The components are fitted on each distinct vector once, so copies have no weight.  Adds

    * ``n``, the number of distinct vectors,
    * ``deviation``, the exact squared distance of ``n`` times the vector from the sum of all,
    * ``whitened``, an array with one coordinate for each component,
    * ``explained``, each component's share of the whole variance,
    * ``identity_error``, how far the covariance of the whitened vectors, measured over all
      distinct ones, is from the identity.

    Columns of these names are replaced.

    Rows whose vector is NULL, empty or holds NULLs or entries that are not finite are left out.
    Vectors of different lengths are whitened apart from each other.  If all vectors are equal there are
    no components, and the arrays are empty.
    """
    rows = whole_vectors(vectors, column)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    models = fit_whitening(distinct, components)

    def products(length: int, block: np.ndarray) -> np.ndarray:
        found = models[length].project(block)
        return (found.T @ found).ravel()

    # Projected vectors are centred already, so their products are their covariance.
    errors = {}
    for length, (count, total) in _summed(distinct, products, np.float64).items():
        size = len(models[length].values)
        errors[length] = float(np.abs(total.reshape(size, size) / count - np.eye(size)).max(initial=0))
    shared = vectors.sparkSession.sparkContext.broadcast((models, errors))
    found = T.StructType.fromDDL(_FOUND)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, errors = shared.value
        for length, batch in _by_length(batches):
            model, block = models[length], _matrix(batch.column("x"))
            size = len(block)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array([model.count] * size, pa.int64()),
                pa.array(model.deviations(block), pa.decimal128(38, 0)), pa.array(list(model.project(block)), pa.list_(pa.float64())),
                pa.array([model.explained] * size, pa.list_(pa.float64())), pa.array([errors[length]] * size, pa.float64()),
            ], names=["row", *found.names])

    added = rows.mapInArrow(project, T.StructType([rows.schema["row"], *found]))
    return added.select(*(F.col("row").getField(c).alias(c) for c in vectors.columns if c not in found.names), *found.names)


def whitened_components_query(spark: SparkSession, root: str) -> DataFrame:
    """The leading coordinates of every stored embedding, one row for each component."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    found = whiten(vectors).select("*", F.posexplode(F.arrays_zip("whitened", F.col("explained").alias("share"))).alias("at", "part"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("bigint").alias("deviation"),
                        F.col("part.whitened").alias("whitened"), F.col("part.share").alias("explained"), "identity_error")
