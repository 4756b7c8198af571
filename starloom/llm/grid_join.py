"""Near duplicates among embeddings by an epsilon grid order join.

Unit vectors whose cosine reaches a threshold lie within a fixed distance, epsilon.
Vectors are sorted by their grid cells of that width on leading principal axes and
cut into short sequences.  Two sequences are joined by halving them again and again;
whenever the boxes around two parts are further apart than epsilon, no pair in them
can qualify and both are skipped.  What remains is compared by matrix products in
double precision.  Only counts and a spanning forest of the links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import stored
from starloom.tables import table_path

COSINE = 0.93
AXES = 6
#: Vectors in a stored sequence, and in the parts that are compared directly.
SEQUENCE, PART = 512, 128
#: Vectors that the principal axes are taken from.  The axes decide how much can be skipped, never the result.
AXES_SAMPLE = 4096


def _rows(column: pa.Array) -> np.ndarray:
    """Unit vectors from a column of equally long lists."""
    matrix = np.array(column.to_pylist(), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes for each vector length in a bounded sample."""
    sample = vectors.select("size", "vector").orderBy(F.xxhash64("node"), "node").limit(AXES_SAMPLE).toArrow()
    axes = {}
    for size in set(sample["size"].to_pylist()):
        found = _rows(sample.filter(pa.compute.equal(sample["size"], size))["vector"].combine_chunks())
        axes[size] = np.linalg.eigh(found.T @ found - len(found) * np.outer(found.mean(0), found.mean(0)))[1][:, ::-1][:, :AXES]
    return axes


def _axes(axes: dict[int, np.ndarray], size: int) -> np.ndarray:
    return axes[size] if size in axes else np.eye(size)[:, :AXES]


def _runs(batch: pa.RecordBatch, *names: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows that agree in the named columns."""
    keys = list(zip(*(batch.column(n).to_pylist() for n in names), strict=True))
    start = 0
    for end in range(1, len(keys) + 1):
        if end == len(keys) or keys[end] != keys[start]:
            yield batch.slice(start, end - start)
            start = end


def _cells(axes, epsilon: float):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch, "size"):
                size = part.column("size")[0].as_py()
                cell = np.floor(_rows(part.column("vector")) @ _axes(axes.value, size) / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cell), pa.list_(pa.int32()))],
                                                 names=[*part.schema.names, "cell"])

    return cells


def _sequences(axes):
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(batch, "label", "size"):
                for start in range(0, run.num_rows, SEQUENCE):
                    part = run.slice(start, SEQUENCE)
                    size = part.column("size")[0].as_py()
                    found = _rows(part.column("vector"))
                    near = found @ _axes(axes.value, size)
                    yield pa.RecordBatch.from_pydict({
                        "label": part.column("label").slice(0, 1), "size": part.column("size").slice(0, 1),
                        "low": pa.array([near.min(0)], pa.list_(pa.float64())),
                        "high": pa.array([near.max(0)], pa.list_(pa.float64())),
                        "nodes": pa.array([part.column("node").to_numpy()], pa.list_(pa.int64())),
                        "copies": pa.array([part.column("copies").to_numpy()], pa.list_(pa.int64())),
                        "vectors": pa.array([found.tobytes()], pa.binary())})

    return sequences


class _Side:
    """One sequence of a pair, with its place on the principal axes."""

    def __init__(self, row: dict, side: str, axes: dict[int, np.ndarray]):
        self.nodes, self.copies = np.array(row[f"nodes_{side}"]), np.array(row[f"copies_{side}"])
        self.vectors = np.frombuffer(row[f"vectors_{side}"]).reshape(len(self.nodes), row["size"])
        self.near = self.vectors @ _axes(axes, row["size"])


def _parts(a: _Side, b: _Side, i: slice, j: slice, reach: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of short parts that may hold neighbours, found by halving."""
    gap = np.maximum(a.near[i].min(0) - b.near[j].max(0), b.near[j].min(0) - a.near[i].max(0))
    if (np.maximum(gap, 0) ** 2).sum() > reach:
        return
    size, other = i.stop - i.start, j.stop - j.start
    if max(size, other) <= PART:
        yield i, j
    elif a is b and i == j:
        middle = (i.start + i.stop) // 2
        first, second = slice(i.start, middle), slice(middle, i.stop)
        yield from _parts(a, a, first, first, reach)
        yield from _parts(a, a, first, second, reach)
        yield from _parts(a, a, second, second, reach)
    elif size >= other:
        middle = (i.start + i.stop) // 2
        yield from _parts(a, b, slice(i.start, middle), j, reach)
        yield from _parts(a, b, slice(middle, i.stop), j, reach)
    else:
        middle = (j.start + j.stop) // 2
        yield from _parts(a, b, i, slice(j.start, middle), reach)
        yield from _parts(a, b, i, slice(middle, j.stop), reach)


def _forest(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each linked node with one node of its group: enough links to connect what ``near`` connects."""
    none = len(right)
    group = np.where(near.any(0), np.arange(none), none)
    while True:
        rows = np.where(near, group, none).min(1)
        columns = np.minimum(group, np.where(near, rows[:, None], none).min(0))
        if (columns == group).all():
            break
        group = columns
    yield left[rows < none], right[rows[rows < none]]
    yield right[group < none], right[group[group < none]]


def _compare(axes, cosine: float, reach: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                a = _Side(row, "a", axes.value)
                b = a if row["a"] == row["b"] else _Side(row, "b", axes.value)
                n_a, n_b = np.zeros(len(a.nodes), np.int64), np.zeros(len(b.nodes), np.int64)
                links = []
                for i, j in _parts(a, b, slice(0, len(n_a)), slice(0, len(n_b)), reach):
                    near = a.vectors[i] @ b.vectors[j].T >= cosine
                    same = a is b and i == j
                    if same:
                        np.fill_diagonal(near, False)
                    n_a[i] += near @ b.copies[j]
                    if not same:
                        n_b[j] += a.copies[i] @ near
                    if near.any():
                        links += _forest(near, a.nodes[i], b.nodes[j])
                count, node = np.concatenate([n_a, n_b]), np.concatenate([a.nodes, b.nodes])
                one = np.concatenate([node[count > 0], *(x for x, _ in links)])
                two = np.concatenate([node[count > 0], *(y for _, y in links)])
                number = np.zeros(len(one), np.int64)
                number[:(count > 0).sum()] = count[count > 0]
                yield pa.RecordBatch.from_pydict({"a": pa.array(one, pa.int64()), "b": pa.array(two, pa.int64()),
                                                  "n": pa.array(number, pa.int64())})

    return compare


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``label`` and ``embedding``; returns for every row ``vec_id``,
    ``n_links``, the number of other vectors it is linked with, and ``component_id``, the
    smallest vec_id reachable by links.  Equal vectors are joined as one and counted as
    many.  A row whose label or vector is NULL, or whose vector is empty, all zeros or
    holds a NULL or a number that is not finite, has no links; neither have vectors of
    different lengths with each other.
    """
    spark = vectors.sparkSession
    epsilon = float(np.sqrt(2 - 2 * cosine))
    reach = epsilon * epsilon + 1e-9
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    nodes = stored(rows.where(usable).groupBy("label", "vector")
                   .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                   .withColumns({"node": F.monotonically_increasing_id(), "size": F.size("vector")}), "grid-vectors")
    axes = spark.sparkContext.broadcast(principal_axes(nodes))
    label = nodes.schema["label"].dataType.simpleString()
    kind = nodes.schema["vector"].dataType.simpleString()
    placed = nodes.select("label", "size", "node", "copies", "vector").mapInArrow(
        _cells(axes, epsilon), f"label {label}, size int, node bigint, copies bigint, vector {kind}, cell array<int>")
    order = ["label", "size", "cell", "node"]
    sequences = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _sequences(axes), f"label {label}, size int, low array<double>, high array<double>, "
                          "nodes array<bigint>, copies array<bigint>, vectors binary",
    ).withColumn("id", F.monotonically_increasing_id()), "grid-sequences")

    first, last = (F.floor(F.element_at(c, 1) / epsilon) for c in ("low", "high"))
    boxes = sequences.select("id", "label", "size", "low", "high", first.alias("first"), last.alias("last"))
    a = boxes.select("label", "size", *(F.col(c).alias(f"{c}_a") for c in ("id", "low", "high", "first")),
                     F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("cell"))
    b = boxes.select("label", "size", *(F.col(c).alias(f"{c}_b") for c in ("id", "low", "high", "first")),
                     F.explode(F.sequence("first", "last")).alias("cell"))
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    pairs = a.join(b, ["label", "size", "cell"]).where(
        (F.col("id_a") <= F.col("id_b")) & (F.col("cell") == F.greatest(F.col("first_a") - 1, "first_b"))
        & (F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x) <= reach)).select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    left, right = (sequences.select(F.col("id").alias(side), *(["size"] if side == "a" else []), *(
        F.col(c).alias(f"{c}_{side}") for c in ("nodes", "copies", "vectors"))) for side in "ab")
    found = stored(pairs.join(left, "a").join(right, "b").mapInArrow(
        _compare(axes, cosine, reach), "a bigint, b bigint, n bigint"), "grid-links")

    counts = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    known = nodes.join(connected_components(found.select("a", "b")), "node", "left").join(counts, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = known.join(smallest, "component").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def similar_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings; the smallest vec_id of each component is kept."""
    found = similar_vectors(spark.read.parquet(table_path(root, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
