"""Near duplicates by the exact Jaccard similarity of word n-grams.

All n-grams stand in one global order, rare ones first, that is cut into
fragments.  Similar documents share one of their first few n-grams, which proposes
pairs.  A short sketch of both sets rules out most pairs that merely quote the same
passage.  The overlap of the others is counted in each fragment separately and summed, so
even very long documents meet in small pieces.

Texts with equal n-gram sets are one node from the start.  Every node is first
compared with two promising partners, one after the other; after that, only pairs that are not
connected yet need a comparison, so a large group of copies costs a few
comparisons per member, and no link between different groups is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.columns import set_aside
from starloom.llm.components import connected_components
from starloom.llm.storage import stored
from starloom.llm.words import NON_SPACE, SpanHash, TextBlock, mix, runs, shingle_hashes, text_blocks
from starloom.tables import table_path

SIZE, PERCENT = 5, 80
#: Counters for n-gram frequencies, and how many of them travel in one row.
COUNTER_BITS, CHUNK_BITS = 21, 15
FRAGMENTS = 4
#: Cells of a set's sketch, one bit each.
SKETCH_BITS = 512


def _shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = runs(block.data, block.offsets, NON_SPACE)
    return shingle_hashes(SpanHash(block.data)(words.starts, words.ends), words.bounds, size)


def count_cells(frame: DataFrame, cells: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each counter is named by ``cells``, over all rows of ``frame``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for found in cells(batches):
            total += np.bincount(found, minlength=len(total)).astype(np.uint32)
        for k, part in enumerate(total.reshape(-1, 1 << CHUNK_BITS)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([k], pa.int32()), "counts": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(counts.as_buffer(), dtype=np.uint32)
                totals[k] = totals[k] + part if k in totals else part.astype(np.uint64)
        for k, part in totals.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([k], pa.int32()), "counts": [part.tobytes()]})

    schema = "chunk int, counts binary"
    total = np.zeros((1 << (COUNTER_BITS - CHUNK_BITS), 1 << CHUNK_BITS), dtype=np.uint64)
    for row in frame.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        total[row.chunk] = np.frombuffer(row.counts, dtype=np.uint64)
    return total.ravel()


def count_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """How often n-grams occur in all documents, in counters that several n-grams share."""
    return count_cells(docs.select("text"), lambda batches: (
        (_shingles(block, size)[0] >> np.uint64(64 - COUNTER_BITS)).astype(np.int64) for block in text_blocks(batches)))


class GlobalOrder:
    """Places of n-grams in the global order and the pivots that cut it into fragments."""

    def __init__(self, counts: np.ndarray, size: int):
        self.size = size
        self.levels = np.minimum(np.log2(counts + 1.0) * 8, 255).astype(np.uint8)
        share = np.concatenate([[0], np.cumsum(np.bincount(self.levels, counts, 256))])
        goals = share[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS
        level = np.clip(np.searchsorted(share, goals, "right") - 1, 0, 255)
        within = (goals - share[level]) / np.maximum(share[level + 1] - share[level], 1)
        self.pivots = (level.astype(np.uint64) << np.uint64(56)) + (within * 2.0**55).astype(np.uint64) * np.uint64(2)

    def sets(self, block: TextBlock) -> Iterator[np.ndarray]:
        """Each document's distinct n-grams, as sorted places in the order."""
        hashes, bounds = _shingles(block, self.size)
        level = self.levels[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
        places = level.astype(np.uint64) << np.uint64(56) | mix(hashes) >> np.uint64(8)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(places[a:b])


def _key(places: np.ndarray) -> bytes | None:
    """A 128-bit fingerprint of a set; NULL for the empty one."""
    if not len(places):
        return None
    return b"".join(int(mix(places + np.uint64(salt)).sum(dtype=np.uint64)).to_bytes(8, "big") for salt in (1, 2))


def _sketch(places: np.ndarray) -> np.ndarray:
    """For each cell, whether an odd number of the set's n-grams fall into it."""
    cells = np.bincount((places % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((cells & 1).astype(bool)).view(np.int64)


def _needed(n: np.ndarray | int, percent: int):
    """The least overlap that a set of ``n`` needs with any similar set."""
    return -(-percent * n // 100)


def _describe(order, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = list(order.value.sets(block))
            first = [s[:len(s) - _needed(len(s), percent) + 1] if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id"), pa.array([_key(s) for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in first], _PLACES),
                pa.array([_sketch(s) for s in sets], _PLACES),
            ], names=["doc_id", "set_key", "n_shingles", "first_places", "sketch"])

    return describe


def _cut(order, wanted):
    """Sets of the wanted documents, a row for each fragment; a few others may slip in."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(wanted.value[batch.column("cell").to_numpy()])) for batch in batches)
        for block in text_blocks(chosen):
            keys, fragments, places = [], [], []
            for found in order.value.sets(block):
                key = _key(found)
                for k, part in enumerate(np.split(found, np.searchsorted(found, order.value.pivots))):
                    if len(part):
                        keys.append(key)
                        fragments.append(k)
                        places.append(part.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(fragments, pa.int32()),
                                              pa.array(places, _PLACES)], names=["set_key", "fragment", "places"])

    return cut


_PLACES = pa.list_(pa.int64())


def _may_match(count: Column, percent: int) -> Column:
    """Whether sets a and b can be similar if they share up to ``count`` of their first n-grams.

    Beyond the first n-grams of the set whose list ends earlier, that set has one
    n-gram less than it needs at least; so the lists must already share the rest.
    """
    needed = F.ceil(F.greatest("n_a", "n_b") * percent / 100)
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (count > overlap - needed)


def _sketches_allow(percent: int) -> Column:
    """Whether sets a and b can be similar by their sketches.

    A cell that differs holds at least one n-gram that only one of the sets has, and similar sets have few of those.
    """
    differing = F.zip_with("sketch_a", "sketch_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    apart = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components, a not larger than b, that can still be similar.

    Similar sets must share a number of their first n-grams, which depends on both sizes.  So at the first
    one that they share, counted from the one in the fewest sets, each list must still hold as many.  In
    passages that many texts quote, this leaves few pairs.  How far into b that n-gram may
    stand depends on the size of a, so b is listed once per class of sizes that it can meet there.
    """
    most = 1 + 100 / percent
    step = math.log1p((100 - percent) / 300)

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n.cast("double")) / step)

    one = rows.select("place", size_class(F.col("n")).alias("sizes"),
                      *(F.col(c).alias(f"{c}_a") for c in ("node", "n", "left", "component")))
    low = F.greatest(F.lit(1), F.floor(F.col("n") * percent / 100))
    high = F.least("n", F.ceil((F.ceil(F.col("n") * percent / 100) + F.col("left")) * most) - F.col("n"))
    two = rows.where(high >= low).select(
        "place", F.explode(F.sequence(size_class(low), size_class(high))).alias("sizes"),
        *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "left", "component")))
    return (one.join(two, ["place", "sizes"])
            .where((F.struct("n_a", "node_a") < F.struct("n_b", "node_b")) & (F.col("component_a") != F.col("component_b"))
                   & _may_match(F.least("left_a", "left_b"), percent))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def _linked(pairs: DataFrame, described: DataFrame, docs: DataFrame, order, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough, by overlaps counted per fragment.

    Only documents of pairs that their sketches allow are cut; a table of counters tells each task which.
    Their fragments are shuffled once and joined to both sides of the pairs by the same key.
    """
    pairs = stored(pairs, "proposed-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    ends = stored(described.select("row", "doc_id", "set_key", "n_shingles", "sketch").join(ends, "row"), "proposed-sets")
    for side in "ab":
        pairs = pairs.join(ends.toDF(side, f"doc_{side}", f"key_{side}", f"n_{side}", f"sketch_{side}"), side)
    pairs = stored(pairs.where(_sketches_allow(percent)).drop("sketch_a", "sketch_b"), "shingle-pairs")
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - COUNTER_BITS).alias("cell")
    wanted = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).select(cell)
    cells = count_cells(wanted, lambda batches: (b.column("cell").to_numpy() for b in batches))
    parts = docs.select(cell, "text").mapInArrow(_cut(order, docs.sparkSession.sparkContext.broadcast(cells > 0)),
                                                 "set_key binary, fragment int, places array<bigint>")
    pairs = pairs.drop("doc_a", "doc_b")
    pairs = pairs.select("*", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))).alias("k"))
    one, two = parts.alias("one"), parts.alias("two")
    overlaps = (pairs.join(one, (F.col("key_a") == F.col("one.set_key")) & (F.col("k") == F.col("one.fragment")))
                .select(*pairs.columns, F.col("one.places").alias("places_a"))
                .join(two, (F.col("key_b") == F.col("two.set_key")) & (F.col("k") == F.col("two.fragment")))
                .select("a", "b", "n_a", "n_b", "k", F.size(F.array_intersect("places_a", "two.places")).alias("part")))
    # Repeated rows of a document repeat its fragments; each counts once.
    once = overlaps.groupBy("a", "b", "n_a", "n_b", "k").agg(F.max("part").alias("part"))
    total = once.groupBy("a", "b", "n_a", "n_b").agg(F.sum("part").alias("shared"))
    return total.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def near_duplicate_classes(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """The class of near duplicates that each document belongs to.

    Words lie between ASCII white space; A-Z count as lower case.  A document's set
    holds its distinct ``size``-word shingles, or all its words if it has fewer.  Two
    documents are linked when their sets' intersection is at least ``percent``
    hundredths of the union.  Returns one row per row of ``docs`` with ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    A NULL or blank text has an empty set and is linked with nothing.  Exact copies are
    linked.  A NULL doc_id is never the smallest unless its whole class has none.
    """
    spark = docs.sparkSession
    global_order = spark.sparkContext.broadcast(GlobalOrder(count_shingles(docs, size), size))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = stored(docs.select("doc_id", "text").mapInArrow(
        _describe(global_order, percent),
        f"doc_id {id_type}, set_key binary, n_shingles bigint, first_places array<bigint>, sketch array<bigint>",
    ).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    # A set is known by the number of one of its rows: numbers are short, and stay the same once they are written.
    nodes = stored(described.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.min("row").alias("node")), "shingle-nodes")

    postings = described.join(nodes.select(F.col("node").alias("row")), "row", "left_semi").select(
        F.col("row").alias("node"), F.col("n_shingles").alias("n"), F.explode("first_places").alias("place"))
    at_place = Window.partitionBy("place")
    shared = postings.withColumn("sets", F.count("*").over(at_place)).where("sets > 1")
    # A text that others were copied from has few n-grams of its own; of those, take the whole one.
    # ``left`` counts a set's first n-grams from this one on, those in few sets first.
    shared = stored(shared.selectExpr("node", "n", "place", f"""struct(
        n - ceil(n * {percent} / 100) + 1 - count(*) over (partition by node) as alone, -n as short) as own""",
        "row_number() over (partition by node order by sets desc, place) as left"), "shared-shingles")

    links, rows = None, shared.withColumn("component", F.col("node"))
    for order in (F.col("own"), F.xxhash64("node")):
        hub = F.min(F.struct("rank", "node", "n", "component")).over(at_place)
        pairs = (rows.select("place", "node", "n", "component", order.alias("rank"))
                 .withColumn("hub", hub).where(F.col("component") != F.col("hub.component"))
                 .groupBy("node", F.col("hub.node").alias("hub"), F.col("n").alias("n_a"), F.col("hub.n").alias("n_b"))
                 .count().where(_may_match(F.col("count"), percent))
                 .groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("count", "hub")).alias("b")))
        found = stored(_linked(pairs, described, docs, global_order, percent), "shingle-links")
        links = found if links is None else links.unionByName(found)
        rows = shared.join(connected_components(links), "node", "left").withColumn(
            "component", F.coalesce("component", "node"))

    rest = (rows.select("place", "node", "n", "left", "component")
            .withColumn("low", F.min("component").over(at_place)).withColumn("high", F.max("component").over(at_place))
            .where("low < high").drop("low", "high"))
    links = links.unionByName(_linked(_open_pairs(stored(rest, "open-shingles"), percent), described, docs, global_order, percent))

    classes = nodes.select("set_key", "node", "doc_id").join(connected_components(links), "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    first = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return described.select("doc_id", "set_key", "n_shingles").join(
        classes.join(first, "component").select("set_key", "component_id"), "set_key", "left",
    ).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Keep exactly one row of each class: one with the smallest id, or with none if the whole class has none.

    Rows get stored numbers of their own, so ids may repeat or be NULL.  Rows with a
    NULL or blank text all stay.
    """
    packed, restore = set_aside(docs)
    rows = stored(packed.withColumn("_number", F.monotonically_increasing_id()), "numbered-documents")
    own = F.struct(F.col("_rest.doc_id").isNull().alias("missing"), F.col("_rest.doc_id").alias("id"),
                   F.col("_number").alias("number"))
    extra = near_duplicate_classes(rows.select(own.alias("doc_id"), "text"), size, percent).where(
        "doc_id.number <> component_id.number").select(F.col("doc_id.number").alias("_number"))
    return restore(rows.join(extra, "_number", "left_anti"))


def jaccard_query(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return near_duplicate_classes(docs, size=3, percent=90)
