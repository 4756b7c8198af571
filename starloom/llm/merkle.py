"""A manifest that fixes a dataset's contents by one digest, as a tree of hashes.

Every document is a leaf.  The leaves of one language stand by doc_id; each run of
``FAN`` neighbours is hashed into their parent until one digest is left, and the
languages' digests are hashed in the same way into the root.  Later, a single document
can be checked against the root with the digests of its siblings alone.

The tree is stored in blocks: aligned subtrees of ``CLIMBS`` levels, whose roots are the
leaves of the next tier of blocks.  Within a block, nodes stand in van Emde Boas order: the
upper half of the levels first, then each subtree below it, each split at half height again.
A walk from a leaf to the root of its block therefore stays within few stretches of memory,
and a node's place follows from its level and number alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

FAN = 8
#: Levels that one block climbs; it holds up to ``FAN ** CLIMBS`` leaves.
CLIMBS = 4
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: each field as its UTF-8 length, a colon and its value, or ``-`` if NULL."""
    values = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def tree_size(levels: int) -> int:
    """Nodes in a full tree of so many levels."""
    return (FAN ** levels - 1) // (FAN - 1)


def address(levels: int, depth: int, index):
    """Where the nodes numbered ``index`` at ``depth`` stand in a stored tree of ``levels`` levels."""
    if levels == 1:
        return index
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    below = FAN ** (depth - top)
    return tree_size(top) + index // below * tree_size(levels - top) + address(levels - top, depth - top, index % below)


def climbs_for(leaves: int) -> int:
    """Levels that a block climbs in a tier of so many nodes: all that are left, or ``CLIMBS``."""
    climbs = 0
    while climbs < CLIMBS and FAN ** climbs < leaves:
        climbs += 1
    return climbs


class Block:
    """One aligned subtree; ``count`` of its lowest nodes exist."""

    def __init__(self, climbs: int, count: int, nodes: np.ndarray):
        self.climbs, self.count, self.nodes = climbs, count, nodes

    @classmethod
    def build(cls, climbs: int, leaves: list[str]) -> Block:
        nodes = np.zeros((tree_size(climbs + 1), DIGEST), np.uint8)
        level = leaves
        for depth in range(climbs, -1, -1):
            at = address(climbs + 1, depth, np.arange(len(level)))
            nodes[at] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST)
            if depth:
                level = [sha256("".join(level[k:k + FAN]).encode()).hexdigest() for k in range(0, len(level), FAN)]
        return cls(climbs, len(leaves), nodes)

    def root(self) -> str:
        return self.nodes[0].tobytes().hex()

    def siblings(self, index: int) -> Iterator[tuple[str, str]]:
        """For each level from leaf ``index`` upwards, its siblings' digests before and after it, joined."""
        count = self.count
        for depth in range(self.climbs, 0, -1):
            first = index - index % FAN
            run = self.nodes[address(self.climbs + 1, depth, np.arange(first, min(first + FAN, count)))].tobytes().hex()
            at = (index - first) * 2 * DIGEST
            yield run[:at], run[at + 2 * DIGEST:]
            index, count = index // FAN, -(-count // FAN)


def fold(leaf: str, siblings: list[tuple[str, str]]) -> str:
    """The root that a leaf leads to."""
    for before, after in siblings:
        leaf = sha256((before + leaf + after).encode()).hexdigest()
    return leaf


class Manifest(NamedTuple):
    """Stored leaves with the tiers of blocks above them, the same for the languages' digests, and the root."""

    leaves: DataFrame
    tiers: list[DataFrame]
    languages: DataFrame
    upper: list[DataFrame]
    root: str | None


def _number(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, counted from 0 within each ``tree`` in the given order.

    Rows are sorted in ranges over the whole table, so that a large tree is spread over many
    tasks; only the number of each tree's rows in each range is summed up in one place.
    """
    ordered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("row", 33).alias("part")
    ranges = ordered.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("count"))
    ranges = ranges.selectExpr("tree as _tree", "part as _part", "first", """
        coalesce(sum(count) over (partition by tree order by part rows between unbounded preceding and 1 preceding), 0)
        as before""")
    found = ordered.join(ranges, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
    return found.select(*rows.columns, (F.col("row") - F.col("first") + F.col("before")).alias("position"))


def _leaves(docs: DataFrame) -> DataFrame:
    """Each document's leaf and position; ``copy`` tells documents of equal language and id apart."""
    hashed = stored(docs.select(F.col("lang").alias("tree"), "doc_id", leaf_digest().alias("leaf")), "manifest-leaves")
    placed = stored(_number(hashed, "doc_id", "leaf"), "manifest-leaves")
    repeated = placed.groupBy(F.col("tree").alias("_tree"), F.col("doc_id").alias("_id")).agg(
        F.min("position").alias("first"), F.count("*").alias("count")).where("count > 1")
    return placed.join(repeated, F.col("tree").eqNullSafe(F.col("_tree")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "tree", "doc_id", "leaf", "position", F.coalesce(F.col("position") - F.col("first"), F.lit(0)).alias("copy"))


def _build(key: tuple[pa.Scalar, ...], leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("position")
    block = Block.build(climbs_for(leaves["size"][0].as_py()), leaves["leaf"].to_pylist())
    return pa.table({"tree": leaves["tree"].slice(0, 1), "size": leaves["size"].slice(0, 1), "block": [key[1].as_py()],
                     "count": [block.count], "nodes": pa.array([block.nodes.tobytes()], pa.binary()), "root": [block.root()]})


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The stored blocks above ``nodes`` (tree, leaf, position), tier by tier, up to one root for each tree."""
    tree = nodes.schema["tree"].dataType.simpleString()
    sizes = nodes.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("size"))
    nodes = nodes.join(sizes, F.col("tree").eqNullSafe(F.col("_tree")))
    tiers = []
    while True:
        tier = stored(nodes.select("tree", "leaf", "position", "size").groupBy(
            "tree", F.floor(F.col("position") / FAN ** CLIMBS).alias("block")).applyInArrow(
            _build, f"tree {tree}, size bigint, block bigint, count bigint, nodes binary, root string"), "manifest-blocks")
        tiers.append(tier)
        if not tier.where("block > 0").limit(1).count():
            return tiers
        # Trees that have reached their root pass it on as a tier of one node.
        nodes = tier.select("tree", F.col("root").alias("leaf"), F.col("block").alias("position"),
                            F.ceil(F.col("size") / FAN ** CLIMBS).alias("size"))


def build_manifest(docs: DataFrame) -> Manifest:
    """Hash documents (doc_id, source, lang, n_chars, text) into a stored manifest.

    NULLs count as values of their own.  Documents that share language and id stand by
    their digest.  A table without rows has a manifest without a root.  Further columns
    are not part of a leaf.
    """
    leaves = stored(_leaves(docs), "manifest-leaves")
    tiers = _tiers(leaves)
    roots = tiers[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("leaf"))
    languages = stored(_number(roots, "lang"), "manifest-languages")
    upper = _tiers(languages)
    top = upper[-1].first()
    return Manifest(leaves, tiers, languages, upper, top and top.root)


_ABOVE = "array<struct<before: string, after: string>>"


def _open(row: dict) -> Block:
    return Block(climbs_for(row["size"]), row["count"], np.frombuffer(row["nodes"], np.uint8).reshape(-1, DIGEST))


def _pass_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf of a block, all siblings from there up to the root."""
    for batch in batches:
        for row in batch.to_pylist():
            block, above = _open(row), [(x["before"], x["after"]) for x in row["above"]]
            paths = [[{"before": b, "after": a} for b, a in [*block.siblings(k), *above]] for k in range(block.count)]
            first = row["block"] * FAN ** CLIMBS
            yield pa.RecordBatch.from_arrays([
                pa.array([row["tree"]] * block.count, batch.schema.field("tree").type),
                pa.array(range(first, first + block.count), pa.int64()),
                pa.array(paths, pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))),
            ], names=["_tree", "_block", "above"])


def _with_siblings(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with all siblings ``above`` them, given those above each tree's root."""
    tree = tiers[0].schema["tree"].dataType.simpleString()
    for tier in reversed(tiers):
        blocks = tier.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
        if tier is tiers[0]:
            return blocks.drop("_tree", "_block")
        above = blocks.drop("_tree", "_block", "root").mapInArrow(_pass_down, f"_tree {tree}, _block bigint, above {_ABOVE}")


def _check(key: tuple[pa.Scalar, ...], leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    row = blocks.to_pylist()[0]
    block, above = _open(row), [(x["before"], x["after"]) for x in row["above"]]
    proofs, folded = [], []
    for position, now in zip(leaves["position"].to_pylist(), leaves["now"].to_pylist(), strict=True):
        siblings = [*block.siblings(position % FAN ** CLIMBS), *above]
        proofs.append(sha256("".join(before + after for before, after in siblings).encode()).hexdigest())
        folded.append(now and fold(now, siblings))
    return pa.table({"lang": leaves["tree"], "doc_id": leaves["doc_id"], "leaf": leaves["leaf"],
                     "subroot": pa.array([row["subroot"]] * len(proofs), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check ``docs`` as they are now against a manifest: one row for each of its leaves.

    Returns ``lang``, ``doc_id``, the recorded ``leaf``, its language's ``subroot``, the
    ``root``, ``proof_sha256`` (digest of all siblings' digests from the leaf upwards),
    ``folded_root``, which the document leads to now, and ``verified``, whether that is the
    root.  A document is known by language and id.  One that is gone has a NULL
    ``folded_root`` and is not verified; one that the manifest lacks has no row.
    """
    top = docs.sparkSession.range(1).select(F.lit(0).alias("_tree"), F.col("id").alias("_block"), F.array().cast(_ABOVE).alias("above"))
    siblings = _with_siblings(manifest.upper, top).drop("root").mapInArrow(_pass_down, f"_tree int, _block bigint, above {_ABOVE}")
    subroots = manifest.languages.select(F.col("lang").alias("_tree"), "position", F.col("leaf").alias("subroot"))
    subroots = stored(subroots.join(siblings.select(F.col("_block").alias("position"), "above"), "position"), "manifest-languages")
    blocks = _with_siblings(manifest.tiers, subroots.select("_tree", F.lit(0).cast("bigint").alias("_block"), "above"))
    blocks = blocks.join(subroots.select("_tree", "subroot"), F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")

    now = _leaves(docs).select(*(F.col(c).alias(f"_{c}") for c in ("tree", "doc_id", "copy")), F.col("leaf").alias("now"))
    leaves = manifest.leaves.join(now, F.col("tree").eqNullSafe(F.col("_tree")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                                  & (F.col("copy") == F.col("_copy")), "left")
    leaves = leaves.select("tree", "doc_id", "leaf", "now", "position", F.floor(F.col("position") / FAN ** CLIMBS).alias("block"))
    types = {c: manifest.leaves.schema[c].dataType.simpleString() for c in ("tree", "doc_id")}
    checked = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _check, f"lang {types['tree']}, doc_id {types['doc_id']}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(manifest.root).cast("string")
    return checked.select("lang", "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                          F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
