"""Find benchmark passages in training documents with suffix arrays.

Documents are taken in shards of a few megabytes.  Each shard's word suffixes are
sorted, and every window of the benchmark items is looked up by binary search,
one word deeper at a time: the last range holds all verbatim copies of that window.
Each copy is then looked up among the sorted suffixes of the items, whose nearest
neighbours show how far the match goes on.
Nothing is shuffled; a benchmark too large for one broadcast is taken in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.columns import set_aside
from starloom.llm.storage import stored
from starloom.llm.words import ALNUM, SpanHash, mix, runs, text_blocks
from starloom.tables import table_path

WINDOW = 13
#: Text of benchmark items that is broadcast at once.
PART_BYTES = 8 << 20
#: Text of documents whose suffixes are sorted together.
SHARD_BYTES = 3 << 20


class Items(NamedTuple):
    """Benchmark words as ranks in ``vocabulary``, with a 0 after each item.

    Window ``u`` starts at ``starts[u]`` and has ``sizes[u]`` words; the items that
    hold it are ``holders[cuts[u]:cuts[u + 1]]``.  ``order`` sorts the suffixes of ``ranks``.
    """

    vocabulary: np.ndarray
    ranks: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    cuts: np.ndarray
    holders: np.ndarray
    ids: list


def _with_gaps(values: np.ndarray, bounds: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """``values`` with a 0 after each text and ``room`` at the end; where each text starts."""
    starts = bounds[:-1] + np.arange(len(bounds) - 1)
    spaced = np.zeros(len(values) + len(starts) + room, dtype=np.int64)
    spaced[np.arange(len(values)) + np.repeat(np.arange(len(starts)), np.diff(bounds))] = values
    return spaced, starts


def read_items(items: pa.Table, window: int) -> Items:
    """Split benchmark items into words and list their distinct windows."""
    batch = pa.record_batch([items["text"].combine_chunks()], names=["text"])
    block = next(text_blocks(iter([batch]), block_bytes=1 << 40))
    words = runs(block.data, block.offsets, ALNUM)
    hashes = SpanHash(block.data)(words.starts, words.ends)
    vocabulary, ranks = np.unique(hashes, return_inverse=True)
    vocabulary = vocabulary if len(vocabulary) else np.zeros(1, np.uint64)
    spaced, starts = _with_gaps(ranks + 1, words.bounds, window + 1)
    counts = np.diff(words.bounds)
    n = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), n)
    begin = starts[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
    size = np.minimum(counts, window)[item]
    content = spaced[begin[:, None] + np.arange(window)] * (np.arange(window) < size[:, None])
    _, first, which = np.unique(content, axis=0, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), item], axis=1), axis=0)
    return Items(vocabulary, spaced, suffix_array(spaced, int(counts.max(initial=0)) + 1), begin[first], size[first],
                 np.searchsorted(pairs[:, 0], np.arange(len(first) + 1)), pairs[:, 1], items["item_id"].to_pylist())


def suffix_array(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` words that follow them.

    Ranks of 1, 2, 4, ... words are paired into ranks of twice as many.
    """
    n, step = len(ranks), 1
    order, rank = np.argsort(ranks, kind="stable"), ranks
    room = n.bit_length()
    while step < depth:
        after = np.zeros(n, dtype=np.int64)
        after[:-step] = rank[step:] if step < n else 0
        width = int(rank.max()).bit_length()
        if 2 * width + room <= 63:  # sorting plain numbers is far faster than sorting positions
            key = np.sort((rank << width | after) << room | np.arange(n))
            order, key = key & (1 << room) - 1, key >> room
        else:
            key = rank << width | after
            order = np.argsort(key, kind="stable")
            key = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1:
            break
        step *= 2
    return order


def _bound(column: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First place in each range ``low:high`` of ``order`` whose word is not below the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = open_ & (column[order[np.minimum(middle, len(order) - 1)]] < wanted)
        low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


class Found(NamedTuple):
    """Windows found in a shard and their ranges in its suffix array."""

    window: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search(ranks: np.ndarray, order: np.ndarray, items: Items) -> Found:
    """Look up all windows at once, a word deeper each time."""
    n = len(ranks)
    padded = np.concatenate([ranks, np.zeros(int(items.sizes.max(initial=0)) + 1, dtype=np.int64)])
    alive = np.arange(len(items.starts))
    low, high = np.zeros(len(alive), np.int64), np.full(len(alive), n)
    found_low, found_high = np.zeros(len(alive), np.int64), np.zeros(len(alive), np.int64)
    depth = 0
    while len(alive):
        wanted = items.ranks[items.starts[alive] + depth]
        column = padded[depth:depth + n]
        low, high = _bound(column, order, low, high, wanted), _bound(column, order, low, high, wanted + 1)
        go = (low < high) & (wanted > 0)
        alive, low, high, depth = alive[go], low[go], high[go], depth + 1
        exact = items.sizes[alive] == depth
        found_low[alive[exact]], found_high[alive[exact]] = low[exact], high[exact]
        alive, low, high = alive[~exact], low[~exact], high[~exact]
    window = np.flatnonzero(found_low < found_high)
    return Found(window, found_low[window], found_high[window])


class Extender:
    """Finds how many words from any place of a shard on stand verbatim in some item."""

    def __init__(self, items: Items):
        self.items = items
        self.other = len(items.vocabulary) + 1
        self.values = mix(np.arange(1, self.other + 2, dtype=np.uint64))
        self.hashed = SpanHash(items.ranks, self.values)

    def __call__(self, ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Longest match from each place ``at``; words that no item has, and gaps, end it."""
        theirs, order = self.items.ranks, self.items.order
        longest = np.zeros(len(at), dtype=np.int64)
        if not len(at):
            return longest
        own = np.append(np.where(ranks > 0, ranks, self.other), self.other)
        hashed = SpanHash(own, self.values)
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            mine, item = at[open_], order[middle]
            same, most = np.zeros(len(open_), np.int64), np.minimum(len(own) - mine, len(theirs) - item) - 1
            while (same < most).any():
                half = (same + most + 1) >> 1
                equal = hashed(mine, mine + half) == self.hashed(item, item + half)
                same, most = np.where(equal, half, same), np.where(equal, most, half - 1)
            longest[open_] = np.maximum(longest[open_], same)
            below = theirs[item + same] < own[mine + same]
            low[open_[below]], high[open_[~below]] = middle[below] + 1, middle[~below]
        return longest


def _scan(items: Items, window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = items.value
        extend = Extender(held)
        for block in text_blocks(batches, block_bytes=SHARD_BYTES):
            docs = block.rows.num_rows
            words = runs(block.data, block.offsets, ALNUM)
            hashes = SpanHash(block.data)(words.starts, words.ends)
            place = np.searchsorted(held.vocabulary, hashes)
            known = held.vocabulary[np.minimum(place, len(held.vocabulary) - 1)] == hashes
            ranks, starts = _with_gaps(np.where(known, place + 1, 0), words.bounds, 1)
            order = suffix_array(ranks, window)
            found = search(ranks, order, held)
            copies = found.high - found.low
            which = np.repeat(np.arange(len(copies)), copies)
            at = order[np.repeat(found.low - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
            sizes = held.sizes[found.window][which]
            edge = np.bincount(at, minlength=len(ranks) + 1) - np.bincount(at + sizes, minlength=len(ranks) + 1)
            hit = np.concatenate([[0], np.cumsum(edge) > 0, [0]]).astype(np.int8)
            doc = np.searchsorted(starts, at, "right") - 1
            longest = np.zeros(docs, dtype=np.int64)
            np.maximum.at(longest, doc, sizes)
            full = np.unique(at[sizes == window])
            np.maximum.at(longest, np.searchsorted(starts, full, "right") - 1, extend(ranks, full))
            passages, named = [[] for _ in range(docs)], [set() for _ in range(docs)]
            begins, ends = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
            for i, a, b in zip(np.searchsorted(starts, begins, "right") - 1, begins, ends, strict=True):
                passages[i].append({"start": int(a - starts[i]), "end": int(b - starts[i])})
            for i, u in np.unique(np.stack([doc, found.window[which]], axis=1), axis=0):
                named[i].update(held.ids[k] for k in held.holders[held.cuts[u]:held.cuts[u + 1]])
            rows = block.rows
            old = {c: rows.column(c).to_pylist() for c in ("passages", "items", "longest_match")}
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in rows.schema.names if c not in _ADDED),
                 pa.array(np.diff(words.bounds), pa.int64()),
                 pa.array([_joined(a, b) for a, b in zip(old["passages"], passages, strict=True)], _PASSAGES),
                 pa.array([sorted({*a, *(x for x in b if x is not None)}) for a, b in
                           zip(old["items"], named, strict=True)], rows.schema.field("items").type),
                 pa.array(np.maximum(old["longest_match"], longest), pa.int64())],
                names=[*(c for c in rows.schema.names if c not in _ADDED), *_ADDED])

    return scan


_ADDED = ("n_words", "passages", "items", "longest_match")
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _joined(old: list[dict], new: list[dict]) -> list[dict]:
    """Passages of two scans, with those that overlap or touch made one."""
    out: list[dict] = []
    for span in sorted([*old, *new], key=lambda x: x["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every document what it shares with benchmark items.

    New columns, replacing any of these names: ``n_words``; ``passages``, the word
    positions covered by verbatim copies of ``window`` consecutive item words (all
    words of a shorter item); ``items``, the ids of items with such a copy;
    ``longest_match``, the words of the longest verbatim match that holds such a copy.
    Items without words and NULL texts match nothing; NULL item ids are not listed.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType
    out = docs.drop(*_ADDED).select(
        "*", F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("passages"),
        F.array().cast(T.ArrayType(item_type)).alias("items"), F.lit(0).cast("bigint").alias("longest_match"))
    items = benchmark.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // PART_BYTES
    for part in range(parts):
        chosen = items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
        table = chosen.toArrow()
        held = read_items(table if len(table) else pa.table({"item_id": [None], "text": [""]}), window)
        out = out.mapInArrow(_scan(spark.sparkContext.broadcast(held), window), out.schema)
        if part + 1 < parts:
            out = stored(out, "benchmark-matches")
    return out


def words_hit() -> Column:
    """How many words of a document lie in its ``passages``."""
    return F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])


def contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (words_hit() > 0) & (20 * words_hit() >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that hold much of the benchmark; columns stay as they are."""
    packed, restore = set_aside(docs)
    return restore(find_contamination(packed, benchmark).where(~contaminated()))


def decontamination_query(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(table_path(root, "benchmark")))
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), contaminated().alias("contaminated"), "longest_match")
