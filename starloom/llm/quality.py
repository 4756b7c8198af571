"""Document quality by a factorisation machine.

Inputs are hashed words, hashed separators between words and a few statistics of
a document's structure and length.  Besides a weight, every input has a short
vector; two inputs interact by the product of their vectors.  All pairwise
interactions together cost linear time, because their sum is half the difference
between the square of the summed vectors and the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.samples import fold, labelled_sample
from starloom.llm.words import ALNUM, SpanHash, TextBlock, byte_class, runs, text_blocks
from starloom.tables import table_path

BITS = 18
RANK = 4
#: Documents used for training, per label, and their greatest length.
SAMPLE_PER_LABEL, SAMPLE_CHARS = 2000, 20_000
#: Documents at or above this probability count as good.
GOOD = 0.3
STATISTICS = ("log_length", "upper", "digits", "symbols", "line_ends", "word_length",
              "repeated_words", "distinct_words", "long_separators", "constant")
_UPPER, _DIGIT, _LINE_END = byte_class((0x41, 0x5A)), byte_class((0x30, 0x39)), byte_class((0x0A, 0x0A))
_SYMBOL = byte_class((0x21, 0x2B), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


class Machine(NamedTuple):
    """``weights`` has a row per input, its last column the weight, the others the vector."""

    bias: float
    weights: np.ndarray


def _share(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(mask)])[offsets]
    return np.diff(total) / np.maximum(np.diff(offsets), 1)


def inputs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, input number and value of everything the machine sees in a block.

    The tokens of a document share the value ``1 / sqrt(n)``, so long documents
    weigh no more than short ones; statistics follow after the hashed inputs.
    """
    data, offsets = block.data, block.offsets
    hashed, docs = SpanHash(data), len(offsets) - 1
    words, gaps = runs(data, offsets, ALNUM), runs(data, offsets, ~ALNUM)
    names = hashed(words.starts, words.ends)
    mask = np.uint64((1 << BITS) - 1)
    owner = np.concatenate([words.owners(), gaps.owners()])
    cell = np.concatenate([names & mask, (hashed(gaps.starts, gaps.ends) >> np.uint64(20)) & mask]).astype(np.int64)
    token = np.unique(owner << BITS | cell)
    owner, cell = token >> BITS, token & (1 << BITS) - 1
    value = (1 / np.sqrt(np.maximum(np.bincount(owner, minlength=docs), 1)))[owner]
    same = np.zeros(len(names), dtype=bool)
    same[1:] = names[1:] == names[:-1]
    count = np.maximum(np.diff(words.bounds), 1)
    numbers = np.stack([
        np.log1p(np.diff(offsets)) / 10, _share(_UPPER[data], offsets), _share(_DIGIT[data], offsets),
        _share(_SYMBOL[data], offsets), 10 * _share(_LINE_END[data], offsets),
        np.diff(np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.bounds]) / count / 10,
        _share(same, words.bounds), np.bincount(owner, minlength=docs) / (2 * count),
        _share(gaps.ends - gaps.starts > 2, gaps.bounds), np.ones(docs)], axis=1)
    k = numbers.shape[1]
    return (np.concatenate([owner, np.repeat(np.arange(docs), k)]),
            np.concatenate([cell, np.tile(np.arange(k) + (1 << BITS), docs)]),
            np.concatenate([value, numbers.ravel()]))


def _sums(owner: np.ndarray, rows: np.ndarray, docs: int) -> np.ndarray:
    return np.stack([np.bincount(owner, column, docs) for column in rows.T], axis=1)


def machine_logits(machine: Machine, owner: np.ndarray, cell: np.ndarray, value: np.ndarray,
                   docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds per document and the summed vectors they came from."""
    rows = machine.weights[cell] * value[:, None]
    sums = _sums(owner, rows, docs)
    squares = np.bincount(owner, (rows[:, :-1] ** 2).sum(axis=1), docs)
    return machine.bias + sums[:, -1] + 0.5 * ((sums[:, :-1] ** 2).sum(axis=1) - squares), sums


def train(texts: pa.Array, labels: np.ndarray, prior: float, steps: int = 30, rate: float = 0.1,
          decay: float = 1e-4, support: int = 5, seed: int = 0) -> Machine:
    """Fit by adaptive gradient steps on equally weighted labels; ``prior`` is the share of label 1.

    Inputs in fewer than ``support`` documents keep zeros.
    """
    size = (1 << BITS) + len(STATISTICS)
    weights = np.zeros((size, RANK + 1), dtype=np.float32)
    if not len(texts) or labels.min() == labels.max():
        return Machine(float(np.log((prior + 1e-3) / (1 - prior + 1e-3))), weights)
    block = next(text_blocks(iter([pa.record_batch([texts], names=["text"])]), block_bytes=1 << 40))
    owner, cell, value = inputs(block)
    known = np.flatnonzero(np.bincount(cell, minlength=size) >= support)
    place = np.full(size, -1)
    place[known] = np.arange(len(known))
    cell = place[cell]
    owner, value, cell = owner[cell >= 0], value[cell >= 0], cell[cell >= 0]
    fitted = np.random.default_rng(seed).normal(0, 0.05, (len(known), RANK + 1))
    fitted[:, -1] = 0
    squares, docs = np.full(fitted.shape, 1e-6), len(labels)
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    for _ in range(steps):
        logits, sums = machine_logits(Machine(0.0, fitted), owner, cell, value, docs)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) * share
        part = (error[owner] * value)[:, None]
        outer = sums[owner]
        outer[:, -1] = 1
        outer[:, :-1] -= fitted[cell, :-1] * value[:, None]
        pull = _sums(cell, part * outer, len(known)) + decay * fitted / docs
        squares += pull * pull
        fitted -= rate * pull / np.sqrt(squares)
    weights[known] = fitted
    return Machine(float(np.log((prior + 1e-3) / (1 - prior + 1e-3))), weights)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Machine:
    """Learn from the labelled ones among ``docs``."""
    sample = labelled_sample(docs, labels, label, SAMPLE_PER_LABEL, SAMPLE_CHARS)
    prior = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    return train(texts, sample["label"].to_numpy().astype(np.float64), 0.5 if prior is None else prior)


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """Add ``score``, the probability of good quality; a NULL text counts as empty.

    A column named ``score`` is replaced; all others stay.
    """
    rest = docs.drop("score")
    model = rest.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            logits, _ = machine_logits(model.value, *inputs(block), block.rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns, pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))), pa.float64())],
                names=[*block.rows.schema.names, "score"])

    return rest.mapInArrow(score, T.StructType([*rest.schema.fields, T.StructField("score", T.DoubleType())]))


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; learn only from labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    machine = fit_quality(docs, labels.where(fold("doc_id", 5) != 0))
    return score_quality(docs, machine).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
