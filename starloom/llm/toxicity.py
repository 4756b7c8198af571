"""Toxic documents and the sentences that make them so, learnt from document labels.

Only whole documents are labelled, yet usually a few sentences offend.  Each
sentence gets its own probability from a logistic model over hashed words and
word beginnings; a document is toxic when at least one sentence is, so its
probability is the noisy-or ``1 - prod(1 - p)``.  Training passes the document's
error back through that formula, which teaches the model which sentences to blame.
Scores leave out sentences that hardly look offensive: however long a text is, its
harmless sentences never add up to a toxic document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.columns import set_aside
from starloom.llm.samples import fold, labelled_rows
from starloom.llm.words import ALNUM, SpanHash, TextBlock, byte_class, mix, runs, text_blocks
from starloom.tables import table_path

BITS = 22
#: Lengths in bytes of the word beginnings that count as features beside the word.
BEGINNINGS = (4, 5, 6)
#: Labelled documents used for training, per label; longer texts than this teach nothing new.
SAMPLE_PER_LABEL, SAMPLE_CHARS = 1500, 20_000
#: Log-odds that a sentence without any known word offends.
PRIOR = -10.0
#: Sentences less likely than this to offend do not count towards a document's score.
SUSPECT = 0.3
#: Documents at or above this probability count as toxic.
TOXIC = 0.7
SENTENCE_ENDS = byte_class((0x0A, 0x0A), (0x0D, 0x0D), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
_OFFENDING = pa.list_(pa.struct([("sentence", pa.int32()), ("text", pa.string()), ("score", pa.float64())]))


class Sentences(NamedTuple):
    """Sentences of a block; the features of sentence ``j`` are ``cells[cuts[j]:cuts[j + 1]]``."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray
    cells: np.ndarray


def sentences(block: TextBlock) -> Sentences:
    """Split at line ends and at ``. ! ?``; only sentences with a word count.

    A word that directly repeats the one before it adds nothing.
    """
    words = runs(block.data, block.offsets, ALNUM)
    parts = runs(block.data, block.offsets, ~SENTENCE_ENDS)
    hashed = SpanHash(block.data)
    whole = hashed(words.starts, words.ends)
    cuts = np.searchsorted(words.starts, parts.starts)
    full = np.diff(np.append(cuts, len(whole))) > 0
    fresh = np.ones(len(whole), dtype=bool)
    fresh[1:] = whole[1:] != whole[:-1]
    fresh[cuts[full]] = True
    starts, ends = words.starts[fresh], words.ends[fresh]
    cells = np.empty((len(starts), 1 + len(BEGINNINGS)), dtype=np.int32)
    shift = np.uint64(64 - BITS)
    cells[:, 0] = whole[fresh] >> shift
    for k, size in enumerate(BEGINNINGS, 1):
        cells[:, k] = mix(hashed(starts, np.minimum(starts + size, ends)) + np.uint64(size)) >> shift
    begun = parts.starts[full]
    return Sentences(np.searchsorted(begun, block.offsets), begun, parts.ends[full],
                     np.searchsorted(starts, np.append(begun, len(block.data))), cells)


def sentence_logits(weights: np.ndarray, found: Sentences) -> np.ndarray:
    """Log-odds per sentence: the prior and the weights of its words."""
    if not len(found.starts):
        return np.zeros(0)
    return PRIOR + np.add.reduceat(weights[found.cells].sum(axis=1, dtype=np.float64), found.cuts[:-1])


def noisy_or(logits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability per document that at least one of its sentences offends; 0 without any."""
    quiet = np.concatenate([[0.0], np.cumsum(np.logaddexp(0, logits))])
    return -np.expm1(quiet[bounds[:-1]] - quiet[bounds[1:]])


def document_scores(logits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability per document that it is toxic, whatever its length; 0 without sentences.

    Where no sentence is more likely than not to offend, the likeliest one alone
    counts; otherwise the noisy-or of all that reach ``SUSPECT``.
    """
    worst = np.full(len(bounds) - 1, -np.inf)
    np.maximum.at(worst, np.repeat(np.arange(len(worst)), np.diff(bounds)), logits)
    suspect = np.where(logits >= np.log(SUSPECT / (1 - SUSPECT)), logits, -np.inf)
    return np.where(worst >= 0, noisy_or(suspect, bounds), np.exp(-np.logaddexp(0, -worst)))


def train(texts: pa.Array, labels: np.ndarray, steps: int = 60, rate: float = 1.5,
          sparsity: float = 3e-4, support: int = 10) -> np.ndarray:
    """Sentence weights fitted to document labels by adaptive gradient steps.

    Features in fewer than ``support`` documents keep the weight 0: they would
    only let the model learn single documents by heart.
    """
    weights = np.zeros(1 << BITS, dtype=np.float32)
    if not len(texts) or labels.min() == labels.max():
        return weights
    found = next(text_blocks(iter([pa.record_batch([texts], names=["text"])]), block_bytes=1 << 40))
    found = sentences(found)
    owner = np.repeat(np.arange(len(labels)), np.diff(found.bounds))
    sentence = np.repeat(np.arange(len(owner)), np.diff(found.cuts))
    kinds = found.cells.shape[1]
    pairs = np.unique(np.repeat(owner[sentence], kinds) << BITS | found.cells.ravel())
    known = np.flatnonzero(np.bincount(pairs & (1 << BITS) - 1, minlength=1 << BITS) >= support)
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[known] = np.arange(len(known))
    cells = place[found.cells.ravel()]
    sentence = np.repeat(sentence, kinds)[cells >= 0]
    cells = cells[cells >= 0]
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    fitted, squares = np.zeros(len(known)), np.full(len(known), 1e-8)
    for _ in range(steps):
        logits = PRIOR + np.bincount(sentence, fitted[cells], len(owner))
        whole = np.clip(noisy_or(logits, found.bounds), 1e-9, 1.0)
        blame = (1 - (labels / whole))[owner] * share[owner] * np.exp(-np.logaddexp(0, -logits))
        pull = np.bincount(cells, blame[sentence], len(known))
        squares += pull * pull
        pace = rate / np.sqrt(squares)
        fitted -= pace * pull
        fitted = np.sign(fitted) * np.maximum(np.abs(fitted) - pace * sparsity, 0)
    weights[known] = fitted
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> np.ndarray:
    """Learn sentence weights from the labelled ones among ``docs``.

    One task trains on the bounded sample; only weights other than 0 reach the driver.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if found:
            sample = pa.Table.from_batches(found).sort_by("doc_id").combine_chunks()
            fitted = train(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float64))
            known = np.flatnonzero(fitted)
            yield pa.RecordBatch.from_arrays([pa.array(known, pa.int64()), pa.array(fitted[known], pa.float32())],
                                             names=["cell", "weight"])

    sample = labelled_rows(docs, labels, label, SAMPLE_PER_LABEL, SAMPLE_CHARS)
    found = sample.repartition(1).mapInArrow(fit, "cell long, weight float").toArrow()
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[found["cell"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, sentence_score: float = 0.5) -> DataFrame:
    """Add ``score`` and ``offending`` to every document.

    ``offending`` lists the sentences whose own probability reaches
    ``sentence_score``, in reading order, each with its number among the
    document's sentences and its text.  A NULL or empty text scores 0 and has
    none.  Columns of these two names are replaced.
    """
    rest = docs.drop("score", "offending")
    known = np.flatnonzero(weights)
    model = rest.sparkSession.sparkContext.broadcast((known, weights[known]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << BITS, dtype=np.float32)
        dense[model.value[0]] = model.value[1]
        least = np.log(sentence_score) - np.log1p(-sentence_score)
        for block in text_blocks(batches):
            found = sentences(block)
            logits = sentence_logits(dense, found)
            blamed = [[] for _ in range(block.rows.num_rows)]
            for j in np.flatnonzero(logits >= least):
                i = int(np.searchsorted(found.bounds, j, "right")) - 1
                blamed[i].append({"sentence": int(j - found.bounds[i]),
                                  "text": block.text(found.starts[j], found.ends[j]),
                                  "score": float(1 / (1 + np.exp(-logits[j])))})
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns, pa.array(document_scores(logits, found.bounds), pa.float64()),
                 pa.array(blamed, _OFFENDING)], names=[*block.rows.schema.names, "score", "offending"])

    schema = T.StructType([*rest.schema.fields, T.StructField("score", T.DoubleType()), T.StructField(
        "offending", T.ArrayType(T.StructType([T.StructField("sentence", T.IntegerType()),
                                               T.StructField("text", T.StringType()),
                                               T.StructField("score", T.DoubleType())])))])
    return rest.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose score stays below ``TOXIC``, in their columns; learns from ``labelled``."""
    packed, restore = set_aside(docs)
    return restore(score_toxicity(packed, fit_toxicity(labelled, labels)).where(F.col("score") < TOXIC))


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; learn only from labels outside the held-out third."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    weights = fit_toxicity(docs, labels.where(fold("doc_id", 3) != 1))
    return score_toxicity(docs, weights).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), F.size("offending").alias("n_offending"))
