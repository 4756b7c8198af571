"""Exact token counts as a histogram of document lengths.

How many tokens a corpus has under any context limit follows from how many documents
have each length.  The histogram is small; sums from its long end turn it into
totals, quantiles and truncated totals for every limit at once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.storage import stored
from starloom.llm.words import text_blocks
from starloom.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as PATTERN sees it.  Runs of this length are encoded by themselves, as the tokenizer's splitting fails on very long ones.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")
#: Lengths that are summed together first.
SPAN = 1024


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's bytes from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


class TokenCounter:
    """Counts the tokens of texts under one vocabulary, given as the bytes of its rank file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._split, self._whole = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
                                    for pattern in (PATTERN, r"[\s\S]+"))

    def count(self, text: str) -> int:
        total, start = 0, 0
        for run in LONG_SPACE.finditer(text):
            # The last space of a run belongs to the word behind it, if there is one.
            end = run.end() - (run.end() < len(text))
            total += len(self._split.encode_ordinary(text[start:run.start()])) + len(self._whole.encode_ordinary(text[run.start():end]))
            start = end
        return total + len(self._split.encode_ordinary(text[start:] if start else text))


@lru_cache(maxsize=1)
def load_counter(ranks: bytes) -> TokenCounter:
    """The counter of a vocabulary, built once per Python worker."""
    return TokenCounter(ranks)


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``n_tokens``, the encoded length of every whole text; a NULL text has none."""
    rest = docs.drop("n_tokens")
    shared = rest.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(shared.value)
        for block in text_blocks(batches):
            lengths = np.array([counter.count(t or "") for t in block.rows.column("text").to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(lengths)],
                                             names=[*block.rows.schema.names, "n_tokens"])

    return rest.mapInArrow(count, T.StructType([*rest.schema.fields, T.StructField("n_tokens", T.LongType())]))


def length_table(lengths: DataFrame) -> DataFrame:
    """Totals for every document length that occurs, from a column ``n_tokens``.

    With ``n_tokens`` as the context limit: ``documents`` have just this length,
    ``documents_from`` at least this length and ``tokens_from`` tokens together;
    ``truncated_tokens`` remain when all documents are cut to the limit; ``quantile`` is
    the share of documents that fit.  NULL lengths are left out; no rows give no rows.
    """
    # The histogram is used twice but must not be counted twice.
    counts = stored(lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents"))
                    .withColumn("span", F.floor(F.col("n_tokens") / SPAN)), "token-lengths")
    spans = counts.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(F.expr("documents * n_tokens")).alias("t"))
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    spans = spans.select("span", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"),
                         *(F.sum(c).over(every).alias(f"{c}_all") for c in "dt"))
    within = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    out = counts.join(spans, "span").select(
        "n_tokens", "documents", "d_all", "t_all",
        (F.col("d_above") + F.sum("documents").over(within)).alias("documents_from"),
        (F.col("t_above") + F.sum(F.expr("documents * n_tokens")).over(within)).alias("tokens_from"))
    return out.select(
        "n_tokens", "documents", "documents_from", "tokens_from",
        (F.col("t_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        ((F.col("d_all") - F.col("documents_from") + F.col("documents")) / F.col("d_all")).alias("quantile"))


def token_lengths_query(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    docs = spark.read.parquet(table_path(root, "documents")).select("text")
    return length_table(count_tokens(docs, read_ranks()).select("n_tokens"))
