"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, per_label: int, max_chars: int) -> DataFrame:
    """Up to ``per_label`` documents of each label 0 and 1, as columns doc_id, text and label.

    The documents with the smallest hashed ids are taken, so a sample does not
    depend on the order of the rows.  Repeated labels of a document count as the
    largest; texts that are NULL or longer than ``max_chars`` are left out.
    """
    marks = (labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label in (0, 1)")
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    order = F.xxhash64("doc_id")
    chosen = (marks.where("label = 0").orderBy(order, "doc_id").limit(per_label)
              .unionByName(marks.where("label = 1").orderBy(order, "doc_id").limit(per_label)))
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    per_label: int, max_chars: int) -> pa.Table:
    """The texts and labels of ``labelled_rows`` by doc_id: at most ``2 * per_label * max_chars`` characters."""
    found = labelled_rows(docs, labels, label, per_label, max_chars)
    return found.toArrow().sort_by("doc_id").select(["text", "label"]).combine_chunks()
