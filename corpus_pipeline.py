"""Prepare a training corpus: clean, deduplicated, private and encoded documents.

Each stage takes the documents that the one before it kept and returns them in the
same columns; the last one returns their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import remove_contaminated
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.pieces import encode_pieces, read_model
from starloom.llm.pii import redact_personal_data
from starloom.llm.storage import stored
from starloom.llm.toxicity import drop_toxic
from starloom.tables import table_path


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with offending sentences, as learnt from the labelled ones."""
    return drop_toxic(docs, spark.read.parquet(table_path(root, "documents")),
                      spark.read.parquet(table_path(root, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a benchmark passage makes up a twentieth or more."""
    return remove_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data."""
    return redact_personal_data(docs)


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts; rows hold doc_id, lang, source and ids."""
    return encode_pieces(docs, read_model()).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each one's result for the next."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
