"""Keep a frame's own columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` as its text and one struct of all else, and the way back to its own columns.

    Filters that add columns of their own can then take documents with any column names.
    """
    rest = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(F.lit(True).alias("_row"), *rest).alias("_rest"), "text")

    def restore(found: DataFrame) -> DataFrame:
        return found.select(*(F.col("text") if c == "text" else F.col("_rest").getField(c).alias(c) for c in docs.columns))

    return packed, restore
