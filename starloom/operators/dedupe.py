"""Survivor selection: one row per key chosen by an explicit total order.

A DataFrame has no arrival order, so "first row per key" is always defined by
columns.  The survivor is found with a grouped ``min``/``max`` over a struct of
(order key, payload) instead of a window: the aggregate combines map-side, so a
key that holds a large share of the rows (one very active user, the logged-out
user) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import null_last_key


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str] | None,
          greatest: bool, nulls_low: bool) -> DataFrame:
    keys = list(keys)
    payload = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    key = null_last_key(*order, descending_nulls_low=nulls_low)
    agg = F.max if greatest else F.min
    packed = F.struct(key.alias("k"), F.struct(*[F.col(c) for c in payload]).alias("p"))
    out = df.groupBy(*keys).agg(agg(packed).alias("_survivor"))
    return out.select(*keys, *[F.col("_survivor.p").getField(c).alias(c) for c in payload])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence,
                  cols: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row per key in ascending ``order``, NULLs last.

    Ties on the whole order are broken by the payload itself, so the result
    never depends on partitioning.
    """
    return _pick(df, keys, order, cols, greatest=False, nulls_low=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence,
                 cols: Sequence[str] | None = None, nulls_low: bool = False) -> DataFrame:
    """Keep the last row per key in ascending ``order``.

    With ``nulls_low=False`` NULLs sort last, so the last row is the one a
    NULLs-last ordering puts at the end; with ``nulls_low=True`` NULLs sort
    lowest and the greatest non-NULL value wins.
    """
    return _pick(df, keys, order, cols, greatest=True, nulls_low=nulls_low)
