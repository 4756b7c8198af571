"""Shape a batch like its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_to(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape a batch like its target: names by position, types by a lenient cast.

    Values that do not fit the target type become NULL instead of failing the
    load, as an insert with assignment casts would store them.
    """
    if len(batch.columns) != len(schema.fields):
        raise ValueError(f"batch has {len(batch.columns)} columns, target has {len(schema.fields)}")
    renamed = batch.toDF(*[f.name for f in schema.fields])
    return renamed.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
