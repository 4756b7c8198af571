"""Tables that operators write between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared working folder and return the stored rows.

    Later steps then read files that survive the loss of any executor instead of
    computing the rows again.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
