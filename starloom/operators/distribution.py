"""Tables stored for joins: by key, evenly, or small enough to copy to every executor.

Tables stored by the same key and number of buckets join without a shuffle, because rows of
one key already lie in files of the same number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stored bytes up to which a table laid out as ``all`` is copied to every executor.
COPY_LIMIT = 16 << 20


@dataclass(frozen=True)
class Distribution:
    """How the rows of a table are spread over its files.

    ``spread`` is one of

    ``key``   rows with equal ``key`` lie in one bucket.  A key that holds a large share of
              the rows makes one long task of each join; store such a table ``even``, and
              adaptive execution splits the key when joining.
    ``even``  files of similar size.
    ``all``   as ``even``, and joins copy the table to every executor while it is stored in
              at most ``COPY_LIMIT`` bytes; a larger one joins as if stored ``even``.
    ``auto``  as ``even``; the planner picks each join by the stored size.

    ``sort`` orders the rows within each file, so that range filters skip row groups.  None of this
    changes which rows a table holds.
    """

    spread: str = "auto"
    key: str | None = None
    sort: str | None = None

    def __post_init__(self):
        if self.spread not in ("key", "even", "all", "auto"):
            raise ValueError(f"unknown distribution {self.spread!r}")
        if (self.spread == "key") != (self.key is not None):
            raise ValueError("a key column goes with the distribution 'key', and only with it")


def store_distributed(df: DataFrame, table: str, layout: Distribution, buckets: int | None = None) -> None:
    """Store ``df`` as the catalog table ``table`` in the given layout, replacing it.

    ``buckets`` is the number of buckets of a table stored by key, by default the session's number of
    shuffle partitions; tables that are to join without a shuffle need the same number.
    """
    spark = df.sparkSession
    if layout.spread == "key":
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # One task writes each bucket, so that a bucket is one file.
        writer = df.repartition(buckets, layout.key).write.bucketBy(buckets, layout.key).sortBy(layout.sort or layout.key)
    else:
        spread = df.hint("rebalance")
        writer = (spread.sortWithinPartitions(layout.sort) if layout.sort else spread).write
    writer.mode("overwrite").format("parquet").saveAsTable(table)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")


def stored_bytes(spark: SparkSession, table: str) -> int:
    """Size of a stored table's files, as recorded when it was written."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Statistics'").first()
    return int(found.data_type.split()[0])


def read_distributed(spark: SparkSession, table: str, layout: Distribution) -> DataFrame:
    """The stored table, marked to be copied in joins if it is laid out so and small enough."""
    stored = spark.table(table)
    if layout.spread == "all" and stored_bytes(spark, table) <= COPY_LIMIT:
        return F.broadcast(stored)
    return stored
