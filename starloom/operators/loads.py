"""Load modes as pure functions from (target, batch) to the next table state.

Parquet tables cannot be updated in place, and overwriting a path that the
same plan reads fails, so ``write_table_state`` writes the next state beside the
table and then renames it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dedupe import first_per_key, last_per_key
from starloom.operators.keys import assign_identity


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then add the whole batch.

    Duplicates inside the batch survive, and NULL keys never match, so a batch
    row with a NULL key is added again on every load.
    """
    keys = list(keys)
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def replace_fact_slice(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``replace_by_key`` on a non-unique slice key such as (date, position).

    Rerunning a whole day replaces that day's rows; rows of other days, or of
    the same day at positions the batch does not carry, stay.
    """
    return replace_by_key(target, batch, keys)


def replay_replace_by_key(batches: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """State after loading batches one by one in ``sequence_col`` order with
    ``replace_by_key`` into an empty table, computed in one pass.

    A non-NULL key keeps exactly the rows of the last batch that carries it;
    rows with a NULL key are never replaced, so all of them stay.
    """
    keys = list(keys)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    last = (batches.where(~has_null).groupBy(*keys)
            .agg(F.max(sequence_col).alias("_last_seq")))
    keyed = (batches.where(~has_null).join(last, on=keys)
             .where(F.col(sequence_col) == F.col("_last_seq")).drop("_last_seq"))
    return keyed.unionByName(batches.where(has_null))


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Insert-or-ignore: the first batch row per key is added unless the key exists."""
    keys = list(keys)
    fresh = first_per_key(batch, keys, order, cols=[c for c in target.columns if c not in keys])
    fresh = fresh.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   update: Sequence[str], order: Sequence) -> DataFrame:
    """Insert new keys; for known keys change only the ``update`` columns.

    New keys take their other columns from their first batch row; updated
    columns take the last batch row's value (NULL included), so a presence
    flag, not ``coalesce``, decides which side wins.
    """
    keys = list(keys)
    others = [c for c in target.columns if c not in keys]
    first = first_per_key(batch, keys, order, cols=[c for c in others if c not in update])
    last = last_per_key(batch, keys, order, cols=list(update))
    incoming = first.join(last, on=keys).withColumn("_in_batch", F.lit(True))
    current = target.withColumn("_in_target", F.lit(True))
    merged = current.alias("t").join(incoming.alias("b"), on=keys, how="full_outer")
    cols = []
    for c in others:
        if c in update:
            cols.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("t._in_target"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return merged.select(*keys, *cols).select(*target.columns)


def insert_new_members(dim: DataFrame, members: DataFrame, natural_key: Sequence[str],
                       id_col: str, order: Sequence) -> DataFrame:
    """Add members whose natural key is not in ``dim`` with ids above its maximum.

    Existing rows and ids never change.  NULL natural keys are skipped, because
    they would never match on a later run and be added again each time.
    """
    natural_key = list(natural_key)
    present = F.lit(True)
    for k in natural_key:
        present = present & F.col(k).isNotNull()
    fresh = members.where(present).join(dim.select(*natural_key), on=natural_key, how="left_anti")
    # The current maximum id is one scalar; it is read once and bound as a literal.
    top = dim.agg(F.max(id_col)).first()[0] or 0
    numbered = assign_identity(fresh, order, id_col, start=int(top) + 1)
    return dim.unionByName(numbered.select(*dim.columns))


def _file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and a function that makes its paths."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``; completes a switch that was interrupted."""
    files, at = _file_system(spark, path)
    if files.exists(at(path)):
        return True
    return files.exists(at(f"{path}.next/_SUCCESS")) and files.rename(at(f"{path}.next"), at(path))


def create_if_missing(spark: SparkSession, path: str, schema) -> bool:
    """Create an empty Parquet table of ``schema`` at ``path`` unless one exists."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return True


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if none exists yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def load_if_empty(spark: SparkSession, path: str, source: DataFrame) -> bool:
    """Bulk-load ``source`` into ``path`` only when the table holds no rows.

    Returns True when it loaded.
    """
    if not read_or_empty(spark, path, source.schema).isEmpty():
        return False
    source.write.mode("overwrite").parquet(path)
    return True


def write_table_state(df: DataFrame, path: str, scratch: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the table at ``path`` with ``df``, which may read ``path`` itself.

    The new state is written beside the table and takes its place by renaming, so
    a load that is interrupted leaves either the old or the new rows.  The old state
    moves to ``scratch`` and is kept there.
    """
    spark = df.sparkSession
    present = table_exists(spark, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}.next")
    files, at = _file_system(spark, path)
    if present:
        files.mkdirs(at(scratch))
        files.rename(at(path), at(f"{scratch.rstrip('/')}/{uuid.uuid4().hex[:12]}"))
    if not files.rename(at(f"{path}.next"), at(path)):
        raise OSError(f"cannot put the new state in place at {path}")
    spark.catalog.refreshByPath(path)
    return path
