"""File readers and writers for the raw inputs and finished tables.

Every reader takes an explicit schema (inference is opt-in), and every writer
states its layout: plain, partitioned, dated snapshot, sorted, or clustered by
a lookup key.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import local_path

# Text written for NULL in CSV extracts, so that NULL and '' stay different.
CSV_NULL = "\\N"

# Folder of rows whose partition value is NULL or empty, and the characters that folder names hold as %XX.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def read_json_tree(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every JSON file under a directory tree, plain or gzip (one object per file or line)."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json*")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Newline-delimited JSON; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _csv_reader(spark: SparkSession, schema: T.StructType, header: bool, sep: str = ","):
    return (spark.read.schema(schema)
            .option("header", str(header).lower()).option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE"))


def stage_json_paths(lines: DataFrame, paths: dict[str, str], schema: T.StructType,
                     line_col: str = "line") -> DataFrame:
    """Stage raw JSON text through one JSON path per target column.

    ``paths`` maps each column of ``schema`` to a path such as ``$.userId``;
    the extracted text is cast leniently to the column type, so a value that
    does not fit becomes NULL instead of failing the load.
    """
    cols = [F.get_json_object(F.col(line_col), paths[f.name]).try_cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return lines.select(*cols)


def read_csv_header(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Quoted CSV files with a header line each; quotes escaped by doubling."""
    return _csv_reader(spark, schema, True, sep).csv(path)


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless CSV files read by column position."""
    return _csv_reader(spark, schema, False, sep).csv(path)


def read_run_slice(spark: SparkSession, template: str, run_date, schema: T.StructType,
                   fmt: str = "json") -> DataFrame:
    """Only the files of one run: ``template`` formatted with the run date.

    ``template`` uses ``{date:%Y}``-style fields, e.g. ``log_data/{date:%Y/%m}/*.json``.
    """
    path = template.format(date=run_date)
    return spark.read.schema(schema).format(fmt).load(path)


def write_csv(df: DataFrame, path: str, header: bool = True, quote_all: bool = True,
              partition_by: Sequence[str] = (), replace_partitions_only: bool = False) -> None:
    """CSV that reads back exactly: every field quoted, quotes doubled, edge
    spaces kept, NULL written as ``\\N`` and '' as a quoted empty field.

    With ``partition_by`` one folder per value is written; with
    ``replace_partitions_only`` a rewrite replaces only the folders it writes.
    """
    writer = (df.write.mode("overwrite")
              .option("header", str(header).lower()).option("quoteAll", str(quote_all).lower())
              .option("quote", '"').option("escape", '"')
              .option("nullValue", CSV_NULL).option("emptyValue", '""')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("encoding", "UTF-8"))
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _on_local_disk(spark: SparkSession, path: str) -> bool:
    files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getUri().getScheme() == "file"


def _folder_writer(root: str, partition_by: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows that arrive folder by folder, with one file open at a time; returns the number of files.

    A file gets its name when it is complete, and the same name if its task runs again.
    """
    def folder_of(values: str) -> str:
        names = (_NO_VALUE if v is None else _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) for v in json.loads(values))
        return "/".join([root, *(f"{column}={name}" for column, name in zip(partition_by, names))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.parquet"
        unfinished = f".{name}.{task.taskAttemptId()}"
        current = folder = writer = None
        files = 0

        def finish() -> None:
            if writer is not None:
                writer.close()
                os.replace(f"{folder}/{unfinished}", f"{folder}/{name}")

        for batch in batches:
            runs = pc.run_end_encode(batch.column("_folder"))
            rows = batch.drop_columns(["_folder"])
            start = 0
            for end, values in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if values != current:
                    finish()
                    current, folder, files = values, folder_of(values), files + 1
                    os.makedirs(folder, exist_ok=True)
                    writer = pq.ParquetWriter(f"{folder}/{unfinished}", rows.schema, store_schema=False)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        finish()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})
    return write


def _write_local_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite a partitioned Parquet table on a local disk with one file per folder.

    Spark's own writer clears the table and marks it as complete.  It does not write the rows, because
    Hadoop starts a process for each folder and each file on a local disk, to set their modes, which
    takes far longer than writing a small file.
    """
    def without_rows(mode: str, complete: bool) -> None:
        (df.limit(0).write.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(complete).lower())
         .partitionBy(*partition_by).parquet(path))

    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = F.to_json(F.array(*(F.nullif(F.col(c).cast("string"), F.lit("")) for c in partition_by)))
    rows = df.withColumn("_folder", values).drop(*partition_by).repartition(tasks, "_folder").sortWithinPartitions("_folder")
    without_rows("overwrite", complete=False)
    rows.mapInArrow(_folder_writer(local_path(path), partition_by), "files long").agg(F.sum("files")).collect()
    without_rows("append", complete=True)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), layout: str = "rebalance") -> None:
    """Overwrite a Parquet table, optionally partitioned into directories.

    ``layout`` decides how rows reach the directory writers:

    ``rebalance``  adaptive execution sizes the write tasks and splits a key
                   that holds too many rows over several tasks and files; the
                   right choice for facts (a hot month must not land in one
                   task).  Small outputs may be coalesced into few tasks.
    ``hash``       rows are hash-partitioned on the partition columns over
                   ``spark.sql.shuffle.partitions`` tasks, so each directory
                   gets exactly one file and the many directories of a
                   fine-grained dimension are written in parallel.
    """
    writer_df = df
    if partition_by and layout == "hash" and _on_local_disk(df.sparkSession, path):
        _write_local_folders(df, path, partition_by)
    elif partition_by:
        if layout == "hash":
            n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            writer_df = df.repartition(n, *[F.col(c) for c in partition_by])
        elif layout == "rebalance":
            writer_df = df.hint("rebalance", *partition_by)
        else:
            raise ValueError(f"unknown layout {layout!r}")
        writer_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        writer_df.write.mode("overwrite").parquet(path)


def read_folders(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """A partitioned Parquet table of very many folders, one for each value of ``partition_by``.

    The tasks take these columns from the path of each file.  Spark's own discovery of partitions
    compares all folders on the driver, in a time that grows with the square of their number.
    """
    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    stored = T.StructType([f for f in schema.fields if f.name not in partition_by])
    rows = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(path)
    # The path is a URI, in which the names of the folders are escaped once more.
    folders = F.split(decoded(F.col("_metadata.file_path")), "/")
    values = {}
    for place, name in enumerate(reversed(partition_by), 2):
        value = F.substr(F.element_at(folders, -place), F.lit(len(name) + 2))
        values[name] = decoded(F.nullif(value, F.lit(_NO_VALUE))).cast(schema[name].dataType).alias(name)
    return rows.select(*(values.get(f.name, F.col(f.name)) for f in schema.fields))


def write_snapshot(df: DataFrame, root: str, run_date, partition_by: Sequence[str] = (),
                   layout: str = "rebalance") -> str:
    """Write a full copy of a table under ``root/run_date=<date>``.

    A rerun for the same date replaces that date's folder only.
    """
    path = f"{root.rstrip('/')}/run_date={run_date}"
    write_parquet(df, path, partition_by, layout)
    return path


def write_sorted(df: DataFrame, path: str, sort_key: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Store a table ordered by ``sort_key`` so range filters skip files and row groups."""
    ordered = df.repartitionByRange(*[F.col(c) for c in sort_key]).sortWithinPartitions(*sort_key)
    writer = ordered.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_query_table(df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str],
                      partitions: int | None = None, in_ranges: bool = False) -> None:
    """Store a lookup table clustered by its partition key, ordered by its
    clustering columns inside each key.

    Rows are range-partitioned on the partition key and sorted by (partition
    key, clustering columns) inside each file, so every key lives in one file,
    contiguous and in clustering order; Parquet min/max statistics then let a
    point lookup on the key read one file and few row groups.  A directory per
    key value (``partitionBy``) would create one folder per session or song.
    With ``in_ranges`` the rows already lie in such ranges and are not moved again.
    """
    keys = [F.col(c) for c in partition_key]
    if in_ranges:
        clustered = df
    else:
        clustered = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    clustered.sortWithinPartitions(*partition_key, *clustering).write.mode("overwrite").parquet(path)
