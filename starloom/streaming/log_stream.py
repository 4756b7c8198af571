"""Streams over landed daily log files: staging ingest, hourly counts, play star.

All three share ``read_log_stream`` and the line staging rules of
``starloom.sources.log_lines``.  A late file is only a later batch: nothing is
dropped for lateness, and late events update the hour or day they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.loads import read_or_empty, replace_by_key, write_table_state
from starloom.operators.quality import check_no_nulls, enforce
from starloom.plans import play_star as ps
from starloom.plans.jobs import SCHEDULED_KEYS
from starloom.session import ensure_utc
from starloom.sources.log_lines import accepted, parse_log_lines, quarantined
from starloom.tables import LISTEN_LOG, LOG_LINES

BATCH_COL = "batch_id"


#: Accepted and rejected lines as ``ingest_log_files`` stores them.
STAGED = T.StructType([*LOG_LINES.fields[:2], *LISTEN_LOG.fields])
QUARANTINED = T.StructType([*LOG_LINES.fields, T.StructField("reason", T.StringType())])


def read_log_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw log lines from files landing in ``landing`` (explicit schema)."""
    reader = spark.readStream.schema(LOG_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing)


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace this batch's partition of ``path`` (idempotent on replay)."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COL).parquet(path))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of ``schema`` that a stream has written to ``path``; none if no batch had any."""
    return read_or_empty(spark, path, schema).select(*schema.fieldNames())


# ---------------------------------------------------------------- staging ingest

def ingest_log_files(spark: SparkSession, landing: str, staging: str, quarantine: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True):
    """Append every accepted line, typed, to ``staging`` and every rejected line,
    with its reason, to ``quarantine``.  Each file is taken once across restarts."""
    ensure_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_lines(batch).persist()
        try:
            _write_batch(accepted(parsed), staging, batch_id)
            _write_batch(quarantined(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return _run(read_log_stream(spark, landing, files_per_trigger), handle, checkpoint, available_now)


# ---------------------------------------------------------------- hourly counts

def _hourly_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hour_start").agg(
        F.sum("plays").alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"))


def hourly_play_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Keep ``out/hourly`` = plays and distinct users per UTC hour current.

    Each batch stores its plays reduced to (hour, user, plays) under
    ``out/partials`` (partitioned by day and batch), then recomputes only the
    hours it touched from the partials of those days and replaces them in the
    hourly table.  There is no lateness cut-off.
    """
    ensure_utc(spark)
    partials_path, hourly_path, scratch = f"{out}/partials", f"{out}/hourly", f"{out}/_scratch"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ps.plays(accepted(parse_log_lines(batch)))
        hour = F.date_trunc("hour", F.timestamp_millis("ts"))
        partial = (rows.groupBy(hour.alias("hour_start"), "userId").agg(F.count(F.lit(1)).alias("plays"))
                   .withColumn("day", F.to_date("hour_start"))).persist()
        try:
            _write_batch(partial, partials_path, batch_id, ("day",))
            touched = partial.select("day", "hour_start").distinct()
            days = sorted(r.day for r in touched.select("day").distinct().collect())
            if not days:
                return
            # Read only the touched days' folders, so the work per batch does not
            # grow with the number of batches and days already stored.
            paths = [f"{partials_path}/day={d.isoformat()}" for d in days]
            stored = spark.read.option("basePath", partials_path).parquet(*paths)
            fresh = _hourly_from_partials(stored.join(touched, on=["day", "hour_start"], how="left_semi"))
            current = read_or_empty(spark, hourly_path, fresh.schema)
            write_table_state(replace_by_key(current, fresh, ["hour_start"]), hourly_path, scratch)
        finally:
            partial.unpersist()

    return _run(read_log_stream(spark, landing, files_per_trigger), handle, checkpoint, available_now)


# ---------------------------------------------------------------- play star maintenance

def maintain_play_star(spark: SparkSession, landing: str, catalog: DataFrame, out: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Per batch of log lines: add the batch's scheduled-style fact rows, replace
    users, songs, artists and time rows by key, and fail on a NULL song id.

    Fact rows are written into the batch's own partition, so a replayed batch
    adds nothing twice; ``out/songplays`` is the union over batches.
    """
    ensure_utc(spark)
    fact_path, scratch = f"{out}/songplays", f"{out}/_scratch"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_lines(batch).persist()
        log = accepted(parsed)
        fact = ps.songplays_scheduled(log, catalog).persist()
        try:
            _write_batch(quarantined(parsed), f"{out}/quarantine", batch_id)
            _write_batch(fact, fact_path, batch_id)
            dims = {"users": ps.users_scheduled(log), "songs": ps.songs_scheduled(catalog),
                    "artists": ps.artists_scheduled(catalog), "time": ps.times_scheduled(fact)}
            for name, rows in dims.items():
                current = read_or_empty(spark, f"{out}/{name}", rows.schema)
                write_table_state(replace_by_key(current, rows, [SCHEDULED_KEYS[name]]), f"{out}/{name}", scratch)
            enforce(check_no_nulls(spark.read.parquet(f"{out}/songs"), "song_id", "songs.song_id is not null"))
        finally:
            fact.unpersist()
            parsed.unpersist()

    return _run(read_log_stream(spark, landing, files_per_trigger), handle, checkpoint, available_now)
