"""Play-star loads that start from raw folders: a song tree and daily log files.

``run_lake_folders`` reads everything and writes one dated snapshot.  ``append_days`` takes
the log files one day at a time and adds to what is stored.  Files may lie at any depth
and be compressed with gzip; lines that do not parse are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.loads import read_or_empty
from starloom.operators.quality import check_no_nulls, enforce
from starloom.plans import play_star as ps
from starloom.plans.jobs import LAKE_RUN_DATE, run_lake
from starloom.session import ensure_utc, work_dir
from starloom.sources.files import read_json_tree, write_snapshot
from starloom.sources.log_lines import file_day, parse_log_lines
from starloom.tables import LISTEN_LOG, SONG_CATALOG

LEDGER = ("run_date date, plays bigint, matched bigint, new_users bigint, level_changes bigint, "
          "new_times bigint, total_plays bigint")


def read_log_files(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Accepted events of the log files below ``folder``; with ``day``, only of files named for it."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
             .option("pathGlobFilter", f"*{day or ''}*.json*").text(folder))
    return parse_log_lines(lines, "value").where("reason is null").select(*LISTEN_LOG.fieldNames())


def run_lake_folders(spark: SparkSession, song_folder: str, log_folder: str, out: str,
                     run_date: dt.date = LAKE_RUN_DATE) -> DataFrame:
    """The data-lake style load from raw folders; returns the songplays fact of ``run_date``.

    Both inputs are read once and staged, as the five tables all draw on them.  A rerun
    replaces the same date only.
    """
    ensure_utc(spark)
    staged = {"staging_songs": read_json_tree(spark, song_folder, SONG_CATALOG).where("song_id is not null"),
              "staging_events": read_log_files(spark, log_folder)}
    songs, events = (spark.read.schema(df.schema).parquet(write_snapshot(df, f"{out.rstrip('/')}/{name}", run_date))
                     for name, df in staged.items())
    return run_lake(spark, songs, events, out, run_date)


class _Star:
    """Tables that grow by one folder per run date; only dates in the ledger count.

    A run writes its own folders and enters the ledger last, so one that is stopped leaves
    nothing behind that counts, and running it again overwrites just what it had written.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")

    def table(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.out}/{name}", schema)

    def ledger(self) -> DataFrame:
        return self.table("ledger", LEDGER)

    def loaded(self, name: str, schema: str) -> DataFrame:
        dates = [r.run_date for r in self.ledger().select("run_date").collect()]  # one per day
        return self.table(name, f"{schema}, run_date date").where(F.col("run_date").isin(dates))

    def write(self, name: str, rows: DataFrame, day: dt.date) -> DataFrame:
        return self.spark.read.schema(rows.schema).parquet(write_snapshot(rows, f"{self.out}/{name}", day))


USERS = "user_id bigint, first_name string, last_name string, gender string, level string, new boolean"
TIMES = "start_time timestamp, hour int, day int, week int, month int, year int, weekday int"


def current_users(spark: SparkSession, out: str) -> DataFrame:
    """Each user as of the last loaded day: the users table stores every change of level."""
    changes = _Star(spark, out).loaded("users", USERS)
    return changes.groupBy("user_id").agg(F.max_by(F.struct("first_name", "last_name", "gender", "level"), "run_date").alias("u")).select(
        "user_id", "u.*")


def _insert_members(spark: SparkSession, catalog: DataFrame, out: str) -> DataFrame:
    """Add unseen songs and artists to their tables; returns the stored songs."""
    for name, rows, key in (("songs", ps.songs_oltp(catalog), "song_id"), ("artists", ps.artists_oltp(catalog), "artist_id")):
        path = f"{out.rstrip('/')}/{name}"
        fresh = rows.join(read_or_empty(spark, path, rows.schema).select(key), key, "left_anti").select(*rows.columns)
        if not fresh.isEmpty():
            fresh.write.mode("append").parquet(path)
    return read_or_empty(spark, f"{out.rstrip('/')}/songs", ps.songs_oltp(catalog).schema)


def _stored_song_ids(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """Song ids by title, artist and length, built from the catalog once for all days."""
    path = work_dir(spark, "song_ids")
    song_ids = ps.song_ids_oltp(catalog)
    song_ids.write.parquet(path)
    return spark.read.schema(song_ids.schema).parquet(path)


def _append_day(spark: SparkSession, log_folder: str, song_ids: DataFrame, songs: DataFrame, out: str, day: dt.date) -> None:
    """Append one day's plays with their new users and times."""
    star = _Star(spark, out)
    before = star.ledger().agg(F.coalesce(F.sum("plays"), F.lit(0))).first()[0]
    log = star.write("staging_plays", ps.plays(read_log_files(spark, log_folder, day)), day)

    fact = ps.match_plays_oltp(log, song_ids).withColumn("songplay_id", F.col("songplay_id") + F.lit(before).cast("bigint"))
    fact = star.write("songplays", fact, day)
    known = current_users(spark, out).select("user_id", *(F.col(c).alias(f"_{c}") for c in ("first_name", "last_name", "gender", "level")),
                                             F.lit(True).alias("_known"))
    users = ps.users_oltp(log).join(known, "user_id", "left").where("_known is null or not (level <=> _level)").select(
        "user_id", *(F.when(F.col("_known"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("first_name", "last_name", "gender")),
        "level", F.col("_known").isNull().alias("new"))
    users = star.write("users", users, day)
    times = ps.times_oltp(log).join(star.loaded("time", TIMES).select("start_time"), "start_time", "left_anti")
    times = star.write("time", times, day)
    enforce(check_no_nulls(songs, "song_id"))

    plays = fact.agg(F.count("*")).scalar()
    star.spark.range(1).select(
        F.lit(day).alias("run_date"), plays.alias("plays"), fact.agg(F.count("song_id")).scalar().alias("matched"),
        users.agg(F.count_if("new")).scalar().alias("new_users"), users.agg(F.count_if(~F.col("new"))).scalar().alias("level_changes"),
        times.agg(F.count("*")).scalar().alias("new_times"), (plays + F.lit(before)).alias("total_plays"),
    ).write.mode("append").parquet(f"{star.out}/ledger")


def append_days(spark: SparkSession, log_folder: str, catalog: DataFrame, out: str) -> DataFrame:
    """Load every day that has log files and is not loaded yet, in order; returns the ledger.

    The ledger has one row per run date: plays appended, those with a catalog song, users and
    times added, known users whose level changed, and all plays stored by then.
    """
    ensure_utc(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json*").load(log_folder)
    named = files.select(file_day(F.substring_index("path", "/", -1)).alias("run_date")).where("run_date is not null").distinct()
    days = sorted(r.run_date for r in named.join(_Star(spark, out).ledger(), "run_date", "left_anti").collect())
    if days:
        songs, song_ids = _insert_members(spark, catalog, out), _stored_song_ids(spark, catalog)
    for day in days:
        _append_day(spark, log_folder, song_ids, songs, out, day)
    return _Star(spark, out).ledger()
