"""The play star: songplays fact with users, songs, artists and time dimensions.

Four load styles are supported, because data teams load the same star under
different rules:

``oltp``       insert-or-ignore dimensions, level upserts, every play kept with
               catalog ids looked up by title, artist and exact length
``warehouse``  SQL-warehouse style: complete rows only, one row per key, plays
               matched on title and artist, distinct fact rows
``lake``       data-lake style: distinct rows, sentinels to NULL, plays matched
               on title alone, partitioned Parquet output
``scheduled``  hourly-warehouse style: distinct rows with whole-second and
               whole-degree decimals, MD5 play keys, replace-by-key loads

Builders take DataFrames and return DataFrames; the ``*_query`` runners read
the stored inputs from a root folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import (
    md5_key,
    null_last_key,
    round_half_up,
    strip_apostrophes,
    user_id_bigint,
)
from starloom.functions.time import calendar_parts, from_epoch_millis, from_epoch_seconds
from starloom.operators.dedupe import first_per_key
from starloom.operators.keys import assign_identity, assign_sparse_id
from starloom.operators.quality import key_breaches
from starloom.session import ensure_utc, work_dir
from starloom.tables import read_table

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def plays(log: DataFrame) -> DataFrame:
    """Song plays: activity-log rows of page ``NextSong``."""
    return log.where(F.col("page") == "NextSong")


def _known_user(c="userId"):
    return F.col(c).isNotNull() & (F.col(c) != "")


# ---------------------------------------------------------------- songs

def songs_oltp(catalog: DataFrame) -> DataFrame:
    """One row per song id; apostrophes removed from titles; year 0 kept."""
    df = catalog.select("song_id", strip_apostrophes("title").alias("title"),
                        "artist_id", "year", "duration")
    out = first_per_key(df, ["song_id"], ["title", "artist_id", "year", "duration"])
    return out.select("song_id", "title", "artist_id", "year", "duration")


def songs_warehouse(catalog: DataFrame) -> DataFrame:
    """Rows with id, title and artist id; one row per song id, text unchanged."""
    df = (catalog.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()
                        & F.col("artist_id").isNotNull())
          .select("song_id", "title", "artist_id", "year", "duration"))
    out = first_per_key(df, ["song_id"], ["title", "artist_id", "year", "duration"])
    return out.select("song_id", "title", "artist_id", "year", "duration")


def songs_lake(catalog: DataFrame) -> DataFrame:
    """Distinct catalog versions with the artist name; year 0 becomes NULL."""
    return catalog.select(
        "song_id", "title", "artist_id", "artist_name",
        F.nullif(F.col("year"), F.lit(0)).alias("year"), "duration",
    ).distinct()


def songs_scheduled(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with the duration as whole seconds, decimal(18,0)."""
    return catalog.select(
        "song_id", "title", "artist_id", "year",
        round_half_up("duration").alias("duration"),
    ).distinct()


# ---------------------------------------------------------------- artists

def artists_oltp(catalog: DataFrame) -> DataFrame:
    """One row per artist id; apostrophes removed from names; '' locations kept."""
    df = catalog.select(
        "artist_id", strip_apostrophes("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    out = first_per_key(df, ["artist_id"], ["name", "location", "latitude", "longitude"])
    return out.select("artist_id", "name", "location", "latitude", "longitude")


def artists_warehouse(catalog: DataFrame) -> DataFrame:
    """Rows with an id and a name; one row per artist id, values unchanged."""
    df = (catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
          .select("artist_id", F.col("artist_name").alias("name"),
                  F.col("artist_location").alias("location"),
                  F.col("artist_latitude").alias("latitude"),
                  F.col("artist_longitude").alias("longitude")))
    out = first_per_key(df, ["artist_id"], ["name", "location", "latitude", "longitude"])
    return out.select("artist_id", "name", "location", "latitude", "longitude")


def _number_or_null(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def artists_lake(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows with id and name; NaN coordinates become NULL."""
    return (catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    _number_or_null("artist_latitude").alias("latitude"),
                    _number_or_null("artist_longitude").alias("longitude"))
            .distinct())


def artists_scheduled(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows, unfiltered, coordinates as whole degrees."""
    return catalog.select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        round_half_up("artist_latitude").alias("latitude"),
        round_half_up("artist_longitude").alias("longitude"),
    ).distinct()


# ---------------------------------------------------------------- users

_USER_ORDER = ["ts", "sessionId", "itemInSession", "firstName", "lastName", "gender", "level"]


def users_oltp(log: DataFrame) -> DataFrame:
    """One row per user: names as first seen in plays, level as last seen.

    One grouped aggregate computes both ends of each user's play order, so a
    very active user is combined map-side instead of sorted in one task.
    """
    p = plays(log).where(_known_user()).withColumn("user_id", user_id_bigint("userId"))
    key = null_last_key(*_USER_ORDER)
    first = F.min(F.struct(key.alias("k"), F.struct("firstName", "lastName", "gender").alias("p")))
    last = F.max(F.struct(key.alias("k"), F.col("level").alias("p")))
    out = p.groupBy("user_id").agg(first.alias("f"), last.alias("l"))
    return out.select("user_id", F.col("f.p.firstName").alias("first_name"),
                      F.col("f.p.lastName").alias("last_name"), F.col("f.p.gender").alias("gender"),
                      F.col("l.p").alias("level"))


def users_warehouse(log: DataFrame) -> DataFrame:
    """Each user's earliest complete play decides every attribute, level included."""
    p = (plays(log).where(_known_user() & F.col("firstName").isNotNull()
                          & F.col("lastName").isNotNull() & F.col("level").isNotNull())
         .withColumn("user_id", user_id_bigint("userId")))
    out = first_per_key(p, ["user_id"], _USER_ORDER, cols=["firstName", "lastName", "gender", "level"])
    return out.select("user_id", F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"), "gender", "level")


def users_lake(log: DataFrame) -> DataFrame:
    """Distinct user rows from every page event; one row per level held."""
    return (log.where(_known_user())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def users_scheduled(log: DataFrame) -> DataFrame:
    """Distinct user rows from plays, no other filter; '' user ids become NULL."""
    return (plays(log)
            .select(user_id_bigint("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


# ---------------------------------------------------------------- time

def _time_rows(start_time_col, convention: str) -> list:
    parts = calendar_parts(start_time_col, convention)
    return [parts[k].alias(k) for k in ("hour", "day", "week", "month", "year", "weekday")]


def times_oltp(log: DataFrame) -> DataFrame:
    """One row per distinct play instant (milliseconds); Monday is weekday 0."""
    instants = plays(log).where(F.col("ts").isNotNull()).select("ts").distinct()
    st = from_epoch_millis("ts")
    return instants.select(st.alias("start_time"), *_time_rows(st, "monday0"))


def times_warehouse(log: DataFrame) -> DataFrame:
    """One row per distinct whole second on any page; Sunday is weekday 0."""
    seconds = log.where(F.col("ts").isNotNull()).select(from_epoch_seconds("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *_time_rows(F.col("start_time"), "sunday0"))


def times_lake(log: DataFrame) -> DataFrame:
    """Distinct calendar parts of play instants, no timestamp; Sunday is weekday 1."""
    st = from_epoch_millis("ts")
    return plays(log).where(F.col("ts").isNotNull()).select(*_time_rows(st, "sunday1")).distinct()


def times_scheduled(fact: DataFrame) -> DataFrame:
    """One row per fact row (not deduplicated); month and weekday as text."""
    parts = calendar_parts(F.col("start_time"), "sunday0")
    return fact.select(
        "start_time", parts["hour"].alias("hour"), parts["day"].alias("day"),
        parts["week"].alias("week"), parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"), parts["weekday"].cast("string").alias("weekday"))


# ---------------------------------------------------------------- songplays

def song_ids_oltp(catalog: DataFrame) -> DataFrame:
    """The smallest song id, with its artist id, per title, artist name and duration."""
    return (songs_oltp(catalog).join(artists_oltp(catalog), on="artist_id")
            .groupBy(F.col("title").alias("_t"), F.col("name").alias("_a"), F.col("duration").alias("_d"))
            .agg(F.min(F.struct("song_id", "artist_id")).alias("_m")))


def songplays_oltp(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play once, with catalog ids found by title, artist and exact length.

    Apostrophes are removed from both sides.  The lookup is reduced to one row
    per (title, name, duration) first, taking the smallest song id, so the left
    join keeps exactly one row per play.  Ids number the plays from 1 in
    (start_time, session, item, other columns) order.
    """
    return match_plays_oltp(log, song_ids_oltp(catalog), store_first=True)


def match_plays_oltp(log: DataFrame, lookup: DataFrame, store_first: bool = False) -> DataFrame:
    """``songplays_oltp`` with the result of ``song_ids_oltp``, which several loads can share.

    ``store_first`` is that of ``assign_identity``; one day's plays are too few for it to pay.
    """
    p = plays(log).select(
        "ts", "itemInSession", "level", "location", "userAgent", "sessionId", user_id_bigint("userId").alias("user_id"),
        strip_apostrophes("song").alias("_t"), strip_apostrophes("artist").alias("_a"),
        F.col("length").alias("_d"))
    joined = p.join(lookup, on=["_t", "_a", "_d"], how="left")
    rows = joined.select(
        "itemInSession",
        from_epoch_millis("ts").alias("start_time"), "user_id",
        "level", F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id"),
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    order = ["start_time", "session_id", "itemInSession", "user_id", "level", "song_id",
             "artist_id", "location", "user_agent"]
    numbered = assign_identity(rows, order, "songplay_id", start=1, store_first=store_first)
    return numbered.select(*FACT_COLUMNS)


def _warehouse_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    p = plays(log).where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull()
                         & F.col("song").isNotNull() & _known_user()).withColumn("user_id", user_id_bigint("userId"))
    c = (catalog.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
         .select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", "artist_id")
         .distinct())
    joined = p.join(c, on=["song", "artist"], how="inner")
    return joined.select(
        from_epoch_seconds("ts").alias("start_time"), "user_id",
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


def songplays_warehouse(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays matched on exact title and artist; ids from 0."""
    rows = _warehouse_matches(log, catalog)
    order = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    return assign_identity(rows, order, "songplay_id", start=0, distinct=True, store_first=True).select(*FACT_COLUMNS)


def songplays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each play paired with every catalog row of the same title; text start time.

    A title carried by k catalog rows gives k rows (covers are credited to every
    artist).  Ids are unique with gaps.
    """
    c = catalog.select(F.col("title").alias("song"), "song_id", "artist_id")
    joined = plays(log).join(c, on="song", how="inner")
    instant = from_epoch_millis("ts")
    rows = joined.select(
        F.date_format(instant, "yyyy-MM-dd HH:mm:ss").alias("start_time"),
        F.year(instant).alias("year"), F.month(instant).alias("month"),
        F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    out = assign_sparse_id(rows, "songplay_id")
    return out.select("songplay_id", "start_time", "year", "month", "user_id", "level", "song_id",
                      "artist_id", "session_id", "location", "user_agent")


def songplays_scheduled(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play, once per catalog row matching title, artist and whole-second
    length, or once with NULL ids; the key is the MD5 of session and second."""
    p = plays(log).select("*", round_half_up("length").alias("_secs"))
    c = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                       round_half_up("duration").alias("_secs"), "song_id", "artist_id")
    joined = p.join(c, on=["song", "artist", "_secs"], how="left")
    start = from_epoch_seconds("ts")
    return joined.select(
        md5_key(F.col("sessionId"), start).alias("songplay_id"), start.alias("start_time"),
        user_id_bigint("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


def artist_plays_by_level(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Warehouse-style plays per artist and subscription level, with the name."""
    facts = _warehouse_matches(log, catalog).distinct()
    counts = facts.groupBy("artist_id", "level").agg(F.count(F.lit(1)).alias("plays"))
    return (counts.join(artists_warehouse(catalog), on="artist_id")
            .select("artist_id", "name", "level", "plays"))


def scheduled_key_report(log: DataFrame, catalog: DataFrame, fact: DataFrame) -> DataFrame:
    """Primary-key breaches (repeated and NULL keys) of the scheduled play star.

    ``fact`` is its stored songplays table, which is read for its own keys and for the times.
    """
    parts = [
        key_breaches(fact, "songplays", "songplay_id"),
        key_breaches(users_scheduled(log), "users", "user_id"),
        key_breaches(songs_scheduled(catalog), "songs", "song_id"),
        key_breaches(artists_scheduled(catalog), "artists", "artist_id"),
        key_breaches(times_scheduled(fact), "time", "start_time"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- runners

def _inputs(spark: SparkSession, root: str):
    ensure_utc(spark)
    return read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")


def _catalog_query(builder):
    def run(spark: SparkSession, root: str) -> DataFrame:
        ensure_utc(spark)
        return builder(read_table(spark, root, "song_catalog"))
    run.__doc__ = builder.__doc__
    run.__name__ = builder.__name__ + "_query"
    return run


def _log_query(builder):
    def run(spark: SparkSession, root: str) -> DataFrame:
        ensure_utc(spark)
        return builder(read_table(spark, root, "listen_log"))
    run.__doc__ = builder.__doc__
    run.__name__ = builder.__name__ + "_query"
    return run


songs_oltp_query = _catalog_query(songs_oltp)
songs_warehouse_query = _catalog_query(songs_warehouse)
songs_lake_query = _catalog_query(songs_lake)
songs_scheduled_query = _catalog_query(songs_scheduled)
artists_oltp_query = _catalog_query(artists_oltp)
artists_warehouse_query = _catalog_query(artists_warehouse)
artists_lake_query = _catalog_query(artists_lake)
artists_scheduled_query = _catalog_query(artists_scheduled)
users_oltp_query = _log_query(users_oltp)
users_warehouse_query = _log_query(users_warehouse)
users_lake_query = _log_query(users_lake)
users_scheduled_query = _log_query(users_scheduled)
times_oltp_query = _log_query(times_oltp)
times_warehouse_query = _log_query(times_warehouse)
times_lake_query = _log_query(times_lake)


def times_scheduled_query(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled-style time rows, one per row of the scheduled songplays fact."""
    log, catalog = _inputs(spark, root)
    return times_scheduled(songplays_scheduled(log, catalog))


def artist_plays_by_level_query(spark: SparkSession, root: str) -> DataFrame:
    """Plays per artist and level in the warehouse-style play star."""
    log, catalog = _inputs(spark, root)
    return artist_plays_by_level(log, catalog)


def star_constraint_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and NULL primary keys per table of the scheduled play star."""
    log, catalog = _inputs(spark, root)
    path = work_dir(spark, "checked_songplays")
    songplays_scheduled(log, catalog).write.parquet(path)
    return scheduled_key_report(log, catalog, spark.read.parquet(path))
