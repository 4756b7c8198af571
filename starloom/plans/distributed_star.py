"""The warehouse-style play star stored for joins, and its plays with all their dimensions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.distribution import Distribution, read_distributed, store_distributed
from starloom.plans import play_star as ps
from starloom.session import ensure_utc, work_dir
from starloom.tables import read_table

#: Fact and songs share a key; the fact and the times are read by time.
LAYOUTS = {
    "songplays": Distribution("key", "song_id", sort="start_time"),
    "songs": Distribution("key", "song_id"),
    "users": Distribution(),
    "artists": Distribution(),
    "time": Distribution(sort="start_time"),
}


def store_star(spark: SparkSession, catalog: DataFrame, log: DataFrame, database: str, location: str,
               layouts: dict[str, Distribution] | None = None) -> dict[str, Distribution]:
    """Store the five tables in ``database``; ``layouts`` replaces the default layout of the tables it names."""
    layouts = LAYOUTS | (layouts or {})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    tables = {"songplays": ps.songplays_warehouse(log, catalog), "songs": ps.songs_warehouse(catalog),
              "users": ps.users_warehouse(log), "artists": ps.artists_warehouse(catalog), "time": ps.times_warehouse(log)}
    for name, rows in tables.items():
        store_distributed(rows, f"`{database}`.`{name}`", layouts[name])
    return layouts


def plays_with_dimensions(spark: SparkSession, database: str, layouts: dict[str, Distribution]) -> DataFrame:
    """Every stored play with its user, song, artist and time; a member that is missing gives NULLs.

    Songs come first, while the fact still lies in the order of its own buckets, and artists next,
    while the plays of one song still lie together.  Users come last, so that no other join moves
    their names.
    """
    stored = {name: read_distributed(spark, f"`{database}`.`{name}`", layout)
              for name, layout in layouts.items() if name != "songplays"}
    return (spark.table(f"`{database}`.`songplays`")
            .join(stored["songs"].select("song_id", "title", "year", "duration"), "song_id", "left")
            .join(stored["artists"].select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
            .join(stored["time"].select("start_time", "hour", "weekday"), "start_time", "left")
            .join(stored["users"].select("user_id", "first_name", "last_name", "gender"), "user_id", "left")
            .select("songplay_id", "start_time", "user_id", "first_name", "last_name", "gender", "level", "song_id", "title",
                    "year", "duration", "artist_id", "artist_name", "session_id", "hour", "weekday"))


def distributed_star_query(spark: SparkSession, root: str, layouts: dict[str, Distribution] | None = None) -> DataFrame:
    """Store the star by distribution and sort keys; return its plays with their dimensions."""
    ensure_utc(spark)
    database = f"distributed_star_{uuid.uuid4().hex[:10]}"
    layouts = store_star(spark, read_table(spark, root, "song_catalog"), read_table(spark, root, "listen_log"),
                         database, work_dir(spark, "distributed_star"), layouts)
    return plays_with_dimensions(spark, database, layouts)
