"""Schemas of the raw inputs and a reader for the stored input tables.

The inputs are stored as one Parquet table per name under a root folder
(``<root>/<name>.parquet``).  Reads always pass an explicit schema so a job
never depends on inference and a drifted file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SONG_CATALOG = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# The 18 fields of the activity log, in the order the app writes them.
LISTEN_LOG = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CHART_ENTRIES = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("streams", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("region", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("search_key", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TICKET_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "song_catalog": SONG_CATALOG,
    "listen_log": LISTEN_LOG,
    "log_lines": LOG_LINES,
    "chart_entries": CHART_ENTRIES,
    "search_responses": SEARCH_RESPONSES,
    "ticket_lines": TICKET_LINES,
}

INPUT_TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
