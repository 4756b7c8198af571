"""The chart star: daily top-N chart rows enriched with track metadata.

Fact ``streams`` (date, position, track, artist, album, region, streams) with
dimensions ``tracks`` (by URL), ``artists`` (by exact name), ``albums`` (by name
and type) and ``regions``.  Dimension ids are dense from 1 in order of the
member's first chart date, then its natural key, so loading days one at a
time or a whole range at once gives the same ids, and ids never change once
given.

A day is loaded only when its chart covers enough regions.  Loading a range
is one job: coverage, enrichment, extracts, new members and the fact slice are
computed for all passing days together.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.search import first_hit_udf
from starloom.functions.text import search_key
from starloom.operators.dedupe import first_per_key
from starloom.operators.keys import assign_identity
from starloom.operators.loads import (
    insert_new_members,
    load_if_empty,
    read_or_empty,
    replace_by_key,
    replay_replace_by_key,
    replace_fact_slice,
    table_exists,
    write_table_state,
)
from starloom.operators.quality import DataQualityError, missing_slices, region_coverage
from starloom.plans.analytics import top_n
from starloom.session import ensure_utc, work_dir
from starloom.sources.files import read_csv_positional, write_csv
from starloom.tables import CHART_ENTRIES, read_table

log = logging.getLogger(__name__)

MIN_REGIONS = 53
DEFAULT_RUN_DATE = dt.date(2018, 11, 15)
CHART_START = dt.date(2018, 10, 1)
CHART_END = dt.date(2018, 11, 30)

ENRICHMENT = T.StructType([
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("track_url", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("album_release_date", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("explicit", T.BooleanType()),
])
TRACKS = T.StructType([
    T.StructField("track_id", T.LongType()), T.StructField("track_url", T.StringType()),
    T.StructField("track_name", T.StringType()), T.StructField("duration", T.IntegerType()),
    T.StructField("popularity", T.IntegerType()), T.StructField("explicit", T.BooleanType()),
])
ARTISTS = T.StructType([T.StructField("artist_id", T.LongType()), T.StructField("artist_name", T.StringType())])
ALBUMS = T.StructType([
    T.StructField("album_id", T.LongType()), T.StructField("album_name", T.StringType()),
    T.StructField("album_type", T.StringType()), T.StructField("release_date", T.StringType()),
])
REGIONS = T.StructType([T.StructField("region_id", T.LongType()), T.StructField("region_name", T.StringType())])
STREAMS = T.StructType([
    T.StructField("event_stamp_date", T.DateType()), T.StructField("position", T.IntegerType()),
    T.StructField("track_id", T.LongType()), T.StructField("artist_id", T.LongType()),
    T.StructField("album_id", T.LongType()), T.StructField("region_id", T.LongType()),
    T.StructField("stream_count", T.IntegerType()),
])
ANSWERS = T.StructType([T.StructField("search_key", T.StringType()), T.StructField("body", T.StringType()),
                        T.StructField("fetched_at", T.TimestampType())])


# ---------------------------------------------------------------- enrichment

def charted_tracks(chart: DataFrame) -> DataFrame:
    """Distinct (track_name, artist, url) with a name and an artist, and their search key."""
    return (chart.where(F.col("track_name").isNotNull() & F.col("artist").isNotNull())
            .select("track_name", "artist", "url").distinct()
            .withColumn("search_key", search_key("artist", "track_name")))


def first_answers(responses: DataFrame) -> DataFrame:
    """One stored answer per search key: earliest fetch, then smallest body."""
    return (responses.groupBy("search_key").agg(F.min(F.struct("fetched_at", "body")).alias("_a"))
            .select("search_key", F.col("_a.body").alias("body")))


def fetch_answers(keys: DataFrame, provider: Callable[[str], str], partitions: int | None = None) -> DataFrame:
    """Ask a live metadata service once per distinct search key.

    ``provider(search_key) -> body`` runs inside tasks; an exception fails the
    task and so the job, while an empty answer is simply stored.  The number
    of partitions bounds how many calls run at once.  Store the result before
    joining it, since Spark may rerun a task.
    """
    distinct = keys.select("search_key").distinct()
    if partitions:
        distinct = distinct.repartition(partitions)

    def call(batches):
        for batch in batches:
            now = pd.Timestamp.now(tz="UTC")
            bodies = [provider(k) for k in batch["search_key"]]
            yield pd.DataFrame({"search_key": batch["search_key"], "body": bodies, "fetched_at": now})

    return distinct.mapInPandas(call, schema=ANSWERS)


def track_enrichment(chart: DataFrame, responses: DataFrame) -> DataFrame:
    """Metadata of every charted track with a usable first search hit.

    Tracks without an answer, with an empty answer or with an incomplete hit
    are skipped; duplicate rows are removed.  Only answers to the chart's own
    searches are parsed.
    """
    tracks = charted_tracks(chart)
    asked = responses.join(tracks.select("search_key").distinct(), on="search_key", how="left_semi")
    answers = first_answers(asked.select(*responses.columns)).withColumn("_hit", first_hit_udf("body")).where(F.col("_hit.ok"))
    joined = tracks.join(answers, on="search_key", how="inner")
    return joined.select(
        "track_name", F.col("artist").alias("artist_name"), F.col("url").alias("track_url"),
        "_hit.album_name", "_hit.album_type", "_hit.album_release_date", "_hit.popularity",
        "_hit.duration", "_hit.explicit").distinct()


def _enriched_rows(chart: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Chart rows whose (track_name, artist, url) has enrichment, with its columns."""
    e = enrichment.withColumnRenamed("artist_name", "artist").withColumnRenamed("track_url", "url")
    return chart.join(e, on=["track_name", "artist", "url"], how="inner")


# ---------------------------------------------------------------- dimensions

def _dense(members: DataFrame, key: list[str], id_col: str) -> DataFrame:
    return assign_identity(members, ["first_date", *key], id_col, start=1)


def tracks_dim(chart: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Enriched tracks by URL, ids by first enriched chart date then URL.

    Attributes come from the URL's enrichment row that is first by track
    name, then artist name.
    """
    first = (_enriched_rows(chart, enrichment).groupBy(F.col("url").alias("track_url"))
             .agg(F.min("date").alias("first_date")))
    attrs = first_per_key(enrichment, ["track_url"], ["track_name", "artist_name"],
                          cols=["track_name", "duration", "popularity", "explicit"])
    return _dense(first.join(attrs, on="track_url"), ["track_url"], "track_id").select(*TRACKS.fieldNames())


def artists_dim(chart: DataFrame) -> DataFrame:
    """Every charted artist name (exact text), ids by first chart date then name."""
    members = (chart.where(F.col("artist").isNotNull())
               .groupBy(F.col("artist").alias("artist_name")).agg(F.min("date").alias("first_date")))
    return _dense(members, ["artist_name"], "artist_id").select(*ARTISTS.fieldNames())


def albums_dim(chart: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Albums by (name, type) with the smallest release date text; ids by first
    chart date, then name, then type."""
    e = enrichment.where(F.col("album_name").isNotNull() & F.col("album_type").isNotNull())
    release = e.groupBy("album_name", "album_type").agg(F.min("album_release_date").alias("release_date"))
    first = (_enriched_rows(chart, e).groupBy("album_name", "album_type")
             .agg(F.min("date").alias("first_date")))
    members = first.join(release, on=["album_name", "album_type"])
    return _dense(members, ["album_name", "album_type"], "album_id").select(*ALBUMS.fieldNames())


def regions_dim(chart: DataFrame) -> DataFrame:
    """Every charted region, ids by first chart date then name."""
    members = (chart.where(F.col("region").isNotNull())
               .groupBy(F.col("region").alias("region_name")).agg(F.min("date").alias("first_date")))
    return _dense(members, ["region_name"], "region_id").select(*REGIONS.fieldNames())


def album_trends(chart: DataFrame, enrichment: DataFrame, n: int = 10) -> DataFrame:
    """Most-streamed albums per region and month through the tracks' metadata."""
    e = enrichment.where(F.col("album_name").isNotNull() & F.col("album_type").isNotNull())
    rows = _enriched_rows(
        chart.distinct().where(F.col("streams").isNotNull() & F.col("region").isNotNull()), e)
    totals = (rows.groupBy("region", F.trunc("date", "month").alias("month"), "album_name", "album_type")
              .agg(F.sum(F.col("streams").cast("bigint")).alias("total_streams")))
    ranked = top_n(totals, ["region", "month"],
                   [F.desc("total_streams"), F.asc("album_name"), F.asc("album_type")], n)
    return ranked.select("region", "month", F.col("rank").cast("int").alias("rank"),
                         "album_name", "album_type", "total_streams")


def fact_rows(chart: DataFrame, enrichment: DataFrame, tracks: DataFrame, artists: DataFrame,
              albums: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct chart rows with their four dimension ids (NULL when unknown).

    Enrichment and every dimension are unique on their join keys, so the joins
    never fan out and one distinct over the output columns suffices (a chart
    loaded twice counts once) without first shuffling the whole chart.
    """
    e = (enrichment.select("track_name", F.col("artist_name").alias("artist"), F.col("track_url").alias("url"),
                           "album_name", "album_type"))
    with_album = chart.join(e, on=["track_name", "artist", "url"], how="left")
    out = (with_album
           .join(tracks.select(F.col("track_url").alias("url"), "track_id"), on="url", how="left")
           .join(artists.select(F.col("artist_name").alias("artist"), "artist_id"), on="artist", how="left")
           .join(albums.select("album_name", "album_type", "album_id"), on=["album_name", "album_type"], how="left")
           .join(regions.select(F.col("region_name").alias("region"), "region_id"), on="region", how="left"))
    return out.select(F.col("date").alias("event_stamp_date"), "position", "track_id", "artist_id",
                      "album_id", "region_id", F.col("streams").alias("stream_count")).distinct()


# ---------------------------------------------------------------- loads

class ChartStar:
    """Folder layout of one chart star and its staging area."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def scratch(self) -> str:
        return self.path("_scratch")


def stage_chart(spark: SparkSession, star: ChartStar, chart: DataFrame) -> bool:
    """Copy the chart into staging only when staging holds no rows yet."""
    return load_if_empty(spark, star.path("staging_chart"), chart)


SKIPPED = T.StructType([T.StructField("date", T.DateType()), T.StructField("regions", T.LongType())])


def _passing_dates(chart: DataFrame, start: dt.date, end: dt.date, minimum: int) -> tuple[list, list]:
    report = region_coverage(chart.where(F.col("region").isNotNull()), start, end, minimum).collect()
    passing = sorted(r["date"] for r in report if r["passed"])
    failing = sorted((r["date"], int(r["regions"])) for r in report if not r["passed"])
    return passing, failing


def _record_skipped(spark: SparkSession, star: ChartStar, start: dt.date, end: dt.date, failing: list) -> None:
    """Keep ``skipped_dates`` = days below coverage; a rerun of a range replaces its days."""
    current = read_or_empty(spark, star.path("skipped_dates"), SKIPPED)
    kept = current.where(~F.col("date").between(F.lit(start), F.lit(end)))
    write_table_state(kept.unionByName(spark.createDataFrame(failing, SKIPPED)),
                      star.path("skipped_dates"), star.scratch)


def _new_members(dim: DataFrame, members: DataFrame, key: list[str], id_col: str) -> DataFrame:
    return insert_new_members(dim, members, key, id_col, ["first_date", *key])


def load_chart_days(spark: SparkSession, star: ChartStar, responses: DataFrame, start: dt.date, end: dt.date,
                    minimum: int = MIN_REGIONS, require_all: bool = False) -> list:
    """Load every passing day of ``start..end`` from staging into the star.

    Days with fewer than ``minimum`` regions are skipped (or fail the run when
    ``require_all``).  For the passing days: enrich their tracks, write one
    headerless CSV extract per day and fail if one is missing or empty, merge
    the extracts into track metadata by URL, add new dimension members above
    the current ids, and replace the days' fact rows at the same positions.
    Returns the loaded dates.
    """
    ensure_utc(spark)
    staged = spark.read.schema(CHART_ENTRIES).parquet(star.path("staging_chart"))
    passing, failing = _passing_dates(staged, start, end, minimum)
    _record_skipped(spark, star, start, end, failing)
    if failing:
        shown = ", ".join(f"{d} ({n} regions)" for d, n in failing)
        log.warning("chart days below %d regions, skipped: %s", minimum, shown)
        if require_all:
            raise DataQualityError(f"chart coverage below {minimum} regions on {shown}")
    if not passing:
        return []
    rows = staged.where(F.col("date").isin(passing))
    # One row per enriched track: small, and used by the extract, every
    # dimension and the fact, so it is computed once per load.
    enrichment = track_enrichment(rows, responses).persist()
    try:
        return _load_passing(spark, star, rows, enrichment, passing)
    finally:
        enrichment.unpersist()


def _load_passing(spark: SparkSession, star: ChartStar, rows: DataFrame, enrichment: DataFrame,
                  passing: list) -> list:
    """Extracts, track metadata, new dimension members and fact slices of the passing days."""
    # Daily extracts of enriched metadata, then the check that each day has one.
    day_tracks = rows.select("date", "track_name", F.col("artist").alias("artist_name"),
                             F.col("url").alias("track_url")).distinct()
    extract = day_tracks.join(enrichment, on=["track_name", "artist_name", "track_url"])
    absent = missing_slices(extract, "date", passing[0], passing[-1]).where(F.col("date").isin(passing)).collect()
    if absent:
        raise DataQualityError(f"missing or empty track extract for {', '.join(str(r['date']) for r in absent)}")
    extract_path = star.path("extracts")
    write_csv(extract.select("date", *ENRICHMENT.fieldNames()), extract_path, header=False,
              partition_by=["date"], replace_partitions_only=True)
    written = read_csv_positional(spark, extract_path,
                                  T.StructType([*ENRICHMENT.fields, T.StructField("date", T.DateType())]))
    # As after loading day by day: a track keeps the rows of its last day.
    written = replay_replace_by_key(written.where(F.col("date").isin(passing)), ["track_url"], "date")
    metadata = read_or_empty(spark, star.path("track_metadata"), ENRICHMENT)
    write_table_state(replace_by_key(metadata, written.select(*ENRICHMENT.fieldNames()), ["track_url"]),
                      star.path("track_metadata"), star.scratch)

    enriched = _enriched_rows(rows, enrichment)
    first_day = {
        "tracks": enriched.groupBy(F.col("url").alias("track_url")).agg(F.min("date").alias("first_date")),
        "artists": rows.where(F.col("artist").isNotNull()).groupBy(F.col("artist").alias("artist_name"))
        .agg(F.min("date").alias("first_date")),
        "regions": rows.where(F.col("region").isNotNull()).groupBy(F.col("region").alias("region_name"))
        .agg(F.min("date").alias("first_date")),
        "albums": enriched.where(F.col("album_name").isNotNull() & F.col("album_type").isNotNull())
        .groupBy("album_name", "album_type").agg(F.min("date").alias("first_date")),
    }
    # Attributes as first seen: taken from the rows of the member's first day.
    on_first = enriched.join(first_day["tracks"].withColumnRenamed("track_url", "url"), on="url") \
        .where(F.col("date") == F.col("first_date"))
    track_attrs = first_per_key(on_first.withColumnRenamed("url", "track_url"), ["track_url"],
                                ["track_name", "artist"], cols=["track_name", "duration", "popularity", "explicit"])
    album_first = enriched.join(first_day["albums"], on=["album_name", "album_type"]) \
        .where(F.col("date") == F.col("first_date"))
    album_attrs = album_first.groupBy("album_name", "album_type").agg(
        F.min("album_release_date").alias("release_date"))

    members = {
        "tracks": (first_day["tracks"].join(track_attrs, on="track_url"), ["track_url"], "track_id", TRACKS),
        "artists": (first_day["artists"], ["artist_name"], "artist_id", ARTISTS),
        "albums": (first_day["albums"].join(album_attrs, on=["album_name", "album_type"]),
                   ["album_name", "album_type"], "album_id", ALBUMS),
        "regions": (first_day["regions"], ["region_name"], "region_id", REGIONS),
    }
    dims = {}
    for name, (fresh, key, id_col, schema) in members.items():
        current = read_or_empty(spark, star.path(name), schema)
        write_table_state(_new_members(current, fresh, key, id_col), star.path(name), star.scratch)
        dims[name] = spark.read.schema(schema).parquet(star.path(name))

    batch = fact_rows(rows, enrichment, dims["tracks"], dims["artists"], dims["albums"], dims["regions"])
    fact_path = star.path("streams")
    current = read_or_empty(spark, fact_path, STREAMS).where(F.col("event_stamp_date").isin(passing))
    new_slice = replace_fact_slice(current, batch, ["event_stamp_date", "position"])
    staged_slice = f"{star.scratch}/streams_slice_{uuid.uuid4().hex[:12]}"
    new_slice.write.mode("overwrite").parquet(staged_slice)
    (spark.read.schema(STREAMS).parquet(staged_slice)
     .repartition("event_stamp_date", "region_id").sortWithinPartitions("event_stamp_date", "region_id", "position")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_stamp_date").parquet(fact_path))
    return passing


def read_fact(spark: SparkSession, star: ChartStar, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows of ``start..end`` (date filters prune partitions)."""
    if not table_exists(spark, star.path("streams")):
        return spark.createDataFrame([], STREAMS)
    fact = spark.read.parquet(star.path("streams"))
    return (fact.where(F.col("event_stamp_date").between(F.lit(start), F.lit(end)))
            .select(*STREAMS.fieldNames()))


def run_daily(spark: SparkSession, star: ChartStar, chart: DataFrame, responses: DataFrame,
              run_date: dt.date, minimum: int = MIN_REGIONS) -> DataFrame:
    """Daily load of one date: stage if empty, require coverage, load, return the day's fact."""
    stage_chart(spark, star, chart)
    load_chart_days(spark, star, responses, run_date, run_date, minimum, require_all=True)
    return read_fact(spark, star, run_date, run_date)


def run_backfill(spark: SparkSession, star: ChartStar, chart: DataFrame, responses: DataFrame,
                 start: dt.date, end: dt.date, minimum: int = MIN_REGIONS) -> DataFrame:
    """Reprocess ``start..end`` in one job, skipping days below coverage; returns the range's fact."""
    stage_chart(spark, star, chart)
    load_chart_days(spark, star, responses, start, end, minimum)
    return read_fact(spark, star, start, end)


# ---------------------------------------------------------------- runners

def _inputs(spark: SparkSession, root: str):
    ensure_utc(spark)
    return read_table(spark, root, "chart_entries"), read_table(spark, root, "search_responses")


def track_enrichment_query(spark, root):
    """Search metadata of every charted track."""
    chart, responses = _inputs(spark, root)
    return track_enrichment(chart, responses)


def chart_tracks_dim_query(spark, root):
    """Tracks dimension over all chart days."""
    chart, responses = _inputs(spark, root)
    return tracks_dim(chart, track_enrichment(chart, responses))


def chart_artists_dim_query(spark, root):
    """Artists dimension over all chart days."""
    chart, _ = _inputs(spark, root)
    return artists_dim(chart)


def chart_albums_dim_query(spark, root):
    """Albums dimension over all chart days."""
    chart, responses = _inputs(spark, root)
    return albums_dim(chart, track_enrichment(chart, responses))


def chart_regions_dim_query(spark, root):
    """Regions dimension over all chart days."""
    chart, _ = _inputs(spark, root)
    return regions_dim(chart)


def chart_album_trends_query(spark, root):
    """Top albums per region and month."""
    chart, responses = _inputs(spark, root)
    return album_trends(chart, track_enrichment(chart, responses))


def chart_star_daily_job_query(spark, root, run_date: dt.date = DEFAULT_RUN_DATE):
    """Load every earlier chart day, then run the daily load of ``run_date``."""
    chart, responses = _inputs(spark, root)
    star = ChartStar(work_dir(spark, "chart_star"))
    stage_chart(spark, star, chart)
    first = spark.read.parquet(star.path("staging_chart")).agg(F.min("date")).first()[0]
    if first is not None and first < run_date:
        load_chart_days(spark, star, responses, first, run_date - dt.timedelta(days=1))
    return run_daily(spark, star, chart, responses, run_date)


def chart_backfill_job_query(spark, root, start: dt.date = CHART_START, end: dt.date = CHART_END):
    """Backfill the whole chart period in one job."""
    chart, responses = _inputs(spark, root)
    return run_backfill(spark, ChartStar(work_dir(spark, "chart_star")), chart, responses, start, end)
