"""Listening and chart analytics.

Activity-log questions (when do users listen, who is active, what is played,
how sessions look, which plays miss the catalog) and chart questions (monthly
top tracks, artists and albums per region, chart entries, region coverage).
All are grouped aggregates or ranked windows over already-aggregated rows, so
the heavy part of each plan combines map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import round_half_up, strip_apostrophes
from starloom.functions.time import from_epoch_millis
from starloom.operators.dedupe import first_per_key
from starloom.operators.quality import region_coverage
from starloom.plans.play_star import plays
from starloom.session import ensure_utc
from starloom.tables import LISTEN_LOG, read_table

CHART_START = dt.date(2018, 10, 1)
CHART_END = dt.date(2018, 11, 30)


def _known_user_id() -> Column:
    """The user id when it names a user, else NULL (so distinct counts skip it)."""
    return F.when(F.col("userId") != "", F.col("userId"))


def _day() -> Column:
    return F.to_date(from_epoch_millis("ts"))


# ---------------------------------------------------------------- activity log

def plays_by_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day, over all days; repeated rows count."""
    return (plays(log).where(F.col("ts").isNotNull())
            .groupBy(F.hour(from_epoch_millis("ts")).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct playing users per UTC day and level."""
    return (plays(log).where(F.col("ts").isNotNull() & (F.col("userId") != ""))
            .groupBy(_day().alias("day"), "level")
            .agg(F.count_distinct("userId").alias("users")))


def top_songs_weekly(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-played (song, artist) pairs of each ISO week (Monday start)."""
    week = F.to_date(F.date_trunc("week", from_epoch_millis("ts"))).alias("week_start")
    counts = (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull()
                               & F.col("ts").isNotNull())
              .groupBy(week, "song", "artist").agg(F.count(F.lit(1)).alias("plays")))
    return top_n(counts, ["week_start"], [F.desc("plays"), F.asc("song"), F.asc("artist")], n) \
        .select("week_start", "rank", "song", "artist", "plays")


def daily_level_changes(log: DataFrame) -> DataFrame:
    """Submitted upgrades and downgrades per UTC day: events and distinct users."""
    return (log.where(F.col("page").isin("Submit Upgrade", "Submit Downgrade") & F.col("ts").isNotNull())
            .groupBy(_day().alias("day"), "page")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(_known_user_id()).alias("users")))


def session_play_counts(log: DataFrame) -> DataFrame:
    """Per (session, user): events, plays, first and last event time, seconds played."""
    is_play = F.col("page") == "NextSong"
    return log.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.timestamp_millis(F.min("ts")).alias("started"),
        F.timestamp_millis(F.max("ts")).alias("ended"),
        F.sum(F.when(is_play, F.col("length"))).alias("listened"),
    )


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays whose exact (title, artist) is not in the catalog, per (song, artist)."""
    known = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    missing = plays(log).join(known, on=["song", "artist"], how="left_anti")
    return missing.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_known_user_id()).alias("users"))


def page_values(log: DataFrame) -> DataFrame:
    """Distinct non-NULL page names in binary order."""
    return log.where(F.col("page").isNotNull()).select("page").distinct().orderBy("page")


def describe_values(df: DataFrame, col: str, source: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of one column."""
    v = F.col(col)
    return df.where(v.isNotNull()).agg(
        F.lit(source).alias("source"), F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"), F.min(v).cast("double").alias("min_value"),
        F.max(v).cast("double").alias("max_value"))


def length_summary(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summary statistics of play lengths and catalog durations."""
    return describe_values(log, "length", "listen_log.length").unionByName(
        describe_values(catalog, "duration", "song_catalog.duration"))


def downgrade_phase(log: DataFrame) -> DataFrame:
    """Label each user event with the number of that user's downgrade submissions
    at or after it.

    Submissions of later hours come from one count per user and hour; a window over
    the user's events of one hour adds those of the same hour.  So no task holds the
    whole history of a very active user.
    """
    rows = log.where(F.col("userId").isNotNull() & (F.col("userId") != "")).select(
        F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "page", "level", F.floor(F.col("ts") / 3_600_000).alias("_hour"))
    submitted = F.count_if(F.col("page") == "Submit Downgrade")
    after = Window.partitionBy("user_id").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = rows.groupBy("user_id", "_hour").agg(submitted.alias("_n")).select(
        "user_id", "_hour", F.coalesce(F.sum("_n").over(after), F.lit(0)).alias("_later"))
    onwards = Window.partitionBy("user_id", "_hour").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_now", submitted.over(onwards)).join(later, ["user_id", "_hour"]).select(
        "user_id", "ts", "session_id", "item_in_session", "page", "level", (F.col("_now") + F.col("_later")).alias("phase"))


def repeated_events(log: DataFrame) -> DataFrame:
    """Rows against distinct rows of the activity log per UTC day of ts.

    Rows are first counted per day and SHA-256 digest of the whole row, which takes a fraction
    of the row's own room in every task; the second aggregate then only sees distinct rows.
    """
    # Adding zero makes -0.0 the same as 0.0, as it is when values are compared.
    values = [(F.col(f.name) + F.lit(0.0) if f.dataType == T.DoubleType() else F.col(f.name)).alias(f.name) for f in LISTEN_LOG.fields]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
    per_row = log.groupBy(_day().alias("day"), digest.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("day").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def artist_attribute_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids whose catalog rows disagree on name, location or coordinates.

    NULL counts as a value of its own (wrapping in a struct keeps it in the
    distinct count) and '' as another.
    """
    out = catalog.groupBy("artist_id").agg(
        F.count_distinct(F.struct("artist_name")).alias("names"),
        F.count_distinct(F.struct("artist_location")).alias("locations"),
        F.count_distinct(F.struct("artist_latitude", "artist_longitude")).alias("coords"))
    return out.where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("coords") > 1))


# ---------------------------------------------------------------- charts

def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; adds ``rank`` from 1.

    The ``row_number() <= n`` filter lets Spark cut each group to ``n`` rows on
    both sides of the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def charted_rows(chart: DataFrame) -> DataFrame:
    """Distinct chart rows, so a chart loaded twice counts once."""
    return chart.distinct()


def monthly_top(chart: DataFrame, by: Sequence[str], n: int = 10) -> DataFrame:
    """Top ``n`` members (``by`` columns) by stream total per region and month."""
    rows = charted_rows(chart).where(F.col("streams").isNotNull() & F.col("region").isNotNull())
    for c in by:
        rows = rows.where(F.col(c).isNotNull())
    totals = (rows.groupBy("region", F.trunc("date", "month").alias("month"), *by)
              .agg(F.sum(F.col("streams").cast("bigint")).alias("total_streams")))
    ranked = top_n(totals, ["region", "month"], [F.desc("total_streams"), *[F.asc(c) for c in by]], n)
    return ranked.select("region", "month", F.col("rank").cast("int").alias("rank"), *by, "total_streams")


def chart_trends_top(chart: DataFrame, n: int = 10) -> DataFrame:
    """Most-streamed tracks (by URL) per region and month."""
    return monthly_top(chart, ["url"], n)


def chart_artist_trends(chart: DataFrame, n: int = 10) -> DataFrame:
    """Most-streamed artists (exact text) per region and month."""
    return monthly_top(chart, ["artist"], n)


def chart_new_entries(chart: DataFrame) -> DataFrame:
    """Each track's first chart day per region, with its best position that day."""
    first = (chart.where(F.col("region").isNotNull())
             .groupBy("region", "url").agg(F.min(F.struct("date", "position")).alias("_f")))
    return first.select("region", "url", F.col("_f.date").alias("date"), F.col("_f.position").alias("position"))


def daily_region_coverage(chart: DataFrame, start: dt.date = CHART_START, end: dt.date = CHART_END,
                          minimum: int = 53) -> DataFrame:
    """Distinct regions per chart day in ``start..end`` against the required minimum."""
    return region_coverage(chart.where(F.col("region").isNotNull()), start, end, minimum)


def missing_region_days(chart: DataFrame, start: dt.date = CHART_START, end: dt.date = CHART_END) -> DataFrame:
    """(date, region) pairs of the span with no chart row, over all charted regions.

    Each region row expands to the span's calendar (a bounded sequence), and
    the pairs present in the chart are removed with an anti join.
    """
    regions = chart.where(F.col("region").isNotNull()).select("region").distinct()
    grid = regions.select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"), "region")
    present = chart.where(F.col("region").isNotNull()).select("date", "region")
    return grid.join(present, on=["date", "region"], how="left_anti")


# ---------------------------------------------------------------- runners

def _log(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "listen_log")


def _chart(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "chart_entries")


def plays_by_hour_query(spark, root):
    """Plays per hour of day."""
    return plays_by_hour(_log(spark, root))


def daily_active_users_query(spark, root):
    """Distinct listening users per day and level."""
    return daily_active_users(_log(spark, root))


def top_songs_weekly_query(spark, root):
    """Ten most-played songs per week."""
    return top_songs_weekly(_log(spark, root))


def daily_level_changes_query(spark, root):
    """Upgrade and downgrade submissions per day."""
    return daily_level_changes(_log(spark, root))


def session_play_counts_query(spark, root):
    """Per-session summary."""
    return session_play_counts(_log(spark, root))


def unmatched_play_report_query(spark, root):
    """Plays without an exact catalog match."""
    return unmatched_plays(_log(spark, root), read_table(spark, root, "song_catalog"))


def page_values_query(spark, root):
    """Distinct page names."""
    return page_values(_log(spark, root))


def length_summary_query(spark, root):
    """Statistics of play lengths and catalog durations."""
    return length_summary(_log(spark, root), read_table(spark, root, "song_catalog"))


def downgrade_phase_query(spark, root):
    """Downgrade phase of each user event."""
    return downgrade_phase(_log(spark, root))


def repeated_event_report_query(spark, root):
    """Redelivered events per day."""
    return repeated_events(_log(spark, root))


def artist_attribute_conflicts_query(spark, root):
    """Artist ids with conflicting catalog attributes."""
    ensure_utc(spark)
    return artist_attribute_conflicts(read_table(spark, root, "song_catalog"))


def chart_trends_top_query(spark, root):
    """Top tracks per region and month."""
    return chart_trends_top(_chart(spark, root))


def chart_artist_trends_query(spark, root):
    """Top artists per region and month."""
    return chart_artist_trends(_chart(spark, root))


def chart_new_entries_query(spark, root):
    """First chart day of each track per region."""
    return chart_new_entries(_chart(spark, root))


def daily_region_coverage_query(spark, root):
    """Region coverage per chart day."""
    return daily_region_coverage(_chart(spark, root))


def chart_missing_region_days_query(spark, root):
    """Region charts that never arrived."""
    return missing_region_days(_chart(spark, root))


# ---------------------------------------------------------------- chart turnover and match rates

def chart_track_runs(chart: DataFrame) -> DataFrame:
    """How long each track stays on each region's chart.

    Per (region, url): the first and last chart date, the number of distinct
    chart days, the best (smallest) position and the total streams over
    distinct chart rows.
    """
    rows = charted_rows(chart).where(F.col("region").isNotNull())
    return rows.groupBy("region", "url").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("chart_days"), F.min("position").alias("best_position"),
        F.sum(F.col("streams").cast("bigint")).alias("total_streams"))


def catalog_match_rates(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, and how many find a catalog song under each match rule.

    ``exact``        title and artist equal as text;
    ``stripped``     title, artist and exact length equal after removing apostrophes;
    ``whole_second`` title and artist equal and lengths equal after half-up
                     rounding to whole seconds.
    Plays of one song on one day are counted first, and only these counts are joined: each
    rule is a left join against that rule's distinct catalog keys (so it never multiplies a
    play) adding a match flag, and one aggregate per day sums the flagged plays.
    """
    p = plays(log).where(F.col("ts").isNotNull()).groupBy(_day().alias("day"), "song", "artist", "length").agg(
        F.count("*").alias("n")).select(
        "day", "n",
        F.col("song").alias("exact_t"), F.col("artist").alias("exact_a"),
        strip_apostrophes("song").alias("stripped_t"), strip_apostrophes("artist").alias("stripped_a"),
        F.col("length").alias("stripped_d"),
        F.col("song").alias("whole_second_t"), F.col("artist").alias("whole_second_a"),
        round_half_up("length").alias("whole_second_d"))
    keys = {
        "exact": [F.col("title"), F.col("artist_name")],
        "stripped": [strip_apostrophes("title"), strip_apostrophes("artist_name"), F.col("duration")],
        "whole_second": [F.col("title"), F.col("artist_name"), round_half_up("duration")],
    }
    for rule, cols in keys.items():
        names = [f"{rule}_{suffix}" for suffix in ("t", "a", "d")[:len(cols)]]
        distinct_keys = (catalog.select(*[c.alias(n) for c, n in zip(cols, names)]).distinct()
                         .withColumn(f"matched_{rule}", F.lit(True)))
        p = p.join(distinct_keys, on=names, how="left")
    return p.groupBy("day").agg(
        F.sum("n").alias("plays"),
        *[F.sum(F.when(F.col(f"matched_{r}"), F.col("n")).otherwise(0)).alias(f"matched_{r}") for r in keys])


def chart_track_runs_query(spark, root):
    """Chart runs of each track per region."""
    return chart_track_runs(_chart(spark, root))


def catalog_match_rates_query(spark, root):
    """Daily plays matched to the catalog under three match rules."""
    return catalog_match_rates(_log(spark, root), read_table(spark, root, "song_catalog"))


# ---------------------------------------------------------------- subscription periods

HOUR_MS = 3_600_000


def user_level_periods(log: DataFrame) -> DataFrame:
    """Each user's subscription periods: maximal runs of events at one level.

    Events are ordered by (ts, sessionId, itemInSession, level).  Runs are found
    inside (user, hour) buckets with a window, which bounds every window
    partition by one hour of one user, however active the user is; the run
    summaries (a few per user and hour) are then stitched per user, merging a
    run with the previous one when the level did not change across the hour
    boundary.  ``period`` numbers a user's periods from 1.
    """
    rows = log.where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("level").isNotNull()
                     & F.col("ts").isNotNull())
    rows = rows.select("userId", "ts", "sessionId", "itemInSession", "level",
                       F.floor(F.col("ts") / HOUR_MS).alias("_hour"))
    in_hour = Window.partitionBy("userId", "_hour").orderBy("ts", "sessionId", "itemInSession", "level")
    changed = F.lag("level").over(in_hour).isNull() | (F.lag("level").over(in_hour) != F.col("level"))
    marked = rows.withColumn("_start", changed.cast("int"))
    marked = marked.withColumn("_run", F.sum("_start").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy("userId", "_hour", "_run").agg(
        F.first("level").alias("level"), F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    per_user = Window.partitionBy("userId").orderBy("_hour", "_run")
    new_period = F.lag("level").over(per_user).isNull() | (F.lag("level").over(per_user) != F.col("level"))
    runs = runs.withColumn("period", F.sum(new_period.cast("bigint")).over(
        per_user.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(F.col("userId").alias("user_id"), "period", "level").agg(
        F.timestamp_millis(F.min("_first")).alias("started"), F.timestamp_millis(F.max("_last")).alias("ended"),
        F.sum("_n").alias("events"))


def user_level_periods_query(spark, root):
    """Subscription periods of every user."""
    return user_level_periods(_log(spark, root))


def session_gap_stats(log: DataFrame) -> DataFrame:
    """Seconds between consecutive plays of a session, per level of the later play.

    Redelivered events count once (distinct play rows).  Plays are ordered by
    (ts, itemInSession, level, song, artist) within each (sessionId, userId);
    one window partition is one listening session, so its size is bounded by a
    session, not by how active the user is overall.
    """
    p = (plays(log).where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull())
         .select("sessionId", "userId", "ts", "itemInSession", "level", "song", "artist").distinct())
    w = Window.partitionBy("sessionId", "userId").orderBy(
        "ts", "itemInSession", *[F.col(c).asc_nulls_last() for c in ("level", "song", "artist")])
    gaps = p.select("level", ((F.col("ts") - F.lag("ts").over(w)) / 1000.0).alias("gap"))
    return (gaps.where(F.col("gap").isNotNull())
            .groupBy("level").agg(F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_gap_seconds"),
                                  F.max("gap").alias("max_gap_seconds")))


def session_gap_stats_query(spark, root):
    """Gaps between consecutive plays within sessions, per level."""
    return session_gap_stats(_log(spark, root))


def region_hit_share(chart: DataFrame) -> DataFrame:
    """Share of each region's daily chart streams taken by tracks charting in
    every region that day.

    Over distinct chart rows with a region and streams: a track is global on a
    date when it charts in as many regions as charted that date.  Per (date,
    region): total streams, streams of global tracks, and their ratio.
    """
    rows = charted_rows(chart).where(F.col("region").isNotNull() & F.col("streams").isNotNull())
    day_regions = rows.groupBy("date").agg(F.count_distinct("region").alias("_regions"))
    track_regions = rows.groupBy("date", "url").agg(F.count_distinct("region").alias("_track_regions"))
    global_tracks = (track_regions.join(day_regions, on="date")
                     .where(F.col("_track_regions") == F.col("_regions")).select("date", "url")
                     .withColumn("_global", F.lit(True)))
    tagged = rows.join(global_tracks, on=["date", "url"], how="left")
    streams = F.col("streams").cast("bigint")
    out = tagged.groupBy("date", "region").agg(
        F.sum(streams).alias("total_streams"),
        F.coalesce(F.sum(F.when(F.col("_global"), streams)), F.lit(0).cast("bigint")).alias("hit_streams"))
    return out.withColumn("hit_share", F.when(F.col("total_streams") != 0,
                                              F.col("hit_streams") / F.col("total_streams")))


def region_hit_share_query(spark, root):
    """Daily share of chart streams taken by tracks charting everywhere."""
    return region_hit_share(_chart(spark, root))


def listener_retention_weekly(log: DataFrame) -> DataFrame:
    """Per ISO week (Monday start) and level: playing users, how many of them
    play again (at any level) the following week, and that share.

    The share is NULL for a week whose following week has no plays at all, so
    the last week of the data does not read as zero retention.
    """
    week = F.to_date(F.date_trunc("week", from_epoch_millis("ts")))
    uw = (plays(log).where(F.col("ts").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != ""))
          .select("userId", "level", week.alias("week_start")).distinct())
    active = uw.select("userId", "week_start").distinct()
    again = active.select("userId", F.date_sub("week_start", 7).alias("week_start"), F.lit(True).alias("_again"))
    weeks = active.select("week_start").distinct()
    followed = weeks.select(F.date_sub("week_start", 7).alias("week_start"), F.lit(True).alias("_followed"))
    counts = (uw.join(again, on=["userId", "week_start"], how="left")
              .groupBy("week_start", "level")
              .agg(F.count(F.lit(1)).alias("users"),
                   F.count_if(F.coalesce(F.col("_again"), F.lit(False))).alias("retained")))
    out = counts.join(followed, on="week_start", how="left")
    return out.select("week_start", "level", "users", "retained",
                      F.when(F.col("_followed"), F.col("retained") / F.col("users")).alias("retention"))


def listener_retention_weekly_query(spark, root):
    """Week-over-week retention of playing users per level."""
    return listener_retention_weekly(_log(spark, root))


DAY_MS = 86_400_000


def upgrade_conversion(log: DataFrame, days: int = 7) -> DataFrame:
    """Per cohort week (ISO week of a user's first play): users whose first play
    was at level ``free``, how many submit an upgrade within ``days`` days of
    that first play, and the share, NULL while some of the days lie beyond the log.

    The first play is a survivor per user (grouped, map-side combined); the
    upgrade submissions, a few per user, are joined to it by user.
    """
    known = F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("ts").isNotNull()
    p = plays(log).where(known).select("userId", "ts", "sessionId", "itemInSession", "level")
    first = first_per_key(p, ["userId"], ["ts", "sessionId", "itemInSession", "level"], cols=["ts", "level"])
    free = first.where(F.col("level") == "free").select("userId", F.col("ts").alias("_first"))
    ups = log.where(known & (F.col("page") == "Submit Upgrade")).select("userId", F.col("ts").alias("_up"))
    converted = (free.join(ups, on="userId")
                 .where(F.col("_up").between(F.col("_first"), F.col("_first") + F.lit(days * DAY_MS)))
                 .select("userId").distinct().withColumn("_converted", F.lit(True)))
    cohort = (free.withColumn("week_start", F.to_date(F.date_trunc("week", from_epoch_millis("_first"))))
              .join(converted, on="userId", how="left"))
    out = cohort.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("free_users"),
        F.count_if(F.coalesce(F.col("_converted"), F.lit(False))).alias("converted"),
        F.max("_first").alias("_last_start"))
    complete = log.agg(F.max("ts") - F.lit(days * DAY_MS)).scalar()
    return out.select("week_start", "free_users", "converted", F.when(
        F.col("_last_start") <= complete, F.col("converted") / F.col("free_users")).alias("conversion"))


def upgrade_conversion_query(spark, root):
    """Seven-day upgrade conversion of free users per cohort week."""
    return upgrade_conversion(_log(spark, root))


def skip_rate_by_song(log: DataFrame, within_seconds: int = 30) -> DataFrame:
    """Per (song, artist): plays, plays followed within ``within_seconds`` by the
    next play of the same session, and that share.

    Redelivered events count once (distinct play rows).  The next play is
    found with a window per (sessionId, userId) in (ts, itemInSession, song,
    artist, length) order, so a window partition is one listening session.
    """
    p = (plays(log).where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull()
                          & F.col("song").isNotNull() & F.col("artist").isNotNull())
         .select("sessionId", "userId", "ts", "itemInSession", "song", "artist", "length").distinct())
    w = Window.partitionBy("sessionId", "userId").orderBy(
        "ts", "itemInSession", "song", "artist", F.col("length").asc_nulls_last())
    gap = F.lead("ts").over(w) - F.col("ts")
    flagged = p.select("song", "artist", (gap < within_seconds * 1000).alias("_skipped"))
    out = flagged.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.coalesce(F.col("_skipped"), F.lit(False))).alias("skipped"))
    return out.withColumn("skip_rate", F.col("skipped") / F.col("plays"))


def skip_rate_by_song_query(spark, root):
    """Share of each song's plays skipped within 30 seconds."""
    return skip_rate_by_song(_log(spark, root))


def artist_reach_by_region(log: DataFrame) -> DataFrame:
    """Distinct listeners per artist and region, the text after the last comma of the play's location.

    Plays without such a region, a known user or an artist are left out.
    """
    region = F.trim(F.substring_index("location", ",", -1))
    p = plays(log).where((F.col("artist") != "") & (F.col("userId") != "") & F.col("location").contains(","))
    return (p.select("artist", region.alias("region"), "userId").where(F.col("region") != "")
            .groupBy("artist", "region").agg(F.count_distinct("userId").alias("listeners")))


def artist_reach_by_region_query(spark, root):
    """Distinct listeners per artist and location region."""
    return artist_reach_by_region(_log(spark, root))
