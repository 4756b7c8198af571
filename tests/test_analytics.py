import pytest

from starloom.plans import analytics as an
from starloom.tables import LISTEN_LOG

CASES = [
    ("plays_by_hour", an.plays_by_hour_query),
    ("artist_reach_by_region", an.artist_reach_by_region_query),
    ("daily_active_users", an.daily_active_users_query),
    ("top_songs_weekly", an.top_songs_weekly_query),
    ("daily_level_changes", an.daily_level_changes_query),
    ("session_play_counts", an.session_play_counts_query),
    ("unmatched_play_report", an.unmatched_play_report_query),
    ("page_values", an.page_values_query),
    ("length_summary", an.length_summary_query),
    ("downgrade_phase", an.downgrade_phase_query),
    ("repeated_event_report", an.repeated_event_report_query),
    ("artist_attribute_conflicts", an.artist_attribute_conflicts_query),
    ("chart_trends_top", an.chart_trends_top_query),
    ("chart_artist_trends", an.chart_artist_trends_query),
    ("chart_new_entries", an.chart_new_entries_query),
    ("daily_region_coverage", an.daily_region_coverage_query),
    ("chart_missing_region_days", an.chart_missing_region_days_query),
    ("chart_track_runs", an.chart_track_runs_query),
    ("catalog_match_rates", an.catalog_match_rates_query),
    ("user_level_periods", an.user_level_periods_query),
    ("session_gap_stats", an.session_gap_stats_query),
    ("region_hit_share", an.region_hit_share_query),
    ("listener_retention_weekly", an.listener_retention_weekly_query),
    ("upgrade_conversion", an.upgrade_conversion_query),
    ("skip_rate_by_song", an.skip_rate_by_song_query),
]


def test_downgrade_phase_ties_and_repeats(spark):
    # Made-up events: a repeated downgrade submission and an event sharing its time.
    rows = [
        ("u1", 100, 1, 0, "NextSong", "paid"),
        ("u1", 200, 1, 1, "Submit Downgrade", "paid"),
        ("u1", 200, 1, 1, "Submit Downgrade", "paid"),
        ("u1", 200, 1, 2, "Home", "paid"),
        ("u1", 300, 1, 3, "Submit Downgrade", "free"),
        ("u1", 400, 1, 4, "NextSong", "free"),
        ("", 150, 2, 0, "Home", "free"),
        ("u2", 50, 3, 0, "Home", "free"),
    ]
    df = spark.createDataFrame(rows, "userId string, ts bigint, sessionId bigint, itemInSession int, page string, level string")
    got = {(r.ts, r.item_in_session, r.user_id): r.phase for r in an.downgrade_phase(df).collect()}
    assert got == {(100, 0, "u1"): 3, (200, 1, "u1"): 3, (200, 2, "u1"): 3, (300, 3, "u1"): 1,
                   (400, 4, "u1"): 0, (50, 0, "u2"): 0}
    assert an.downgrade_phase(df).count() == 7


def test_level_periods_stitch_across_hours(spark):
    # Made-up events: user u1 is free, then paid across an hour boundary, then free again.
    hour = 3_600_000
    rows = [("u1", 10, 1, 0, "free"), ("u1", hour - 1, 1, 1, "free"), ("u1", hour + 5, 1, 2, "free"),
            ("u1", hour + 9, 1, 3, "paid"), ("u1", 3 * hour, 2, 0, "paid"), ("u1", 3 * hour + 1, 2, 1, "free"),
            ("", 20, 3, 0, "free"), ("u2", 7, 4, 0, "paid")]
    df = spark.createDataFrame(rows, "userId string, ts bigint, sessionId bigint, itemInSession int, level string")
    got = sorted((r.user_id, r.period, r.level, r.events) for r in an.user_level_periods(df).collect())
    assert got == [("u1", 1, "free", 3), ("u1", 2, "paid", 2), ("u1", 3, "free", 1), ("u2", 1, "paid", 1)]


def test_repeated_events_compare_whole_rows_by_short_digests(spark):
    # Made-up events: a copy that only differs in the sign of zero, and rows whose values would be alike when joined as text.
    def event(**values):
        return {"page": "NextSong", "ts": 1541030400000, **values}

    rows = [event(length=0.0), event(length=-0.0), event(length=None), event(artist="a", song=None), event(artist=None, song="a"),
            event(artist="", song="a"), event(artist="", song="a"), event(length=float("nan")), event(length=float("nan"))]
    found = an.repeated_events(spark.createDataFrame([tuple(r.get(c) for c in LISTEN_LOG.fieldNames()) for r in rows], LISTEN_LOG))
    assert [tuple(r)[1:] for r in found.collect()] == [(9, 6, 3)]
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not [line for line in moved if "userAgent" in line]
