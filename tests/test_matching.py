"""Repaired matches, reconciled facts and songs heard together."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.plans import matching
from starloom.plans.reference_sql import reference_sql
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", [("match_repair", matching.match_repair_query), ("played_together", matching.played_together_query),
                                        ("recommend_songs", matching.recommend_songs_query)])
def test_matches_reference_sql(spark, scale, name, query):
    root = data_root(scale)
    assert_same(query(spark, root), root, reference_sql(name))


def test_long_sessions_are_split_without_changing_counts(spark):
    songs = 700  # made-up plays: one session above two blocks, one short
    rows = [("NextSong", f"s{k}", "a", 1, "9") for k in range(songs)] + [("NextSong", f"s{k}", "a", 2, "9") for k in range(3)]
    log = spark.createDataFrame(rows, "page string, song string, artist string, sessionId long, userId string")
    found = matching.played_together(log, top=songs)
    assert found.count() == songs * (songs - 1)
    assert found.where("sessions = 2").count() == 6 and found.agg(F.max("sessions")).first()[0] == 2


@pytest.mark.parametrize("query", [matching.played_together, matching.recommend_songs])
def test_pairs_of_songs_are_counted_without_being_shuffled(spark, query):
    # Made-up plays.  A row per pair is far more than the plays themselves, so none may be moved to count it.
    rows = [("NextSong", f"s{k}", "a", k % 7, "9") for k in range(40)]
    plan = query(spark.createDataFrame(rows, "page string, song string, artist string, sessionId long, userId string"))
    moved = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan._jdf.queryExecution().executedPlan().toString())
    assert moved and not [keys for keys in moved if "other#" in keys and ("number#" in keys or "song#" in keys)]


def test_candidates_are_sent_as_lists_also_when_a_user_has_many(spark, monkeypatch):
    # Made-up plays that come twice: users of 15 songs and one of 30; then plays without a session, user or song.
    rows = [("NextSong", f"s{k + 5 * user}", "a", k % 3, str(user)) for user in range(6) for k in range(15 if user else 30)] * 2
    rows += [("NextSong", "s3", "a", None, "5"), ("NextSong", "s4", "a", 2, ""), ("NextSong", None, "a", 2, "5"), ("NextSong", "s1", "a", 7, None)]
    log = spark.createDataFrame(rows, "page string, song string, artist string, sessionId long, userId string")
    found = matching.recommend_songs(log)
    moved = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    # Known songs are moved like this once, to be made distinct; candidates never.
    assert len([keys for keys in moved if "user_id#" in keys and "number#" in keys]) == 1
    expected = sorted(found.collect())
    heard = {(r[4], r[1]) for r in rows if r[1] and r[4]}
    assert expected and not [r for r in expected if (r.user_id, r.song) in heard]
    for share in (0, 200, 10_000):
        monkeypatch.setattr(matching, "_tasks", lambda rows, pairs, share=share: (3, share))
        assert sorted(matching.recommend_songs(log).collect()) == expected


def test_facts_agree_with_their_log(spark):
    rows = matching.source_reconciliation_query(spark, data_root("sf0.001")).collect()
    days = {r.day for r in rows}
    assert len(rows) == 4 * len(days)
    for r in rows:
        if r.star == "oltp":
            assert r.lost == 0 and r.fact_rows == r.plays
        elif r.star == "scheduled":
            assert r.lost == 0 and r.fact_rows >= r.plays
        elif r.star == "lake":
            assert 0 <= r.lost <= r.plays and r.fact_rows >= r.plays - r.lost
        else:
            assert 0 <= r.lost <= r.plays and (r.fact_rows > 0) == (r.lost < r.plays)


def test_lost_plays_are_traced_through_odd_texts_and_ids(spark):
    # Made-up plays of one day: (song, artist, session, user), how often, and which loads lose them.
    plays = [(("A", "x", 1, "7"), 3, ""), (("A", "y", 1, "7"), 2, "warehouse"), (("A", None, 1, "7"), 1, "warehouse"),
             ((None, "x", 1, "7"), 2, "warehouse lake"), (("B", "x", 1, "7"), 4, "warehouse lake"), (("C", "x", 1, "7"), 5, "warehouse"),
             (("A", "x", None, "7"), 1, "warehouse"), (("A", "x", 1, ""), 2, "warehouse"), (("A", "x", 1, None), 1, "warehouse")]
    rows = [("NextSong", 1_541_030_580_254, *play) for play, times, _ in plays for _ in range(times)]
    rows += [("Home", 1_541_030_580_254, "A", "x", 1, "7"), ("NextSong", None, "A", "x", 1, "7")]
    log = spark.createDataFrame(rows, "page string, ts long, song string, artist string, sessionId long, userId string")
    catalog = spark.createDataFrame([("A", "x", "s1", "a1"), ("A", "x", "s2", "a1"), ("C", "x", None, "a1"), (None, "x", "s3", "a1")],
                                    "title string, artist_name string, song_id string, artist_id string")
    stars = ["oltp", "warehouse", "lake", "scheduled"]
    fact = spark.createDataFrame([(1,)], "n int").selectExpr("timestamp '2018-11-01 01:00:00' as start_time")
    found = {r.star: r for r in matching.reconcile_facts(log, catalog, dict.fromkeys(stars, fact)).collect()}
    total = sum(times for _, times, _ in plays)
    assert {star: (r.plays, r.lost, r.fact_rows) for star, r in found.items()} == {
        star: (total, sum(times for _, times, lost in plays if star in lost.split()), 1) for star in stars}
