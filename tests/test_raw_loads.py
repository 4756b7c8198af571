"""Loads that start from raw folders; all files are made up for the tests."""

import gzip
import json
import os

from starloom.plans import raw_loads
from starloom.plans.play_star import times_oltp, users_oltp
from starloom.tables import SONG_CATALOG

DAY = 86_400_000
FIRST = 1_541_030_400_000  # 2018-11-01
SONGS = [{"song_id": f"S{k}", "artist_id": f"A{k}", "artist_name": f"n{k}", "title": f"t{k}", "duration": 100.5 + k,
          "year": 0, "num_songs": 1} for k in range(4)]


def line(day, user, song, level="free", late=0, page="NextSong"):
    return json.dumps({"ts": FIRST + (day - late) * DAY + user, "userId": str(user), "song": f"t{song}", "artist": f"n{song}",
                       "length": 100.5 + song, "level": level, "page": page, "sessionId": day, "itemInSession": 0, "firstName": "f"})


LINES = {1: [line(0, 1, 0), line(0, 2, 9), line(0, 2, 9), "{cut off", ""],
         2: [line(1, 1, 1, "paid"), line(1, 3, 2), line(1, 2, 0, late=1), line(1, 4, 0, page="Home")],
         3: [line(2, 3, 3), line(2, 1, 3, "paid")]}


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if path.endswith(".gz") else open)(path, "wt", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_lake_load_ignores_how_files_are_spread(spark, scratch_dir):
    write(f"{scratch_dir}/one/songs/all.json", map(json.dumps, SONGS))
    write(f"{scratch_dir}/one/logs/2018.json", [x for day in LINES.values() for x in day])
    for k, song in enumerate(SONGS):
        write(f"{scratch_dir}/two/songs/{k % 2}/{k}/s{k}.json", [json.dumps(song)])
    for day, lines in LINES.items():
        write(f"{scratch_dir}/two/logs/2018/{day}/2018-11-0{day}.json{'.gz' * (day % 2)}", lines[::-1])
    facts = [raw_loads.run_lake_folders(spark, f"{scratch_dir}/{k}/songs", f"{scratch_dir}/{k}/logs", f"{scratch_dir}/{k}/out")
             .drop("songplay_id") for k in ("one", "two")]
    assert sorted(map(str, facts[0].collect())) == sorted(map(str, facts[1].collect()))
    assert facts[0].count() == 6


def test_each_day_is_appended_once(spark, scratch_dir):
    out, logs = f"{scratch_dir}/star", f"{scratch_dir}/logs"
    catalog = spark.createDataFrame([tuple(song.get(c) for c in SONG_CATALOG.fieldNames()) for song in SONGS], SONG_CATALOG)
    for day in (1, 2):
        write(f"{logs}/2018/2018-11-0{day}-events.json{'.gz' * (day % 2)}", LINES[day])
    raw_loads.append_days(spark, logs, catalog, out)
    # A run that stopped before its ledger entry: its folder must neither count nor stay.
    spark.sql("select 3L user_id, 'x' first_name, 'x' last_name, 'x' gender, 'x' level, true new").write.parquet(
        f"{out}/users/run_date=2018-11-03")
    write(f"{logs}/late/2018-11-03-events.json", LINES[3])
    for _ in range(2):
        ledger = [tuple(r)[1:] for r in raw_loads.append_days(spark, logs, catalog, out).orderBy("run_date").collect()]
        assert ledger == [(3, 1, 2, 0, 2, 3), (3, 3, 1, 1, 2, 6), (2, 2, 0, 0, 2, 8)]
    fact = spark.read.parquet(f"{out}/songplays")
    assert sorted(r.songplay_id for r in fact.collect()) == list(range(1, 9))
    events = raw_loads.read_log_files(spark, logs)
    assert sorted(map(tuple, raw_loads.current_users(spark, out).collect())) == sorted(map(tuple, users_oltp(events).collect()))
    assert spark.read.parquet(f"{out}/time").count() == times_oltp(events).count()


def test_catalog_is_prepared_once_for_all_days(spark, scratch_dir, monkeypatch):
    catalog = spark.createDataFrame([tuple(song.get(c) for c in SONG_CATALOG.fieldNames()) for song in SONGS], SONG_CATALOG)
    calls, build = [], raw_loads.ps.artists_oltp
    monkeypatch.setattr(raw_loads.ps, "artists_oltp", lambda catalog: calls.append(1) or build(catalog))
    counts = []
    for days in (1, 3):
        for day in range(1, days + 1):
            write(f"{scratch_dir}/{days}/logs/2018-11-0{day}-events.json", LINES[day])
        calls.clear()
        assert raw_loads.append_days(spark, f"{scratch_dir}/{days}/logs", catalog, f"{scratch_dir}/{days}/star").count() == days
        counts.append(len(calls))
    assert counts[0] == counts[1]
