import datetime as dt
import json
import os

from starloom.sources.files import read_folders, read_json_lines, read_json_tree, read_run_slice, write_parquet, write_sorted
from starloom.tables import LISTEN_LOG, SONG_CATALOG


def test_json_tree_and_lines_read_with_explicit_schema(spark, scratch_dir):
    # Made-up catalog files, one object per file in a three-level tree.
    songs = [{"song_id": f"SO{i}", "num_songs": 1, "artist_id": f"AR{i % 2}", "artist_latitude": None,
              "artist_longitude": 1.5, "artist_location": "", "artist_name": "Zoë \"Z\"", "title": f"T'{i}",
              "duration": 200.12345, "year": 0} for i in range(4)]
    for i, s in enumerate(songs):
        folder = os.path.join(scratch_dir, "song_data", "A", "B", chr(ord("C") + i))
        os.makedirs(folder)
        with open(os.path.join(folder, f"{s['song_id']}.json"), "w", encoding="utf-8") as fh:
            json.dump(s, fh, ensure_ascii=False)
    with open(os.path.join(scratch_dir, "song_data", "A", "notes.txt"), "w") as fh:
        fh.write("not a song")
    tree = read_json_tree(spark, os.path.join(scratch_dir, "song_data"), SONG_CATALOG)
    assert sorted(r.song_id for r in tree.collect()) == ["SO0", "SO1", "SO2", "SO3"]
    assert tree.where("artist_location = ''").count() == 4

    day = os.path.join(scratch_dir, "log_data", "2018", "11")
    os.makedirs(day)
    for d in (1, 2):
        with open(os.path.join(day, f"2018-11-0{d}-events.json"), "w") as fh:
            for k in range(3):
                fh.write(json.dumps({"ts": 1541030400000 + d * 86_400_000 + k, "userId": str(k), "page": "NextSong"}) + "\n")
    lines = read_json_lines(spark, os.path.join(scratch_dir, "log_data", "*", "*", "*.json"), LISTEN_LOG)
    assert lines.count() == 6 and lines.schema == LISTEN_LOG
    one_day = read_run_slice(spark, os.path.join(scratch_dir, "log_data", "{date:%Y/%m}", "{date:%Y-%m-%d}-events.json"),
                             dt.date(2018, 11, 2), LISTEN_LOG)
    assert one_day.count() == 3


def test_write_sorted_orders_each_file(spark, scratch_dir):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS k")
    path = os.path.join(scratch_dir, "sorted")
    write_sorted(df, path, ["k"])
    back = spark.read.parquet(path)
    assert back.count() == 1000
    files = [[r.k for r in spark.read.parquet(f).coalesce(1).collect()] for f in back.inputFiles()]
    assert all(keys == sorted(keys) for keys in files)
    spans = sorted((keys[0], keys[-1]) for keys in files if keys)
    assert all(before[1] <= after[0] for before, after in zip(spans, spans[1:]))


def test_many_folders_get_one_file_each(spark, scratch_dir):
    path = f"{scratch_dir}/by_key"
    rows = spark.range(40).selectExpr("id % 10 as key", "id")
    write_parquet(rows, path, ["key"], layout="hash")
    folders = [d for d in os.listdir(path) if d.startswith("key=")]
    assert len(folders) == 10
    assert all(len(os.listdir(f"{path}/{d}")) == 1 for d in folders)
    assert sorted(map(tuple, spark.read.parquet(path).select("key", "id").collect())) == sorted((n % 10, n) for n in range(40))


def test_folders_keep_every_value(spark, scratch_dir):
    # Made-up keys with characters that folder names and URIs escape.
    keys = ["a b+c", "100%", "%41", "x/y=z", "Zoë: \"q\"?", "[1]{2}^", "back\\slash", "line\nbreak", "'#*", None, ""]
    rows = spark.createDataFrame([(year, key, n) for year in (None, 1999) for n, key in enumerate(keys * 2)], "year int, key string, n int")
    path = f"{scratch_dir}/a folder+100%"
    for _ in range(2):
        write_parquet(rows, path, ["year", "key"], layout="hash")
    expected = sorted(((r.year, r.key or None, r.n) for r in rows.collect()), key=str)
    assert sorted(map(tuple, read_folders(spark, path, rows.schema, ["year", "key"]).collect()), key=str) == expected
    assert sorted(map(tuple, spark.read.schema(rows.schema).parquet(path).select("year", "key", "n").collect()), key=str) == expected
    assert os.path.exists(f"{path}/_SUCCESS")


def test_many_folders_are_not_written_by_hadoop(spark, scratch_dir):
    path = f"{scratch_dir}/songs"
    rows = spark.range(40).selectExpr("id % 10 as key", "id")
    write_parquet(rows, path, ["key"], layout="hash")
    assert not [f for _, _, files in os.walk(f"{path}/key=1") for f in files if f.endswith(".crc")]
    assert {os.path.basename(f).count("-") for _, _, files in os.walk(f"{path}/key=1") for f in files} == {1}
    found = read_folders(spark, path, rows.schema, ["key"])
    assert "PartitionFilters: []" in found._jdf.queryExecution().toString() and found.where("key = id % 10").count() == 40
