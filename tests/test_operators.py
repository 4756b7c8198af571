import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from starloom.functions.text import md5_key, round_half_up, strip_apostrophes
from starloom.functions.time import calendar_parts, from_epoch_millis, from_epoch_seconds
from starloom.operators.dedupe import first_per_key, last_per_key
from starloom.operators.loads import (
    insert_ignore,
    insert_new_members,
    replace_by_key,
    replay_replace_by_key,
    upsert_columns,
)
from starloom.operators.quality import key_breaches, region_coverage


def _nl(v):
    return (1, 0) if v is None else (0, v)


def test_first_and_last_per_key_follow_nulls_last_order(spark):
    rows = [("k", None, "n1"), ("k", 2, "two"), ("k", 1, "one"), ("j", None, "only"), (None, 5, "nullkey")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o"], cols=["v"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], ["o"], cols=["v"]).collect()}
    greatest = {r.k: r.v for r in last_per_key(df, ["k"], ["o"], cols=["v"], nulls_low=True).collect()}
    assert first == {"k": "one", "j": "only", None: "nullkey"}
    assert last == {"k": "n1", "j": "only", None: "nullkey"}
    assert greatest == {"k": "two", "j": "only", None: "nullkey"}


def test_replace_by_key_keeps_batch_repeats_and_readds_null_keys(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (1, "new"), (None, "nul")], "k int, v string")
    once = replace_by_key(target, batch, ["k"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        [(1, "new"), (1, "new"), (2, "keep"), (None, "nul")], key=str)
    twice = replace_by_key(once, batch, ["k"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(
        [(1, "new"), (1, "new"), (2, "keep"), (None, "nul"), (None, "nul")], key=str)


def test_replay_equals_sequential_replace_by_key(spark):
    rnd = random.Random(3)
    rows = [(d, rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b"])) for d in range(5) for _ in range(4)]
    batches = spark.createDataFrame(rows, "seq int, k int, v string").distinct()
    state = spark.createDataFrame([], "k int, v string")
    for d in range(5):
        state = replace_by_key(state, batches.where(F.col("seq") == d).drop("seq"), ["k"])
    want = sorted(map(tuple, state.collect()), key=str)
    got = sorted(map(tuple, replay_replace_by_key(batches, ["k"], "seq").drop("seq").collect()), key=str)
    assert got == want


def test_insert_ignore_and_upsert(spark):
    target = spark.createDataFrame([(1, "A", "free")], "id int, name string, level string")
    batch = spark.createDataFrame([(1, "Z", "paid", 5), (2, "B", "free", 1), (2, "C", "paid", 2)],
                                  "id int, name string, level string, ts int")
    ins = insert_ignore(target, batch.drop("ts"), ["id"], ["name"])
    assert sorted(map(tuple, ins.collect())) == [(1, "A", "free"), (2, "B", "free")]
    up = upsert_columns(target, batch, ["id"], ["level"], ["ts"])
    assert sorted(map(tuple, up.collect())) == [(1, "A", "paid"), (2, "B", "paid")]
    again = upsert_columns(up, batch, ["id"], ["level"], ["ts"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, up.collect()))


def test_insert_new_members_keeps_ids_and_skips_null_keys(spark):
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, name string")
    members = spark.createDataFrame([("y", dt.date(2018, 1, 1)), ("b", dt.date(2018, 1, 3)),
                                     ("a", dt.date(2018, 1, 3)), (None, dt.date(2018, 1, 1)),
                                     ("c", dt.date(2018, 1, 2))], "name string, first_date date")
    out = insert_new_members(dim, members, ["name"], "id", ["first_date", "name"])
    assert sorted(map(tuple, out.collect())) == [(1, "x"), (2, "y"), (3, "c"), (4, "a"), (5, "b")]


def test_key_breaches_and_coverage(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    got = {r.check_name: (r.violations, r.passed) for r in key_breaches(df, "t", "k").collect()}
    assert got == {"duplicate_key": (1, False), "null_key": (2, False)}
    chart = spark.createDataFrame(
        [(dt.date(2018, 10, 1), f"r{i}") for i in range(53)] + [(dt.date(2018, 10, 2), f"r{i}") for i in range(52)],
        "date date, region string")
    cov = {r.date: (r.regions, r.passed) for r in
           region_coverage(chart, dt.date(2018, 10, 1), dt.date(2018, 10, 3)).collect()}
    assert cov == {dt.date(2018, 10, 1): (53, True), dt.date(2018, 10, 2): (52, False),
                   dt.date(2018, 10, 3): (0, False)}


def test_calendar_conventions_and_keys(spark):
    sunday = int(dt.datetime(2018, 11, 25, 13, 5, 7, 250000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    new_year_eve = int(dt.datetime(2018, 12, 31, 23, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(sunday, 77, "It's", 200.5), (new_year_eve, 78, None, -2.5)],
                               "ts bigint, sid bigint, title string, d double")
    out = df.select(
        *[v.alias(f"m_{k}") for k, v in calendar_parts(from_epoch_millis("ts"), "monday0").items()],
        calendar_parts(from_epoch_millis("ts"), "sunday0")["weekday"].alias("s0"),
        calendar_parts(from_epoch_millis("ts"), "sunday1")["weekday"].alias("s1"),
        md5_key(F.col("sid"), from_epoch_seconds("ts")).alias("key"),
        from_epoch_millis("ts").alias("ms"), strip_apostrophes("title").alias("t"),
        round_half_up("d").alias("r")).collect()
    assert (out[0].m_weekday, out[0].s0, out[0].s1) == (6, 0, 1)
    assert (out[1].m_week, out[1].m_year) == (1, 2018)
    assert out[0].key == hashlib.md5(b"772018-11-25 13:05:07").hexdigest()
    assert out[0].ms.microsecond == 250000
    assert (out[0].t, out[1].t) == ("Its", None)
    assert (int(out[0].r), int(out[1].r)) == (201, -3)


def test_conform_to(spark):
    from starloom.operators.layout import conform_to
    from pyspark.sql import types as T

    batch = spark.createDataFrame([("7", "x", "1.5"), ("", "y", "n/a")], "a string, b string, c string")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    assert [tuple(r) for r in conform_to(batch, target).collect()] == [(7, "x", 1.5), (None, "y", None)]


def test_stage_json_paths_and_scalar_check(spark):
    from starloom.operators.quality import check_scalar, enforce
    from starloom.sources.files import stage_json_paths
    from pyspark.sql import types as T

    # Made-up raw log lines.
    lines = spark.createDataFrame([('{"ts": 1541030400000, "userId": "12", "song": "A \\"B\\""}',),
                                   ('{"ts": "n/a", "userID": 5}',)], "line string")
    schema = T.StructType([T.StructField("ts", T.LongType()), T.StructField("user_id", T.LongType()),
                           T.StructField("song", T.StringType())])
    out = stage_json_paths(lines, {"ts": "$.ts", "user_id": "$.userId", "song": "$.song"}, schema)
    assert [tuple(r) for r in out.collect()] == [(1541030400000, 12, 'A "B"'), (None, None, None)]
    out.createOrReplaceTempView("staged_lines")
    ok = check_scalar(spark, "SELECT count(*) FROM staged_lines WHERE ts IS NULL", 1, "one bad ts")
    assert enforce(ok).count() == 1
    bad = check_scalar(spark, "SELECT count(*) FROM staged_lines", 5, "five rows")
    try:
        enforce(bad)
        raise AssertionError("expected a failed check")
    except ValueError as exc:
        assert "five rows" in str(exc)


def test_scale_settings_grow_with_input():
    from starloom.session import scale_settings

    small = scale_settings(1 << 30, 8)
    big = scale_settings(100 << 40, 4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(scale_settings(1 << 40, 8, shuffle_bytes=1 << 38)["spark.sql.shuffle.partitions"]) == 1024
    assert int(big["spark.sql.shuffle.partitions"]) == 40960
    assert small["spark.sql.autoBroadcastJoinThreshold"] == big["spark.sql.autoBroadcastJoinThreshold"]


def test_work_dirs_are_fresh_and_under_the_configured_root(spark):
    from starloom.session import work_dir

    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    root = spark.conf.get("spark.starloom.workDir")
    assert a != b and a.startswith(root) and b.startswith(root)
