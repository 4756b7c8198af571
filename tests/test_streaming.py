import json

from pyspark.sql import functions as F

from starloom.plans import play_star as ps
from starloom.session import work_dir
from starloom.sources.log_lines import accepted, parse_log_lines
from starloom.streaming import QUARANTINED, STAGED, hourly_play_counts, ingest_log_files, maintain_play_star, read_ingested
from starloom.tables import LISTEN_LOG, LOG_LINES
from tests.conftest import data_root
from tests.oracle import normalized, spark_rows

HOUR = 3_600_000


def _event(ts, user, song="S", artist="A", length=200.0, page="NextSong", **extra):
    # Made-up activity-log event.
    e = {"artist": artist, "auth": "Logged In", "firstName": "F", "gender": "F", "itemInSession": 0,
         "lastName": "L", "length": length, "level": "free", "location": "X, Y", "method": "PUT",
         "page": page, "registration": 1.0, "sessionId": 1, "song": song, "status": 200, "ts": ts,
         "userAgent": "ua", "userId": user}
    e.update(extra)
    return json.dumps(e)


def _land(spark, landing, rows):
    spark.createDataFrame(rows, LOG_LINES).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_takes_each_file_once_across_restarts(spark):
    run = work_dir(spark, "test_stream_ingest")
    day1 = [("log/2018-11-01-events.json", 1, _event(1541030400000, "7")),
            ("log/2018-11-01-events.json", 2, "{cut off"),
            ("log/2018-11-01-events.json", 3, _event(1541030400000, "7"))]
    day2 = [("log/2018-11-02-events.json", 1, _event(1541030400000 + 30 * HOUR, "8")),
            ("log/2018-11-02-events.json", 2, '{"ts": "n/a"}'),
            ("log/2018-11-02-events.json", 3, _event(1541030400000 + 2 * HOUR, "9"))]
    args = (f"{run}/landing", f"{run}/staging", f"{run}/quarantine", f"{run}/cp")
    _land(spark, f"{run}/landing", day1)
    ingest_log_files(spark, *args)
    ingest_log_files(spark, *args)
    _land(spark, f"{run}/landing", day2)
    ingest_log_files(spark, *args)
    staged = read_ingested(spark, f"{run}/staging", STAGED)
    assert sorted((r.file[-17:-12], r.line_no) for r in staged.collect()) == [
        ("11-01", 1), ("11-01", 3), ("11-02", 1), ("11-02", 3)]
    reasons = sorted(r.reason for r in read_ingested(spark, f"{run}/quarantine", QUARANTINED).collect())
    assert reasons == ["bad_json", "bad_ts"]

    hourly_out = f"{run}/hourly"
    hourly_play_counts(spark, f"{run}/landing", hourly_out, f"{run}/cp_hourly")
    hours = {r.hour_start.hour + 24 * (r.hour_start.day - 1): (r.plays, r.users)
             for r in spark.read.parquet(hourly_out + "/hourly").collect()}
    assert hours == {0: (2, 1), 2: (1, 1), 30: (1, 1)}


def test_stream_results_equal_batch_results(spark):
    root = data_root("sf0.001")
    run = work_dir(spark, "test_stream_star")
    lines = spark.read.parquet(root + "/log_lines.parquet")
    catalog = spark.read.parquet(root + "/song_catalog.parquet")
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    cut = files[len(files) // 2]
    for part in (lines.where(F.col("file") < cut), lines.where(F.col("file") >= cut)):
        part.repartition("file").write.mode("append").parquet(f"{run}/landing")
        maintain_play_star(spark, f"{run}/landing", catalog, f"{run}/star", f"{run}/cp_star", files_per_trigger=3)
        hourly_play_counts(spark, f"{run}/landing", f"{run}/hourly", f"{run}/cp_hourly", files_per_trigger=2)
    batch_log = accepted(parse_log_lines(lines))
    want = ps.songplays_scheduled(batch_log, catalog)
    got = spark.read.parquet(f"{run}/star/songplays").select(*ps.FACT_COLUMNS)
    assert normalized(spark_rows(got)) == normalized(spark_rows(want))

    plays = ps.plays(batch_log).withColumn("hour_start", F.date_trunc("hour", F.timestamp_millis("ts")))
    want_hourly = plays.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"))
    got_hourly = spark.read.parquet(f"{run}/hourly/hourly").select("hour_start", "plays", "users")
    assert normalized(spark_rows(got_hourly)) == normalized(spark_rows(want_hourly))


def test_batches_without_plays_are_harmless(spark):
    run = work_dir(spark, "test_stream_empty")
    catalog = spark.read.parquet(data_root("sf0.001") + "/song_catalog.parquet")
    # Made-up file whose only lines are rejected or are not plays.
    _land(spark, f"{run}/landing", [("log/2018-11-03-events.json", 1, "not json"),
                                    ("log/2018-11-03-events.json", 2, _event(1541203200000, "4", page="Home"))])
    maintain_play_star(spark, f"{run}/landing", catalog, f"{run}/star", f"{run}/cp_star")
    hourly_play_counts(spark, f"{run}/landing", f"{run}/hourly", f"{run}/cp_hourly")
    assert spark.read.parquet(f"{run}/star/time").count() == 0
