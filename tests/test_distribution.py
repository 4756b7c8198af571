"""Tables stored by distribution: joins without a shuffle, and rows that no layout changes."""

import re
import uuid

import pytest

from starloom.operators import distribution
from starloom.operators.distribution import Distribution, read_distributed, store_distributed
from starloom.plans import distributed_star as star
from starloom.plans import play_star as ps
from starloom.tables import read_table
from tests.conftest import data_root
from tests.oracle import normalized, spark_rows


@pytest.fixture
def database(spark, scratch_dir):
    name = f"distribution_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/{name}'")
    return name


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_of_one_key_join_without_a_shuffle(spark, database):
    by_key = Distribution("key", "k", sort="v")
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, 7, id % 50) as k", "id as v")
    store_distributed(rows, f"{database}.a", by_key)
    store_distributed(rows.groupBy("k").count().withColumnRenamed("count", "v"), f"{database}.b", by_key)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a, b = (read_distributed(spark, f"{database}.{t}", by_key) for t in "ab")
        joined = a.join(b.withColumnRenamed("v", "n"), "k")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_copied_table_leaves_the_other_side_in_place(spark, database, monkeypatch):
    copied = Distribution("all")
    store_distributed(spark.range(10), f"{database}.small", copied)
    store_distributed(spark.range(1000), f"{database}.large", Distribution("even", sort="id"))
    large = spark.table(f"{database}.large")
    plan = _plan(large.join(read_distributed(spark, f"{database}.small", copied), "id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(distribution, "COPY_LIMIT", 0)
    assert "ResolvedHint" not in read_distributed(spark, f"{database}.small", copied)._jdf.queryExecution().analyzed().toString()


def test_no_layout_changes_the_plays(spark):
    root = data_root("sf0.001")
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    fact = ps.songplays_warehouse(log, catalog)
    songs = ps.songs_warehouse(catalog).select("song_id", "title", "year", "duration")
    found = star.distributed_star_query(spark, root)
    rows = normalized(spark_rows(found))
    assert normalized(spark_rows(found.select("songplay_id", "user_id", "level", "song_id", "title", "year", "duration"))) == normalized(
        spark_rows(fact.join(songs, "song_id", "left").select("songplay_id", "user_id", "level", "song_id", "title", "year", "duration")))
    assert found.where("first_name is null or hour is null or artist_name is null").count() < found.count()
    other = star.distributed_star_query(spark, root, {
        "songplays": Distribution("even", sort="user_id"), "songs": Distribution("all"), "users": Distribution("key", "user_id")})
    assert normalized(spark_rows(other)) == rows


def test_plays_are_moved_without_the_names_of_their_users(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(star.distributed_star_query(spark, data_root("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The topmost join runs last.
    assert re.findall(r"SortMergeJoin \[(\w+)#", plan) == ["user_id", "start_time", "artist_id", "song_id"]


def test_a_distribution_needs_a_matching_key():
    for wrong in ({"spread": "key"}, {"spread": "even", "key": "k"}, {"spread": "odd"}):
        with pytest.raises(ValueError):
            Distribution(**wrong)
