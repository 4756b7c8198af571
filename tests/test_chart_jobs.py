import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import DataQualityError
from starloom.plans import chart_star as cs
from starloom.plans.reference_sql import reference_sql
from starloom.session import work_dir
from tests.conftest import data_root
from tests.oracle import assert_same, normalized, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_job_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same(cs.chart_backfill_job_query(spark, root), root, reference_sql("chart_backfill_job"))


def _inputs(spark, scale):
    root = data_root(scale)
    return spark.read.parquet(root + "/chart_entries.parquet"), spark.read.parquet(root + "/search_responses.parquet")


def _star_rows(spark, star):
    out = {}
    for name in ("tracks", "artists", "albums", "regions", "streams"):
        out[name] = normalized(spark_rows(spark.read.parquet(star.path(name))))
    return out


def test_day_by_day_equals_backfill_and_reruns_change_nothing(spark):
    chart, responses = _inputs(spark, "sf0.001")
    regions = chart.select("region").distinct().count()
    days = [dt.date(2018, 10, 1) + dt.timedelta(days=i) for i in range(6)]

    daily = cs.ChartStar(work_dir(spark, "test_chart_daily"))
    for d in days:
        try:
            cs.run_daily(spark, daily, chart, responses, d, minimum=regions)
        except DataQualityError:
            pass
    once = cs.ChartStar(work_dir(spark, "test_chart_backfill"))
    cs.run_backfill(spark, once, chart, responses, days[0], days[-1], minimum=regions)
    assert _star_rows(spark, daily) == _star_rows(spark, once)

    before = _star_rows(spark, once)
    cs.run_backfill(spark, once, chart, responses, days[0], days[-1], minimum=regions)
    cs.run_daily(spark, once, chart, responses, days[0], minimum=1)
    assert _star_rows(spark, once) == before


def test_daily_job_fails_below_coverage(spark):
    chart, responses = _inputs(spark, "sf0.001")
    star = cs.ChartStar(work_dir(spark, "test_chart_fail"))
    with pytest.raises(DataQualityError):
        cs.run_daily(spark, star, chart, responses, dt.date(2018, 10, 1), minimum=10_000)
    assert cs.read_fact(spark, star, dt.date(2018, 10, 1), dt.date(2018, 10, 1)).count() == 0
    skipped = spark.read.parquet(star.path("skipped_dates")).collect()
    assert [r.date for r in skipped] == [dt.date(2018, 10, 1)]


def test_fetch_answers_propagates_provider_failure(spark):
    keys = spark.createDataFrame([("artist:a track:b",), ("artist:c track:d",)], "search_key string")
    ok = cs.fetch_answers(keys, lambda k: '{"tracks":{"items":[]}}').collect()
    assert sorted(r.search_key for r in ok) == ["artist:a track:b", "artist:c track:d"]

    def broken(key):
        raise ConnectionError("metadata service unavailable")

    with pytest.raises(Exception):
        cs.fetch_answers(keys, broken).collect()
