"""Rising tracks and regions that listen alike."""

import datetime as dt

import pytest

from starloom.plans import chart_comparisons as cc
from starloom.plans.reference_sql import reference_sql
from starloom.tables import CHART_ENTRIES
from tests.conftest import data_root
from tests.oracle import assert_same, normalized, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", [("weekly_risers", cc.weekly_risers_query), ("region_similarity", cc.region_similarity_query)])
def test_matches_reference_sql(spark, scale, name, query):
    root = data_root(scale)
    assert_same(query(spark, root), root, reference_sql(name))


def _chart(spark, rows):
    return spark.createDataFrame([(1, u, "a", s, u, d, r) for r, d, u, s in rows], CHART_ENTRIES)


def test_missing_chart_days_are_no_fall(spark):
    # Made-up charts: seven days of 100 streams, then a single day of 100; "new" enters in the second week.
    monday = dt.date(2018, 10, 1)
    rows = [("r", monday + dt.timedelta(k), "u", 100) for k in range(8)] + [("r", monday + dt.timedelta(7), "new", 30)]
    found = cc.weekly_risers(_chart(spark, rows)).collect()
    assert [(r.week_start, r["rank"], r.url, r.daily_streams, r.gain) for r in found] == [(dt.date(2018, 10, 8), 1, "new", 30.0, 30.0)]


def test_the_size_of_a_region_changes_no_similarity(spark):
    day = dt.date(2018, 10, 1)
    rows = [("a", day, "u", 3), ("a", day, "v", 4), ("b", day, "u", 5), ("c", day, "w", 1), ("d", day, "u", 0)]
    larger = [(r, d, u, s * (1000 if r == "a" else 1)) for r, d, u, s in rows]
    found = normalized(spark_rows(cc.region_similarity(_chart(spark, rows))))
    assert found == normalized(spark_rows(cc.region_similarity(_chart(spark, larger))))
    assert found == [("a", "b", 1, 0.6), ("a", "d", 1, None), ("b", "d", 1, None)]
