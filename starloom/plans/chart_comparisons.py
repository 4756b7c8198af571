"""Charts compared: tracks that rise from week to week, and regions that listen alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.analytics import charted_rows, top_n
from starloom.session import ensure_utc
from starloom.tables import read_table

_COUNTED = "streams is not null and region is not null"


def weekly_risers(chart: DataFrame, n: int = 10) -> DataFrame:
    """Per region and week (from Monday), the ``n`` tracks whose daily streams grew most.

    Daily streams are a week's streams over the region's chart days in that week, so a chart
    that never arrived does not look like a fall.  A track that did not chart in the week before
    rose from 0.  Weeks without any chart in the week before are left out.

    Each track is compared with its own last charted week, so absent tracks need no rows.
    """
    counted = chart.where(_COUNTED).where("date is not null").withColumn("week_start", F.date_trunc("week", "date").cast("date"))
    week_before = F.date_sub("week_start", 7)
    days = counted.groupBy("region", "week_start").agg(F.count_distinct("date").alias("days"))
    compared = F.lag("week_start").over(Window.partitionBy("region").orderBy("week_start")) == week_before
    days = days.withColumn("compared", compared)
    tracks = charted_rows(counted).groupBy("region", "week_start", "url").agg(F.sum("streams").alias("streams"))
    tracks = tracks.join(days, ["region", "week_start"]).withColumn("daily_streams", F.col("streams") / F.col("days"))
    last = F.lag(F.struct("week_start", "daily_streams")).over(Window.partitionBy("region", "url").orderBy("week_start"))
    before = F.when(F.col("last.week_start") == week_before, F.col("last.daily_streams")).otherwise(0.0)
    rose = tracks.withColumn("last", last).where("compared").withColumn("gain", F.col("daily_streams") - before).where("gain > 0")
    return top_n(rose, ["region", "week_start"], [F.desc("gain"), F.asc("url")], n).select(
        "region", "week_start", "rank", "url", "daily_streams", "gain")


def region_similarity(chart: DataFrame) -> DataFrame:
    """Cosine of the streams per track for each pair of regions with a track in common.

    Scaling one region's streams changes nothing, so large and small regions compare fairly.
    Regions meet through the tracks that they share; pairs are summed before the shuffle, so what
    is sent grows with the pairs of regions and not with the tracks.  ``similarity`` is NULL where a region has
    no streams at all.
    """
    totals = charted_rows(chart.where(_COUNTED)).groupBy("region", "url").agg(F.sum("streams").cast("double").alias("total"))
    length = totals.groupBy("region").agg(F.sqrt(F.sum(F.col("total") * F.col("total"))).alias("length"))
    a, b = (totals.select("url", F.col("region").alias(f"region_{s}"), F.col("total").alias(f"total_{s}")) for s in "ab")
    pairs = a.join(b, "url").where("region_a < region_b").groupBy("region_a", "region_b").agg(
        F.count("*").alias("shared_tracks"), F.sum(F.col("total_a") * F.col("total_b")).alias("product"))
    for s in "ab":
        pairs = pairs.join(length.select(F.col("region").alias(f"region_{s}"), F.col("length").alias(f"length_{s}")), f"region_{s}")
    return pairs.select("region_a", "region_b", "shared_tracks", F.try_divide(
        "product", F.col("length_a") * F.col("length_b")).alias("similarity"))


def _chart(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "chart_entries")


def weekly_risers_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks that rose most in each region and week."""
    return weekly_risers(_chart(spark, root))


def region_similarity_query(spark: SparkSession, root: str) -> DataFrame:
    """How alike the charts of each two regions are."""
    return region_similarity(_chart(spark, root))
