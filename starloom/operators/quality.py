"""Data-quality checks.

Every check returns a small report DataFrame instead of raising, so several
checks can be combined and stored; ``enforce`` raises when a report holds a
failed row.  Only the report rows, never the checked data, reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised by ``enforce`` when a check fails."""


def check_scalar(spark: SparkSession, sql: str, expected, name: str | None = None) -> DataFrame:
    """The first cell of ``sql`` must equal ``expected`` (NULL-safe)."""
    first = spark.sql(sql).limit(1)
    value = F.col(first.columns[0])
    return first.select(
        F.lit(name or sql).alias("check"),
        value.cast("string").alias("observed"),
        F.lit(None if expected is None else str(expected)).cast("string").alias("expected"),
        value.eqNullSafe(F.lit(expected)).alias("passed"),
    )


def check_no_nulls(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """No row may hold NULL in ``col``."""
    nulls = F.count_if(F.col(col).isNull())
    return df.agg(
        F.lit(name or f"{col} is not null").alias("check"),
        nulls.cast("string").alias("observed"),
        F.lit("0").alias("expected"),
        (nulls == 0).alias("passed"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` and ``passed`` (count > 0)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("row_count") > 0)


def region_coverage(chart: DataFrame, start: dt.date, end: dt.date, minimum: int = 53,
                    date_col: str = "date", region_col: str = "region") -> DataFrame:
    """Distinct regions per day over ``start..end``; days with no rows count 0.

    The calendar is generated from the two bounds, so it stays small however
    large the chart is; only (day, count) rows are joined to it.
    """
    spark = chart.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(date_col))
    counts = (chart.where(F.col(date_col).between(F.lit(start), F.lit(end)))
              .groupBy(date_col).agg(F.count_distinct(region_col).alias("regions")))
    return (days.join(counts, on=date_col, how="left")
            .select(date_col, F.coalesce("regions", F.lit(0)).cast("bigint").alias("regions"))
            .withColumn("passed", F.col("regions") >= minimum))


def missing_slices(present: DataFrame, date_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Dates in ``start..end`` for which ``present`` has no row."""
    spark = present.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(date_col))
    return days.join(present.select(date_col).distinct(), on=date_col, how="left_anti")


def key_breaches(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Two rows for ``table_name``: repeated non-NULL key values and NULL keys."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("dup"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nul"),
    )
    rows = stats.select(F.explode(F.array(
        F.struct(F.lit("duplicate_key").alias("check_name"), F.col("dup").alias("violations")),
        F.struct(F.lit("null_key").alias("check_name"), F.col("nul").alias("violations")),
    )).alias("r"))
    return rows.select(F.lit(table_name).alias("table_name"), "r.check_name", "r.violations") \
        .withColumn("passed", F.col("violations") == 0)


def enforce(report: DataFrame, passed_col: str = "passed", label_cols: Sequence[str] | None = None,
            report_path: str | None = None) -> DataFrame:
    """Raise ``DataQualityError`` when rows of a check report failed.

    The error states how many failed and shows a few; with ``report_path``, all
    failed rows are first written there as a table.
    """
    failed = report.where(~F.col(passed_col) | F.col(passed_col).isNull())
    count = failed.count()
    if count:
        if report_path:
            failed.write.mode("overwrite").parquet(report_path)
        rows = failed.limit(5).collect()
        labels = label_cols or [c for c in report.columns if c != passed_col]
        shown = "; ".join(", ".join(f"{c}={r[c]}" for c in labels) for r in rows)
        raise DataQualityError(f"{count} data quality checks failed, such as {shown}")
    return report
