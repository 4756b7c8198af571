"""Input-health and staging reports over the raw inputs.

``tables_have_rows`` guards a load; the log-line reports explain what the
staging step accepts and rejects; the ticket reports explain the bulk load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.operators.quality import DataQualityError, row_counts
from starloom.session import ensure_utc, work_dir
from starloom.sources import log_lines as ll
from starloom.sources import tickets as tk
from starloom.tables import INPUT_TABLES, read_table

log = logging.getLogger(__name__)

ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def tables_have_rows(spark: SparkSession, tables: dict[str, DataFrame], raise_on_failure: bool = True) -> DataFrame:
    """Count every input table; report all of them, then fail if any is empty.

    The counts run as one job; the report (one row per table) is returned as a
    DataFrame so it can be stored with the run.
    """
    rows = row_counts(tables).collect()
    report = spark.createDataFrame([(r.table_name, int(r.row_count), bool(r.passed)) for r in rows],
                                   ROW_COUNT_SCHEMA)
    failed = [r.table_name for r in rows if not r.passed]
    if failed and raise_on_failure:
        for r in rows:
            log.error("table %s: %d rows", r.table_name, r.row_count)
        raise DataQualityError(f"empty input tables: {', '.join(failed)}")
    return report


def tables_have_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six raw inputs; raises when one is empty."""
    return tables_have_rows(spark, {name: read_table(spark, root, name) for name in INPUT_TABLES})


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return ll.parse_log_lines(read_table(spark, root, "log_lines"))


def malformed_ts_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Per daily log file: lines, non-JSON lines and lines with a malformed ts."""
    return ll.malformed_report(_parsed(spark, root))


def log_json_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    """Log lines that cannot be staged, with the reason."""
    return ll.quarantined(_parsed(spark, root))


def late_line_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Per daily file: events that happened on an earlier UTC day."""
    return ll.late_lines(ll.accepted(_parsed(spark, root)))


def ticket_fit_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Ticket values too large for their declared types, per check."""
    return tk.ticket_fit_report(read_table(spark, root, "ticket_lines"))


def ticket_bulk_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticket rows; rejected lines are written with file and reason."""
    lines = read_table(spark, root, "ticket_lines")
    rejects_path = work_dir(spark, "ticket_rejects")
    tk.rejected_tickets(lines).write.mode("overwrite").parquet(rejects_path)
    return tk.load_tickets(lines)
