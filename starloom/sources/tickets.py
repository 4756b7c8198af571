"""Typed loading of ';'-delimited ticket extracts with fit checks.

Target columns and types of a ticket line, in field order:
id double, sporting_event_id double, sport_location_id double,
seat_level decimal(1,0), seat_section varchar(15), seat_row varchar(10),
seat varchar(10), ticketholder_id double (may be empty), ticket_price decimal(8,2).

The split, the checks and the casts are native column expressions, so a load is
one scan and one projection; split gzip parts load in parallel, one task each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TICKET_FIELDS = ["id", "sporting_event_id", "sport_location_id", "seat_level", "seat_section",
                 "seat_row", "seat", "ticketholder_id", "ticket_price"]
HOLDER = 7
# Largest UTF-8 byte length per text column (varchar limits of the target table).
TEXT_LIMITS = {"seat_section": 15, "seat_row": 10, "seat": 10}
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
PRICE_PATTERN = r"^[+-]?(?:[0-9]{1,6}(?:\.[0-9]{1,2})?|\.[0-9]{1,2})$"
FIT_CHECKS = ["(fields)", "seat_level", "seat_section", "seat_row", "seat", "ticket_price"]


def read_delimited_files(spark: SparkSession, prefix: str) -> DataFrame:
    """All text files whose path starts with ``prefix`` (gzip by extension), in one load.

    Returns (file, line).  Every split part becomes its own task; one large
    gzip file cannot be split, so callers repartition after reading it.
    """
    raw = spark.read.text(prefix + "*")
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", F.split(F.col("line"), ";", -1))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _as_double(i: int) -> Column:
    """The value of a plainly written number; the cast alone would also take ``12d`` or ``NaN``."""
    return F.when(_field(i).rlike(NUMBER_PATTERN), _field(i)).try_cast("double")


def _level_ok() -> Column:
    d = _as_double(3)
    return d.isNotNull() & (d == F.floor(d)) & d.between(-9, 9)


def _price_ok() -> Column:
    return F.coalesce(_field(8).rlike(PRICE_PATTERN), F.lit(False))


def _text_ok(i: int, limit: int) -> Column:
    return F.octet_length(_field(i)) <= limit


def _reason() -> Column:
    """The first check a split line fails, or NULL when it fits."""
    nine = F.size("_f") == 9
    not_empty = F.lit(True)
    for i in range(9):
        if i != HOLDER:
            not_empty = not_empty & (_field(i) != "")
    numbers = (_as_double(0).isNotNull() & _as_double(1).isNotNull() & _as_double(2).isNotNull()
               & ((_field(HOLDER) == "") | _as_double(HOLDER).isNotNull()))
    return (F.when(~nine, "fields")
            .when(~not_empty, "empty")
            .when(~numbers, "number")
            .when(~_level_ok(), "seat_level")
            .when(~_text_ok(4, 15), "seat_section")
            .when(~_text_ok(5, 10), "seat_row")
            .when(~_text_ok(6, 10), "seat")
            .when(~_price_ok(), "ticket_price"))


def _typed() -> list[Column]:
    return [
        _as_double(0).alias("id"), _as_double(1).alias("sporting_event_id"),
        _as_double(2).alias("sport_location_id"),
        _as_double(3).cast("decimal(1,0)").alias("seat_level"),
        _field(4).alias("seat_section"), _field(5).alias("seat_row"), _field(6).alias("seat"),
        F.when(_field(HOLDER) != "", _as_double(HOLDER)).alias("ticketholder_id"),
        _field(8).try_cast("decimal(8,2)").alias("ticket_price"),
    ]


def check_ticket_lines(lines: DataFrame) -> DataFrame:
    """(file, line, reason) for every line; reason is NULL when the line fits."""
    return _split(lines).select("file", "line", _reason().alias("reason"))


def load_tickets(lines: DataFrame) -> DataFrame:
    """Typed rows of every fitting line; repeated lines are kept."""
    staged = _split(lines).withColumn("_reason", _reason())
    return staged.where(F.col("_reason").isNull()).select(*_typed())


def rejected_tickets(lines: DataFrame) -> DataFrame:
    """Lines that do not fit, with file and reason."""
    return check_ticket_lines(lines).where(F.col("reason").isNotNull())


def ticket_fit_report(lines: DataFrame) -> DataFrame:
    """Violations per check: wrong field count, then per column over nine-field lines."""
    staged = _split(lines)
    nine = F.size("_f") == 9
    counts = staged.agg(
        F.count_if(~nine).alias("(fields)"),
        F.count_if(nine & ~_level_ok()).alias("seat_level"),
        F.count_if(nine & ~F.coalesce(_text_ok(4, 15), F.lit(True))).alias("seat_section"),
        F.count_if(nine & ~F.coalesce(_text_ok(5, 10), F.lit(True))).alias("seat_row"),
        F.count_if(nine & ~F.coalesce(_text_ok(6, 10), F.lit(True))).alias("seat"),
        F.count_if(nine & ~_price_ok()).alias("ticket_price"),
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("violations"))
                      for c in FIT_CHECKS])
    return counts.select(F.explode(pairs).alias("r")).select("r.column_name", "r.violations")
