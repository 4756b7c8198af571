"""Stage raw JSON activity-log lines into typed rows, with a reason for rejects.

A line is accepted when it is exactly one JSON object whose ``ts`` is a JSON
integer (no fraction or exponent) or a string of ASCII digits.  Keys match the
18 log field names ignoring case, absent keys give NULL, unknown keys are
ignored, and a value of the wrong JSON type or beyond the field's range gives NULL,
except that a numeric ``userId`` becomes its decimal text.  Rejected lines carry ``bad_json`` (not
exactly one JSON object) or ``bad_ts``.

Spark's JSON reader cannot tell a string token from a number token, accepts
trailing text after the object and reads ``NaN`` literals.  So a line is left to it only
if a pattern shows that the line is one flat object in which every log field has a value of its own
type, as almost all lines are.  The others are parsed by a small Python function, which
gets nothing for lines already settled.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.tables import LISTEN_LOG

_FIELDS = LISTEN_LOG.fieldNames()
_BY_LOWER = {name.lower(): name for name in _FIELDS}
_KIND = {f.name: type(f.dataType).__name__ for f in LISTEN_LOG.fields}
_INT32 = (-(2 ** 31), 2 ** 31 - 1)
_INT64 = (-(2 ** 63), 2 ** 63 - 1)

PARSED = T.StructType([T.StructField("reason", T.StringType()), *LISTEN_LOG.fields])


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _utf8(s: str) -> str:
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return s.encode("utf-8", "replace").decode("utf-8")


class _Number(NamedTuple):
    """A JSON number as it is written, so that no size or precision is lost."""

    text: str
    whole: bool


def _integer(text: str) -> int | None:
    """The value, or None beyond 64 bits."""
    sign, digits = ("-", text[1:]) if text.startswith("-") else ("", text)
    digits = digits.lstrip("0") or "0"
    value = int(sign + digits) if len(digits) <= 19 else None
    return value if value is not None and _INT64[0] <= value <= _INT64[1] else None


def _decimal_text(number: _Number) -> str:
    """The number without an exponent, unless that would take more than 40 more digits."""
    if number.whole or not set("eE") & set(number.text):
        return number.text
    value = Decimal(number.text)
    return format(value, "f") if abs(value.adjusted()) <= 40 else number.text


def _typed(name: str, value):
    kind = _KIND[name]
    if kind == "StringType":
        if isinstance(value, _Number):
            return _decimal_text(value) if name == "userId" else None
        return _utf8(value) if isinstance(value, str) else None
    if not isinstance(value, _Number):
        return None
    if kind == "DoubleType":
        found = float(value.text)
        return found if math.isfinite(found) else None
    found = _integer(value.text) if value.whole else None
    low, high = _INT32 if kind == "IntegerType" else _INT64
    return found if found is not None and low <= found <= high else None


def parse_line(line):
    """Parse one raw line: ``(reason, fields)``; reason is None when accepted."""
    if line is None:
        return "bad_json", None
    try:
        obj = json.loads(line, parse_constant=_reject_constant, parse_int=lambda text: _Number(text, True),
                         parse_float=lambda text: _Number(text, False))
    except (ValueError, RecursionError):
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    values = {}
    for key, value in obj.items():
        name = _BY_LOWER.get(key.lower())
        if name is not None:
            values[name] = value
    ts = values.get("ts")
    if isinstance(ts, str) and ts.isascii() and ts.isdigit():
        values["ts"] = ts = _Number(ts, True)
    if not (isinstance(ts, _Number) and ts.whole):
        return "bad_ts", None
    return None, {name: _typed(name, values.get(name)) for name in _FIELDS}


def _parse_batch(lines: pd.Series) -> pd.DataFrame:
    reasons, rows = [], []
    for line in lines:
        reason, fields = parse_line(line)
        reasons.append(reason)
        rows.append(fields or {})
    out = pd.DataFrame.from_records(rows, columns=_FIELDS)
    out.insert(0, "reason", reasons)
    for f in LISTEN_LOG.fields:
        kind = _KIND[f.name]
        if kind == "IntegerType":
            out[f.name] = out[f.name].astype("Int32")
        elif kind == "LongType":
            out[f.name] = out[f.name].astype("Int64")
        elif kind == "DoubleType":
            out[f.name] = out[f.name].astype("float64")
        else:
            out[f.name] = out[f.name].astype(object)
    return out


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would parse every line twice.
parse_lines_udf = F.pandas_udf(_parse_batch, returnType=PARSED).asNondeterministic()


def plain_line_pattern() -> str:
    """Pattern of lines that Spark's JSON reader reads by the rules above.

    Field names are written as in the log, whole numbers fit their type, and other keys, which are
    ignored, do not differ from a field's name by case alone.  Escaped surrogates
    are left out, because a lone one needs replacing.  Possessive repeats keep long texts off the stack.
    """
    gap = r"[ \t\r\n]*+"
    text = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
    whole = "-?(?:0|[1-9][0-9]{0,%d}+)(?![0-9.eE])"
    fraction = r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,17}+)?+(?![0-9.eE])"
    values = {"StringType": text, "IntegerType": whole % 8, "LongType": whole % 17, "DoubleType": fraction}
    fields = []
    for kind, value in values.items():
        names = "|".join(name for name in _FIELDS if _KIND[name] == kind and name != "ts")
        fields.append(f'"(?:{names})"{gap}:{gap}(?:{value}|null)')
    fields.append(f'"ts"{gap}:{gap}{whole % 17}')
    fields.append(f'"(?!(?i:{"|".join(_FIELDS)})")[A-Za-z0-9_]++"{gap}:{gap}(?:{text}|{fraction}|true|false|null)')
    pair = f"(?:{'|'.join(fields)})"
    return rf"^\{{{gap}{pair}(?:{gap},{gap}{pair})*+{gap}\}}{gap}\z"


def parse_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parse result to each raw line: ``reason`` and the 18 typed fields."""
    plain = F.when(F.col(line_col).rlike(plain_line_pattern()), F.from_json(F.col(line_col), LISTEN_LOG))
    read = lines.withColumn("_plain", plain)
    settled = F.col("_plain.ts").isNotNull()
    parsed = read.withColumn("_p", parse_lines_udf(F.when(~settled, F.col(line_col))))
    return parsed.select(*lines.columns, F.when(~settled, F.col("_p.reason")).alias("reason"), *(
        F.when(settled, F.col(f"_plain.{name}")).otherwise(F.col(f"_p.{name}")).alias(name) for name in _FIELDS))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted lines: file, line_no, then the typed log fields."""
    return parsed.where(F.col("reason").isNull()).select("file", "line_no", *_FIELDS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines with the raw text and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def malformed_report(parsed: DataFrame) -> DataFrame:
    """Per file: lines, lines that are not one JSON object, lines with a bad ts."""
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == "bad_json").alias("bad_json"),
        F.count_if(F.col("reason") == "bad_ts").alias("bad_ts"))


def file_day(file_col) -> "F.Column":
    """The yyyy-mm-dd date written in a daily file name."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.to_date(F.nullif(F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1), F.lit("")))


def late_lines(accepted_rows: DataFrame) -> DataFrame:
    """Per file with late lines: how many arrived after their UTC day, and by how much."""
    day = F.to_date(F.timestamp_millis("ts"))
    rows = accepted_rows.select("file", file_day("file").alias("file_day"), day.alias("_day"))
    late = rows.where(F.col("_day") < F.col("file_day"))
    return late.groupBy("file", "file_day").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.datediff(F.col("file_day"), F.min("_day")).cast("int").alias("max_days_late"))
