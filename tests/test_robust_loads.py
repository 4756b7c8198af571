"""Loads that meet bad input or an interruption; all lines are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from starloom.operators.loads import read_or_empty, table_exists, write_table_state
from starloom.operators.quality import DataQualityError, enforce
from starloom.sources.log_lines import plain_line_pattern, parse_line, parse_log_lines
from starloom.sources.tickets import _as_double
from starloom.streaming import STAGED, ingest_log_files, read_ingested
from starloom.tables import LISTEN_LOG, LOG_LINES
from tests.conftest import data_root


@pytest.mark.parametrize("line, reason, expected", [
    ('{"ts": 1, "length": %s}' % ("9" * 400), None, {"length": None}),
    ('{"ts": %s, "userId": "7"}' % ("1" * 5000), None, {"ts": None, "userId": "7"}),
    ('{"ts": "%s"}' % ("1" * 30), None, {"ts": None}),
    ('{"ts": "0000000000000000000000012"}', None, {"ts": 12}),
    ('{"ts": 1, "userId": 7.5}', None, {"userId": "7.5"}),
    ('{"ts": 1, "userID": 1.2e3}', None, {"userId": "1200"}),
    ('{"ts": 1, "status": 200.0, "song": 5}', None, {"status": None, "song": None}),
    ('{"ts": 1.0}', "bad_ts", None), ('{"ts": true}', "bad_ts", None), ('{"ts": 1} x', "bad_json", None),
    ('{"ts": NaN}', "bad_json", None), ("[" * 100000, "bad_json", None),
])
def test_no_line_stops_the_parser(line, reason, expected):
    found, fields = parse_line(line)
    assert found == reason
    assert expected is None or {k: fields[k] for k in expected} == expected


def test_an_interrupted_switch_keeps_all_rows(spark, scratch_dir):
    path = f"{scratch_dir}/state"
    write_table_state(spark.range(5), path, f"{scratch_dir}/old")
    # As if the load had stopped after the old state was moved away.
    spark.range(7).write.parquet(f"{path}.next")
    spark.read.parquet(path).write.parquet(f"{scratch_dir}/moved")
    files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    assert files.rename(spark._jvm.org.apache.hadoop.fs.Path(path), spark._jvm.org.apache.hadoop.fs.Path(f"{path}.gone"))
    current = read_or_empty(spark, path, "id long")
    assert current.count() == 7
    write_table_state(current.union(spark.range(100, 101)), path, f"{scratch_dir}/old")
    assert spark.read.parquet(path).count() == 8
    assert not table_exists(spark, f"{scratch_dir}/none")


def test_a_failed_check_counts_and_stores_every_failure(spark, scratch_dir):
    report = spark.range(80).selectExpr("id", "id < 10 as passed")
    with pytest.raises(DataQualityError, match="^70 data quality checks failed"):
        enforce(report, report_path=f"{scratch_dir}/failed")
    assert spark.read.parquet(f"{scratch_dir}/failed").count() == 70


def test_ticket_numbers_are_plain(spark):
    texts = ["12", " -1.5e2", ".5", "12d", "1f", "NaN", "Infinity", "", "1 2", "0x1"]
    rows = spark.createDataFrame([([t],) for t in texts], "_f array<string>").select(_as_double(0).alias("n")).collect()
    assert [r.n for r in rows] == [12.0, -150.0, 0.5] + [None] * 7


def test_a_stream_without_accepted_lines_is_empty(spark, scratch_dir):
    spark.createDataFrame([("f", 1, "no json"), ("f", 2, json.dumps({"ts": "n/a"}))], LOG_LINES).write.parquet(f"{scratch_dir}/in")
    ingest_log_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/ok", f"{scratch_dir}/bad", f"{scratch_dir}/marks")
    assert read_ingested(spark, f"{scratch_dir}/ok", STAGED).collect() == []


def test_plain_lines_are_read_as_the_parser_reads_them(spark):
    whole = {"artist": 'A "q" \\ é', "length": 200.5, "itemInSession": 3, "registration": 1540919166796.0, "ts": 1541105830796,
             "userId": "7", "userAgent": "x" * 5000, "song": None, "status": 200, "sessionId": 12}
    lines = [json.dumps(whole), json.dumps(whole, ensure_ascii=False), json.dumps({**whole, "extra": 1.5, "more": "t"}),
             json.dumps({**whole, "userID": "8"}), json.dumps({**whole, "userId": 9}), json.dumps({**whole, "ts": "12"}),
             json.dumps({**whole, "song": "\ud800 lone"}), json.dumps({**whole, "song": "\U0001f600"}), json.dumps({**whole, "ts": None}),
             '{"ts": 1, "ts": 2, "song": "a", "song": null}', '{"ts": 1, "song": "a", "song": "b", "length": 5}', '{"ts": 1}\n', '{"ts": 1} {',
             '{"ts": 01}', '{"ts": 1, "length": 1e400}', '{"ts": 1, "status": 2147483648}', '{"ts": 1, "status": -0}', '{"ts":1,}', "{}", "", None,
             '{"ts": 1, "song": "tab\tinside"}', '{"ts": 1, "song": "a\x7f\u2028b"}', '{"ts": 1, "length": 273.39710000000002}',
             '{"ts": 1, "a b": [1, {"ts": 5}]}', '{"ts": 123456789012345678901}', " {\"ts\": 5}", '{"ts": 9, "artist": "\\u00e9\\n\\/"}']
    rows = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], LOG_LINES)
    found = {r.line_no: r.asDict() for r in parse_log_lines(rows).collect()}
    for k, line in enumerate(lines):
        reason, fields = parse_line(line)
        expected = {"reason": reason, **(fields or dict.fromkeys(LISTEN_LOG.fieldNames()))}
        assert {name: found[k][name] for name in expected} == expected, line


def test_ordinary_lines_need_no_python(spark):
    lines = spark.read.parquet(data_root("sf0.001") + "/log_lines.parquet")
    assert lines.where(F.col("line").rlike(plain_line_pattern())).count() > 0.9 * lines.count()
