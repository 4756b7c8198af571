import gzip
import os

import pytest

from starloom.operators.quality import DataQualityError
from starloom.plans import reports as rp
from starloom.sources import tickets as tk
from starloom.sources.log_lines import parse_line
from tests.conftest import data_root

CASES = [
    ("malformed_ts_report", rp.malformed_ts_report_query),
    ("log_json_quarantine", rp.log_json_quarantine_query),
    ("late_line_report", rp.late_line_report_query),
    ("ticket_fit_report", rp.ticket_fit_report_query),
    ("ticket_bulk_load", rp.ticket_bulk_load_query),
]


def test_tables_have_rows(spark):
    report = rp.tables_have_rows_query(spark, data_root("sf0.001"))
    rows = {r.table_name: (r.row_count, r.passed) for r in report.collect()}
    assert set(rows) == {"song_catalog", "listen_log", "log_lines", "chart_entries",
                         "search_responses", "ticket_lines"}
    assert all(passed for _, passed in rows.values())


def test_tables_have_rows_fails_on_empty_table(spark):
    full = spark.range(3)
    empty = spark.range(0)
    with pytest.raises(DataQualityError):
        rp.tables_have_rows(spark, {"a": full, "b": empty})


def test_log_line_rules():
    assert parse_line('{"ts": 1541062734916, "userID": 7}')[1]["userId"] == "7"
    assert parse_line('{"ts": "1541062734916"}')[0] is None
    assert parse_line('{"ts": 1.54110E+12}')[0] == "bad_ts"
    assert parse_line('{"ts": "n/a"}')[0] == "bad_ts"
    assert parse_line('{"ts": null}')[0] == "bad_ts"
    assert parse_line('{"song": "x"}')[0] == "bad_ts"
    assert parse_line('{"ts": 5, "song": "cut')[0] == "bad_json"
    assert parse_line("")[0] == "bad_json"
    assert parse_line('{"ts": 5} {"ts": 6}')[0] == "bad_json"
    fields = parse_line('{"ts": 5, "song": 12, "sessionId": "9", "length": 3, "artist": "Caf\\u00e9"}')[1]
    assert fields["song"] is None and fields["sessionId"] is None
    assert fields["length"] == 3.0 and fields["artist"] == "Café"


def test_split_and_single_gzip_files_load_the_same_rows(spark, scratch_dir):
    # Made-up ticket lines, including ones that must be rejected.
    lines = [
        "1;7;19;8;Section 138;A;23;1686913;40.71",
        "2;6;3;2;Section 4;H;15;;56.48",
        "2;6;3;2;Section 4;H;15;;56.48",
        "3;6;41;10;Section 1;C;7;1;83.91",
        "4;6;41;1;Section 1234567890123;C;7;1;83.91",
        "5;6;41;1;Section 1;C;7;1;83.915",
        "6;6;41;1;Section 1;C;7",
        "7;6;41;1;Séction ñ;C;7;;1234567.00",
        "8;6;41;-3;Séction ñ;C;7;;999999.99",
    ]
    split = os.path.join(scratch_dir, "split")
    single = os.path.join(scratch_dir, "single")
    os.makedirs(split)
    os.makedirs(single)
    for i in range(3):
        with gzip.open(os.path.join(split, f"part-{i:04d}.csv.gz"), "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines[i::3]) + "\n")
    with gzip.open(os.path.join(single, "full.csv.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    from_split = tk.load_tickets(tk.read_delimited_files(spark, split + "/part-"))
    from_single = tk.load_tickets(tk.read_delimited_files(spark, single + "/full").repartition(4))
    a = sorted(map(tuple, from_split.collect()))
    b = sorted(map(tuple, from_single.collect()))
    assert a == b
    assert [r[0] for r in a] == [1.0, 2.0, 2.0, 8.0]
    reasons = {r.line.split(";")[0]: r.reason
               for r in tk.rejected_tickets(tk.read_delimited_files(spark, split + "/part-")).collect()}
    assert reasons == {"3": "seat_level", "4": "seat_section", "5": "ticket_price", "6": "fields",
                       "7": "ticket_price"}


def test_price_without_a_leading_digit_fits(spark):
    made_up = spark.createDataFrame([(f"1;2;3;1;a;b;c;;{price}",) for price in (".50", "0.5", "12", ".", ".505")], "line string")
    assert sorted(float(r.ticket_price) for r in tk.load_tickets(made_up).collect()) == [0.5, 0.5, 12.0]
