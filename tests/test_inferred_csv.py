"""CSV files with inferred types; all files are made up for these tests but for the delivered feed."""

import datetime as dt
import re
from collections import defaultdict

from starmart.plans.pipeline import csv_inferred_scan_job
from starmart.sources.inferred import inferred_scan
from starmart.sources.tables import read_table

LINES = "source_file string, line_no long, line string"


def scan(spark, files, **options):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return inferred_scan(spark.createDataFrame(rows, LINES), **options)


def is_time(text):
    try:
        return bool(re.fullmatch(r"[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}", text)) and bool(dt.datetime.fromisoformat(text))
    except ValueError:
        return False


def kind(values):
    whole = all(re.fullmatch("-?[0-9]+", v) for v in values)
    if not values:
        return "string"
    if whole and all(-(2**31) <= int(v) < 2**31 for v in values):
        return "int"
    if whole and all(-(2**63) <= int(v) < 2**63 for v in values):
        return "bigint"
    if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in values):
        return "double"
    return "timestamp" if all(map(is_time, values)) else "string"


def brute_force(rows):
    bare = lambda f: re.sub(r'(?s)\A"(.*)"\Z', r"\1", f)
    text = {(r.source_file, r.line_no): re.sub(r"\r\Z", "", r.line.removeprefix("﻿")) for r in rows}
    names = {f: [bare(x) for x in t.split(",")] for (f, n), t in text.items() if n == 1 and t}
    own, shared = defaultdict(list), defaultdict(list)
    for (f, n), t in text.items():
        fields = t.split(",")
        if n > 1 and t and len(fields) == len(names.get(f, [])):
            for i, v in enumerate(map(bare, fields)):
                if v:
                    own[f, i].append(v)
                    shared[names[f][i]].append(v)
    return sorted((f, i + 1, c, len(own[f, i]), kind(own[f, i]), kind(shared[c])) for f, cs in names.items() for i, c in enumerate(cs))


def test_the_delivered_feed_matches_brute_force(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.01", "trip_csv_lines").collect()
    assert sorted(map(tuple, csv_inferred_scan_job(spark, f"{data_dir}/sf0.01").collect())) == brute_force(rows)
    stored = spark.table("trip_csv_inferred")
    assert {"VendorID", "total_amount", "source_file"} <= set(stored.columns)
    spark.sql("DROP TABLE trip_csv_inferred")


def test_drifting_headers_meet_in_one_table(spark):
    files = {
        "a": ['﻿"id",when,x', "1,2026-01-02 03:04:05,7\r", '"2","",', "3,2026-13-02 03:04:05", "4,2026-02-28 00:00:00,-0"],
        "b": ["x,ID,id,note,line_no", "2.50,9,3000000000,N/A,1", "", "99999999999999999999,9,5,,2"],
        "blank": ["", "1,2"],
        "no values": ["when,x"],
    }
    for broadcast_rows in (100, 0):
        report, table = scan(spark, files, broadcast_rows=broadcast_rows)
        assert {(r.source_file, r.column_name): (r.value_count, r.inferred_type, r.table_type) for r in report.collect()} == {
            ("a", "id"): (3, "int", "bigint"), ("a", "when"): (2, "timestamp", "timestamp"), ("a", "x"): (2, "int", "double"),
            ("b", "x"): (2, "double", "double"), ("b", "ID"): (2, "int", "int"), ("b", "id"): (2, "bigint", "bigint"),
            ("b", "note"): (1, "string", "string"), ("b", "line_no"): (2, "int", "int"),
            ("no values", "when"): (0, "string", "timestamp"), ("no values", "x"): (0, "string", "double"),
        }
        assert dict(table.dtypes) == {
            "source_file": "string", "line_no": "bigint", "ID": "int", "id_2": "bigint", "line_no_2": "int",
            "note": "string", "when": "timestamp_ntz", "x": "double",
        }
        got = {(r.source_file, r.line_no): (r.id_2, r.when, r.x, r.note) for r in table.collect()}
        assert got == {
            ("a", 2): (1, dt.datetime(2026, 1, 2, 3, 4, 5), 7.0, None), ("a", 3): (2, None, None, None),
            ("a", 5): (4, dt.datetime(2026, 2, 28), 0.0, None), ("b", 2): (3000000000, None, 2.5, "N/A"), ("b", 4): (5, None, 1e20, None),
        }


def test_no_files(spark):
    report, table = scan(spark, {"blank": [""]})
    assert report.count() == 0 and table.count() == 0
