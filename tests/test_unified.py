"""Casting text columns and bringing both trip feeds together, checked against plain Python."""

import datetime as dt

import pytest

from starmart.operators.cast import cast_columns
from starmart.plans import pipeline, unified
from starmart.plans.taxi import distinct_trips
from starmart.schema import DROPOFF, PICKUP, TRIP_COLUMNS
from starmart.sources.tables import read_table
from tests.compare import data_root

# Made-up texts with the time that each stands for.
TIMES = {
    "2026-01-05 00:10:00": dt.datetime(2026, 1, 5, 0, 10),
    "01/05/2026 12:10:00 AM": dt.datetime(2026, 1, 5, 0, 10),
    "01/05/2026 12:10:00 PM": dt.datetime(2026, 1, 5, 12, 10),
    "01/05/2026 01:10:00 PM": dt.datetime(2026, 1, 5, 13, 10),
    "01/05/2026 13:10:00 PM": None,
    "2026-02-30 00:00:00": None,
    "02/30/2026 01:00:00 AM": None,
    "2026-01-05": None,
    "not-a-time": None,
    " 2026-01-05 00:10:00": None,
    "": None,
}


def test_times_in_both_forms_and_strict_mode(spark):
    table = spark.createDataFrame([(t, " 7") for t in TIMES], "at string, other string")
    cast = spark.createDataFrame([(t, t) for t in TIMES], "text string, at string")
    assert {r.text: r["at"] for r in cast_columns(cast, {"at": "timestamp_ntz"}).collect()} == TIMES
    assert {r.other for r in cast_columns(table, {"at": "timestamp_ntz"}).collect()} == {" 7"}
    with pytest.raises(ValueError, match=r"at \(6\)"):
        cast_columns(table, {"at": "timestamp_ntz"}, strict=True)
    good = table.where("at like '2026-01-05 %' or at = ''")
    assert cast_columns(good, {"at": "timestamp_ntz"}, strict=True).count() == 2


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_text_trips_agree_with_typed_ones(spark, sf):
    root = data_root(sf)
    text = {(r.source_file, r.line_no): r for r in unified.cast_trip_times_job(spark, root).collect()}
    typed = pipeline.trip_csv_parse_job(spark, root).collect()
    assert len(typed) == len({(r.source_file, r.line_no) for r in typed}) == len(text)
    for r in typed:
        other = text[r.source_file, r.line_no]
        assert r.store_and_fwd_flag == other.store_and_fwd_flag
        assert all(r[c] is None or r[c] == other[c] for c in (PICKUP, DROPOFF))


def _standard(r):
    r = r.asDict()
    flag = (r["store_and_fwd_flag"] or "").strip(" ").upper()
    r["store_and_fwd_flag"] = flag if flag in ("Y", "N") else None
    r["RatecodeID"] = r["RatecodeID"] if r["RatecodeID"] in range(1, 7) else 99
    r["payment_type"] = r["payment_type"] if r["payment_type"] in range(1, 7) else 5
    for end in ("pickup", "dropoff"):
        lon, lat = r[f"{end}_longitude"], r[f"{end}_latitude"]
        if lon is None or lat is None or (lon, lat) == (0, 0):
            lon = lat = None
        elif lon > 0 > lat:
            lon, lat = lat, lon
        r[f"{end}_longitude"], r[f"{end}_latitude"] = lon, lat
    return tuple(r[c] for c in TRIP_COLUMNS)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_unified_table_holds_each_standardised_trip_once(spark, sf):
    root = data_root(sf)
    feeds = [read_table(spark, root, "trip_records"), pipeline.trip_csv_parse_job(spark, root)]
    expected = {_standard(r) for feed in feeds for r in feed.select(*TRIP_COLUMNS).collect()}
    table = unified.unified_trip_table_job(spark, root)
    rows = sorted(table.collect(), key=lambda r: r.trip_id)
    assert [r.trip_id for r in rows] == list(range(len(expected)))
    assert {tuple(r[c] for c in TRIP_COLUMNS) for r in rows} == expected
    order = [tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in TRIP_COLUMNS) for r in rows]
    assert order == sorted(order)
    assert distinct_trips(unified.standardise_trips(table)).exceptAll(table.select(*TRIP_COLUMNS)).isEmpty()


def test_columns_of_any_type_can_be_cast(spark):
    table = spark.sql("SELECT 3 AS a, '4' AS b, TIMESTAMP_NTZ '2026-01-02 03:04:05' AS c, 1e10D AS d")
    for strict in (False, True):
        got = cast_columns(table, {"a": "double", "b": "int", "c": "date"}, strict=strict)
        assert dict(got.dtypes) == {"a": "double", "b": "int", "c": "date", "d": "double"} and got.first()[:2] == (3.0, 4)
    assert cast_columns(table, {"d": "int"}).first().d is None
    with pytest.raises(ValueError, match="d"):
        cast_columns(table, {"d": "int"}, strict=True)
