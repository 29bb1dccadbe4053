"""Queries with no single SQL statement, checked by brute force, round trips and error bounds."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
import math
import re

import pytest
from pyspark.sql import functions as F

from starmart.plans import pipeline, releases, sketches, taxi
from starmart.schema import TRIP_COLUMNS
from tests.compare import compare, data_root, duck

INT_COLUMNS = {"VendorID", "passenger_count", "RatecodeID", "payment_type"}
AUTO_BROADCAST = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]


@contextmanager
def no_auto_broadcast(spark):
    """Joins inside the block shuffle unless a side is marked for broadcast."""
    before = {k: spark.conf.get(k, None) for k in AUTO_BROADCAST}
    for k in AUTO_BROADCAST:
        spark.conf.set(k, "-1")
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
TIME_COLUMNS = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
INT_TEXT = re.compile(r"[+-]?[0-9]+")
DOUBLE_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TIME_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _typed(name: str, text: str):
    """(value, ok) for one non-empty field, by the declared column type."""
    if name in INT_COLUMNS:
        return (int(text), True) if INT_TEXT.fullmatch(text) else (None, False)
    if name in TIME_COLUMNS:
        if not TIME_TEXT.fullmatch(text):
            return None, False
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    if name == "store_and_fwd_flag":
        return text, True
    return (float(text), True) if DOUBLE_TEXT.fullmatch(text) else (None, False)


def python_parse(root: str):
    """Parse every line in plain Python: (accepted rows by key, quarantine rows by key)."""
    _, _, lines = duck(root, "SELECT source_file, line_no, line FROM trip_csv_lines")
    by_file: dict[str, list] = {}
    for f, n, line in lines:
        text = line.removeprefix("\ufeff").removesuffix("\r")
        by_file.setdefault(f, []).append((n, line, text))
    accepted, quarantined = {}, {}
    for f, rows in by_file.items():
        header = next((t.split(",") for n, _, t in rows if n == 1 and t != ""), None)
        if header is None:
            continue
        for n, line, text in rows:
            if n == 1 or text == "":
                continue
            fields = text.split(",")
            if len(fields) != len(header):
                quarantined[(f, n)] = ("field_count", None, line)
                continue
            values = {}
            for name, raw in zip(header, fields):
                if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
                    raw = raw[1:-1]
                values[name] = raw
            row, bad = [], None
            for name in TRIP_COLUMNS:
                raw = values.get(name, "")
                value, ok = (None, True) if raw == "" else _typed(name, raw)
                row.append(value)
            for name in header:
                raw = values[name]
                if name in TRIP_COLUMNS and raw != "" and not _typed(name, raw)[1]:
                    bad = name
                    break
            accepted[(f, n)] = tuple(row)
            if bad is not None:
                quarantined[(f, n)] = ("bad_value", bad, line)
    return accepted, quarantined


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0)
    return a == b


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_csv_parse_and_quarantine_match_a_python_parser(spark, sf):
    root = data_root(sf)
    accepted, quarantined = python_parse(root)
    parsed = pipeline.trip_csv_parse_job(spark, root).collect()
    got = {(r.source_file, r.line_no): tuple(r[c] for c in TRIP_COLUMNS) for r in parsed}
    assert len(parsed) == len(got)
    assert got.keys() == accepted.keys()
    for key, row in accepted.items():
        assert all(_same(a, b) for a, b in zip(got[key], row)), (key, got[key], row)
    rejected = pipeline.trip_csv_quarantine_job(spark, root).collect()
    got_q = {(r.source_file, r.line_no): (r.reason, r.bad_column, r.line) for r in rejected}
    assert len(rejected) == len(got_q)
    assert got_q == quarantined


@pytest.mark.parametrize("split_bytes", [None, "2048"])
def test_landed_files_round_trip_byte_for_byte(spark, split_bytes):
    # Small splits make every landed file span many read tasks.
    root = data_root("odd")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        landed = pipeline.raw_trip_landing_job(spark, root)
        original = spark.read.parquet(f"{root}/trip_csv_lines.parquet")
        assert landed.exceptAll(original.select(*landed.columns)).count() == 0
        assert original.select(*landed.columns).exceptAll(landed).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_job_equals_star_over_parsed_rows(spark):
    root = data_root("sf0.001")
    wide = pipeline.csv_to_star_schema_job(spark, root)
    parsed = pipeline.trip_csv_parse_job(spark, root)
    expected = taxi.analytics_from(taxi.build_star(parsed.select(*TRIP_COLUMNS)))
    assert wide.columns == expected.columns
    assert wide.exceptAll(expected).count() == 0
    assert expected.exceptAll(wide).count() == 0
    distinct = parsed.select(*TRIP_COLUMNS).distinct().count()
    assert wide.count() == distinct


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_incremental_load_keeps_published_keys(spark, sf):
    root = data_root(sf)
    raw = spark.read.parquet(f"{root}/trip_records.parquet")
    cutoff = F.lit(releases.FIRST_LOAD_ENDS).cast("timestamp_ntz")
    old_rows = raw.where(F.col("received_at") < cutoff)
    merged = releases.incremental_trip_load_job(spark, root)
    old_star = taxi.build_star(old_rows)
    all_trips = taxi.distinct_trips(raw)
    old_count = old_star.trips.count()

    # One row per distinct trip of all rows, ids dense from 0.
    n = all_trips.count()
    assert merged.count() == n
    ids = merged.agg(F.min("trip_id"), F.max("trip_id"), F.countDistinct("trip_id")).first()
    assert tuple(ids) == (0, n - 1, n)

    # Old trips keep their id and every key they had.
    old_fact = old_star.fact
    assert old_fact.exceptAll(merged.join(old_fact.select("trip_id"), "trip_id", "left_semi")).count() == 0

    # New trips are numbered after the old ones in 19-column order, NULL first.
    cols = ", ".join(TRIP_COLUMNS)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in TRIP_COLUMNS)
    measures = ["VendorID", "store_and_fwd_flag", *TRIP_COLUMNS[12:19]]
    sql = (
        f"WITH old AS (SELECT DISTINCT {cols} FROM trip_records "
        f"WHERE received_at < TIMESTAMP '{releases.FIRST_LOAD_ENDS}'), "
        f"fresh AS (SELECT {cols} FROM trip_records EXCEPT SELECT * FROM old) "
        f"SELECT (SELECT count(*) FROM old) - 1 + row_number() OVER (ORDER BY {order}) AS trip_id, "
        + ", ".join(measures)
        + " FROM fresh"
    )
    compare(merged.where(F.col("trip_id") >= old_count).select("trip_id", *measures), root, sql, check_types=False)
    rerun = releases.incremental_trip_load_job(spark, root)
    assert rerun.exceptAll(merged).count() == 0


def test_unique_key_covers_every_pickup_point_once(spark):
    root = data_root("odd")
    keyed = pipeline.monotonic_unique_key_job(spark, root)
    stats = keyed.agg(F.count("*"), F.countDistinct("pickup_location_id"), F.count("pickup_location_id")).first()
    assert stats[0] == stats[1] == stats[2]
    _, _, expected = duck(
        root,
        "SELECT count(*) FROM (SELECT DISTINCT pickup_latitude, pickup_longitude FROM (SELECT DISTINCT "
        + ", ".join(TRIP_COLUMNS)
        + " FROM trip_records))",
    )
    assert stats[0] == expected[0][0]


def test_approx_distinct_points_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r.pickup_date: r.approx_points for r in sketches.approx_distinct_pickup_points_job(spark, root).collect()}
    _, _, exact = duck(
        root,
        "SELECT CAST(tpep_pickup_datetime AS DATE), count(DISTINCT (pickup_latitude, pickup_longitude)) "
        "FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND pickup_latitude IS NOT NULL "
        "AND pickup_longitude IS NOT NULL GROUP BY 1",
    )
    assert got.keys() == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


def test_approx_quantiles_within_rank_bound(spark):
    root = data_root("sf0.01")
    got = {r.rate_code_name: r for r in sketches.approx_fare_quantiles_job(spark, root).collect()}
    trips = taxi.distinct_trips(spark.read.parquet(f"{root}/trip_records.parquet"))
    from starmart.functions.decode import rate_label

    values: dict[str, list[float]] = {}
    for r in trips.where(F.col("total_amount").isNotNull()).select(rate_label().alias("l"), "total_amount").collect():
        values.setdefault(r.l, []).append(r.total_amount)
    assert got.keys() == values.keys()
    for label, vs in values.items():
        vs.sort()
        m = len(vs)
        assert got[label].trips == m
        for p, v in ((0.5, got[label].p50), (0.9, got[label].p90), (0.99, got[label].p99)):
            target = math.ceil(p * m)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions, (label, p, v)
            assert min(abs(i - target) for i in positions) <= 0.01 * m, (label, p, v)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_hitters_found_with_counts(spark, sf):
    root = data_root(sf)
    got = {(r.pickup_latitude, r.pickup_longitude): r.est_trips for r in sketches.heavy_hitter_pickups_job(spark, root).collect()}
    cols = ", ".join(TRIP_COLUMNS)
    _, _, exact = duck(
        root,
        f"WITH t AS (SELECT DISTINCT {cols} FROM trip_records) "
        "SELECT pickup_latitude, pickup_longitude, count(*), (SELECT count(*) FROM t) FROM t "
        "WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL "
        "AND NOT (pickup_latitude = 0 AND pickup_longitude = 0) GROUP BY 1, 2",
    )
    n = exact[0][3]
    counts = {(a, b): c for a, b, c, _ in exact}
    for point, c in counts.items():
        if c >= 0.01 * n:
            assert point in got
    for point, est in got.items():
        assert counts[point] >= 0.005 * n
        assert abs(est - counts[point]) <= 0.001 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stratified_sample_takes_quota_of_every_stratum(spark, sf):
    root = data_root(sf)
    trips = taxi.clean_trips(spark.read.parquet(f"{root}/trip_records.parquet"))
    sample = sketches.qa_stratified_sample(trips, seed=7)
    assert sample.columns == trips.columns
    assert sample.select("trip_id").distinct().count() == sample.count()
    assert sample.exceptAll(trips).count() == 0
    strata = [F.col("VendorID"), F.to_date("tpep_pickup_datetime")]
    sizes = {tuple(r[:2]): r[2] for r in trips.groupBy(*strata).count().collect()}
    taken = {tuple(r[:2]): r[2] for r in sample.groupBy(*strata).count().collect()}
    assert taken == {k: math.ceil(0.01 * m) for k, m in sizes.items()}
    other = sketches.qa_stratified_sample(trips, seed=8)
    assert other.count() == sample.count()


def _audit_by_hand(fact_rows, dims):
    """Brute-force audit: per edge, NULL keys, orphan keys and repeated dimension keys."""
    out = {}
    for i, (dim, keys) in enumerate(dims):
        held = {k: keys.count(k) for k in keys}
        used = [row[i] for row in fact_rows]
        out[dim.table] = (
            sum(1 for k in used if k is None),
            sum(1 for k in used if k is not None and k not in held),
            sum(1 for n in held.values() if n > 1),
        )
    return out


@pytest.mark.parametrize("empty_fact", [False, True])
def test_relationship_audit_counts_bad_keys_like_a_brute_force(spark, empty_fact):
    from starmart.operators.star import Dimension, relationship_audit

    dims = [
        (Dimension("a_dim", "a_id", ("a",), ("a_id", "a")), [0, 1, 2, 2]),
        (Dimension("b_dim", "b_id", ("b",), ("b_id", "b")), [0, 1]),
        (Dimension("c_dim", "c_id", ("c",), ("c_id", "c")), []),
    ]
    # Made-up keys: NULLs, keys no dimension holds, a repeated dimension key and a hot key.
    fact_rows = [] if empty_fact else [(0, None, 5), (2, 7, None), (None, 7, 0), (9, 1, None), *[(1, 0, 3)] * 50]
    fact = spark.createDataFrame(fact_rows, "a_id long, b_id long, c_id long")
    tables = [
        (dim, spark.createDataFrame([(k, k) for k in keys], f"{dim.key} long, {dim.natural_key[0]} long"))
        for dim, keys in dims
    ]
    got = {
        r["dimension"]: (r["null_keys"], r["orphan_keys"], r["duplicate_keys"])
        for r in relationship_audit(fact, tables, "natural").collect()
    }
    assert got == _audit_by_hand(fact_rows, dims)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_wide_table_by_lookup_equals_star_join_over_the_fact(spark, sf):
    raw = spark.read.parquet(f"{data_root(sf)}/trip_records.parquet")
    star = taxi.build_star(raw)
    joined = taxi.analytics_from(star)
    looked_up = taxi.lookup_star(star.trips, star.dim_list(), taxi.ANALYTICS_COLUMNS)
    assert looked_up.columns == joined.columns
    assert looked_up.exceptAll(joined).count() == 0
    assert joined.exceptAll(looked_up).count() == 0
