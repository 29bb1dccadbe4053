"""Versions of the star schema: all tables move together, keys stay, stops change nothing."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.plans import releases, taxi
from starmart.sources.tables import read_table
from starmart.sources.versions import VersionedTables


@pytest.fixture
def numbers(spark):
    return lambda *values: spark.createDataFrame([(v,) for v in values], "n int")


def held(tables):
    return {name: sorted(r.n for r in table.collect()) for name, table in tables.items()}


def test_all_tables_move_together(spark, tmp_path, numbers):
    store = VersionedTables(spark, str(tmp_path / "store"))
    assert store.versions() == []
    assert store.publish("one", {"a": numbers(1), "b": numbers(10)})
    store.register("moving")
    seen = lambda: held({t: spark.table(f"moving.{t}") for t in ("a", "b")})
    with pytest.raises(Exception, match="stopped"):  # after table a, in the middle of table b
        broken = numbers(20).select(F.raise_error(F.lit("stopped")).cast("int").alias("n"))
        store.publish("two", {"a": numbers(2), "b": broken}, append=True)
    assert seen() == held(store.tables()) == {"a": [1], "b": [10]}
    assert store.publish("two", {"a": numbers(2), "b": numbers(20)}, append=True)
    assert not store.publish("two", {"a": numbers(3), "b": numbers(30)})
    assert seen() == held(store.tables()) == {"a": [1, 2], "b": [10, 20]}
    store.publish("three", {"a": numbers(7), "b": numbers()})
    assert seen() == {"a": [7], "b": []} and held(store.tables("one")) == {"a": [1], "b": [10]}
    spark.sql("DROP DATABASE moving CASCADE")


def test_only_unused_versions_expire(spark, tmp_path, numbers):
    store = VersionedTables(spark, str(tmp_path / "store"))
    parts = lambda: len(list((tmp_path / "store" / "a").glob("part=*")))
    store.publish("one", {"a": numbers(1)})
    store.publish("two", {"a": numbers(2)}, append=True)
    store.publish("three", {"a": numbers(3)})
    store.hold("two", "report")
    assert store.expire(1) == [] and [v.name for v in store.versions()] == ["two", "three"]
    assert parts() == 3 and held(store.tables("two")) == {"a": [1, 2]}  # the first part is still used
    store.let_go("two", "report")
    later = VersionedTables(spark, str(tmp_path / "store"))
    assert len(later.expire(1)) == 2 and parts() == 3  # written by another object, so left to its owner
    assert [v.name for v in store.versions()] == ["three"] and not store.publish("one", {"a": numbers(9)})
    store.publish("four", {"a": numbers(4)})
    assert store.expire(1) == [] and parts() == 3
    with pytest.raises(ValueError):
        store.expire(0)


def test_a_stopped_load_can_be_run_again(spark, data_dir, tmp_path, monkeypatch):
    trips = read_table(spark, f"{data_dir}/sf0.001", "trip_records").where("VendorID = 1").limit(300)
    store = VersionedTables(spark, str(tmp_path / "star"))
    releases.load_trips(store, trips.where("passenger_count < 3"), "first")
    before = {name: sorted(map(str, t.collect())) for name, t in store.tables().items()}
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "_record", lambda *a, **k: 1 / 0)  # every table is written, the log isn't
        with pytest.raises(ZeroDivisionError):
            releases.load_trips(store, trips, "second")
    assert before == {name: sorted(map(str, t.collect())) for name, t in store.tables().items()}
    for load in ("second", "second", "the same again"):
        releases.load_trips(store, trips, load)
    assert [v.name for v in store.versions()] == ["first", "second"]
    after = store.tables()
    assert all(set(rows) <= set(map(str, after[name].collect())) for name, rows in before.items())
    dims = {d.table: (d, after[d.table]) for d in taxi.DIMENSIONS}
    wide = taxi.analytics_from(taxi.Star(after["trips"], dims, after["fact_table"]))
    assert sorted(map(str, wide.select("trip_id", "total_amount", "trip_distance").collect())) == sorted(
        map(str, after["trips"].select("trip_id", "total_amount", "trip_distance").collect())
    )
    assert after["trips"].count() == taxi.distinct_trips(trips).count()


def test_monthly_releases_keep_the_newest_and_what_is_read(spark, data_dir, tmp_path):
    trips = read_table(spark, f"{data_dir}/sf0.001", "trip_records").limit(400)
    months = [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]
    spread = trips.withColumn("received_at", F.add_months(F.lit(months[0]), (F.xxhash64(*trips.columns) % 2 + 1).cast("int")).cast("timestamp_ntz"))
    spread = spread.unionByName(trips.limit(50).withColumn("received_at", F.lit("2026-04-30 23:59:59").cast("timestamp_ntz")))
    store = VersionedTables(spark, str(tmp_path / "releases"))
    got = releases.monthly_releases(spread, store, "monthly", keep=1, reader="someone").collect()
    received = sorted({r.received_at.date().replace(day=1) for r in spread.select("received_at").collect()})
    assert len(received) >= 3 and {r.release_month for r in got} == {received[0], received[-1]}
    for r in got:
        until = spread.where(F.trunc("received_at", "month") <= F.lit(r.release_month))
        assert r.is_current == (r.release_month == received[-1])
        if r.table_name == "fact_table":
            assert r.rows == taxi.distinct_trips(until).count()
    assert spark.table("monthly.fact_table").count() == taxi.distinct_trips(spread).count()
    assert len(list(Path(store.root, "fact_table").glob("part=*"))) == 2
    assert sorted(got) == sorted(releases.monthly_releases(spread, store, "monthly", keep=1).collect())
    spark.sql("DROP DATABASE monthly CASCADE")
