from pyspark.sql import functions as F

from starmart.plans.deliveries import fetch_trip, receive_deliveries, store_by_id, stored_ranges
from starmart.plans.taxi import clean_trips
from starmart.sources.tables import read_table
from starmart.sources.versions import VersionedTables


def test_any_trip_is_fetched_from_one_file(spark, data_dir, tmp_path):
    trips = clean_trips(read_table(spark, f"{data_dir}/sf0.001", "trip_records"))
    path, count = str(tmp_path / "trips"), trips.count()
    store_by_id(trips, path, per_file=300)
    ranges = sorted(map(tuple, stored_ranges(spark, path).collect()))
    assert ranges == [(i, min(i + 300, count) - 1, min(300, count - i)) for i in range(0, count, 300)]
    for trip_id in (0, 299, 300, count - 1):
        assert fetch_trip(spark, path, trip_id, per_file=300).collect() == trips.where(F.col("trip_id") == trip_id).collect()
    assert fetch_trip(spark, path, count, per_file=300).isEmpty()
    plan = fetch_trip(spark, path, 5, per_file=300)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(block" in plan


def test_receiving_a_delivery_again_changes_nothing(spark, data_dir, tmp_path):
    rows = read_table(spark, f"{data_dir}/sf0.001", "trip_records")
    store = VersionedTables(spark, str(tmp_path / "deliveries"))
    for _ in range(2):
        receive_deliveries(store, rows)
    assert len(store.versions()) == 1
    assert store.tables()["receipts"].agg(F.sum("new_trips")).first()[0] == store.tables()["known_trips"].count() == clean_trips(rows).count()
