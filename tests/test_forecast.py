"""The demand forecast beats repeating last week and learns nothing from the week it predicts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import zones
from starmart.plans.taxi import distinct_trips
from starmart.schema import PICKUP
from starmart.sources.tables import read_table
from tests.compare import data_root


def _by_key(forecast):
    return {(r.zone_id, r.pickup_hour): r for r in forecast.collect()}


def test_forecast_error_total_and_independence(spark):
    root = data_root("sf0.01")
    trips, areas = distinct_trips(read_table(spark, root, "trip_records")), read_table(spark, root, "zones")
    now = _by_key(zones.zone_demand_forecast(trips, areas))
    assert len(now) == 168 * areas.count()
    week_before = _by_key(zones.zone_demand_forecast(trips, areas, "2026-02-23 00:00:00"))
    repeated = {(zone, hour): r.actual_trips for (zone, hour), r in week_before.items()}
    error = sum((r.actual_trips - r.predicted_trips) ** 2 for r in now.values())
    naive = sum((r.actual_trips - repeated[zone, hour - dt.timedelta(days=7)]) ** 2 for (zone, hour), r in now.items())
    assert error <= 0.8 * naive
    total = sum(r.actual_trips for r in now.values())
    assert sum(r.predicted_trips for r in now.values()) == pytest.approx(total, rel=0.3)
    past = trips.where(F.col(PICKUP) < F.lit(zones.FORECAST_START).cast("timestamp_ntz"))
    without = _by_key(zones.zone_demand_forecast(past, areas))
    assert all(without[k].predicted_trips == pytest.approx(r.predicted_trips) for k, r in now.items())
