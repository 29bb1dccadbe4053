"""Fitted models: error on later trips, and centres that are the means of their own trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import models
from starmart.plans.taxi import clean_trips, distinct_trips
from starmart.plans.zones import with_zone, zone_cells
from starmart.schema import PICKUP
from starmart.sources.tables import read_table
from tests.compare import data_root


def test_durations_of_later_trips(spark):
    root = data_root("sf0.01")
    rows = models.trip_duration_model_job(spark, root).collect()
    kept = models.usable_durations(clean_trips(read_table(spark, root, "trip_records")))
    split = F.lit(models.LEARN_UNTIL).cast("timestamp_ntz")
    assert len(rows) == kept.where(F.col(PICKUP) >= split).count()
    median = np.median([r[0] for r in kept.where(F.col(PICKUP) < split).select("actual_minutes").collect()])
    actual, predicted = np.array([r[1:] for r in rows]).T
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    assert abs(actual - predicted).mean() <= 0.7 * abs(actual - median).mean()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stands_are_means_of_their_trips(spark, sf):
    root = data_root(sf)
    stands = models.pickup_stand_clusters_job(spark, root).collect()
    zones = read_table(spark, root, "zones")
    placed = with_zone(distinct_trips(read_table(spark, root, "trip_records")), zone_cells(zones), "pickup")
    points = np.array(placed.where("pickup_zone_id is not null").select("pickup_longitude", "pickup_latitude").collect())
    centres = np.array([(r.longitude, r.latitude) for r in stands])
    squares = ((points[:, None] - centres) ** 2).sum(2)
    nearest = squares.argmin(1)
    assert len(stands) == 20 and sum(r.trips for r in stands) == len(points)
    for i, r in enumerate(stands):
        assert r.trips == pytest.approx((nearest == i).sum(), rel=0.01)
        assert abs(points[nearest == i].mean(0) - centres[i]).max() <= 0.001
    assert squares.min(1).mean() <= 0.1 * ((points - points.mean(0)) ** 2).sum(1).mean()
