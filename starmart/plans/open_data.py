"""Trips released as open data, in which time and place single out no rider."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.taxi import distinct_trips
from starmart.plans.zones import with_zone, zone_cells
from starmart.schema import PICKUP
from starmart.session import materialize
from starmart.sources.catalog import store_table
from starmart.sources.tables import read_table

#: Trips that must share time and place before any of them is published.
LEAST_TRIPS = 5

PLACE = ["pickup_period", "pickup_zone_id", "pickup_borough", "dropoff_zone_id", "dropoff_borough"]


def open_trips(trips: DataFrame, zones: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """One row per published trip: ``level``, ``pickup_period``, zones and boroughs of both ends, ``total_dollars``.

    Trips are published by hour and zones where at least ``least`` share them (level 1), the others by hour and boroughs
    (level 2) or date and boroughs (level 3), with no zone ids. What is left is withheld, as are trips without
    a pickup time or outside all zones. A total that is missing or no number is NULL.

    Trips are counted per whole-dollar amount first, so however many share a time and place, what meets in one task is a row per amount.
    """
    cells, boroughs = zone_cells(zones), zones.select("zone_id", "borough")
    hour = F.col(PICKUP) - F.make_dt_interval(mins=F.minute(PICKUP), secs=F.date_part(F.lit("SECOND"), F.col(PICKUP)))
    placed = with_zone(with_zone(trips.where(F.col(PICKUP).isNotNull()), cells, "pickup"), cells, "dropoff")
    counted = placed.groupBy(
        hour.alias("pickup_period"), "pickup_zone_id", "dropoff_zone_id", F.round("total_amount").try_cast("long").alias("total_dollars")
    ).agg(F.count("*").alias("trips"))
    for end in ("pickup", "dropoff"):
        counted = counted.join(boroughs.toDF(f"{end}_zone_id", f"{end}_borough"), f"{end}_zone_id")
    no_zones = {c: F.lit(None).cast("long") for c in ("pickup_zone_id", "dropoff_zone_id")}
    coarser = [{}, no_zones, {"pickup_period": F.to_date("pickup_period").cast("timestamp_ntz")}]
    released, together = [], F.sum("trips").over(Window.partitionBy(*PLACE))
    for level, change in enumerate(coarser, 1):
        groups = counted.withColumns(change).groupBy(*PLACE, "total_dollars").agg(F.sum("trips").alias("trips"))
        groups = materialize(groups.withColumn("together", together), f"release-level-{level}")
        released.append(groups.where(F.col("together") >= least).withColumn("level", F.lit(level)))
        counted = groups.where(F.col("together") < least).drop("together")
    each = F.explode(F.sequence(F.lit(1), "trips"))
    return reduce(DataFrame.unionByName, released).withColumn("copy", each).select("level", *PLACE, "total_dollars")


def open_data_release_job(spark: SparkSession, root: str) -> DataFrame:
    """The release of all cleaned trips, stored as table ``open_trips``."""
    trips = distinct_trips(read_table(spark, root, "trip_records"))
    return store_table(open_trips(trips, read_table(spark, root, "zones")), "open_trips")
