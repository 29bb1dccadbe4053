"""Reports by city zone: which zone a point lies in, revenue between zones, demand ahead.

Zone outlines are cut into grid cells, so each point meets only the few zones of its own
cell. Both sides join on the cell, and the outline test runs on those candidates alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.aggregate import money_sum
from starmart.plans.taxi import distinct_trips
from starmart.schema import PICKUP
from starmart.session import materialize
from starmart.sources.tables import read_table

#: Grid cells per degree in either direction.
CELLS_PER_DEGREE = 100

FORECAST_START = "2026-03-02 00:00:00"


def _cell(degrees: Column) -> Column:
    return F.floor(degrees * CELLS_PER_DEGREE).cast("long")


def zone_cells(zones: DataFrame) -> DataFrame:
    """One row per grid cell that a zone's bounding box touches, with the zones found there and their sides."""
    corners = F.col("boundary")
    following = F.concat(F.slice(corners, 2, F.size(corners)), F.slice(corners, 1, 1))
    sides = F.zip_with(
        corners,
        following,
        lambda a, b: F.struct(a["lon"].alias("lon1"), a["lat"].alias("lat1"), b["lon"].alias("lon2"), b["lat"].alias("lat2")),
    )

    def span(axis: str) -> Column:
        values = F.transform(corners, lambda c: c[axis])
        return F.explode(F.sequence(_cell(F.array_min(values)), _cell(F.array_max(values))))

    return (
        zones.select("zone_id", "zone_name", sides.alias("sides"), span("lon").alias("cell_lon"), "boundary")
        .select("zone_id", "zone_name", "sides", "cell_lon", span("lat").alias("cell_lat"))
        .groupBy("cell_lon", "cell_lat")
        .agg(F.collect_list(F.struct("zone_id", "zone_name", "sides")).alias("candidates"))
    )


def _encloses(sides: Column, lon: Column, lat: Column) -> Column:
    """A ray from the point towards greater longitudes crosses an odd number of sides."""

    def crossed(side: Column) -> Column:
        share = F.try_divide(lat - side["lat1"], side["lat2"] - side["lat1"])
        return ((side["lat1"] > lat) != (side["lat2"] > lat)) & (lon < side["lon1"] + share * (side["lon2"] - side["lon1"]))

    return F.size(F.filter(sides, crossed)) % 2 == 1


def with_zone(trips: DataFrame, cells: DataFrame, end: str) -> DataFrame:
    """Append ``<end>_zone_id`` and ``<end>_zone`` for the ``pickup`` or ``dropoff`` point; NULL outside all zones."""
    lon, lat = F.col(f"{end}_longitude"), F.col(f"{end}_latitude")
    keyed = trips.withColumns({"cell_lon": _cell(lon), "cell_lat": _cell(lat)})
    found = F.try_element_at(F.filter("candidates", lambda zone: _encloses(zone["sides"], lon, lat)), F.lit(1))
    return (
        keyed.join(cells, ["cell_lon", "cell_lat"], "left")
        .withColumn("_zone", found)
        .withColumns({f"{end}_zone_id": F.col("_zone.zone_id"), f"{end}_zone": F.col("_zone.zone_name")})
        .drop("_zone", "candidates", "cell_lon", "cell_lat")
    )


def trip_revenue_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup and drop-off zone; points outside all zones count under NULL."""
    cells = zone_cells(zones)
    placed = with_zone(with_zone(trips, cells, "pickup"), cells, "dropoff")
    return (
        placed.groupBy("pickup_zone_id", "dropoff_zone_id")
        .agg(
            F.first("pickup_zone").alias("pickup_zone"),
            F.first("dropoff_zone").alias("dropoff_zone"),
            F.count(F.lit(1)).alias("trips"),
            money_sum("total_amount").alias("revenue"),
        )
        .select("pickup_zone_id", "pickup_zone", "dropoff_zone_id", "dropoff_zone", "trips", "revenue")
    )


def zone_demand_forecast(
    trips: DataFrame, zones: DataFrame, start: str = FORECAST_START, weeks: int = 4, prior_weeks: float = 2.0
) -> DataFrame:
    """Pickups per zone and hour in the week from ``start``, counted and predicted from the weeks before.

    A zone's count for an hour of the week is averaged over the last ``weeks`` weeks and
    drawn towards what the zone's total and the whole city's weekly rhythm suggest, as if
    that had been seen for ``prior_weeks`` more weeks. Hours without trips count as zero.
    """
    first = F.lit(start).cast("timestamp_ntz")
    hours_on = F.floor(F.timestamp_diff("SECOND", first, F.date_trunc("hour", PICKUP)) / 3600).cast("int")
    near = trips.withColumn("hours_on", hours_on).where(F.col("hours_on").between(-168 * weeks, 167))
    counts = (
        with_zone(near, zone_cells(zones), "pickup")
        .where(F.col("pickup_zone_id").isNotNull())
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), F.pmod("hours_on", F.lit(168)).alias("hour"))
        .agg(
            F.count_if(F.col("hours_on") >= 0).alias("actual"),
            F.count_if(F.col("hours_on") < 0).alias("past"),
        )
    )
    counts = materialize(counts, "zone-hours")
    by_zone = counts.groupBy("zone_id").agg(F.sum("past").alias("zone_past"))
    by_hour = counts.groupBy("hour").agg(F.sum("past").alias("hour_past"))
    city = counts.agg(F.sum("past")).first()[0] or 0
    frame = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour"))
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    expected = known("zone_past") * known("hour_past") / F.lit(float(max(city, 1))) / weeks
    return (
        frame.join(counts, ["zone_id", "hour"], "left")
        .join(by_zone, "zone_id", "left")
        .join(by_hour, "hour", "left")
        .select(
            "zone_id",
            (first + F.make_dt_interval(hours=F.col("hour"))).alias("pickup_hour"),
            known("actual").cast("long").alias("actual_trips"),
            ((known("past") + prior_weeks * expected) / (weeks + prior_weeks)).alias("predicted_trips"),
        )
    )


# Jobs over a data folder -----------------------------------------------------


def trip_revenue_by_zone_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_revenue_by_zone(distinct_trips(read_table(spark, root, "trip_records")), read_table(spark, root, "zones"))


def zone_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_demand_forecast(distinct_trips(read_table(spark, root, "trip_records")), read_table(spark, root, "zones"))
