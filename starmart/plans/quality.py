"""Data-quality checks on delivered trips: profiles, repeats, lateness, outliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import pickup_date, week_start
from starmart.functions.validity import TOTAL_TOLERANCE, component_sum
from starmart.operators.aggregate import MONEY, money_sum
from starmart.plans.taxi import clean_trips, distinct_trips
from starmart.schema import DROPOFF, PICKUP, TRIP_COLUMNS
from starmart.sources.tables import read_table



def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def column_profile(raw: DataFrame, cols=TRIP_COLUMNS) -> DataFrame:
    """Rows, NULL count and exact distinct non-NULL values per column.

    One aggregate per column, each reading just that column from the
    columnar scan; a single distinct count per aggregate avoids expanding
    every row once per column.
    """
    parts = [
        raw.select(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(F.col(c)).alias("distinct_values"),
        )
        for c in cols
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Distinct trips delivered in more than one row, with copies and files."""
    trips = clean_trips(
        raw,
        aggs={
            "copies": F.count(F.lit(1)),
            "files": F.count_distinct("source_file"),
            "first_received_at": F.min("received_at"),
            "last_received_at": F.max("received_at"),
        },
    )
    return trips.where(F.col("copies") > 1).select(
        "trip_id", "copies", "files", "first_received_at", "last_received_at"
    )


def late_arrival_report(raw: DataFrame, allowed_days: int = 8) -> DataFrame:
    """Rows per file received more than ``allowed_days`` after pickup, and the worst delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col("received_at"))
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(PICKUP).isNotNull() & (delay_us > allowed_days * 86_400 * 1_000_000)).alias("late_rows"),
        F.max(delay_us.cast("double") / 3.6e9).alias("max_delay_hours"),
    )


def trip_speed_outliers(trips: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Trips whose average speed exceeds ``max_mph``."""
    us = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF))
    mph = F.col("trip_distance") / (us.cast("double") / 3.6e9)
    kept = trips.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) > F.col(PICKUP)) & (F.col("trip_distance") > 0))
    return (
        kept.select(
            "trip_id",
            F.floor(us / 1_000_000).cast("long").alias("duration_seconds"),
            "trip_distance",
            mph.alias("mph"),
        ).where(F.col("mph") > max_mph)
    )


def fare_component_check(trips: DataFrame) -> DataFrame:
    """Trips whose total differs from the sum of its six components by over half a cent."""
    cs = F.round(component_sum(), 2)
    return (
        trips.where(F.col("total_amount").isNotNull())
        .select("trip_id", "total_amount", cs.alias("component_sum"))
        .where(F.abs(F.col("total_amount") - F.col("component_sum")) > TOTAL_TOLERANCE)
        .withColumn("difference", F.round(F.col("total_amount") - F.col("component_sum"), 2))
    )


def daily_report_restatement(raw: DataFrame, report_lag_days: int = 8) -> DataFrame:
    """Pickup dates whose figures changed after the first report at D + lag days."""
    trips = distinct_trips(raw, aggs={"_known_at": F.min("received_at")}).where(F.col(PICKUP).isNotNull())
    d = pickup_date(F.col(PICKUP))
    report_at = F.date_add(d, report_lag_days).cast("timestamp_ntz")
    first = F.col("_known_at") <= report_at
    zero = F.lit(0).cast(MONEY)
    daily = trips.groupBy(d.alias("pickup_date")).agg(
        F.count_if(first).alias("first_trips"),
        F.count(F.lit(1)).alias("final_trips"),
        F.coalesce(F.sum(F.when(first, F.col("total_amount").cast(MONEY))).cast(MONEY), zero).alias("first_revenue"),
        F.coalesce(money_sum("total_amount"), zero).alias("final_revenue"),
    )
    return daily.where(F.col("final_trips") != F.col("first_trips")).select(
        "pickup_date",
        "first_trips",
        "final_trips",
        (F.col("final_trips") - F.col("first_trips")).alias("late_trips"),
        "first_revenue",
        "final_revenue",
    )


def dimension_growth_by_week(raw: DataFrame) -> DataFrame:
    """New pickup and drop-off points per week of their earliest delivery."""

    def new_points(lat: str, lon: str, name: str) -> DataFrame:
        first = raw.groupBy(lat, lon).agg(F.min("received_at").alias("_first"))
        return first.groupBy(week_start("_first").alias("week_start")).agg(F.count(F.lit(1)).alias(name))

    pick = new_points("pickup_latitude", "pickup_longitude", "new_pickup_points")
    drop = new_points("dropoff_latitude", "dropoff_longitude", "new_dropoff_points")
    out = pick.join(drop, "week_start", "full")
    return out.select(
        "week_start",
        F.coalesce("new_pickup_points", F.lit(0)).alias("new_pickup_points"),
        F.coalesce("new_dropoff_points", F.lit(0)).alias("new_dropoff_points"),
    )


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(_raw(spark, root))


def duplicate_trip_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_trip_report(_raw(spark, root))


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(_raw(spark, root))


def trip_speed_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_speed_outliers(clean_trips(_raw(spark, root)))


def fare_component_check_job(spark: SparkSession, root: str) -> DataFrame:
    return fare_component_check(clean_trips(_raw(spark, root)))


def daily_report_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_report_restatement(_raw(spark, root))


def dimension_growth_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    return dimension_growth_by_week(_raw(spark, root))
