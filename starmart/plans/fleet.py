"""Reports for running the fleet: trips under way, freshness of published trips, vendor history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import week_start
from starmart.plans.taxi import clean_trips, distinct_trips
from starmart.schema import DROPOFF, PICKUP
from starmart.session import materialize
from starmart.sources.tables import read_table


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each pickup date, and the first such moment.

    Starts and ends are first netted per moment, so a date holds at most one row per
    moment of that day. Trips still under way at midnight come from the dates' own totals.
    """
    change = lambda at, trips, starts: F.struct(at.alias("at"), F.lit(trips).alias("change"), F.lit(starts).alias("starts"))
    start, end = F.col(PICKUP), F.col(DROPOFF)
    midnight = F.to_date(start).cast("timestamp_ntz")
    changes = trips.where(end > start).select(
        F.inline(F.array(change(start, 1, 1), change(end, -1, 0), change(midnight, 0, 0)))
    )
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    moments = materialize(moments.withColumn("service_date", F.to_date("at")), "fleet-moments")
    # One row per calendar date, so a single ordered pass over it stays small.
    days = moments.groupBy("service_date").agg(F.sum("change").alias("net"), F.sum("starts").alias("day_starts"))
    earlier = Window.orderBy("service_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.coalesce(F.sum("net").over(earlier), F.lit(0))).where("day_starts > 0")
    so_far = Window.partitionBy("service_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("running", F.sum("change").over(so_far))
    peaks = running.groupBy("service_date").agg(
        F.max("running").alias("most"), F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at")
    )
    return peaks.join(days, "service_date").select(
        "service_date", (F.col("most") + F.col("carried")).alias("peak_trips"), "peak_at"
    )


def publish_lag_by_week(records: DataFrame, landed: DataFrame, log: DataFrame) -> DataFrame:
    """Trips, unpublished trips and the median hours from drop-off to publication per pickup week.

    A trip counts as published when any file that held a copy of it first was.
    """
    published = (
        log.where((F.col("stage") == "publish") & (F.col("status") == "succeeded"))
        .join(landed.select("file_id", "source_file"), "file_id")
        .groupBy("source_file")
        .agg(F.min("logged_at").alias("published_at"))
    )
    copies = records.where(F.col(DROPOFF).isNotNull()).join(published, "source_file", "left")
    trips = distinct_trips(copies, {"published_at": F.min("published_at")})
    lag = F.timestamp_diff("MICROSECOND", F.col(DROPOFF), F.col("published_at"))
    # Equal lags are counted before the ordered pass, so that it never sees single trips.
    lags = trips.groupBy(week_start(F.col(PICKUP)).alias("week_start"), lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    week = Window.partitionBy("week_start")
    placed = lags.withColumns({
        "upto": F.sum(known).over(week.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)),
        "all": F.sum(known).over(week),
    })
    at = lambda position: F.min(F.when(F.col("upto") >= position, F.col("lag")))
    return placed.groupBy("week_start").agg(
        F.sum("n").alias("trips"),
        F.sum(F.col("n") - known).alias("unpublished"),
        ((at(F.floor((F.col("all") + 1) / 2)) + at(F.floor(F.col("all") / 2) + 1)) / 2 / 3.6e9).alias("median_lag_hours"),
    )


def vendor_versions(records: DataFrame) -> DataFrame:
    """The type 2 vendor dimension: one row per span of time with the same name and licence.

    Records without any duration are ignored and the latest correction of a start counts.
    A version is keyed by its first record, so a later change closes it and keeps its key.
    """
    vendor = Window.partitionBy("VendorID").orderBy("valid_from")
    counted = (
        records.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
        .groupBy("VendorID", "valid_from")
        .agg(F.max_by(F.struct("record_id", "vendor_name", "licence", "valid_to"), "record_id").alias("r"))
        .select("VendorID", "valid_from", "r.*")
        .withColumn("ends", F.least("valid_to", F.lead("valid_from").over(vendor)))
    )
    goes_on = (
        F.lag("ends").over(vendor).eqNullSafe(F.col("valid_from"))
        & F.lag("vendor_name").over(vendor).eqNullSafe(F.col("vendor_name"))
        & F.lag("licence").over(vendor).eqNullSafe(F.col("licence"))
    )
    return (
        counted.withColumn("new", (~goes_on).cast("int"))
        .withColumn("version", F.sum("new").over(vendor))
        .groupBy("VendorID", "version")
        .agg(
            F.min_by("record_id", "valid_from").alias("vendor_key"),
            F.first("vendor_name").alias("vendor_name"),
            F.first("licence").alias("licence"),
            F.max_by("ends", "valid_from").alias("valid_to"),
            F.min("valid_from").alias("valid_from"),
        )
        .select("vendor_key", "VendorID", "vendor_name", "licence", "valid_from", "valid_to")
    )


def trips_with_vendor(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trip with the vendor version that held at its pickup, or NULLs where none did."""
    at = F.col(f"t.{PICKUP}")
    held = (
        (F.col("t.VendorID") == F.col("v.VendorID"))
        & (at >= F.col("v.valid_from"))
        & (F.col("v.valid_to").isNull() | (at < F.col("v.valid_to")))
    )
    return trips.alias("t").join(versions.alias("v"), held, "left").select(
        "t.trip_id", "t.VendorID", at, "t.total_amount", "vendor_key", "vendor_name", "licence", "valid_from", "valid_to"
    )


# Jobs over a data folder -----------------------------------------------------


def peak_trips_under_way_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_trips_under_way(distinct_trips(read_table(spark, root, "trip_records")))


def publish_lag_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_lag_by_week(*(read_table(spark, root, name) for name in ("trip_records", "landed_files", "load_log")))


def fact_scd_vendor_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the vendor dimension once, then looks every trip up in it."""
    versions = materialize(vendor_versions(read_table(spark, root, "vendor_attributes")), "vendor-dimension")
    return trips_with_vendor(clean_trips(read_table(spark, root, "trip_records")), versions)
