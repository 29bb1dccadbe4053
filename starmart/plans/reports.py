"""Operating reports over distinct trips.

Every report reads delivered rows, counts each distinct trip once, and
aggregates with built-in functions: partial aggregation happens map-side,
so a hot key (one busy pickup point, one busy day) collapses before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import minutes_between, pickup_date, week_start
from starmart.functions.decode import payment_label, rate_label
from starmart.functions.validity import validity_flags
from starmart.operators.aggregate import MONEY, money_sum, share_of_total, top_k_per_group
from starmart.plans.taxi import analytics_from, build_star, clean_trips, distinct_trips
from starmart.schema import DROPOFF, PICKUP
from starmart.sources.tables import read_table

def _trips():
    return F.count(F.lit(1)).alias("trips")


WEEKDAY_NAMES = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def _distinct(spark: SparkSession, root: str) -> DataFrame:
    return distinct_trips(read_table(spark, root, "trip_records"))


def _usec(start, end):
    return F.timestamp_diff("MICROSECOND", start, end)


def hourly_trip_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean total and mean minutes per pickup weekday and hour."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.dayofweek(F.col(PICKUP)).alias("pick_weekday"), F.hour(F.col(PICKUP)).alias("pick_hour"))
        .agg(
            _trips(),
            F.avg("total_amount").alias("avg_total"),
            F.avg(minutes_between(F.col(PICKUP), F.col(DROPOFF))).alias("avg_minutes"),
        )
    )


def daily_vendor_kpis(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup date and vendor."""
    return trips.groupBy(pickup_date(F.col(PICKUP)).alias("pickup_date"), "VendorID").agg(
        _trips(), money_sum("total_amount").alias("revenue"), F.avg("trip_distance").alias("avg_distance")
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Trips, money and trip share per payment label."""
    return (
        trips.groupBy(payment_label().alias("payment_type_name"))
        .agg(_trips(), money_sum("total_amount").alias("total"), money_sum("tip_amount").alias("tips"))
        .withColumn("trip_share", share_of_total("trips"))
    )


def tip_rate_by_hour(trips: DataFrame) -> DataFrame:
    """Sum of tips over sum of fares for card trips, per pickup hour."""
    kept = trips.where(
        (F.col("payment_type") == 1)
        & (F.col("fare_amount") > 0)
        & F.col(PICKUP).isNotNull()
        & F.col("tip_amount").isNotNull()
    )
    return kept.groupBy(F.hour(F.col(PICKUP)).alias("pick_hour")).agg(
        _trips(), (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate")
    )


def rate_code_fare_per_mile(trips: DataFrame) -> DataFrame:
    """Sum of fares over sum of miles per rate label, positive distance and fare only."""
    kept = trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    return kept.groupBy(rate_label().alias("rate_code_name")).agg(
        _trips(), (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile")
    )


def _real_point(lat: str, lon: str):
    return F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~((F.col(lat) == 0.0) & (F.col(lon) == 0.0))


def _ranked_top(counts: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = [F.col("trips").desc(), *[F.col(k).asc() for k in keys]]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", *keys, "trips")


def top_pickup_locations(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pickup points with most trips, (0, 0) and NULL excluded."""
    keys = ["pickup_latitude", "pickup_longitude"]
    counts = trips.where(_real_point(*keys)).groupBy(*keys).agg(_trips())
    return _ranked_top(counts, keys, n)


def top_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent exact pickup-to-drop-off routes."""
    keys = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    kept = trips.where(_real_point(*keys[:2]) & _real_point(*keys[2:]))
    return _ranked_top(kept.groupBy(*keys).agg(_trips()), keys, n)


def airport_rate_share_daily(trips: DataFrame) -> DataFrame:
    """Daily trips and the share with rate code 2 (JFK) or 3 (Newark)."""
    rate = F.col("RatecodeID")
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(pickup_date(F.col(PICKUP)).alias("pickup_date"))
        .agg(_trips(), F.count_if(rate == 2).alias("jfk_trips"), F.count_if(rate == 3).alias("newark_trips"))
        .withColumn("airport_share", (F.col("jfk_trips") + F.col("newark_trips")) / F.col("trips"))
    )


def trip_duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per five-minute duration bucket; -1 negative, 24 for two hours or more."""
    us = _usec(F.col(PICKUP), F.col(DROPOFF))
    bucket = (
        F.when(us < 0, F.lit(-1))
        .when(us >= 120 * 60 * 1_000_000, F.lit(24))
        .otherwise(F.floor(us / (5 * 60 * 1_000_000)).cast("int"))
    )
    return (
        trips.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(_trips())
    )


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips and share per passenger count, NULL its own row."""
    return trips.groupBy("passenger_count").agg(_trips()).withColumn("share", share_of_total("trips"))


def distance_band(c: str = "trip_distance"):
    """Label of a distance band in miles; negative and NULL read 'invalid'."""
    d = F.col(c)
    return (
        F.when(d.isNull() | (d < 0), F.lit("invalid"))
        .when(d < 1, F.lit("0-1"))
        .when(d < 2, F.lit("1-2"))
        .when(d < 5, F.lit("2-5"))
        .when(d < 10, F.lit("5-10"))
        .when(d < 20, F.lit("10-20"))
        .otherwise(F.lit("20+"))
    )


def distance_band_summary(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per distance band."""
    return trips.groupBy(distance_band().alias("band")).agg(_trips(), F.avg("fare_amount").alias("avg_fare"))


def monthly_revenue_rollup(trips: DataFrame) -> DataFrame:
    """Trips and revenue by year, month and vendor with month, year and grand subtotals."""
    dated = trips.withColumns({"pick_year": F.year(F.col(PICKUP)), "pick_month": F.month(F.col(PICKUP))})
    out = dated.rollup("pick_year", "pick_month", "VendorID").agg(
        _trips(),
        money_sum("total_amount").alias("revenue"),
        (3 - F.grouping("pick_year") - F.grouping("pick_month") - F.grouping("VendorID")).alias("level"),
    )
    return out.select(F.col("level").cast("int"), "pick_year", "pick_month", "VendorID", "trips", "revenue")


def revenue_cube_payment_rate(trips: DataFrame) -> DataFrame:
    """Trips and revenue for every combination of payment and rate label, margins and total."""
    labelled = trips.withColumns({"payment_type_name": payment_label(), "rate_code_name": rate_label()})
    out = labelled.cube("payment_type_name", "rate_code_name").agg(
        _trips(),
        money_sum("total_amount").alias("revenue"),
        (F.grouping("payment_type_name") == 0).alias("by_payment"),
        (F.grouping("rate_code_name") == 0).alias("by_rate"),
    )
    return out.select("by_payment", "by_rate", "payment_type_name", "rate_code_name", "trips", "revenue")


def running_daily_revenue(trips: DataFrame) -> DataFrame:
    """Daily revenue per vendor and its running total from the vendor's first day."""
    daily = (
        trips.where(F.col(PICKUP).isNotNull() & F.col("VendorID").isNotNull())
        .groupBy("VendorID", pickup_date(F.col(PICKUP)).alias("pickup_date"))
        .agg(F.coalesce(money_sum("total_amount"), F.lit(0).cast(MONEY)).alias("revenue"))
    )
    w = Window.partitionBy("VendorID").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast(MONEY))


def top_fares_per_day(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-total trips of each pickup date, ties by trip_id."""
    kept = trips.where(F.col(PICKUP).isNotNull() & F.col("total_amount").isNotNull()).select(
        pickup_date(F.col(PICKUP)).alias("pickup_date"), "trip_id", "total_amount"
    )
    top = top_k_per_group(kept, ["pickup_date"], [F.col("total_amount").desc(), F.col("trip_id").asc()], k)
    return top.select("pickup_date", F.col("rank").cast("int"), "trip_id", "total_amount")


def week_over_week_change(trips: DataFrame) -> DataFrame:
    """Weekly trips and revenue against the calendar week seven days earlier."""
    weekly = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(week_start(F.col(PICKUP)).alias("week_start"))
        .agg(_trips(), money_sum("total_amount").alias("revenue"))
    )
    prev = weekly.select(F.date_add("week_start", 7).alias("_next"), F.col("trips").alias("prev_trips"))
    out = weekly.join(prev, weekly["week_start"] == prev["_next"], "left")
    return out.select(
        "week_start",
        "trips",
        "revenue",
        "prev_trips",
        ((F.col("trips") - F.col("prev_trips")) / F.col("prev_trips")).alias("trips_change"),
    )


def weekday_hour_pivot(trips: DataFrame) -> DataFrame:
    """Trip counts with one row per pickup hour 0-23 and one column per weekday."""
    spark = trips.sparkSession
    counts = (
        trips.where(F.col(PICKUP).isNotNull())
        .withColumn("dow", F.dayofweek(F.col(PICKUP)))
        .groupBy(F.hour(F.col(PICKUP)).alias("pick_hour"))
        .pivot("dow", list(range(1, 8)))
        .count()
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("pick_hour"))
    out = hours.join(counts, "pick_hour", "left")
    return out.select(
        "pick_hour",
        *[F.coalesce(F.col(str(i + 1)), F.lit(0)).cast("long").alias(name) for i, name in enumerate(WEEKDAY_NAMES)],
    )


def vendor_share_by_week(trips: DataFrame) -> DataFrame:
    """Each vendor's trips and share of the week's trips."""
    weekly = trips.where(F.col(PICKUP).isNotNull()).groupBy(week_start(F.col(PICKUP)).alias("week_start"), "VendorID").agg(_trips())
    return weekly.withColumn("share", share_of_total("trips", ["week_start"]))


def nearest_rank_percentiles(
    values: DataFrame, by: str, value: str, probs: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer ``value`` per ``by`` group.

    Rows are first counted per (group, value), so the window below runs over
    distinct values only, never over every row of a large group. The p-th
    percentile is the value at 1-based position ceil(p x n) in ascending order.
    """
    hist = values.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(by)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(total))
    aggs = [F.first("_n").alias("trips")]
    for name, p in probs.items():
        target = F.ceil(F.lit(p) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(by).agg(*aggs)


def trip_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of whole-second trip duration per rate label."""
    kept = trips.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP))).select(
        rate_label().alias("rate_code_name"),
        F.floor(_usec(F.col(PICKUP), F.col(DROPOFF)) / 1_000_000).cast("long").alias("seconds"),
    )
    out = nearest_rank_percentiles(kept, "rate_code_name", "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    return out.select("rate_code_name", F.col("trips").cast("long"), "p50_seconds", "p90_seconds")


def hot_pickup_point_profile(trips: DataFrame) -> DataFrame:
    """The busiest pickup point's share of trips and its rate-code mix."""
    keys = ["pickup_latitude", "pickup_longitude"]
    counts = trips.where(_real_point(*keys)).groupBy(*keys).agg(_trips())
    hot = counts.orderBy(F.col("trips").desc(), *[F.col(k).asc() for k in keys]).limit(1)
    all_trips = trips.select(F.count(F.lit(1))).scalar()
    # One row, so the join below is a broadcast of a single point.
    at_point = trips.join(F.broadcast(hot.select(*keys)), keys, "inner")
    mix = at_point.groupBy(*keys, "RatecodeID").agg(_trips())
    point_trips = F.sum("trips").over(Window.partitionBy())
    return mix.select(*keys, "RatecodeID", "trips", (point_trips / all_trips).alias("point_share"))


def store_and_forward_share(trips: DataFrame) -> DataFrame:
    """Share of trips held in the vehicle before sending, per vendor and pickup date."""
    flag = F.upper(F.regexp_replace(F.col("store_and_fwd_flag"), r"^\s+|\s+$", ""))
    held = F.coalesce(flag == "Y", F.lit(False))
    return (
        trips.groupBy("VendorID", pickup_date(F.col(PICKUP)).alias("pickup_date"))
        .agg(_trips(), F.count_if(held).alias("held_trips"))
        .withColumn("held_share", F.col("held_trips") / F.col("trips"))
    )


def location_grid_summary(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per 0.01-degree pickup grid cell."""
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    return (
        trips.where(lat.isNotNull() & lon.isNotNull())
        .groupBy(F.floor(lat * 100).cast("int").alias("cell_lat"), F.floor(lon * 100).cast("int").alias("cell_lon"))
        .agg(_trips(), F.avg("fare_amount").alias("avg_fare"))
    )


def flag_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips with the validity flags appended."""
    return trips.withColumns(validity_flags())


def trip_validity_flags(trips: DataFrame) -> DataFrame:
    """trip_id and each validity flag."""
    flags = validity_flags()
    return trips.select("trip_id", *[v.alias(k) for k, v in flags.items()])


def vendor_quality_scorecard(trips: DataFrame) -> DataFrame:
    """Weekly share of trips failing validity rules, per vendor."""
    flagged = flag_trips(trips.where(F.col(PICKUP).isNotNull()))
    return (
        flagged.groupBy(week_start(F.col(PICKUP)).alias("week_start"), "VendorID")
        .agg(
            _trips(),
            F.count_if(~F.col("valid")).alias("invalid_trips"),
            F.count_if("time_order").alias("time_order_trips"),
            F.count_if("zero_point").alias("zero_point_trips"),
            F.count_if("bad_distance").alias("bad_distance_trips"),
            F.count_if("total_mismatch").alias("total_mismatch_trips"),
        )
        .select(
            "week_start",
            "VendorID",
            "trips",
            "invalid_trips",
            (F.col("invalid_trips") / F.col("trips")).alias("invalid_share"),
            "time_order_trips",
            "zero_point_trips",
            "bad_distance_trips",
            "total_mismatch_trips",
        )
    )


def star_reconciliation(trips: DataFrame, analytics: DataFrame) -> DataFrame:
    """Counts and money totals of cleaned trips against the analytics table."""
    spark = trips.sparkSession

    def side(df: DataFrame, suffix: str) -> dict:
        return {
            f"trips_{suffix}": df.select(F.count(F.lit(1))).scalar(),
            f"total_{suffix}": df.select(money_sum("total_amount")).scalar(),
            f"fare_{suffix}": df.select(money_sum("fare_amount")).scalar(),
        }

    cols = {**side(trips, "in"), **side(analytics, "out")}
    order = ["trips_in", "trips_out", "total_in", "total_out", "fare_in", "fare_out"]
    out = spark.range(1).select(*[cols[k].alias(k) for k in order])
    same = reduce(
        lambda a, b: a & b,
        [F.col(f"{m}_in").eqNullSafe(F.col(f"{m}_out")) for m in ("trips", "total", "fare")],
    )
    return out.withColumn("matches", same)


def fare_per_mile_regression(trips: DataFrame) -> DataFrame:
    """Least-squares fare = intercept + slope x distance per rate code 1-6."""
    x, y = F.col("trip_distance"), F.col("fare_amount")
    kept = trips.where(
        F.col("RatecodeID").between(1, 6) & (x > 0) & (x <= 100) & (y > 0)
    )
    fit = kept.groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
        F.min(y).alias("_ymin"),
        F.max(y).alias("_ymax"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    slope = F.try_divide(F.col("_cov"), F.col("_vx"))
    r2 = F.try_divide(F.col("_cov") * F.col("_cov"), F.col("_vx") * F.col("_vy"))
    return fit.where(F.col("_xmin") < F.col("_xmax")).select(
        "RatecodeID",
        "trips",
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(F.col("_ymin") == F.col("_ymax"), F.lit(None).cast("double"))
        .otherwise(r2)
        .alias("r2"),
    )


# Jobs over a data folder -----------------------------------------------------


def hourly_trip_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_trip_profile(_distinct(spark, root))


def daily_vendor_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_vendor_kpis(_distinct(spark, root))


def payment_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix(_distinct(spark, root))


def tip_rate_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return tip_rate_by_hour(_distinct(spark, root))


def rate_code_fare_per_mile_job(spark: SparkSession, root: str) -> DataFrame:
    return rate_code_fare_per_mile(_distinct(spark, root))


def top_pickup_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return top_pickup_locations(_distinct(spark, root))


def top_routes_job(spark: SparkSession, root: str) -> DataFrame:
    return top_routes(_distinct(spark, root))


def airport_rate_share_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_rate_share_daily(_distinct(spark, root))


def trip_duration_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_histogram(_distinct(spark, root))


def passenger_count_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return passenger_count_distribution(_distinct(spark, root))


def distance_band_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return distance_band_summary(_distinct(spark, root))


def monthly_revenue_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_rollup(_distinct(spark, root))


def revenue_cube_payment_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_cube_payment_rate(_distinct(spark, root))


def running_daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return running_daily_revenue(_distinct(spark, root))


def top_fares_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    return top_fares_per_day(clean_trips(read_table(spark, root, "trip_records")))


def week_over_week_change_job(spark: SparkSession, root: str) -> DataFrame:
    return week_over_week_change(_distinct(spark, root))


def weekday_hour_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_pivot(_distinct(spark, root))


def vendor_share_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_share_by_week(_distinct(spark, root))


def trip_duration_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_percentiles(_distinct(spark, root))


def hot_pickup_point_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return hot_pickup_point_profile(_distinct(spark, root))


def store_and_forward_share_job(spark: SparkSession, root: str) -> DataFrame:
    return store_and_forward_share(_distinct(spark, root))


def location_grid_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return location_grid_summary(_distinct(spark, root))


def trip_validity_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_validity_flags(clean_trips(read_table(spark, root, "trip_records")))


def vendor_quality_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_quality_scorecard(_distinct(spark, root))


def star_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    star = build_star(read_table(spark, root, "trip_records"))
    return star_reconciliation(star.trips, analytics_from(star))


def fare_per_mile_regression_job(spark: SparkSession, root: str) -> DataFrame:
    return fare_per_mile_regression(_distinct(spark, root))
