"""Approximate answers and samples: distinct counts, quantiles, heavy hitters, QA samples.

Sketches are built-in aggregates (HyperLogLog++ and Greenwald-Khanna), merged
map-side like any partial aggregate, so no group is ever collected whole.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import pickup_date
from starmart.functions.decode import rate_label
from starmart.plans.taxi import clean_trips, distinct_trips
from starmart.schema import PICKUP
from starmart.sources.tables import read_table


def approx_distinct_pickup_points(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct exact pickup points per pickup date (HyperLogLog++)."""
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    kept = raw.where(F.col(PICKUP).isNotNull() & lat.isNotNull() & lon.isNotNull())
    return kept.groupBy(pickup_date(PICKUP).alias("pickup_date")).agg(
        F.approx_count_distinct(F.struct(lat, lon), rsd).alias("approx_points")
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total_amount per rate label.

    ``accuracy`` bounds the rank error at 1/accuracy of the group size.
    """
    kept = trips.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    out = kept.groupBy(rate_label().alias("rate_code_name")).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select(
        "rate_code_name",
        "trips",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_pickups(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup points with at least ``share`` of all distinct trips, and their counts.

    Counts come from a partial (map-side) aggregate, so the estimate is exact;
    the threshold is compared against the total as a scalar subquery.
    """
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    total = trips.select(F.count(F.lit(1))).scalar()
    kept = trips.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0)))
    counts = kept.groupBy("pickup_latitude", "pickup_longitude").agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.where(F.col("est_trips") >= F.lit(share) * total)


def stratified_sample(
    trips: DataFrame, strata: list, fraction: float = 0.01, seed: int | None = None, slack: float = 4.0
) -> DataFrame:
    """Exactly ceil(fraction x m) random trips from each stratum of m trips.

    Each trip gets a uniform draw from a seeded hash of its ``trip_id``. Only
    draws below a per-stratum bound that leaves a safe margin over the quota
    are ranked, so each stratum sorts about ``fraction`` of its rows; strata
    whose candidates fall short are ranked over all their rows instead.
    """
    seed = random.SystemRandom().randrange(1 << 31) if seed is None else seed
    keyed = trips.withColumns({f"_s{i}": c for i, c in enumerate(strata)})
    skeys = [f"_s{i}" for i in range(len(strata))]
    u = F.xxhash64(F.col("trip_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    drawn = keyed.withColumn("_u", u)

    def match(left: DataFrame, right: DataFrame, prefix: str):
        return [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in skeys]

    def renamed(df: DataFrame, prefix: str, extra: list[str]) -> DataFrame:
        return df.select(*[F.col(k).alias(f"{prefix}{k}") for k in skeys], *extra)

    sizes = drawn.groupBy(*skeys).agg(F.count(F.lit(1)).alias("_m"))
    quota = F.ceil(F.lit(fraction) * F.col("_m")).cast("long")
    bound = F.least(F.lit(1.0), (quota + F.lit(slack) * F.sqrt(quota) + F.lit(10.0)) / F.col("_m"))
    sizes = renamed(sizes.withColumns({"_k": quota, "_q": bound}), "_z", ["_k", "_q"])
    # One row per stratum; the optimizer picks broadcast or shuffle by its measured size.
    with_bound = drawn.join(sizes, match(drawn, sizes, "_z"), "inner")
    candidates = with_bound.where(F.col("_u") < F.col("_q"))
    counts = renamed(candidates.groupBy(*skeys).agg(F.count(F.lit(1)).alias("_c")), "_y", ["_c"])
    short = (
        sizes.join(counts, [sizes[f"_z{k}"].eqNullSafe(counts[f"_y{k}"]) for k in skeys], "left")
        .where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_k"))
        .select(*[F.col(f"_z{k}").alias(f"_x{k}") for k in skeys])
    )
    fallback = with_bound.join(short, match(with_bound, short, "_x"), "left_semi")
    pool = candidates.join(short, match(candidates, short, "_x"), "left_anti").unionByName(fallback)
    w = Window.partitionBy(*skeys).orderBy("_u", "trip_id")
    picked = pool.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_k"))
    return picked.select(*trips.columns)


def qa_stratified_sample(trips: DataFrame, seed: int | None = None) -> DataFrame:
    """About 1% of each (vendor, pickup date) stratum, at least one trip per stratum."""
    return stratified_sample(trips, [F.col("VendorID"), pickup_date(PICKUP)], 0.01, seed)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def approx_distinct_pickup_points_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_pickup_points(_raw(spark, root))


def approx_fare_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_fare_quantiles(distinct_trips(_raw(spark, root)))


def heavy_hitter_pickups_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_pickups(distinct_trips(_raw(spark, root)))


def qa_stratified_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return qa_stratified_sample(clean_trips(_raw(spark, root)))
