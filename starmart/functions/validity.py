"""Validity rules for one trip, as boolean expressions that are never NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import DROPOFF, FARE_COMPONENTS, PICKUP

# Pickups inside this half-open window count as in the delivery span.
SPAN_START = "2025-12-01 00:00:00"
SPAN_END = "2026-04-06 00:00:00"
MAX_DISTANCE = 500.0
TOTAL_TOLERANCE = 0.005


def component_sum() -> Column:
    """Sum of the six fare components, a NULL part counting as 0."""
    total = None
    for c in FARE_COMPONENTS:
        part = F.coalesce(F.col(c), F.lit(0.0))
        total = part if total is None else total + part
    return total


def _is_zero_point(lat: str, lon: str) -> Column:
    return F.coalesce((F.col(lat) == 0.0) & (F.col(lon) == 0.0), F.lit(False))


def validity_flags() -> dict[str, Column]:
    """The eight rule flags and ``valid``, keyed by output column name."""
    pick, drop = F.col(PICKUP), F.col(DROPOFF)
    start = F.lit(SPAN_START).cast("timestamp_ntz")
    end = F.lit(SPAN_END).cast("timestamp_ntz")
    dist = F.col("trip_distance")
    total = F.col("total_amount")
    rate, pay = F.col("RatecodeID"), F.col("payment_type")
    flags = {
        "null_time": pick.isNull() | drop.isNull(),
        "time_order": F.coalesce(drop < pick, F.lit(False)),
        "out_of_span": F.coalesce((pick < start) | (pick >= end), F.lit(False)),
        "zero_point": _is_zero_point("pickup_latitude", "pickup_longitude")
        | _is_zero_point("dropoff_latitude", "dropoff_longitude"),
        "bad_distance": dist.isNull() | (dist < 0) | (dist > MAX_DISTANCE),
        "negative_amount": F.coalesce(total < 0, F.lit(False)),
        "unknown_code": rate.isNull()
        | pay.isNull()
        | ~rate.between(1, 6)
        | ~pay.between(1, 6),
        "total_mismatch": total.isNull() | (F.abs(total - component_sum()) > TOTAL_TOLERANCE),
    }
    flags["unknown_code"] = F.coalesce(flags["unknown_code"], F.lit(True))
    any_flag = None
    for v in flags.values():
        any_flag = v if any_flag is None else any_flag | v
    flags["valid"] = ~any_flag
    return flags
