"""One cleansed trip table from both trip feeds, and text trips with their times cast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cast import cast_columns
from starmart.plans.taxi import clean_trips
from starmart.schema import DROPOFF, PAYMENT_TYPE_LABELS, PICKUP, RATE_CODE_LABELS, TRIP_COLUMNS
from starmart.session import materialize
from starmart.sources.csv import parse_trip_lines, parsed_trips, quarantined_lines, trip_text
from starmart.sources.tables import read_table

#: Codes that stand for "unknown" in the two code columns.
UNKNOWN_RATE, UNKNOWN_PAYMENT = 99, 5


def standardise_trips(trips: DataFrame) -> DataFrame:
    """The 19 trip columns with one spelling per code, flag and point; doing it twice changes nothing.

    Swapped coordinates are put right, and (0, 0) or half a point becomes no point.
    """

    def code(name: str, defined: dict[int, str], unknown: int):
        return F.when(F.col(name).isin(*defined), F.col(name)).otherwise(F.lit(unknown))

    flag = F.upper(F.trim("store_and_fwd_flag"))
    tidy = {
        "store_and_fwd_flag": F.when(flag.isin("Y", "N"), flag),
        "RatecodeID": code("RatecodeID", RATE_CODE_LABELS, UNKNOWN_RATE),
        "payment_type": code("payment_type", PAYMENT_TYPE_LABELS, UNKNOWN_PAYMENT),
    }
    for end in ("pickup", "dropoff"):
        lon, lat = F.col(f"{end}_longitude"), F.col(f"{end}_latitude")
        real = lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0))
        swapped = (lon > 0) & (lat < 0)
        tidy[f"{end}_longitude"] = F.when(real, F.when(swapped, lat).otherwise(lon))
        tidy[f"{end}_latitude"] = F.when(real, F.when(swapped, lon).otherwise(lat))
    return trips.select(*TRIP_COLUMNS).withColumns(tidy)


def unified_trips(records: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct standardised trip of both feeds with its ``trip_id``, and the quarantined lines; both are stored."""
    parsed = materialize(parse_trip_lines(lines), "parsed-lines")
    both = records.select(*TRIP_COLUMNS).unionByName(parsed_trips(parsed).select(*TRIP_COLUMNS))
    quarantine = materialize(quarantined_lines(parsed), "trip-csv-quarantine")
    return materialize(clean_trips(standardise_trips(both)), "unified-trips"), quarantine


# Jobs over a data folder -----------------------------------------------------


def unified_trip_table_job(spark: SparkSession, root: str) -> DataFrame:
    return unified_trips(read_table(spark, root, "trip_records"), read_table(spark, root, "trip_csv_lines"))[0]


def cast_trip_times_job(spark: SparkSession, root: str) -> DataFrame:
    text = trip_text(read_table(spark, root, "trip_csv_lines"))
    return cast_columns(text, {PICKUP: "timestamp_ntz", DROPOFF: "timestamp_ntz"})
