"""What each delivered file brought, and a store in which any trip is found by its id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.releases import FIRST_LOAD_ENDS, unknown_rows
from starmart.plans.taxi import clean_trips
from starmart.schema import TRIP_COLUMNS
from starmart.session import materialize, staging_path
from starmart.sources.tables import read_table
from starmart.sources.versions import VersionedTables

DELIVERY = ["source_file", "received_at"]

#: Trips in one file of the lookup store.
TRIPS_PER_FILE = 50_000


def receive_deliveries(store: VersionedTables, rows: DataFrame) -> None:
    """Write a receipt for each delivery in ``rows`` that has none yet, and add its trips to the known ones.

    A delivery is all rows with one ``source_file`` and ``received_at``; it must be in ``rows`` as a whole and be received
    after all those with a receipt. Receipts and known trips are extended together, so a stop in between changes
    nothing and receipts never change. Trips are the same when all 19 columns are, NULL included.
    """
    begun = bool(store.versions())
    if begun:
        rows = rows.join(store.tables()["receipts"].select(*DELIVERY), DELIVERY, "left_anti")
    held = materialize(rows.groupBy(*TRIP_COLUMNS, *DELIVERY).agg(F.count("*").alias("copies")), "delivered-trips")
    if begun and held.isEmpty():
        return
    first = held.groupBy(*TRIP_COLUMNS).agg(F.min(F.struct("received_at", "source_file")).alias("first"))
    if begun:
        first = unknown_rows(first, store.tables()["known_trips"], TRIP_COLUMNS)
    first = materialize(first, "new-trips")
    new = first.groupBy("first.source_file", "first.received_at").agg(F.count("*").alias("new_trips"))
    totals = held.groupBy(*DELIVERY).agg(F.sum("copies").alias("rows"), F.count("*").alias("trips"))
    new_trips = F.coalesce("new_trips", F.lit(0)).cast("long")
    receipts = totals.join(new, DELIVERY, "left").select(
        *DELIVERY, "rows", new_trips.alias("new_trips"), (F.col("trips") - new_trips).alias("known_trips"),
        (F.col("rows") - F.col("trips")).alias("repeated_rows"),
    )
    store.publish(uuid.uuid4().hex, {"receipts": receipts, "known_trips": first.select(*TRIP_COLUMNS)}, append=begun)


def store_by_id(trips: DataFrame, root: str, per_file: int = TRIPS_PER_FILE) -> None:
    """Store numbered trips in files that each hold ``per_file`` ids in a row, sorted; the last may hold fewer."""
    blocks = trips.withColumn("block", F.expr(f"trip_id div {per_file}"))
    blocks.repartition("block").sortWithinPartitions("block", "trip_id").write.partitionBy("block").parquet(root)


def fetch_trip(spark: SparkSession, root: str, trip_id: int, per_file: int = TRIPS_PER_FILE) -> DataFrame:
    """The trip with this id, or no row. Only the file whose ids include it is opened."""
    found = spark.read.parquet(root).where((F.col("block") == trip_id // per_file) & (F.col("trip_id") == trip_id))
    return found.drop("block")


def stored_ranges(spark: SparkSession, root: str) -> DataFrame:
    """First and last id and number of trips of each stored file."""
    files = spark.read.parquet(root).select("trip_id", F.col("_metadata.file_path").alias("file"))
    ranges = files.groupBy("file").agg(F.min("trip_id").alias("first_trip_id"), F.max("trip_id").alias("last_trip_id"), F.count("*").alias("trips"))
    return ranges.drop("file")


# Jobs over a data folder -----------------------------------------------------


def delivery_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    """Receipts of all deliveries, received in two turns."""
    raw, store = read_table(spark, root, "trip_records"), VersionedTables(spark, staging_path(spark, "deliveries"))
    receive_deliveries(store, raw.where(F.col("received_at") < F.lit(FIRST_LOAD_ENDS).cast("timestamp_ntz")))
    receive_deliveries(store, raw)
    return store.tables()["receipts"]


def trip_lookup_store_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned trips stored for look-ups by id: a row per file."""
    path = staging_path(spark, "trips-by-id")
    store_by_id(clean_trips(read_table(spark, root, "trip_records")), path)
    return stored_ranges(spark, path)
