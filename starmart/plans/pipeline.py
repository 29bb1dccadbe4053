"""Whole jobs: publish the star schema, land and parse CSV feeds, load incrementally.

The batch job reads delivered rows, cleans and numbers them once, builds the
seven dimensions and the fact, stores and registers the eight tables, audits
their keys and reconciles counts and money before the wide analytics table
is stored. Folders and databases are arguments; the ``*_job`` wrappers put
them under the session's staging folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import pickup_date
from starmart.functions.decode import payment_label
from starmart.operators.aggregate import money_sum
from starmart.plans import reports, taxi
from starmart.schema import PICKUP, TRIP_COLUMNS
from starmart.session import materialize, shuffles_for, staging_path
from starmart.sources.catalog import register_external, store_table
from starmart.sources.csv import (
    EXACT_CSV,
    join_csv_files,
    land_files,
    merge_part_files,
    parse_trip_lines,
    parsed_trips,
    quarantined_lines,
    read_landed,
    read_stored_csv,
    table_report,
    write_table,
    copy_tables,
)
from starmart.sources.inferred import inferred_scan
from starmart.sources.tables import read_table

DEFAULT_DB = "starmart"


class PublishBlocked(RuntimeError):
    """Raised when the audit or the reconciliation fails before publishing."""


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], out_root: str, db: str, fmt: str = "csv"
) -> dict[str, DataFrame]:
    """Write each table to ``out_root/<name>`` (overwrite) and register it as ``db.<name>``."""
    published = {}
    for name, df in tables.items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_table(df, path, fmt=fmt)
        options = dict(EXACT_CSV) if fmt == "csv" else None
        published[name] = register_external(spark, db, name, path, df.schema, fmt, options)
    return published


def star_tables_publish(raw: DataFrame, out_root: str, db: str = DEFAULT_DB) -> DataFrame:
    """Store and register the eight star tables as CSV; report rows and columns read back."""
    with shuffles_for(raw):
        published = publish_tables(raw.sparkSession, taxi.build_star(raw).tables(), out_root, db, "csv")
    return table_report(published)


def run_star_pipeline(trip_rows: DataFrame, out_root: str, db: str = DEFAULT_DB, fmt: str = "parquet") -> DataFrame:
    """Build, store, audit and reconcile the star and the wide table, then register all nine.

    ``trip_rows`` holds the 19 trip columns (extra columns are ignored). Each run
    writes to a new folder under ``out_root`` and checks what it has stored. It stops
    with ``PublishBlocked`` if any key fails the audit or the wide table does not hold
    exactly the cleaned trips; the tables registered before then stay as they are.
    """
    with shuffles_for(trip_rows):
        return _publish_checked(trip_rows, out_root, db, fmt)


def _publish_checked(trip_rows: DataFrame, out_root: str, db: str, fmt: str) -> DataFrame:
    spark = trip_rows.sparkSession
    run_root = f"{out_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    star = taxi.build_star(trip_rows.select(*TRIP_COLUMNS))

    def stored(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{run_root}/{name}", fmt=fmt)
        if fmt == "csv":
            return read_stored_csv(spark, f"{run_root}/{name}", df.schema)
        return spark.read.format(fmt).schema(df.schema).load(f"{run_root}/{name}")

    tables = {name: stored(name, df) for name, df in star.tables().items()}
    dims = {d.table: (d, tables[d.table]) for d in taxi.DIMENSIONS}
    checked = taxi.Star(star.trips, dims, tables["fact_table"])
    problems = taxi.audit(checked, "natural").where("null_keys + orphan_keys + duplicate_keys > 0")
    if not problems.isEmpty():
        raise PublishBlocked("fact-to-dimension audit failed; nothing published")
    tables["tbl_analytics"] = stored("tbl_analytics", taxi.analytics_from(checked))
    check = reports.star_reconciliation(star.trips, tables["tbl_analytics"])
    if not check.select("matches").first()[0]:
        raise PublishBlocked("analytics table does not reconcile with the cleaned trips; nothing published")
    options = dict(EXACT_CSV) if fmt == "csv" else None
    published = {n: register_external(spark, db, n, f"{run_root}/{n}", df.schema, fmt, options) for n, df in tables.items()}
    return published["tbl_analytics"]


def report_summary(analytics: DataFrame, *by: str) -> DataFrame:
    """Trips and money totals per pickup year, month and payment label, and before these per ``by`` column."""
    pick = F.col(PICKUP)
    return analytics.groupBy(
        *by, F.year(pick).alias("pick_year"), F.month(pick).alias("pick_month"), "payment_type_name"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("fare_amount").alias("fare_total"),
        money_sum("tip_amount").alias("tip_total"),
        money_sum("total_amount").alias("total_amount_total"),
    )


def partition_by_pickup_date(trips: DataFrame, path: str) -> DataFrame:
    """Store trips in one folder per pickup date, replacing only the dates written."""
    (
        trips.withColumn("pickup_date", pickup_date(PICKUP))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_date")
        .parquet(path)
    )
    return trips.sparkSession.read.parquet(path)


# Jobs over a data folder -----------------------------------------------------


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def star_tables_publish_job(spark: SparkSession, root: str) -> DataFrame:
    return star_tables_publish(_raw(spark, root), staging_path(spark, "star-csv"))


def trip_star_schema_build_job(spark: SparkSession, root: str) -> DataFrame:
    return run_star_pipeline(_raw(spark, root), staging_path(spark, "star"))


def report_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The feed from distinct trips with decoded payments, which hold all that the wide table would give it."""
    return report_summary(taxi.distinct_trips(_raw(spark, root)).withColumn("payment_type_name", payment_label()))


def trips_by_pickup_date_write_job(spark: SparkSession, root: str) -> DataFrame:
    trips = taxi.clean_trips(_raw(spark, root))
    stored = partition_by_pickup_date(trips, staging_path(spark, "trips-by-date"))
    return stored.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def wildcard_table_copy_job(spark: SparkSession, root: str) -> DataFrame:
    src, raw = staging_path(spark, "copy-src"), _raw(spark, root)
    with shuffles_for(raw):
        for name, df in taxi.build_star(raw).tables().items():
            write_table(df, f"{src}/{name}")
    return table_report(copy_tables(spark, f"{src}/*", staging_path(spark, "copy-dst")))


def merge_part_files_job(spark: SparkSession, root: str) -> DataFrame:
    fact = taxi.build_star(_raw(spark, root)).fact
    stored, parts = staging_path(spark, "fact-stored"), staging_path(spark, "fact-parts")
    write_table(fact, stored)
    join_csv_files(spark, stored, parts, fact.schema, num_files=4)
    return merge_part_files(spark, parts, staging_path(spark, "fact-merged"), fact.schema)


def raw_trip_landing_job(spark: SparkSession, root: str) -> DataFrame:
    raw_root = staging_path(spark, "raw-zone")
    land_files(read_table(spark, root, "trip_csv_lines"), raw_root)
    return read_landed(spark, raw_root)


def trip_csv_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return parsed_trips(parse_trip_lines(read_table(spark, root, "trip_csv_lines")))


def csv_inferred_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The schema of every delivered CSV file; all files are also stored as one table, ``trip_csv_inferred``."""
    report, table = inferred_scan(read_table(spark, root, "trip_csv_lines"))
    store_table(table, "trip_csv_inferred")
    return report


def trip_csv_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_lines(parse_trip_lines(read_table(spark, root, "trip_csv_lines")))


def csv_to_star_schema(lines: DataFrame, raw_root: str, out_root: str, db: str = DEFAULT_DB) -> DataFrame:
    """Land the files, parse them, store the quarantine, then run the star pipeline.

    Parsed lines are stored once in the staging folder: the quarantine and
    the star both read them, so the field parsing runs once.
    """
    spark = lines.sparkSession
    land_files(lines, raw_root)
    parsed = materialize(parse_trip_lines(read_landed(spark, raw_root)), "parsed-lines")
    store_table(quarantined_lines(parsed), f"{db}.trip_csv_quarantine", f"{out_root.rstrip('/')}/trip_csv_quarantine")
    return run_star_pipeline(parsed_trips(parsed), out_root, db)


def csv_to_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return csv_to_star_schema(
        read_table(spark, root, "trip_csv_lines"), staging_path(spark, "raw-zone"), staging_path(spark, "star-from-csv")
    )


def monotonic_unique_key_job(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.keys import unique_key

    members = _raw(spark, root).select("pickup_latitude", "pickup_longitude").distinct()
    return unique_key(members, "pickup_location_id")
