"""Load bookkeeping: file manifests, repeated deliveries, load runs and restarts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.schema import LOAD_STAGES, TRIP_COLUMNS
from starmart.sources.tables import read_table



def _stage_order():
    """Literal map from stage name to its 0-based position in a run."""
    return F.create_map(*chain.from_iterable((F.lit(s), F.lit(i)) for i, s in enumerate(LOAD_STAGES)))


def file_manifest_reconcile(landed: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """Each landing's declared row count against the rows delivered under its name."""
    delivered = (
        records.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("_n"))
        .unionByName(lines.where(F.col("line_no") > 1).groupBy("source_file").agg(F.count(F.lit(1)).alias("_n")))
        .groupBy("source_file")
        .agg(F.sum("_n").alias("_actual"))
    )
    out = landed.join(delivered, "source_file", "left")
    actual = F.coalesce(F.col("_actual"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(actual == 0, F.lit("missing"))
        .when(actual == F.col("declared_rows"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select("file_id", "source_file", "declared_rows", actual.alias("actual_rows"), status.alias("status"))


def load_run_summary(log: DataFrame) -> DataFrame:
    """One row per run: file, first and last event time, furthest stage and outcome."""
    events = log.dropDuplicates()
    order = _stage_order()
    runs = events.groupBy("run_id").agg(
        F.min("file_id").alias("file_id"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        F.max(order[F.col("stage")]).alias("_last"),
        F.max(F.col("status") == "failed").alias("_failed"),
        F.max((F.col("status") == "succeeded") & (F.col("stage") == "publish")).alias("_published"),
        F.count(F.lit(1)).alias("events"),
    )
    stages = F.array(*[F.lit(s) for s in LOAD_STAGES])
    outcome = (
        F.when(F.col("_failed"), F.lit("failed")).when(F.col("_published"), F.lit("succeeded")).otherwise(F.lit("stopped"))
    )
    return runs.select(
        "run_id",
        "file_id",
        "started_at",
        "ended_at",
        F.element_at(stages, (F.col("_last") + 1).cast("int")).alias("last_stage"),
        outcome.alias("outcome"),
        "events",
    )


def trip_load_resume(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Landings no run has fully loaded, with the first stage still to succeed."""
    events = log.dropDuplicates()
    ok = F.col("status") == "succeeded"
    per_file = events.groupBy("file_id").agg(
        F.count_distinct("run_id").alias("_runs"),
        F.count_distinct(F.when(F.col("status") == "failed", F.struct("run_id", "stage"))).alias("_failures"),
        *[F.max(ok & (F.col("stage") == s)).alias(f"_ok_{s}") for s in LOAD_STAGES],
    )
    out = landed.select("file_id", "source_file").join(per_file, "file_id", "left")
    done = F.coalesce(F.col("_ok_publish"), F.lit(False))
    resume = None
    for s in LOAD_STAGES:
        missing = ~F.coalesce(F.col(f"_ok_{s}"), F.lit(False))
        resume = F.when(missing, F.lit(s)) if resume is None else resume.when(missing, F.lit(s))
    return out.where(~done).select(
        "file_id",
        "source_file",
        resume.alias("resume_stage"),
        F.coalesce("_runs", F.lit(0)).cast("long").alias("runs"),
        F.coalesce("_failures", F.lit(0)).cast("long").alias("failures"),
    )


def duplicate_delivery_report(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Files landed more than once, with how many of their trips other files also hold."""
    repeated = (
        landed.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct("content_sha1").alias("digests"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("landings") > 1)
    )
    # Distinct (trip, file) pairs; a trip's group is bounded by the number of files.
    pairs = records.select(*TRIP_COLUMNS, "source_file").distinct()
    files_per_trip = F.count(F.lit(1)).over(Window.partitionBy(*TRIP_COLUMNS))
    shared = (
        pairs.withColumn("_files", files_per_trip)
        .where(F.col("_files") > 1)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    out = repeated.join(shared, "source_file", "left")
    return out.select(
        "source_file",
        "landings",
        "digests",
        "first_landed_at",
        "last_landed_at",
        F.coalesce("_shared", F.lit(0)).cast("long").alias("shared_trips"),
    )


def file_manifest_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return file_manifest_reconcile(
        read_table(spark, root, "landed_files"),
        read_table(spark, root, "trip_records"),
        read_table(spark, root, "trip_csv_lines"),
    )


def load_run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return load_run_summary(read_table(spark, root, "load_log"))


def duplicate_delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_delivery_report(read_table(spark, root, "landed_files"), read_table(spark, root, "trip_records"))
