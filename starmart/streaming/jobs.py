"""Streaming ingest and monitors.

Each job takes a streaming DataFrame, writes to a sink folder with a
checkpoint folder, and can be run incrementally (``availableNow``) or
continuously. The checkpoint holds source offsets and operator state, so a
stopped job resumes where it left off: file sinks commit each micro-batch
once, and changelog sinks overwrite a batch's own folder when it is replayed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.operators.aggregate import MONEY, money_sum
from starmart.schema import PICKUP, TRIP_COLUMNS

# Operators ---------------------------------------------------------------------


def first_arrivals(stream: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Streaming aggregate that finds each key's first arrival.

    Per key it keeps the smallest (``order``, ``values``) row seen and the
    first and last micro-batch times that touched the key
    (``current_timestamp()`` is the batch time, restored on replay). In a
    batch's update output a key is new exactly when both times are equal;
    ``new_arrivals`` keeps those rows. State lives in the checkpointed state
    store, in the JVM.
    """
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy(*keys).agg(
        F.min(F.struct(*order, *values)).alias("_first"),
        F.min("_batch_time").alias("_first_batch"),
        F.max("_batch_time").alias("_last_batch"),
    )


def new_arrivals(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of a batch of ``first_arrivals`` updates whose key arrived in that batch."""
    return updates.where(F.col("_first_batch") == F.col("_last_batch")).select(*keys, "_first.*")


# Sinks ------------------------------------------------------------------------


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROW_TOTAL_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Keep operator state in RocksDB unless the session already names a state store.

    State of distinct trips holds one row per trip ever seen, far more than an
    executor's heap; RocksDB keeps it on local disk and uploads only each
    batch's changes to the checkpoint. A query records its provider in its
    checkpoint, so a restarted query keeps the one it started with.

    The total number of state rows, a progress figure only, is not kept: it
    costs a second look-up for every row that is written.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, None) is None:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        for conf, value in ((CHANGELOG_CONF, "true"), (ROW_TOTAL_CONF, "false")):
            if spark.conf.get(conf, None) is None:
                spark.conf.set(conf, value)


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a new query's state: one per core, at least 8, never more than the session's shuffles have.

    Every micro-batch opens and commits each partition's store, however few rows it
    gets, so more partitions than cores only add waiting. RocksDB lets one partition
    hold far more than memory. A query keeps the number in its checkpoint.
    """
    shuffles = int(spark.conf.get(PARTITIONS_CONF))
    return min(shuffles, max(8, spark.sparkContext.defaultParallelism))


def _run(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    before = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, str(state_partitions(spark)))
    try:  # a query copies the session's settings when it starts
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(PARTITIONS_CONF, before)
    if available_now:
        query.awaitTermination()
    return query


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder; each micro-batch is committed once."""
    keep_state_in_rocksdb(df.sparkSession)
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(df.sparkSession, writer, available_now)


def changelog(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``path/batch_id=<n>``.

    A replayed batch overwrites its own folder, so the log holds every update
    exactly once; ``latest`` reads the current value of every key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    keep_state_in_rocksdb(df.sparkSession)
    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("update")
    return _run(df.sparkSession, writer, available_now)


def append_new_arrivals(
    updates: DataFrame, keys: Sequence[str], path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each key's first arrival to ``path/batch_id=<n>`` exactly once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_arrivals(batch, keys).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    keep_state_in_rocksdb(updates.sparkSession)
    writer = updates.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("update")
    return _run(updates.sparkSession, writer, available_now)


#: Two 64-bit hashes that together stand for a row's keys.
HASHES = ("_key_hash_1", "_key_hash_2")

#: Rows that one task compares with each other, about.
ROWS_PER_TASK = 1_000_000


def key_hashes(keys: Sequence[str]) -> list[Column]:
    """128 bits that tell ``keys`` apart; NULL equals NULL, wherever it stands."""
    # Spark's hash passes over NULLs, so which keys are NULL is hashed as a number of its own.
    missing = reduce(Column.__add__, [F.shiftleft(F.col(k).isNull().cast("long"), n) for n, k in enumerate(keys)])
    return [F.xxhash64(F.lit(seed), missing, *keys).alias(name) for seed, name in enumerate(HASHES)]


def append_unseen(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str], time: str, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the first copy, by ``order``, of each row not yet stored to ``path/batch_id=<n>`` exactly once.

    The stored rows are the memory of what has been seen: a micro-batch is compared with the hashes of earlier
    ones, in one join instead of a look-up per row. Rows are stored by the month of ``time``, one of the
    ``keys``, and only months that occur in the micro-batch are read. A replayed batch overwrites its own folder.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*keys, *order, F.trunc(time, "month").alias("_month"), *key_hashes(keys))
        months = {r["_month"]: r["count"] for r in rows.groupBy("_month").count().collect()}
        size, known = sum(months.values()), None
        if batch_id > 0:
            stored = T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])
            here = F.col("_month").isin([m for m in months if m is not None]) | F.col("_month").isNull()
            known = batch.sparkSession.read.schema(stored).parquet(path).where((F.col("batch_id") < batch_id) & here)
            size += known.count()
        parts = max(int(batch.sparkSession.conf.get(PARTITIONS_CONF)), ceil(size / ROWS_PER_TASK))
        # Sorting by the hashes first decides nearly every comparison at the first column.
        first = rows.repartition(parts, *HASHES).groupBy(*HASHES, *keys, "_month").agg(F.min(F.struct(*order)).alias("_first"))
        if known is not None:
            first = first.join(known.select(*HASHES).repartition(parts, *HASHES), list(HASHES), "left_anti")
        first.select(*keys, "_first.*", *HASHES, "_month").write.mode("overwrite").partitionBy("_month").parquet(
            f"{path.rstrip('/')}/batch_id={batch_id}"
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(stream.sparkSession, writer, available_now)


def latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value per key of a changelog: the row from the highest batch."""
    log = spark.read.parquet(path)
    last = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# Jobs -------------------------------------------------------------------------


INGEST_COLUMNS = [*TRIP_COLUMNS, "first_received_at", "first_file"]


def ingested(spark: SparkSession, path: str) -> DataFrame:
    """The append-only table of ingested trips."""
    return spark.read.parquet(path).select(
        *TRIP_COLUMNS, F.col("received_at").alias("first_received_at"), F.col("source_file").alias("first_file")
    )


def hourly_pickups(stream: DataFrame) -> DataFrame:
    """Distinct trips per one-hour pickup window; late rows update their window."""
    trips = stream.select(*TRIP_COLUMNS).dropDuplicates(TRIP_COLUMNS)
    counts = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.window(F.col(PICKUP), "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.select(F.col("w.start").alias("window_start"), "trips")


def vendor_totals(stream: DataFrame) -> DataFrame:
    """Running distinct trips and revenue per vendor."""
    trips = stream.select(*TRIP_COLUMNS).dropDuplicates(TRIP_COLUMNS)
    return trips.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )


def failure_alerts(stream: DataFrame) -> DataFrame:
    """First-arrival updates of failed (run, stage) pairs: the earliest of repeated events."""
    failed = stream.where(F.col("status") == "failed")
    return first_arrivals(failed, ["run_id", "stage"], ["logged_at", "message"], ["file_id"])


def alerts(spark: SparkSession, path: str) -> DataFrame:
    """The append-only table of alerts."""
    return spark.read.parquet(path).select("run_id", "stage", "file_id", "logged_at", "message")


def flag_relandings(stream: DataFrame) -> DataFrame:
    """Landings with ``relanding``: the file had already landed at an earlier time."""
    schema = T.StructType([*stream.schema.fields, T.StructField("relanding", T.BooleanType())])
    names = list(schema.names)

    def flag(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        if rows.empty:
            return
        earliest = rows["landed_at"].min()
        if state.exists:
            earliest = min(earliest, pd.Timestamp(state.get[0]))
        rows["relanding"] = rows["landed_at"] > earliest
        state.update((earliest.to_pydatetime(),))
        yield rows[names]

    return stream.groupBy("source_file").applyInPandasWithState(
        flag,
        outputStructType=schema,
        stateStructType="earliest timestamp_ntz",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def landing_report(landings: DataFrame) -> DataFrame:
    """Per landing date: landings, distinct files and re-landings."""
    return landings.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("source_file").alias("files"),
        F.count_if("relanding").alias("relandings"),
    )


def run_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every new distinct trip to ``out`` once: its earliest copy, then that of the smallest file name."""
    return append_unseen(stream, TRIP_COLUMNS, ["received_at", "source_file"], PICKUP, out, checkpoint, available_now)


def run_hourly(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return changelog(hourly_pickups(stream), out, checkpoint, available_now)


def run_vendor_totals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return changelog(vendor_totals(stream), out, checkpoint, available_now)


def run_failure_alerts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return append_new_arrivals(failure_alerts(stream), ["run_id", "stage"], out, checkpoint, available_now)


def run_landing_monitor(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return append_to_files(flag_relandings(stream), out, checkpoint, available_now)


def hourly_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(spark, out, ["window_start"], ["trips"])


def vendor_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(spark, out, ["VendorID"], ["trips", "revenue"]).select(
        "VendorID", "trips", F.col("revenue").cast(MONEY)
    )


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder as a stream, oldest files first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )

