"""Restarting stopped loads: each stage keeps what it finished, so a landing goes on where it stopped.

Every stage stores its rows together with a mark for each landing they come from, as one version
(see ``starmart.sources.versions``). After a stop a landing therefore has both or neither, and no row
is stored twice however often a load is restarted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.loads import trip_load_resume
from starmart.plans.releases import load_trips
from starmart.schema import LOAD_STAGES, TRIP_COLUMNS
from starmart.session import materialize, staging_path
from starmart.sources.csv import parse_trip_lines, parsed_trips
from starmart.sources.tables import read_table
from starmart.sources.versions import VersionedTables


def _finish_stage(store: VersionedTables, landings: DataFrame, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows a stage has for these landings, after making those of landings without a mark."""
    begun = bool(store.versions())
    left = landings.join(store.tables()["marks"], "file_id", "left_anti") if begun else landings
    if not begun or not left.isEmpty():
        store.publish(uuid.uuid4().hex, {"rows": make(left), "marks": left.select("file_id")}, append=begun)
    return store.tables()["rows"].join(landings.select("file_id"), "file_id", "left_semi")


def reload_landings(landings: DataFrame, records: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Take unfinished landings (``file_id``, ``source_file``) through the stages they lack, up to the stored star.

    ``lines`` holds files delivered as CSV text and ``records`` rows delivered typed. Stages and star live under
    ``root``. A landing resumes after the last stage that has a mark for it there, or from its landed file if none
    has. Trips that the star holds already, from this landing or another, aren't added again. Returns the
    events to add to the load log: each landing's stages, succeeded.
    """
    spark, root = landings.sparkSession, root.rstrip("/")
    landings = materialize(landings.select("file_id", "source_file"), "landings-to-reload")
    stage = lambda name: VersionedTables(spark, f"{root}/{name}")

    # A landing counts as a file of its own, so that two landings of one file keep their lines apart.
    landed = _finish_stage(stage("land"), landings, lambda left: lines.join(left, "source_file").select("file_id", "line_no", "line"))

    def parse(left: DataFrame) -> DataFrame:
        own = landed.join(left, "file_id", "left_semi").withColumn("source_file", F.col("file_id").cast("string"))
        from_text = parsed_trips(parse_trip_lines(own.select("source_file", "line_no", "line")))
        typed = records.join(left, "source_file").select("file_id", *TRIP_COLUMNS)
        return from_text.select(F.col("source_file").cast("long").alias("file_id"), *TRIP_COLUMNS).unionByName(typed)

    parsed = _finish_stage(stage("parse"), landings, parse)
    cleaned = _finish_stage(stage("clean"), landings, lambda left: parsed.join(left, "file_id", "left_semi").distinct())
    # Modelling and publishing are one step: the star takes new trips as a whole or not at all.
    load_trips(VersionedTables(spark, f"{root}/star"), cleaned, uuid.uuid4().hex)
    return landings.select("file_id", F.explode(F.array(*map(F.lit, LOAD_STAGES))).alias("stage"), F.lit("succeeded").alias("status"))


def trip_load_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """Landings that no run had fully loaded, with the stage each stopped before; they are then reloaded."""
    unfinished = materialize(trip_load_resume(read_table(spark, root, "landed_files"), read_table(spark, root, "load_log")), "unfinished")
    reload_landings(unfinished, read_table(spark, root, "trip_records"), read_table(spark, root, "trip_csv_lines"), staging_path(spark, "reloaded"))
    return unfinished
