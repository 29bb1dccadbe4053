"""The star schema as a store that grows with each load, and as monthly releases.

Both keep all tables of the star in one version (see ``starmart.sources.versions``), so readers
never meet a fact whose keys its dimensions lack.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import keys_after
from starmart.plans import taxi
from starmart.schema import TRIP_COLUMNS
from starmart.session import materialize, shuffles_for, staging_path
from starmart.sources.tables import read_table
from starmart.sources.versions import VersionedTables


def unknown_rows(rows: DataFrame, known: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` are in no row of ``known``; NULL equals NULL."""
    same: Column = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(known[c]) for c in columns])
    return rows.join(known, same, "left_anti")


def load_trips(store: VersionedTables, rows: DataFrame, load: str) -> None:
    """Add the trips of delivered ``rows`` that the stored star doesn't hold yet.

    The first load builds the star. Later ones append: new members of a dimension get keys after its largest,
    in its sort order, new trips get ids after the last, in cleaned-trip order, and only these rows are
    written. Keys once published never change. A load that was published before, or that brings no
    new trip, changes nothing, and one that stopped halfway can simply be run again.
    """
    if store.published(load):
        return
    with shuffles_for(rows):
        _add_trips(store, rows, load)


def _add_trips(store: VersionedTables, rows: DataFrame, load: str) -> None:
    if not store.versions():
        star = taxi.build_star(rows)
        store.publish(load, {**star.tables(), "trips": star.trips})
        return
    stored = store.tables()
    fresh = materialize(unknown_rows(taxi.distinct_trips(rows), stored["trips"].select(*TRIP_COLUMNS), TRIP_COLUMNS), "new-trips")
    if fresh.isEmpty():
        return
    added, dims = {"trips": keys_after(stored["trips"], fresh, "trip_id", TRIP_COLUMNS).select(*stored["trips"].columns)}, {}
    for dim in taxi.DIMENSIONS:
        known = stored[dim.table]
        members = unknown_rows(fresh.select(*dim.natural_key).distinct(), known.select(*dim.natural_key), dim.natural_key)
        keyed = keys_after(known, members, dim.key, dim.natural_key)
        added[dim.table] = keyed.withColumns({n: make() for n, make in dim.derived.items()}).select(*dim.columns)
        dims[dim.table] = (dim, known.unionByName(added[dim.table]))
    added["fact_table"] = taxi.fact_from(added["trips"], dims)
    store.publish(load, added, append=True)


def monthly_releases(trips: DataFrame, store: VersionedTables, db: str, keep: int = 2, reader: str | None = None) -> DataFrame:
    """Publish the star as it stood at the end of each month in which rows were received.

    A release replaces all eight tables at once, and ``db.<table>`` always shows the newest. After each, older ones
    expire, except the newest ``keep`` and those being read; ``reader`` names one that reads the first release
    throughout. Returns a row per remaining release and table with its stored rows.
    """
    month = F.trunc("received_at", "month")
    months = [r.month for r in trips.select(month.alias("month")).distinct().orderBy("month").collect()]
    for number, last in enumerate(months):
        received = trips.where(month <= F.lit(last))
        with shuffles_for(received):
            new = store.publish(f"{last:%Y-%m-%d}", taxi.build_star(received).tables())
        if new and number == 0:
            store.register(db)
            if reader:
                store.hold(f"{last:%Y-%m-%d}", reader)
        store.expire(keep)
    releases = store.versions()
    counts = [
        table.select(
            F.lit(release.name).cast("date").alias("release_month"), F.lit(name).alias("table_name"),
            F.count("*").alias("rows"), F.lit(release is releases[-1]).alias("is_current"),
        )
        for release in releases
        for name, table in store.tables(release.name).items()
    ]
    nothing = trips.sparkSession.createDataFrame([], "release_month date, table_name string, rows long, is_current boolean")
    return reduce(DataFrame.union, counts, nothing)


# Jobs over a data folder -----------------------------------------------------

#: Rows received before this time make up the first load.
FIRST_LOAD_ENDS = "2026-03-02 00:00:00"


def incremental_trip_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after a first load and one that appends everything received later."""
    raw, store = read_table(spark, root, "trip_records"), VersionedTables(spark, staging_path(spark, "growing-star"))
    load_trips(store, raw.where(F.col("received_at") < F.lit(FIRST_LOAD_ENDS).cast("timestamp_ntz")), "first")
    load_trips(store, raw, "later")
    return store.tables()["fact_table"]


def star_version_release_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly releases of the star; the first is being read throughout."""
    store = VersionedTables(spark, staging_path(spark, "star-releases"))
    return monthly_releases(read_table(spark, root, "trip_records"), store, "star_releases", reader="yearly report")
