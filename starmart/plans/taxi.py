"""The taxi trip star schema: cleaned trips, seven dimensions, fact and wide table.

Every builder takes DataFrames and returns a DataFrame. The ``*_job`` functions
take a Spark session and a data folder holding ``trip_records.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.decode import payment_label, rate_label
from starmart.operators.keys import dense_key, range_partitioned
from starmart.operators.members import deduplicate
from starmart.operators.star import (
    Dimension,
    build_dimension,
    build_linked_dimension,
    look_up_apart,
    lookup_keys,
    lookup_star,
    positional_keys,
    relationship_audit,
    star_join,
)
from starmart.schema import DROPOFF, MEASURES, PICKUP, TRIP_COLUMNS
from starmart.sources.tables import read_table


def _date_part_columns() -> dict:
    fns = {"hour": F.hour, "day": F.dayofmonth, "month": F.month, "year": F.year, "weekday": F.dayofweek}
    derived = {}
    for ts, prefix in ((PICKUP, "pick"), (DROPOFF, "drop")):
        for suffix, fn in fns.items():
            derived[f"{prefix}_{suffix}"] = lambda fn=fn, ts=ts: fn(F.col(ts))
    return derived


DATETIME_COLUMNS = (
    "datetime_id",
    PICKUP,
    "pick_hour",
    "pick_day",
    "pick_month",
    "pick_year",
    "pick_weekday",
    DROPOFF,
    "drop_hour",
    "drop_day",
    "drop_month",
    "drop_year",
    "drop_weekday",
)

DATETIME_DIM = Dimension(
    "datetime_dim", "datetime_id", (PICKUP, DROPOFF), DATETIME_COLUMNS, _date_part_columns(), grows=True
)
DATETIME_DIM_PER_TRIP = Dimension(
    "datetime_dim", "datetime_id", (PICKUP, DROPOFF), DATETIME_COLUMNS, _date_part_columns(), row_key="trip_id"
)
PASSENGER_COUNT_DIM = Dimension(
    "passenger_count_dim", "passenger_count_id", ("passenger_count",), ("passenger_count_id", "passenger_count")
)
TRIP_DISTANCE_DIM = Dimension(
    "trip_distance_dim", "trip_distance_id", ("trip_distance",), ("trip_distance_id", "trip_distance")
)
RATE_CODE_DIM = Dimension(
    "rate_code_dim",
    "rate_code_id",
    ("RatecodeID",),
    ("rate_code_id", "RatecodeID", "rate_code_name"),
    {"rate_code_name": lambda: rate_label("RatecodeID")},
)
PICKUP_LOCATION_DIM = Dimension(
    "pickup_location_dim",
    "pickup_location_id",
    ("pickup_latitude", "pickup_longitude"),
    ("pickup_location_id", "pickup_latitude", "pickup_longitude"),
    grows=True,
)
DROPOFF_LOCATION_DIM = Dimension(
    "dropoff_location_dim",
    "dropoff_location_id",
    ("dropoff_latitude", "dropoff_longitude"),
    ("dropoff_location_id", "dropoff_latitude", "dropoff_longitude"),
    grows=True,
)
PAYMENT_TYPE_DIM = Dimension(
    "payment_type_dim",
    "payment_type_id",
    ("payment_type",),
    ("payment_type_id", "payment_type", "payment_type_name"),
    {"payment_type_name": lambda: payment_label("payment_type")},
)

# The fact's key order: the order of its foreign keys in the output.
DIMENSIONS = (
    DATETIME_DIM,
    PASSENGER_COUNT_DIM,
    TRIP_DISTANCE_DIM,
    RATE_CODE_DIM,
    PICKUP_LOCATION_DIM,
    DROPOFF_LOCATION_DIM,
    PAYMENT_TYPE_DIM,
)

FACT_COLUMNS = (
    "trip_id",
    "VendorID",
    "datetime_id",
    "passenger_count_id",
    "trip_distance_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    *MEASURES,
)

# Output of the wide table as (source table, column).
ANALYTICS_COLUMNS = (
    ("fact", "trip_id"),
    ("fact", "VendorID"),
    ("datetime_dim", PICKUP),
    ("datetime_dim", DROPOFF),
    ("passenger_count_dim", "passenger_count"),
    ("trip_distance_dim", "trip_distance"),
    ("rate_code_dim", "rate_code_name"),
    ("pickup_location_dim", "pickup_latitude"),
    ("pickup_location_dim", "pickup_longitude"),
    ("dropoff_location_dim", "dropoff_latitude"),
    ("dropoff_location_dim", "dropoff_longitude"),
    ("payment_type_dim", "payment_type_name"),
    *[("fact", m) for m in MEASURES],
)


def trip_rows(raw: DataFrame) -> DataFrame:
    """The 19 trip columns of delivered rows, provenance dropped."""
    return raw.select(*TRIP_COLUMNS)


def distinct_trips(raw: DataFrame, aggs: dict | None = None) -> DataFrame:
    """Delivered rows equal on all 19 trip columns counted once (NULL equals NULL).

    ``aggs`` adds per-trip aggregates over the copies (output name to
    aggregate column), computed in the same grouping pass.
    """
    if not aggs:
        return deduplicate(raw, TRIP_COLUMNS)
    return raw.groupBy(*TRIP_COLUMNS).agg(*[c.alias(n) for n, c in aggs.items()])


def clean_trips(raw: DataFrame, num_partitions: int | None = None, aggs: dict | None = None) -> DataFrame:
    """Distinct trips with ``trip_id``: their position in 19-column sort order.

    The result is stored once in the staging folder and read back, so every
    later branch reads the same rows instead of recomputing the deduplication.
    ``aggs`` carries per-trip aggregates over the copies (see ``distinct_trips``).
    """
    # Sent to their place in the order first, copies of a trip meet there and are combined without
    # moving again. A row copied very often goes to one task, but its copies compress to almost nothing.
    placed = range_partitioned(raw, TRIP_COLUMNS, num_partitions)
    keyed = dense_key(distinct_trips(placed, aggs), "trip_id", TRIP_COLUMNS, num_partitions, first=False, placed=True)
    if aggs:
        return keyed.select(*TRIP_COLUMNS, "trip_id", *aggs)
    return keyed


@dataclass
class Star:
    """A built star schema: cleaned trips, dimensions by table name, and the fact."""

    trips: DataFrame
    dims: dict[str, tuple[Dimension, DataFrame]]
    fact: DataFrame

    def dim_list(self) -> list[tuple[Dimension, DataFrame]]:
        return [self.dims[d.table] for d in DIMENSIONS]

    def tables(self) -> dict[str, DataFrame]:
        """The eight star tables by name, dimensions first."""
        out = {name: df for name, (_, df) in self.dims.items()}
        out["fact_table"] = self.fact
        return out


def build_dimensions(trips: DataFrame, positional: bool = False) -> dict[str, tuple[Dimension, DataFrame]]:
    """All seven dimensions built from cleaned trips.

    ``positional`` builds the datetime dimension at trip grain, one member
    per trip, as positional matching needs; otherwise it has one member per
    distinct time pair.
    """
    dims = {}
    for dim in DIMENSIONS:
        if positional and dim is DATETIME_DIM:
            dim = DATETIME_DIM_PER_TRIP
        dims[dim.table] = (dim, build_dimension(trips, dim))
    return dims


def fact_from(trips: DataFrame, dims: dict[str, tuple[Dimension, DataFrame]], match: str = "natural") -> DataFrame:
    """Fact rows for ``trips``: seven keys, vendor, flag and the seven amounts.

    ``match="natural"`` looks keys up by value; ``"position"`` gives trip n
    member n of every dimension, the row-by-row pairing some consumers
    of the star expect.
    """
    ordered = [dims[d.table] for d in DIMENSIONS]
    if match == "natural":
        keyed = look_up_apart(trips, "trip_id", ordered, lookup_keys)
    elif match == "position":
        keyed = positional_keys(trips, ordered, "trip_id")
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return keyed.select(*FACT_COLUMNS)


def linked_star(trips: DataFrame) -> Star:
    """The star of cleaned trips, with keys found by value.

    Dimensions with nearly as many members as there are trips are numbered together with
    the trips' own keys, so no trip has to look them up.
    """
    dims, keyed = {}, trips.drop(*[c for d in DIMENSIONS if d.grows for c in d.natural_key])
    for dim in DIMENSIONS:
        if dim.grows:
            table, links = build_linked_dimension(trips, dim, "trip_id")
            keyed = keyed.join(links, "trip_id")
        else:
            table = build_dimension(trips, dim)
        dims[dim.table] = (dim, table)
    fact = lookup_keys(keyed, [dims[d.table] for d in DIMENSIONS if not d.grows])
    return Star(trips, dims, fact.select(*FACT_COLUMNS))


def build_star(raw: DataFrame, match: str = "natural") -> Star:
    """Clean trips, build the dimensions and the fact."""
    trips = clean_trips(raw)
    if match == "natural":
        return linked_star(trips)
    dims = build_dimensions(trips, positional=(match == "position"))
    return Star(trips, dims, fact_from(trips, dims, match))


def analytics_from(star: Star) -> DataFrame:
    """The 19-column wide table: the fact inner-joined to its seven dimensions."""
    return star_join(star.fact, star.dim_list(), ANALYTICS_COLUMNS)


def analytics_by_lookup(raw: DataFrame) -> DataFrame:
    """The wide table built from cleaned trips by one natural-key join per dimension.

    Same rows as ``analytics_from(build_star(raw))`` (see ``lookup_star``);
    used where the fact itself is not stored.
    """
    trips = clean_trips(raw)
    dims = build_dimensions(trips)
    ordered = [dims[d.table] for d in DIMENSIONS]

    def widen(rows: DataFrame, some: list[tuple[Dimension, DataFrame]]) -> DataFrame:
        found = [c for c in ANALYTICS_COLUMNS if c[0] in {dim.table for dim, _ in some}]
        kept = [("fact", c) for c in rows.columns if c not in {name for _, name in found}]
        return lookup_star(rows, some, [*kept, *found])

    wide = look_up_apart(trips, "trip_id", ordered, widen)
    return wide.select(*[column for _, column in ANALYTICS_COLUMNS])


def audit(star: Star, mode: str) -> DataFrame:
    """Relationship audit of a built star."""
    return relationship_audit(star.fact, star.dim_list(), mode)


# Jobs over a data folder -----------------------------------------------------


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def trips_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips with dense ``trip_id``."""
    return clean_trips(_raw(spark, root))


def _dimension_job(spark: SparkSession, root: str, dim: Dimension) -> DataFrame:
    """Members straight from the delivered rows: copies of a trip add no member, so only the key columns are read."""
    return build_dimension(_raw(spark, root), dim)


def datetime_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Datetime dimension, one member per distinct time pair."""
    return _dimension_job(spark, root, DATETIME_DIM)


def datetime_dim_per_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Datetime dimension with one member per distinct trip."""
    return build_dimension(clean_trips(_raw(spark, root)), DATETIME_DIM_PER_TRIP)


def passenger_count_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Passenger-count dimension."""
    return _dimension_job(spark, root, PASSENGER_COUNT_DIM)


def trip_distance_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Trip-distance dimension."""
    return _dimension_job(spark, root, TRIP_DISTANCE_DIM)


def rate_code_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Rate-code dimension with labels."""
    return _dimension_job(spark, root, RATE_CODE_DIM)


def pickup_location_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Pickup-location dimension."""
    return _dimension_job(spark, root, PICKUP_LOCATION_DIM)


def dropoff_location_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off-location dimension."""
    return _dimension_job(spark, root, DROPOFF_LOCATION_DIM)


def payment_type_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment-type dimension with labels."""
    return _dimension_job(spark, root, PAYMENT_TYPE_DIM)


def fact_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact table with keys found by natural key."""
    return build_star(_raw(spark, root)).fact


def fact_table_positional_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact table with keys matched by position: trip n takes member n of each dimension."""
    return build_star(_raw(spark, root), match="position").fact


def tbl_analytics_positional_job(spark: SparkSession, root: str) -> DataFrame:
    """Wide table over the positional fact: only fully matched rows."""
    return analytics_from(build_star(_raw(spark, root), match="position"))


def relationship_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit of both the natural and the positional fact: 14 rows."""
    raw = _raw(spark, root)
    trips = clean_trips(raw)
    natural = linked_star(trips)
    positional_dims = dict(natural.dims)
    positional_dims["datetime_dim"] = (DATETIME_DIM_PER_TRIP, build_dimension(trips, DATETIME_DIM_PER_TRIP))
    positional = Star(trips, positional_dims, fact_from(trips, positional_dims, "position"))
    return audit(natural, "natural").unionByName(audit(positional, "positional"))


def preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` distinct trips in ``trip_id`` order; each task passes on ``n`` rows at most."""
    first = distinct_trips(raw).orderBy(*TRIP_COLUMNS).limit(n)
    return first.withColumn("trip_id", (F.row_number().over(Window.orderBy(*TRIP_COLUMNS)) - 1).cast("long"))


def preview_limit_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable preview: trips with trip_id 0 to 19."""
    return preview(_raw(spark, root))


def tbl_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the wide analytics table, stored as table ``tbl_analytics``."""
    from starmart.sources.catalog import store_table

    return store_table(analytics_by_lookup(_raw(spark, root)), "tbl_analytics")
