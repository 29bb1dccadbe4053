"""The report feed kept current: each delivery adds its new trips to stored totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.decode import payment_label
from starmart.plans.pipeline import report_summary
from starmart.plans.releases import FIRST_LOAD_ENDS, unknown_rows
from starmart.schema import TRIP_COLUMNS
from starmart.session import materialize, staging_path
from starmart.sources.tables import read_table
from starmart.sources.versions import VersionedTables

FEED_KEY = ["pick_year", "pick_month", "payment_type_name"]


def current_feed(store: VersionedTables) -> DataFrame:
    """The feed as it stands, with the date of the delivery that last changed each row."""
    feed = store.tables()["feed"]
    rest = [c for c in feed.columns if c not in FEED_KEY]
    return feed.groupBy(*FEED_KEY).agg(F.max(F.struct(*rest)).alias("last")).select("last.received_date", *FEED_KEY, *[f"last.{c}" for c in rest[1:]])


def refresh_feed(store: VersionedTables, rows: DataFrame) -> None:
    """Bring the stored feed up to date with the deliveries in ``rows``.

    All rows received on one date form its delivery. Several may come at once; each then has its own rows in the
    stored table ``feed``: what it changed, as it stood afterwards. Only trips never seen before change anything, so
    loading a delivery again doesn't, nor does a load that stopped halfway. New trips in a delivery no later than
    the feed's last change are an error, because later rows of the feed wouldn't count them.
    """
    begun = bool(store.versions())
    new = rows.groupBy(*TRIP_COLUMNS).agg(F.min(F.to_date("received_at")).alias("received_date"))
    if begun:
        new = unknown_rows(new, store.tables()["known_trips"], TRIP_COLUMNS)
    new = materialize(new, "new-trips")
    if begun and new.isEmpty():
        return
    totals = report_summary(new.withColumn("payment_type_name", payment_label()), "received_date").withColumn("added", F.lit(True))
    if begun:
        last, first = store.tables()["feed"].agg(F.max("received_date")).first()[0], new.agg(F.min("received_date")).first()[0]
        if last is not None and first <= last:
            raise ValueError(f"new trips received on {first}, but the feed already holds {last}")
        totals = totals.unionByName(current_feed(store).withColumn("added", F.lit(False)))
    so_far = Window.partitionBy(*FEED_KEY).orderBy("received_date")
    kinds = {f.name: f.dataType for f in totals.schema.fields if f.name not in ("received_date", *FEED_KEY, "added")}
    summed = [F.sum(name).over(so_far).cast(kind).alias(name) for name, kind in kinds.items()]
    changes = totals.select("received_date", *FEED_KEY, *summed, "added").where("added").drop("added")
    store.publish(uuid.uuid4().hex, {"feed": changes, "known_trips": new.select(*TRIP_COLUMNS)}, append=begun)


def report_feed_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """What each day's delivery changed in the feed; the deliveries are loaded in two turns."""
    raw, store = read_table(spark, root, "trip_records"), VersionedTables(spark, staging_path(spark, "report-feed"))
    refresh_feed(store, raw.where(F.col("received_at") < F.lit(FIRST_LOAD_ENDS).cast("timestamp_ntz")))
    refresh_feed(store, raw)
    return store.tables()["feed"]
