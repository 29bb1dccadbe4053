"""Trip ingest remembers stored trips, over restarts and replays, without a state row for each."""

from datetime import datetime

from pyspark.sql import functions as F

from starmart.schema import TRIP_COLUMNS
from starmart.streaming import jobs


def _deliver(spark, root, day, rows):
    """Append made-up deliveries of (latitude, longitude, file), received on one day, as one file."""
    trips = spark.read.parquet(f"{root}/sf0.001/trip_records.parquet")
    blank = {f.name: F.lit(None).cast(f.dataType) for f in trips.schema.fields}
    frames = [
        spark.range(1).select(*[c.alias(n) for n, c in (blank | {
            "pickup_latitude": F.lit(lat).cast("double"), "pickup_longitude": F.lit(lon).cast("double"), "source_file": F.lit(name),
            "received_at": F.lit(datetime(2026, 1, day)).cast("timestamp_ntz"),
        }).items()])
        for lat, lon, name in rows
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.coalesce(1)


def test_a_trip_is_stored_once_over_restarts(spark, data_dir, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))

    def run():
        schema = spark.read.parquet(source).schema
        return jobs.run_ingest(jobs.read_stream(spark, source, schema), out, checkpoint)

    _deliver(spark, data_dir, 1, [(5.0, None, "b"), (5.0, None, "a"), (0.0, 1.0, "a")]).write.parquet(source)
    query = run()
    assert query.lastProgress["stateOperators"] == []
    # Copies of both trips, one with the other sign of zero, and a trip that differs only in which value is missing.
    _deliver(spark, data_dir, 9, [(5.0, None, "0"), (-0.0, 1.0, "0"), (None, 5.0, "c")]).write.mode("append").parquet(source)
    run()
    run()
    found = jobs.ingested(spark, out)
    assert found.columns == [*TRIP_COLUMNS, "first_received_at", "first_file"]
    got = {(r.pickup_latitude, r.pickup_longitude, r.first_received_at.day, r.first_file) for r in found.collect()}
    assert got == {(5.0, None, 1, "a"), (0.0, 1.0, 1, "a"), (None, 5.0, 9, "c")}
    assert found.count() == 3
