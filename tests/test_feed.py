import pytest
from pyspark.sql import functions as F

from starmart.plans import pipeline
from starmart.plans.feed import current_feed, refresh_feed
from starmart.sources.tables import read_table
from starmart.sources.versions import VersionedTables


def test_the_feed_equals_a_full_recount_after_each_delivery(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    rows, store = read_table(spark, root, "trip_records"), VersionedTables(spark, str(tmp_path / "feed"))
    dates = sorted(r[0] for r in rows.select(F.to_date("received_at")).distinct().collect())
    for last in (dates[0], dates[3], dates[3], dates[-1]):
        refresh_feed(store, rows.where(F.to_date("received_at") <= F.lit(last)))
    assert len(store.versions()) == 3
    whole = pipeline.report_summary_job(spark, root)
    assert sorted(map(str, current_feed(store).drop("received_date").collect())) == sorted(map(str, whole.collect()))
    # a trip made up for this test that should have come with the first delivery
    late = rows.limit(1).withColumns({"received_at": F.lit(dates[0]).cast("timestamp_ntz"), "total_amount": F.lit(123456.0)})
    with pytest.raises(ValueError, match="already holds"):
        refresh_feed(store, late)
    refresh_feed(store, rows.limit(0))
    assert len(store.versions()) == 3
