"""Publishing is all or nothing."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import pipeline, taxi
from starmart.sources.tables import read_table


def test_failed_checks_leave_the_published_tables_alone(spark, data_dir, tmp_path, monkeypatch):
    trips = read_table(spark, f"{data_dir}/sf0.001", "trip_records")
    first = pipeline.run_star_pipeline(trips.where("VendorID = 1"), str(tmp_path), "published")
    names = [t.name for t in spark.catalog.listTables("published")]
    before = {n: spark.table(f"published.{n}").count() for n in names}
    assert len(names) == 9 and first.count() == before["tbl_analytics"]

    audit = taxi.audit
    monkeypatch.setattr(taxi, "audit", lambda star, mode: audit(star, mode).withColumn("orphan_keys", F.lit(1)))
    with pytest.raises(pipeline.PublishBlocked, match="audit"):
        pipeline.run_star_pipeline(trips, str(tmp_path), "published")
    monkeypatch.setattr(taxi, "audit", audit)
    monkeypatch.setattr(taxi, "analytics_from", lambda star, wide=taxi.analytics_from: wide(star).where("trip_id > 0"))
    with pytest.raises(pipeline.PublishBlocked, match="reconcile"):
        pipeline.run_star_pipeline(trips, str(tmp_path), "published")
    assert before == {n: spark.table(f"published.{n}").count() for n in names}

    monkeypatch.undo()
    assert pipeline.run_star_pipeline(trips, str(tmp_path), "published").count() > before["tbl_analytics"]
    spark.sql("DROP DATABASE published CASCADE")
