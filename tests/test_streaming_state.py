"""A stream's state has about one partition per core, whatever the session's shuffles use."""

import json

from starmart.streaming import jobs


def test_state_partitions_follow_the_cores(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    spark.sql("SELECT 'r1' AS run_id, 'load' AS stage, 'failed' AS status, 'full' AS message, 'f1' AS file_id, "
              "TIMESTAMP_NTZ '2026-01-01 10:00:00' AS logged_at").write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        log = spark.read.parquet(source)
        jobs.run_failure_alerts(jobs.read_stream(spark, source, log.schema), out, checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    settings = json.loads((tmp_path / "checkpoint" / "offsets" / "0").read_text().splitlines()[1])["conf"]
    assert int(settings["spark.sql.shuffle.partitions"]) == max(8, spark.sparkContext.defaultParallelism)
    assert jobs.alerts(spark, out).count() == 1


def test_writing_state_looks_no_row_up_for_a_total(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    spark.sql("SELECT id AS run_id, 'load' AS stage, 'failed' AS status, 'full' AS message, id AS file_id, "
              "TIMESTAMP_NTZ '2026-01-01 10:00:00' AS logged_at FROM range(50)").write.parquet(source)
    query = jobs.run_failure_alerts(jobs.read_stream(spark, source, spark.read.parquet(source).schema, 100), out, checkpoint)
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsUpdated"] == 50
    assert state["numRowsTotal"] == 0  # not counted
    assert jobs.alerts(spark, out).count() == 50
