"""Shuffles of the star have more partitions for more rows, so a task's memory doesn't grow with the table."""

import pytest

from starmart import session
from starmart.plans import pipeline, releases, taxi
from starmart.sources.tables import read_table
from starmart.sources.versions import VersionedTables


class _Seen(Exception):
    pass


@pytest.mark.parametrize("job", ["publish", "pipeline", "load", "releases", "copy"])
def test_the_star_is_built_with_partitions_for_its_rows(spark, data_dir, tmp_path, monkeypatch, job):
    root = f"{data_dir}/sf0.001"
    raw, seen, before = read_table(spark, root, "trip_records"), [], spark.conf.get("spark.sql.shuffle.partitions")

    def build(rows, *_):
        seen.append((rows.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
        raise _Seen

    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(taxi, "build_star", build)
    store = VersionedTables(spark, str(tmp_path / "store"))
    run = {
        "publish": lambda: pipeline.star_tables_publish(raw, str(tmp_path / "csv")),
        "pipeline": lambda: pipeline.run_star_pipeline(raw, str(tmp_path / "star")),
        "load": lambda: releases.load_trips(store, raw, "first"),
        "releases": lambda: releases.monthly_releases(raw, store, "some_releases"),
        "copy": lambda: pipeline.wildcard_table_copy_job(spark, root),
    }[job]
    with pytest.raises(_Seen):
        run()
    rows, partitions = seen[0]
    assert rows / 10 <= partitions < rows / 10 + 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
