"""How star look-ups and the key audit move rows."""

from starmart.operators.keys import range_partitioned, row_number_key, shared_key
from starmart.operators.star import Dimension, look_up_apart, lookup_keys, relationship_audit
from starmart.plans import taxi
from starmart.sources.tables import read_table

POINT = Dimension("point_dim", "point_id", ("x", "y"), ("point_id", "x", "y"), grows=True)
CODE = Dimension("code_dim", "code_id", ("code",), ("code_id", "code"))


def _star(spark):
    rows = spark.createDataFrame([(0, 1.0, None, 7, "a"), (1, 1.0, 2.0, None, "b"), (2, 1.0, None, 7, "c")], "id long, x double, y double, code int, note string")
    points = spark.createDataFrame([(0, 1.0, None), (1, 1.0, 2.0)], "point_id long, x double, y double")
    codes = spark.createDataFrame([(0, None), (1, 7)], "code_id long, code int")
    return rows, [(POINT, points), (CODE, codes)]


def test_a_growing_dimension_moves_only_its_own_columns(spark):
    rows, dims = _star(spark)
    seen = {}

    def look_up(part, some):
        seen[tuple(d.table for d, _ in some)] = part.columns
        return lookup_keys(part, some)

    found = look_up_apart(rows, "id", dims, look_up).select("id", "point_id", "code_id", "note")
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1, "a"), (1, 1, 0, "b"), (2, 0, 1, "c")]
    assert seen[("point_dim",)] == ["id", "x", "y"]


def test_audit_counts_keys_without_a_join_of_all_keys(spark):
    rows, dims = _star(spark)
    audit = relationship_audit(look_up_apart(rows, "id", dims, lookup_keys), dims, "natural")
    assert "FullOuter" not in audit._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r)[1:] for r in audit.collect()) == [("code_dim", 0, 0, 0), ("point_dim", 0, 0, 0)]


def test_rows_get_shared_keys_without_a_look_up(spark):
    # One value holds most rows, so it goes on over several of the 8 partitions.
    values = [(1.0, 1.0)] * 300 + [(None, 1.0), (1.0, None), (None, None), (float("nan"), 2.0), (float("nan"), 2.0), (0.5, 3.0)] * 5
    rows = spark.createDataFrame([(n, *v) for n, v in enumerate(values)], "id long, x double, y double")
    members, links = shared_key(rows, "point_id", ("x", "y"), "id", 8)
    expected = row_number_key(rows.select("x", "y").distinct(), "point_id", ("x", "y"))
    assert sorted(map(repr, members.collect())) == sorted(map(repr, expected.collect()))
    looked_up = lookup_keys(rows, [(POINT, expected)]).select("id", "point_id")
    assert sorted(links.collect()) == sorted(looked_up.collect())
    assert links._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # the partitions' offsets


def test_copies_of_a_trip_move_once(spark, data_dir):
    trips = read_table(spark, f"{data_dir}/sf0.001", "trip_records")
    placed = taxi.distinct_trips(range_partitioned(trips, taxi.TRIP_COLUMNS))
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert placed.count() == trips.select(*taxi.TRIP_COLUMNS).distinct().count()
