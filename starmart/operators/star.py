"""Star-schema operators: dimension builder, key lookup, star join and audit.

A ``Dimension`` is declarative: its table name, surrogate key, natural key (in
sort order), derived columns and output column order. One generic builder makes
every dimension; the fact looks its keys up by natural key; the wide table joins
them back on surrogate keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import dense_key, shared_key
from starmart.operators.members import distinct_members


@dataclass(frozen=True)
class Dimension:
    """One dimension of a star schema."""

    table: str
    key: str
    natural_key: tuple[str, ...]
    columns: tuple[str, ...]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    row_key: str | None = None  # if named, one member per input row instead of per distinct value, ties in its order
    grows: bool = False  # has nearly as many members as there are rows, so it is rarely small enough to broadcast


def build_dimension(rows: DataFrame, dim: Dimension, num_partitions: int | None = None) -> DataFrame:
    """Members of ``dim`` found in ``rows`` with dense keys in natural-key order."""
    if dim.row_key:
        # With the row key in the order, rows that share one natural key still spread over partitions.
        order = [*dim.natural_key, dim.row_key]
        keyed = dense_key(rows.select(*order), dim.key, order, num_partitions)
    else:
        keyed = dense_key(distinct_members(rows, dim.natural_key), dim.key, dim.natural_key, num_partitions)
    if dim.derived:
        keyed = keyed.withColumns({name: make() for name, make in dim.derived.items()})
    return keyed.select(*dim.columns)


def build_linked_dimension(rows: DataFrame, dim: Dimension, row_key: str) -> tuple[DataFrame, DataFrame]:
    """Members of ``dim`` as ``build_dimension`` gives them, and each row's key as (``row_key``, key)."""
    members, links = shared_key(rows, dim.key, dim.natural_key, row_key)
    return members.withColumns({name: make() for name, make in dim.derived.items()}).select(*dim.columns), links


def _null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    conds = [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def look_up_apart(
    rows: DataFrame,
    row_key: str,
    dims: Sequence[tuple[Dimension, DataFrame]],
    look_up: Callable[[DataFrame, Sequence[tuple[Dimension, DataFrame]]], DataFrame],
) -> DataFrame:
    """Apply ``look_up(rows, dims)`` with as little as possible moving across the network.

    A dimension that ``grows`` moves the rows it is looked up for. Each of these is looked up on its own, for
    ``row_key`` and its natural key alone, and the results meet the rest of the rows on ``row_key``, so no column
    moves more often than it must. The small dimensions follow. ``row_key`` must be unique, and growing
    dimensions must not share natural columns.
    """
    growing = [(dim, table) for dim, table in dims if dim.grows]
    out = rows.drop(*[c for dim, _ in growing for c in dim.natural_key])
    for dim, table in growing:
        out = out.join(look_up(rows.select(row_key, *dim.natural_key), [(dim, table)]), row_key)
    return look_up(out, [(dim, table) for dim, table in dims if not dim.grows])


def lookup_keys(rows: DataFrame, dims: Sequence[tuple[Dimension, DataFrame]]) -> DataFrame:
    """Append each dimension's surrogate key, found by natural key (NULL matches NULL).

    Left joins keep every row; a value missing from a dimension gives a NULL key.
    Join strategy is left to the optimizer: small dimensions are broadcast by
    their measured size, large ones shuffle, and adaptive execution splits a
    skewed key such as one very busy pickup point.
    """
    out = rows
    for dim, table in dims:
        prefix = f"_{dim.key}_"
        right = table.select(
            F.col(dim.key), *[F.col(c).alias(f"{prefix}{c}") for c in dim.natural_key]
        )
        out = out.join(right, _null_safe_match(out, right, dim.natural_key, prefix), "left")
        out = out.drop(*[f"{prefix}{c}" for c in dim.natural_key])
    return out


def positional_keys(rows: DataFrame, dims: Sequence[tuple[Dimension, DataFrame]], row_key: str) -> DataFrame:
    """Append each dimension's key by position: row id n takes key n.

    Row ``n`` takes member ``n`` of every dimension by surrogate key. Keys are
    dense 0..m-1, so the left join on ``row_key == key`` matches exactly when
    ``row_key < m``; that is evaluated against each dimension's row count,
    a scalar subquery, instead of shuffling both sides.
    """
    cols = {}
    for dim, table in dims:
        size = table.select(F.count(F.lit(1))).scalar()
        cols[dim.key] = F.when(F.col(row_key) < size, F.col(row_key)).cast("long")
    return rows.withColumns(cols)


def star_join(
    fact: DataFrame,
    dims: Sequence[tuple[Dimension, DataFrame]],
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """Inner-join ``fact`` to each dimension on its surrogate key.

    ``columns`` lists (table, column) pairs of the output, where table is
    ``"fact"`` or a dimension's table name. Rows with a NULL or orphan key drop.
    """
    f = fact.alias("fact")
    out = f
    for dim, table in dims:
        d = table.alias(dim.table)
        out = out.join(d, F.col(f"fact.{dim.key}") == F.col(f"{dim.table}.{dim.key}"), "inner")
    return out.select(*[F.col(f"{t}.{c}").alias(c) for t, c in columns])


def lookup_star(
    rows: DataFrame,
    dims: Sequence[tuple[Dimension, DataFrame]],
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """The wide table straight from natural-key lookups, one join per dimension.

    Each row is inner-joined to the dimension row holding its natural key
    (NULL matches NULL) and the output takes ``columns`` as in ``star_join``,
    with ``"fact"`` columns read from ``rows``. When every dimension holds
    each natural key once, which dense keys over distinct members guarantee,
    this equals looking the keys up and then star-joining the fact back on
    them, with half the joins: a large dimension costs one shuffle of the
    rows instead of two.
    """
    needed: dict[str, list[str]] = {}
    for table, col in columns:
        if table != "fact":
            needed.setdefault(table, []).append(col)
    out = rows
    for dim, table in dims:
        prefix = f"_{dim.table}_"
        keep = list(dict.fromkeys([*dim.natural_key, *needed.get(dim.table, [])]))
        right = table.select(*[F.col(c).alias(f"{prefix}{c}") for c in keep])
        out = out.join(right, _null_safe_match(out, right, dim.natural_key, prefix), "inner")
    return out.select(*[F.col(c if t == "fact" else f"_{t}_{c}").alias(c) for t, c in columns])


def relationship_audit(
    fact: DataFrame,
    dims: Sequence[tuple[Dimension, DataFrame]],
    mode: str,
) -> DataFrame:
    """One row per fact-to-dimension edge: NULL keys, orphan keys, repeated keys.

    ``null_keys`` counts fact rows with a NULL key; ``orphan_keys`` fact rows
    whose non-NULL key has no dimension row; ``duplicate_keys`` key values held
    by more than one dimension row.

    The fact is read once: each row becomes one (dimension, key) pair per
    edge. These and the dimensions' own keys are counted together in a single
    aggregate, whose partial step leaves a hot key one row per task before the
    only shuffle, so a task holds one table of counts and sorts nothing.
    Every edge gets a row, even over an empty fact.
    """
    spark = fact.sparkSession
    pairs = F.array(
        *[F.struct(F.lit(dim.table).alias("dimension"), F.col(dim.key).cast("long").alias("_key")) for dim, _ in dims]
    )
    used = fact.select(F.inline(pairs)).select("*", F.lit(1).alias("_row"), F.lit(0).alias("_member"))
    held = [
        table.select(F.lit(dim.table).alias("dimension"), F.col(dim.key).cast("long").alias("_key"), F.lit(0).alias("_row"), F.lit(1).alias("_member"))
        for dim, table in dims
    ]
    keys = reduce(DataFrame.unionByName, held, used).groupBy("dimension", "_key").agg(
        F.sum("_row").alias("_rows"), F.sum("_member").alias("_members")
    )
    orphan = F.col("_key").isNotNull() & (F.col("_members") == 0)
    counts = keys.groupBy("dimension").agg(
        F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))).alias("null_keys"),
        F.sum(F.when(orphan, F.col("_rows"))).alias("orphan_keys"),
        F.count_if(F.col("_members") > 1).alias("duplicate_keys"),
    )
    edges = spark.createDataFrame([(dim.table,) for dim, _ in dims], "dimension string")
    return (
        edges.join(counts, "dimension", "left")
        .select(
            F.lit(mode).alias("mode"),
            "dimension",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("null_keys", "orphan_keys", "duplicate_keys")],
        )
    )
