"""Surrogate keys.

``dense_key`` numbers rows 0..n-1 in a total sort order without sending every
row through one task, which is what a global ``row_number()`` window does:

1. range-partition the rows on the sort key and sort each partition, so that
   partition i holds a contiguous slice of the order;
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are
   the partition index and lower 33 bits the position inside the partition;
3. store the tagged rows once, which fixes the sampled range boundaries;
4. count rows per partition (a table with one row per partition), turn the
   counts into starting offsets, and add each row's offset to its position.

Range boundaries are sampled from the whole sort key, so a hot prefix (one
vendor, one busy day) is still split across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import materialize

_POS = "_starmart_pos"
_PART = "_starmart_part"
_OFFSET = "_starmart_offset"
_RANK = "_starmart_rank"
_NEW = "_starmart_new"
_LOCAL_BITS = 33


def sort_order(cols: Sequence[str]) -> list[Column]:
    """Ascending order on ``cols`` with NULL first."""
    return [F.col(c).asc_nulls_first() for c in cols]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_partitioned(df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """The same rows, each partition holding a slice of the ``order_by`` order."""
    return df.repartitionByRange(_partitions(df, num_partitions), *sort_order(order_by))


def dense_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    num_partitions: int | None = None,
    first: bool = True,
    placed: bool = False,
) -> DataFrame:
    """Append ``name``: the 0-based position of each row in ``order_by`` order.

    Rows tied on ``order_by`` get distinct, adjacent positions in no set order.
    When ``order_by`` is unique the key is the dense rank, so it does not depend
    on input order or partitioning. The result is read from stored rows.
    ``placed`` rows come from ``range_partitioned`` over the same columns and stay where they are.
    """
    ranged = df if placed else range_partitioned(df, order_by, num_partitions)
    tagged = ranged.sortWithinPartitions(*sort_order(order_by)).withColumn(_POS, F.monotonically_increasing_id())
    stored = materialize(tagged, f"keyed-{name}")
    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    counts = stored.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_POS) - F.shiftleft(F.shiftright(F.col(_POS), _LOCAL_BITS), _LOCAL_BITS)
    # One row per partition, so the broadcast side is bounded by the partition count.
    keyed = stored.join(F.broadcast(offsets), part == F.col(_PART)).withColumn(
        name, (F.col(_OFFSET) + local).cast("long")
    )
    cols = [c for c in df.columns]
    ordered = [name, *cols] if first else [*cols, name]
    return keyed.select(*ordered)


def _ranks(columns: Sequence[str]):
    """Number the values of ``columns`` in sorted batches from 0 up, equal ones alike; NULL equals NULL, NaN equals NaN."""

    def number(batches):
        before, last = None, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks()
            new = np.zeros(rows.num_rows, dtype=bool)
            new[0] = before is None
            for name in columns:
                column = rows[name]
                missing = column.is_null().to_numpy()
                values = column.to_numpy()
                differ = (values[1:] != values[:-1]) & ~((values[1:] != values[1:]) & (values[:-1] != values[:-1]))
                both = ~missing[1:] & ~missing[:-1]
                new[1:] |= (differ & both) | (missing[1:] != missing[:-1])
            ranks = last + np.cumsum(new)
            start = rows.num_rows - batch.num_rows
            before, last = batch.slice(batch.num_rows - 1), int(ranks[-1])
            added = [pa.array(ranks[start:], pa.int64()), pa.array(new[start:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, _RANK, _NEW])

    return number


def shared_key(
    df: DataFrame, name: str, members: Sequence[str], row_key: str, num_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Distinct ``members`` with their dense key ``name``, and the key of every row as (``row_key``, ``name``).

    Keys are those of ``dense_key`` over the distinct members. Rows are sorted once for both results, with no
    join to find each row's key. As ``row_key`` is part of the order, a value that very many rows share is
    spread over partitions; one that goes on in the next partition is counted once.
    """
    order = sort_order([*members, row_key])
    rows = df.select(*members, row_key).repartitionByRange(_partitions(df, num_partitions), *order)
    rows = rows.sortWithinPartitions(*order).withColumn(_PART, F.spark_partition_id())
    schema = T.StructType([*rows.schema.fields, T.StructField(_RANK, T.LongType()), T.StructField(_NEW, T.BooleanType())])
    stored = materialize(rows.mapInArrow(_ranks(members), schema), f"keyed-{name}")
    value = F.struct(*members)
    parts = stored.where(_NEW).groupBy(_PART).agg(
        F.count("*").alias("_n"), F.min_by(value, _RANK).alias("_from"), F.max_by(value, _RANK).alias("_to")
    )
    whole = Window.orderBy(_PART)
    parts = parts.select("*", F.coalesce(F.col("_from").eqNullSafe(F.lag("_to").over(whole)), F.lit(False)).alias("_goes_on"))
    before = F.sum("_n").over(whole) - F.col("_n") - F.sum(F.col("_goes_on").cast("long")).over(whole)
    # One row per partition, so the broadcast side is bounded by the partition count.
    keyed = stored.join(F.broadcast(parts.select(_PART, "_goes_on", before.alias(_OFFSET))), _PART)
    keyed = keyed.withColumn(name, F.col(_OFFSET) + F.col(_RANK))
    first = F.col(_NEW) & ~(F.col("_goes_on") & (F.col(_RANK) == 0))
    return keyed.where(first).select(name, *members), keyed.select(row_key, name)


def row_number_key(df: DataFrame, name: str, order_by: Sequence[str], first: bool = True) -> DataFrame:
    """Plain global ``row_number() - 1`` window; one task sorts every row.

    Only for inputs with a known small bound, and as the check for ``dense_key``.
    """
    w = Window.orderBy(*sort_order(order_by))
    keyed = df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))
    ordered = [name, *df.columns] if first else [*df.columns, name]
    return keyed.select(*ordered)


def unique_key(df: DataFrame, name: str, first: bool = True) -> DataFrame:
    """Append a unique 64-bit id with gaps and no order; ids may change per run."""
    keyed = df.withColumn(name, F.monotonically_increasing_id())
    ordered = [name, *df.columns] if first else [*df.columns, name]
    return keyed.select(*ordered)


def keys_after(
    existing: DataFrame,
    new_members: DataFrame,
    name: str,
    order_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """``new_members`` with keys after the largest of ``existing``, in ``order_by`` order.

    ``new_members`` must not hold members of ``existing``, whose keys stay as they are.
    """
    start = existing.select(F.coalesce(F.max(name) + 1, F.lit(0)).alias("_start"))
    keyed = dense_key(new_members, name, order_by, num_partitions)
    return keyed.withColumn(name, F.col(name) + start.scalar())
