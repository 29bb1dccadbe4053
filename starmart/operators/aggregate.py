"""Aggregation helpers: exact money sums, shares and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money_sum(c: str) -> Column:
    """Exact sum of a two-decimal money column as decimal(18,2); NULLs skipped."""
    return F.sum(F.col(c).cast(MONEY)).cast(MONEY)


def share_of_total(count_col: str, by: Sequence[str] = ()) -> Column:
    """``count_col`` divided by its total over the rows of each ``by`` group.

    Meant for already aggregated tables, whose size is bounded by the groups.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.col(count_col) / F.sum(count_col).over(w)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group by ``order``, ranked 1..k.

    Filtering ``row_number() <= k`` lets the optimizer keep only the top ``k``
    rows per group inside each map task before the shuffle, so one huge group
    does not ship all of its rows to one task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def summarize(df: DataFrame, by: Sequence[str], measures: Sequence[str], count_name: str = "trips") -> DataFrame:
    """Row count and exact money totals per group (``<measure>_total``)."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [money_sum(m).alias(f"{m}_total") for m in measures]
    return df.groupBy(*by).agg(*aggs)
