"""Top-k rankings with one deterministic tie rule.

Every leaderboard orders by its metric descending, then by its key ascending
in binary string order, NULLs last in both.  This module is the only place
that knows the rule.

* Without groups, ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject:
  each partition keeps its own top k and one task merges them, so no full sort
  happens.
* With groups (``by=["year"]``), ``row_number() <= k`` lets Spark insert a
  WindowGroupLimit before the shuffle, so each group receives at most k rows
  per upstream partition however many keys it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def ranking_order(metric: str, key: str) -> list[Column]:
    """Metric descending, then key ascending; NULLs last in both."""
    return [F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, metric: str, key: str, k: int | None = None,
          by: Sequence[str] = (), rank_col: str | None = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``by`` group in ranking order.

    ``k=None`` keeps every row (a full ranking).  With ``by`` the result gains
    ``rank_col`` (int, 1..k) after the group columns.
    """
    order = ranking_order(metric, key)
    if not by:
        ranked = df.orderBy(*order)
        return ranked if k is None else ranked.limit(k)
    window = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(window))
    if k is not None:
        ranked = ranked.where(F.col("_rank") <= k)
    rest = [c for c in df.columns if c not in by]
    cols = [*by]
    if rank_col:
        cols.append(F.col("_rank").cast("int").alias(rank_col))
    return ranked.select(*cols, *rest)
