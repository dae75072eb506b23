"""Latest row per key by an ordering of columns (an upsert's winner).

``max(struct(order..., payload...))`` is an ordinary aggregate: Spark combines
it map-side, so a key with millions of versions costs one struct per partition.
With text columns it is a sort aggregate: each task sorts its rows by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the row with the greatest ``order`` tuple.

    Columns keep their order in ``df``.  Rows equal in ``order`` must be equal
    copies, or the pick among them is by the remaining columns.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_latest")
    best = df.groupBy(*keys).agg(packed)
    return best.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c)
                         for c in df.columns])
