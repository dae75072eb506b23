"""Approximate top-k by count with Spark's mergeable frequency sketch.

An exact leaderboard shuffles one partial count per distinct key and partition;
with billions of distinct keys that shuffle dominates.  The sketch tracks a fixed
number of keys per task, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starboard.operators.ranking import top_k


def approx_top_counts(df: DataFrame, key: str, k: int = 10, tracked: int = 20_000,
                      out_key: str | None = None, name: str = "est_reviews") -> DataFrame:
    """Approximate top ``k`` values of ``key`` by row count.

    Returns ``out_key`` (default ``key``) and ``name`` (bigint), at most ``k``
    rows, ordered by estimate descending then key ascending, NULLs last.  NULL
    keys form one group.  With 20,000 keys tracked, every estimate is within
    0.02 % of the row count of the exact count.
    """
    top = df.select(F.col(key).cast("string").alias("key")).agg(
        F.call_function("approx_top_k", F.col("key"), F.lit(k), F.lit(tracked)).alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias(out_key or key), F.col("t.count").cast("bigint").alias(name))
    return top_k(items, name, out_key or key, k)
