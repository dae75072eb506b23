"""Operators on small inputs built by the tests, including odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starboard.operators.filters import without_pairs
from starboard.operators.heavy_hitters import approx_top_counts
from starboard.operators.latest import latest_per_key
from starboard.operators.ranking import top_k


def test_without_pairs_keeps_every_null_key_row_and_repeats(spark):
    rows = ([(None, "b1", i) for i in range(50)] + [("r1", None, 1)] * 3
            + [("r1", "b1", 1), ("r1", "b1", 1), ("r2", "b2", 2), ("r3", "b3", 3)])
    reviews = spark.createDataFrame(rows, "reviewerID string, asin string, n int").repartition(4)
    pairs = spark.createDataFrame([("r1", "b1"), ("r1", "b1"), (None, "b1"), ("r9", "b9")],
                                  "reviewerID string, asin string")
    kept = without_pairs(reviews, pairs).collect()
    assert len(kept) == 50 + 3 + 2
    assert sorted(r["reviewerID"] for r in kept if r["reviewerID"]) == ["r1", "r1", "r1", "r2", "r3"]
    assert kept[0].__fields__ == ["reviewerID", "asin", "n"]


def test_top_k_full_ranking_and_groups(spark):
    df = spark.createDataFrame([("a", 2, 1), ("b", 2, 1), (None, 3, 1), ("c", 1, 2), ("d", None, 2)],
                               "key string, m int, g int")
    assert [r["key"] for r in top_k(df, "m", "key").collect()] == [None, "a", "b", "c", "d"]
    grouped = top_k(df, "m", "key", k=2, by=["g"]).orderBy("g", "rank").collect()
    assert [(r["g"], r["rank"], r["key"]) for r in grouped] == [(1, 1, None), (1, 2, "a"), (2, 1, "c"), (2, 2, "d")]


def test_latest_per_key_keeps_column_order(spark):
    df = spark.createDataFrame([("k", 1, "x", "old"), ("k", 2, "a", "new"), ("j", 1, "z", "only")],
                               "key string, t int, f string, payload string")
    got = {r["key"]: tuple(r) for r in latest_per_key(df, ["key"], ["t", "f"]).collect()}
    assert got == {"k": ("k", 2, "a", "new"), "j": ("j", 1, "z", "only")}


def test_heavy_hitters_on_empty_and_tiny_inputs(spark):
    empty = spark.createDataFrame([], "k string")
    assert approx_top_counts(empty, "k", k=3, name="est").count() == 0
    tiny = spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "k string").repartition(3)
    got = [tuple(r) for r in approx_top_counts(tiny, "k", k=3, name="est").collect()]
    assert got == [("x", 2), ("y", 1), (None, 1)]


def test_heavy_hitters_exact_when_keys_fit(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).cast("string").alias("k")).repartition(5)
    exact = sorted(((r[0], r[1]) for r in df.groupBy("k").count().collect()), key=lambda x: (-x[1], x[0]))[:5]
    assert [tuple(r) for r in approx_top_counts(df, "k", k=5, name="est").collect()] == exact
