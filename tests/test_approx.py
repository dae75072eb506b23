"""Approximate analyses against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starboard import jobs
from starboard.operators.heavy_hitters import approx_top_counts
from starboard.plans import analyses as A
from starboard.sources.tables import read_book_reviews


def check_top(est_rows, exact: dict, n: int, k: int = 10):
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    returned = {key: est for key, est in est_rows}
    assert len(est_rows) <= k
    for key, est in returned.items():
        assert abs(est - exact[key]) <= 0.001 * n
        assert exact[key] >= kth - 0.002 * n
    for key, count in exact.items():
        if count > kth + 0.002 * n:
            assert key in returned


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_reviewers_and_books(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    reviews = read_book_reviews(spark, path)
    n = reviews.count()
    exact_rev = {r[0]: r[1] for r in reviews.groupBy("reviewerID").count().collect()}
    exact_book = {r[0]: r[1] for r in reviews.groupBy("asin").count().collect()}
    check_top([tuple(r) for r in jobs.approx_top_reviewers(spark, path).collect()], exact_rev, n)
    check_top([tuple(r) for r in jobs.approx_most_reviewed_books(spark, path).collect()], exact_book, n)


def test_heavy_hitters_with_a_hot_key_and_many_small_ones(spark):
    # One key holds a third of the rows; the rest are spread over many keys.
    rows = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 5000).cast("string")).alias("k")).repartition(6)
    exact = {r[0]: r[1] for r in rows.groupBy("k").count().collect()}
    got = [tuple(r) for r in approx_top_counts(rows, "k", k=10, name="est").collect()]
    check_top(got, exact, 60000)
    assert got[0][0] == "hot"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_four_percent(spark, data_root, folder):
    reviews = read_book_reviews(spark, f"{data_root}/{folder}")
    approx = {r["year"]: r["distinct_reviewers"] for r in A.approx_yearly_distinct_reviewers(reviews).collect()}
    from starboard.operators.filters import with_year
    exact = {r[0]: r[1] for r in with_year(reviews.where(F.col("reviewerID").isNotNull()))
             .groupBy("year").agg(F.countDistinct("reviewerID")).collect()}
    assert set(approx) == set(exact)
    for year, count in exact.items():
        assert abs(approx[year] - count) <= 0.04 * count


def test_repeats_do_not_change_distinct_estimate(spark, data_root):
    reviews = read_book_reviews(spark, f"{data_root}/sf0.01")
    once = A.approx_yearly_distinct_reviewers(reviews).orderBy("year").collect()
    twice = A.approx_yearly_distinct_reviewers(reviews.unionByName(reviews)).orderBy("year").collect()
    assert once == twice
