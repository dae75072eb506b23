"""Analyses on a small hand-built table covering NULLs, repeats, odd dates and ties.

The rows are made up for the test.  Each line is repeated ``copies`` times.
"""

from __future__ import annotations

import pytest

from starboard.plans import analyses as A

# asin, reviewerID, reviewerName, overall, reviewTime, copies
ROWS = [
    ("A", "u1", "Ann", 5.0, "01 5, 2010", 3),
    ("A", "u2", "Bo", 1.0, "02 6, 2010", 2),
    ("A", "u3", "Cy", 3.0, "03 7, 2010", 1),
    ("B", "u1", "Ann B.", 5.0, "04 8, 2010", 2),
    ("B", "u2", "Bo", 1.0, "04 9, 2010", 2),
    ("C", "u1", None, 5.0, "05 1, 2011", 2),
    ("C", "u2", "Bo", 1.0, "05 2, 2011", 1),
    ("C", "u3", "Cy", 4.0, "05 3, 2011", 1),
    ("D", "u3", "Cy", 4.0, "12 31, 2018", 1),
    ("D", "u3", "Cy", None, "01 1, 1996", 1),
    ("E", "u1", "Ann", 5.0, "06 1, 1995", 2),
    ("E", "u2", "Bo", 1.0, "06 1, 2019", 2),
    ("E", "u4", "Di", 0.0, None, 1),
    ("F", "u4", "Di", None, "2010-2011", 1),
    (None, None, None, 5.0, "07 1, 2011", 2),
    (None, None, None, 1.0, "07 2, 2011", 2),
    (None, None, None, 2.0, "07 3, 2011", 1),
]
SCHEMA = "asin string, reviewerID string, reviewerName string, overall double, reviewTime string"


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [r[:5] for r in ROWS for _ in range(r[5])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def pairs(df, key, metric):
    return [(r[key], r[metric]) for r in df.collect()]


def test_total(reviews):
    assert A.total_reviews(reviews).collect()[0]["review_count"] == 27


def test_top_reviewers_order_and_null_group(reviews):
    assert pairs(A.top_reviewers(reviews), "reviewerId", "users_review_number") == [
        ("u1", 9), ("u2", 7), (None, 5), ("u3", 4), ("u4", 2)]


def test_top_reviewer_name_is_smallest_non_null(reviews):
    assert [tuple(r) for r in A.top_reviewer_name(reviews).collect()] == [("u1", "Ann")]


def test_top_reviewers_with_names(reviews):
    rows = [tuple(r) for r in A.top_reviewers_with_names(reviews, k=3).collect()]
    assert rows == [("u1", 9, "Ann"), ("u2", 7, "Bo"), (None, 5, None)]


def test_most_reviewed_books_ties_by_key_nulls_last(reviews):
    assert pairs(A.most_reviewed_books(reviews), "asin", "products_review_count") == [
        ("A", 6), ("E", 5), (None, 5), ("B", 4), ("C", 4), ("D", 2), ("F", 1)]


def test_five_and_one_star_books(reviews):
    assert pairs(A.most_five_star_books(reviews), "asin", "number_of_five_stars") == [
        ("A", 3), ("B", 2), ("C", 2), ("E", 2), (None, 2)]
    assert pairs(A.most_one_star_books(reviews), "asin", "number_of_one_stars") == [
        ("A", 2), ("B", 2), ("E", 2), (None, 2), ("C", 1)]


def test_top_rated_counts_unrated_rows(reviews):
    got = pairs(A.top_rated_books(reviews), "asin", "ratings")
    assert [a for a, _ in got] == ["C", "A", "B", "E", "D", "F"]
    assert got[0][1] == pytest.approx(3.75)
    assert got[1][1] == pytest.approx(20 / 6)
    assert got[4][1] == pytest.approx(2.0)
    assert got[5][1] is None


def test_top_rated_needs_both_pools(reviews):
    assert [r["asin"] for r in A.top_rated_books(reviews, pool=3).collect()] == ["A"]


def test_controversial(reviews):
    assert pairs(A.controversial_books(reviews), "asin", "ratio") == [("A", 5.0), ("E", 4.0)]


def test_yearly_review_counts_has_every_year(reviews):
    counts = {r["year"]: r["review_count"] for r in A.yearly_review_counts(reviews).collect()}
    assert len(counts) == 23
    assert {y: n for y, n in counts.items() if n} == {1996: 1, 2010: 11, 2011: 10, 2018: 1}


def test_yearly_top_reviewers(reviews):
    rows = [(r["year"], r["rank"], r["reviewerId"], r["users_review_number"])
            for r in A.yearly_top_reviewers(reviews).orderBy("year", "rank").collect()]
    assert rows == [
        (1996, 1, "u3", 1),
        (2010, 1, "u1", 5), (2010, 2, "u2", 4), (2010, 3, "u3", 1), (2010, 4, "u4", 1),
        (2011, 1, None, 5), (2011, 2, "u1", 2), (2011, 3, "u2", 1), (2011, 4, "u3", 1),
        (2011, 5, "u4", 1),
        (2018, 1, "u3", 1)]


def test_yearly_books(reviews):
    def by_year(df, metric):
        return [(r["year"], r["asin"], r[metric]) for r in df.orderBy("year", "rank").collect()]
    assert by_year(A.yearly_most_reviewed_books(reviews), "products_review_count") == [
        (1996, "D", 1), (2010, "A", 6), (2010, "B", 4), (2010, "F", 1),
        (2011, None, 5), (2011, "C", 4), (2011, "F", 1), (2018, "D", 1)]
    assert by_year(A.yearly_most_five_star_books(reviews), "number_of_five_stars") == [
        (2010, "A", 3), (2010, "B", 2), (2011, "C", 2), (2011, None, 2)]
    assert by_year(A.yearly_most_one_star_books(reviews), "number_of_one_stars") == [
        (2010, "A", 2), (2010, "B", 2), (2011, None, 2), (2011, "C", 1)]


def test_yearly_top_rated(reviews):
    rows = [(r["year"], r["asin"], r["ratings"])
            for r in A.yearly_top_rated_books(reviews).orderBy("year", "rank").collect()]
    assert [(y, a) for y, a, _ in rows] == [
        (1996, "D"), (2010, "A"), (2010, "B"), (2010, "F"), (2011, "C"), (2011, "F"), (2018, "D")]
    assert rows[0][2] is None and rows[1][2] == pytest.approx(20 / 6) and rows[6][2] == 4.0


def test_yearly_controversial(reviews):
    rows = [(r["year"], r["rank"], r["asin"], r["ratio"])
            for r in A.yearly_controversial_books(reviews).collect()]
    assert rows == [(2010, 1, "A", 5.0)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert A.total_reviews(empty).collect()[0]["review_count"] == 0
    assert [r["review_count"] for r in A.yearly_review_counts(empty).collect()] == [0] * 23
    assert A.top_reviewers(empty).count() == 0
    assert A.top_reviewer_name(empty).count() == 0
    assert A.controversial_books(empty).count() == 0
    assert A.yearly_top_rated_books(empty).count() == 0


def test_yearly_equals_all_time_on_year_slice(reviews):
    from starboard.operators.filters import in_year
    yearly = A.yearly_most_reviewed_books(reviews, k=5).where("year = 2010").drop("year", "rank")
    single = A.most_reviewed_books(in_year(reviews, 2010), k=5)
    assert yearly.collect() == single.collect()


def test_repartitioning_changes_nothing(reviews):
    a = A.top_rated_books(reviews).collect()
    b = A.top_rated_books(reviews.repartition(7, "reviewTime")).collect()
    assert a == b
