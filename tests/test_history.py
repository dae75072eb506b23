"""Bursts, shown ratings and rating shifts on small made-up histories."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from starboard.plans.history import book_rating_shifts, cheapest_split, review_bursts, reviews_with_shown_rating

DAY = 86_400
SCHEMA = "asin string, overall double, unixReviewTime long, reviewerID string"


@pytest.fixture(scope="module")
def reviews(spark):
    rng = random.Random(2)
    rows = [(rng.choice("abc"), rng.choice([1.0, 4.5, 5.0, None]), rng.randrange(-50, 200) * DAY + rng.choice([0, 7]), "r")
            for _ in range(600)]
    rows += [(None, 1.0, 5, "r"), ("a", 2.0, None, "r"), ("quiet", None, 3 * DAY, "r")] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def all_splits(size):
    for n_cuts in range(size):
        for cuts in itertools.combinations(range(1, size), n_cuts):
            edges = [0, *cuts, size]
            yield [(a, b - 1) for a, b in zip(edges, edges[1:])]


@pytest.mark.parametrize("penalty", [0.5, 2.0, 8.0])
def test_cheapest_split_equals_trying_all(penalty):
    rng = random.Random(penalty)
    for _ in range(60):
        days = [[rng.choice([1, 2, 4, 5]) for _ in range(rng.randint(1, 4))] for _ in range(rng.randint(1, 9))]

        def cost(split):
            parts = [sum(days[a:b + 1], []) for a, b in split]
            return sum(len(p) * np.var(p) for p in parts) + penalty * len(parts)

        splits = list(all_splits(len(days)))
        least = min(map(cost, splits))
        expected = min((s for s in splits if cost(s) < least + 1e-6), key=lambda s: (len(s), [-b for _, b in s]))
        sums = (np.array([f(d) for d in days], float) for f in (len, sum, lambda d: sum(x * x for x in d)))
        assert cheapest_split(*sums, penalty) == expected


def test_shifts_cover_every_rated_row(reviews):
    found = book_rating_shifts(reviews, penalty=3.0).collect()
    rated = reviews.dropna().groupBy("asin").count().collect()
    assert {r["asin"]: r["count"] for r in rated} == {
        a: sum(r["reviews"] for r in found if r["asin"] == a) for a in {r["asin"] for r in found}}


def test_a_clear_change_of_opinion(spark):
    rows = [("a", 5.0, i * DAY, "r") for i in range(20)] + [("a", 1.0, i * DAY, "r") for i in range(20, 40)]
    rows += [("b", 4.0, 0, "r"), ("b", 5.0, DAY, "r")]
    found = book_rating_shifts(spark.createDataFrame(rows, SCHEMA)).orderBy("asin", "period").collect()
    assert [(r["asin"], r["period"], str(r["first_date"]), r["reviews"], r["mean_rating"]) for r in found] == [
        ("a", 1, "1970-01-01", 20, 5.0), ("a", 2, "1970-01-21", 20, 1.0), ("b", 1, "1970-01-01", 2, 4.5)]


def test_shown_rating_does_not_depend_on_the_spans(reviews):
    rows = [tuple(r) for r in reviews.select("reviewerID", "asin", "overall", "unixReviewTime").collect()]
    expected = []
    for row in rows:
        _, asin, _, time = row
        earlier = [r[2] for r in rows if None not in (asin, time, r[3], r[2]) and r[1] == asin and r[3] < time]
        mean = sum(earlier) / len(earlier) if earlier else None
        expected.append((*row, *((None, None) if None in (asin, time) else (len(earlier), mean))))
    for span_days in (1, 30, 10_000):
        found = map(tuple, reviews_with_shown_rating(reviews, span_days).collect())
        assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_a_burst_stands_out_from_the_store(spark):
    rows = [("hot", 1.0, day * DAY, "r") for day in (50, 51, 51, 52, 52, 52)] + [("hot", 5.0, day * DAY, "r") for day in (0, 30, 99)]
    rows += [("steady", 4.0, day * DAY, "r") for day in range(100)]
    found = {r["asin"]: r for r in review_bursts(spark.createDataFrame(rows, SCHEMA)).collect()}
    hot = found["hot"]
    assert (str(hot["first_date"]), str(hot["last_date"]), hot["reviews"], hot["mean_rating"]) == (
        "1970-02-20", "1970-02-22", 6, 1.0)
    assert hot["expected"] == pytest.approx(9 * 9 / 109)
