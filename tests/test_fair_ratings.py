"""Adjusted book ratings against the exact solution, on made-up reviews."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starboard.plans.fair_ratings import adjusted_book_ratings


def exact(rows, penalty):
    reviewers, books = (sorted({r[i] for r in rows}) for i in (0, 1))
    mean = np.mean([r[2] for r in rows])
    design = np.zeros((len(rows), len(reviewers) + len(books)))
    for i, (reviewer, book, _) in enumerate(rows):
        design[i, reviewers.index(reviewer)] = design[i, len(reviewers) + books.index(book)] = 1
    effects = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ ([r[2] - mean for r in rows]))
    return dict(zip(books, mean + effects[len(reviewers):]))


def made_up(kind):
    rng = random.Random(8)
    rows = [(f"r{rng.randrange(60)}", f"b{int(rng.paretovariate(0.8)) % 40}", float(rng.randint(1, 5))) for _ in range(500)]
    if kind == "one reviewer repeats one book":
        rows += [("r1", "b1", 5.0)] * 1000
    if kind == "chain":
        rows = [(f"r{i}", f"b{i + j:03}", 1.0 + 4 * (i < 60)) for i in range(120) for j in (0, 1) for _ in range(50)]
    return rows


@pytest.mark.parametrize("kind", ["many", "one reviewer repeats one book", "chain"])
def test_ratings_are_within_a_thousandth_of_the_exact_solution(spark, kind):
    rows = made_up(kind)
    reviews = spark.createDataFrame([*rows, (None, "b1", 1.0), ("r1", None, 1.0), ("r1", "b1", None)],
                                    "reviewerID string, asin string, overall double")
    found = adjusted_book_ratings(reviews, max_rounds=30).collect()
    expected = exact(rows, 5.0)
    assert {r["asin"]: r["adjusted_rating"] for r in found} == pytest.approx(expected, rel=1e-3)
    assert sum(r["rated_reviews"] for r in found) == len(rows)


def test_unfinished_ratings_are_an_error(spark):
    reviews = spark.createDataFrame(made_up("many"), "reviewerID string, asin string, overall double")
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        adjusted_book_ratings(reviews, max_rounds=1)


def test_no_ratings(spark):
    assert adjusted_book_ratings(spark.createDataFrame([], "reviewerID string, asin string, overall double")).count() == 0
