"""Each per-year leaderboard equals its all-time form run on that year's rows."""

from __future__ import annotations

import pytest

from starboard.operators.filters import in_year
from starboard.plans import analyses as A
from starboard.sources.tables import read_book_reviews

PAIRS = [
    (A.yearly_top_reviewers, A.top_reviewers),
    (A.yearly_most_reviewed_books, A.most_reviewed_books),
    (A.yearly_most_five_star_books, A.most_five_star_books),
    (A.yearly_most_one_star_books, A.most_one_star_books),
    (A.yearly_top_rated_books, A.top_rated_books),
    (A.yearly_controversial_books, A.controversial_books),
]


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    return read_book_reviews(spark, f"{data_root}/odd")


@pytest.mark.parametrize("yearly, all_time", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("year", [1999, 2012, 2018])
def test_yearly_equals_all_time_on_the_year(reviews, yearly, all_time, year):
    per_year = yearly(reviews, k=5).where(f"year = {year}").orderBy("rank").drop("year", "rank")
    single = all_time(in_year(reviews, year), k=5)
    assert [tuple(r) for r in per_year.collect()] == [tuple(r) for r in single.collect()]
