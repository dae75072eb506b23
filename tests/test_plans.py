"""Physical plans have the shape the analyses are designed for."""

from __future__ import annotations

import pytest

from starboard import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


BATCH_ANALYSES = [
    "total_reviews", "top_reviewers", "top_reviewer_name", "most_reviewed_books",
    "most_five_star_books", "most_one_star_books", "top_rated_books", "controversial_books",
    "top_reviewers_with_names", "yearly_review_counts", "yearly_top_reviewers",
    "yearly_most_reviewed_books", "yearly_top_rated_books", "yearly_controversial_books",
    "reviews_json_scan", "feed_rejected_lines", "reviews_after_takedowns",
]


@pytest.mark.parametrize("name", BATCH_ANALYSES)
def test_no_python_in_analyses(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert "Python" not in text and "ArrowEval" not in text


def test_leaderboard_is_a_top_k_not_a_full_sort(spark, folder):
    text = plan(jobs.top_reviewers(spark, folder))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan(jobs.top_reviewers(spark, folder))
    assert "ReadSchema: struct<reviewerID:string>" in text


def test_controversial_needs_no_join(spark, folder):
    for name in ("controversial_books", "yearly_controversial_books"):
        assert "Join" not in plan(getattr(jobs, name)(spark, folder))


@pytest.mark.parametrize("name", ["yearly_top_reviewers", "yearly_most_reviewed_books",
                                  "yearly_controversial_books", "yearly_top_rated_books"])
def test_yearly_top_k_limits_before_the_shuffle(spark, folder, name):
    assert "WindowGroupLimit" in plan(getattr(jobs, name)(spark, folder))


def test_five_star_filter_reaches_the_scan(spark, folder):
    text = plan(jobs.most_five_star_books(spark, folder))
    assert "PushedFilters: [IsNotNull(overall), EqualTo(overall,5.0)]" in text


def test_popular_books_join_on_keys_over_one_scan(spark, folder):
    for name in ("popular_books", "yearly_popular_books"):
        text = plan(getattr(jobs, name)(spark, folder))
        join = next(line for line in text.splitlines() if "Join" in line)
        assert "total_points" not in join and "review_numbers" not in join


def test_duplicate_rows_shuffle_no_review_texts(spark, folder):
    exchange = plan(jobs.duplicate_review_rows(spark, folder)).split("Exchange", 1)[0]
    assert "reviewText" not in exchange
    assert plan(jobs.duplicate_review_rows(spark, folder)).count("FileScan") == 1


def test_approximate_counts_stay_in_spark(spark, folder):
    assert "Python" not in plan(jobs.approx_top_reviewers(spark, folder))
