"""What changes in the full report, on made-up reviews."""

from __future__ import annotations

from starboard.plans.report import report_changes

SCHEMA = "reviewerID string, reviewerName string, asin string, overall double, reviewTime string, unixReviewTime long, vote string"


def reviews(spark, books):
    return spark.createDataFrame([(f"r{i}", "name", book, 5.0, "01 1, 2010", 0, None) for i, book in enumerate(books)], SCHEMA)


def ranks(changes, analysis):
    return {r["id"]: (r["old_rank"], r["new_rank"], r["old_value"], r["new_value"])
            for r in changes.where(f"analysis = '{analysis}'").collect()}


def test_entries_enter_leave_and_move(spark):
    changes = report_changes(reviews(spark, "aaabbc"), reviews(spark, "aabbbd"), k=3)
    assert ranks(changes, "most_reviewed_books") == {
        "a": (1, 2, 3.0, 2.0), "b": (2, 1, 2.0, 3.0), "c": (3, None, 1.0, None), "d": (None, 3, None, 1.0)}
    assert ranks(changes, "total_reviews") == {None: (1, 1, 6.0, 6.0)}


def test_equal_reviews_change_nothing(spark):
    same = reviews(spark, "aaabbc")
    changes = report_changes(same, same)
    assert changes.where("not (old_rank <=> new_rank and old_label <=> new_label and old_value <=> new_value)").count() == 0
