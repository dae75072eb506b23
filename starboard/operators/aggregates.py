"""Grouped aggregates of the review table.

Each is one hash aggregate, run by Spark as a partial (map-side) and a final
step, so a hot book or reviewer is combined before the shuffle.  NULL keys
form their own group.

The input may be condensed: a row with ``_copies`` stands for that many equal ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, functions as F

from starboard.functions.columns import star_bucket_aggs


COPIES = "_copies"


def with_copies(reviews: DataFrame, *columns: str | Column) -> DataFrame:
    """Only ``columns``, and how many reviews a row stands for if the input is condensed."""
    return reviews.select(*columns, *[c for c in (COPIES,) if c in reviews.columns])


def condensed(reviews: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per combination of ``columns``, with its number of reviews."""
    return reviews.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def n_reviews(reviews: DataFrame, condition: Column | None = None) -> Column:
    """The aggregate that counts the reviews, or those that meet a condition."""
    if COPIES not in reviews.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    copies = F.col(COPIES) if condition is None else F.when(condition, F.col(COPIES))
    return F.coalesce(F.sum(copies), F.lit(0))


def _sum_of_ratings(reviews: DataFrame) -> Column:
    return F.sum(F.col("overall") * F.col(COPIES) if COPIES in reviews.columns else F.col("overall"))


def review_counts(reviews: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key group, as ``name`` (bigint)."""
    return reviews.groupBy(*keys).agg(n_reviews(reviews).alias(name))


def rating_totals(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: total_points (sum of ratings, NULLs skipped) and review_numbers (all rows)."""
    return reviews.groupBy(*keys).agg(
        _sum_of_ratings(reviews).alias("total_points"),
        n_reviews(reviews).alias("review_numbers"))


def star_buckets(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: five_stars, one_stars and other_points, each 0 when empty."""
    return reviews.groupBy(*keys).agg(*star_bucket_aggs("overall", partial(n_reviews, reviews)))


def book_summary(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: review_count, the star buckets, total_points and ratings.

    ratings = total_points / review_count, with unrated rows in the count.
    """
    return (reviews.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("review_count"),
                 *star_bucket_aggs("overall"),
                 F.sum("overall").alias("total_points"))
            .withColumn("ratings", F.col("total_points") / F.col("review_count")))
