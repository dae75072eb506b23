"""Row filters and projections of the review table.

All are narrow transformations: no shuffle, and Catalyst pushes the
predicates into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starboard.functions.columns import DROPPED_COLUMNS, FIRST_YEAR, LAST_YEAR, review_years


def slim_reviews(reviews: DataFrame) -> DataFrame:
    """The working set: every column but style, reviewText, summary and verified.

    Absent columns are ignored, so raw and already slim tables both work.
    """
    return reviews.drop(*DROPPED_COLUMNS)


def with_rating(reviews: DataFrame, stars: float = 5.0) -> DataFrame:
    """Rows whose rating equals ``stars`` exactly; NULL never matches."""
    return reviews.where(F.col("overall") == F.lit(float(stars)))


def without_ratings(reviews: DataFrame, stars: tuple[float, ...] = (1.0, 5.0)) -> DataFrame:
    """Rows with a non-NULL rating other than ``stars`` (0.0 and 4.5 are kept)."""
    return reviews.where(F.col("overall").isNotNull()
                         & ~F.col("overall").isin(*[float(s) for s in stars]))


def with_year(reviews: DataFrame, years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR),
              review_time: str = "reviewTime") -> DataFrame:
    """One row per input row and year of ``years`` (inclusive) its date text contains.

    Adds ``year`` (int) as the first column.  A row with no such year gives no
    row; ``"2010-2011"`` gives two.  One pass over the data serves every year.
    """
    first, last = years
    tagged = reviews.select(F.explode(review_years(review_time, first, last)).alias("year"), "*")
    return tagged.where(F.col("year").isNotNull())


def in_year(reviews: DataFrame, year: int, review_time: str = "reviewTime") -> DataFrame:
    """Rows whose date text contains the four digits of ``year``."""
    return reviews.where(F.instr(F.col(review_time), str(year)) > 0)


def by_reviewer(reviews: DataFrame, reviewer_id: str) -> DataFrame:
    """Rows whose reviewerID equals ``reviewer_id`` exactly (case and blanks matter)."""
    return reviews.where(F.col("reviewerID") == F.lit(reviewer_id))


def without_pairs(reviews: DataFrame, pairs: DataFrame,
                  keys: tuple[str, ...] = ("reviewerID", "asin")) -> DataFrame:
    """Rows whose key pair is not in ``pairs``; rows with a NULL key always stay.

    A left anti join on exact equality.  ``pairs`` is reduced to distinct
    non-NULL keys first, so repeated entries change nothing.  Spark chooses
    the strategy: with AQE a small ``pairs`` becomes a broadcast at run time,
    a large one a sort-merge join whose hot keys AQE splits.

    Rows with a NULL key can never match, but in a shuffle they would all hash
    to one partition, and NULL may be the most common key.  They get a third
    join key, a hash of their content, which spreads them over all partitions;
    every row of ``pairs`` has 0 there and a NULL key matches nothing anyway,
    so the result is unchanged.
    """
    k0, k1 = keys
    distinct_pairs = (pairs.select(*keys)
                      .where(F.col(k0).isNotNull() & F.col(k1).isNotNull())
                      .distinct()
                      .withColumn("_spread", F.lit(0).cast("bigint")))
    has_null = F.col(k0).isNull() | F.col(k1).isNull()
    spread = F.when(has_null, F.xxhash64(*reviews.columns)).otherwise(F.lit(0).cast("bigint"))
    return (reviews.withColumn("_spread", spread)
            .join(distinct_pairs, [k0, k1, "_spread"], "left_anti")
            .select(*reviews.columns))
