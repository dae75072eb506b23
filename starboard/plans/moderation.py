"""Moderation: withdrawing taken-down reviews.

A takedown names a (reviewerID, asin) pair and withdraws every review of that
pair.  Matching is exact; rows with a NULL key are never withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starboard.functions.columns import WORKING_COLUMNS, normalised_reason
from starboard.operators.filters import without_pairs

PAIR = ("reviewerID", "asin")


def reviews_after_takedowns(reviews: DataFrame, takedowns: DataFrame) -> DataFrame:
    """The working-set rows whose pair no takedown names, repeats included."""
    return without_pairs(reviews.select(*WORKING_COLUMNS), takedowns, PAIR)


def takedown_counts_by_reason(reviews: DataFrame, takedowns: DataFrame) -> DataFrame:
    """Per normalised reason: takedowns (distinct pairs) and removed_reviews (matched rows).

    Reviews are first reduced to a count per taken-down pair (a semi join,
    then an aggregate), so the join with the reasons sees one row per pair,
    not one per review.  A pair withdrawn under two reasons counts under both.
    """
    triples = (takedowns.select(*PAIR, normalised_reason("reason").alias("reason"))
               .where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
               .distinct())
    pairs = triples.select(*PAIR).distinct()
    # Rows with a NULL key cannot match; dropping them first keeps them out of the shuffle.
    keyed = reviews.select(*PAIR).where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
    per_pair = (keyed.join(pairs, list(PAIR), "left_semi")
                .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("matched")))
    joined = triples.join(per_pair, list(PAIR), "left")
    return joined.groupBy("reason").agg(
        F.count(F.lit(1)).alias("takedowns"),
        F.coalesce(F.sum("matched"), F.lit(0)).cast("bigint").alias("removed_reviews"))
