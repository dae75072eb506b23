"""Batch ingestion of the JSON Lines feed and the merge into the corpus.

The feed's valid lines become typed reviews; invalid ones go to a
quarantine.  The merge upserts the latest feed review per (reviewer, book)
into the corpus, then deletes taken-down pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starboard.operators.filters import without_pairs
from starboard.operators.latest import latest_per_key
from starboard.sources.feed_json import REVIEW_FIELDS, rejected_feed_lines, valid_feed_reviews

PAIR = ("reviewerID", "asin")
# The order that decides which feed line of a pair is the latest.
ARRIVAL_ORDER = ("arrived_at", "file_name", "line_number")
MERGED_COLUMNS = tuple(name for name, _ in REVIEW_FIELDS)


def latest_feed_reviews(feed_reviews: DataFrame) -> DataFrame:
    """Per (reviewerID, asin): the valid feed line with the greatest arrival order."""
    return latest_per_key(feed_reviews, PAIR, ARRIVAL_ORDER)


def merge_feed(corpus: DataFrame, feed_lines: DataFrame, takedowns: DataFrame) -> DataFrame:
    """The corpus with the feed upserted and taken-down pairs deleted.

    Corpus rows whose pair has a feed review, or is taken down, leave in one
    anti join against the union of both pair sets, so the corpus is shuffled
    once.  The latest feed reviews, minus taken-down pairs, are appended.
    Corpus rows with a NULL key never match and stay; corpus repeats stay.
    Running the merge on its own output with the same inputs returns the
    same rows.
    """
    return merge_reviews(corpus, latest_feed_reviews(valid_feed_reviews(feed_lines)), takedowns)


def merge_reviews(corpus: DataFrame, latest: DataFrame, takedowns: DataFrame) -> DataFrame:
    """``merge_feed`` for feed reviews that are parsed already, one per pair.

    ``latest`` is read twice; pass a written table to parse the feed only once.
    """
    latest = latest.select(*MERGED_COLUMNS)
    removed = latest.select(*PAIR).unionByName(takedowns.select(*PAIR))
    kept = without_pairs(corpus.select(*MERGED_COLUMNS), removed, PAIR)
    upserts = without_pairs(latest, takedowns, PAIR)
    return kept.unionByName(upserts)


def feed_rejections(feed_lines: DataFrame) -> DataFrame:
    """Quarantine of the feed: file_name, line_number, value, reason."""
    return rejected_feed_lines(feed_lines)


# Lag buckets between a review's date and the arrival of its feed file.
LAG_BUCKETS = (("future", None, 0), ("within_7_days", 0, 7), ("within_60_days", 7, 60),
               ("older", 60, None))


def feed_arrival_lag(feed_lines: DataFrame) -> DataFrame:
    """Valid feed lines per arrival month and lag bucket, to watch late data.

    lag = arrival time minus the review's date (unixReviewTime), in days:
    'future' below 0, 'within_7_days' below 7, 'within_60_days' below 60,
    'older' otherwise, and 'unknown' without a review date.  Every valid
    line counts, redeliveries included, since they all arrived.
    """
    valid = valid_feed_reviews(feed_lines)
    lag_days = (F.unix_seconds("arrived_at") - F.col("unixReviewTime")) / F.lit(86400.0)
    bucket = F.when(F.col("unixReviewTime").isNull(), F.lit("unknown"))
    for name, low, high in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lag_days >= low)
        if high is not None:
            cond = cond & (lag_days < high)
        bucket = bucket.when(cond, F.lit(name))
    # The month of arrival in UTC, whatever the session time zone.
    utc_arrival = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                     F.col("arrived_at").cast("timestamp_ntz"))
    return (valid.select(F.date_format(utc_arrival, "yyyy-MM").alias("arrival_month"),
                         bucket.alias("lag_bucket"))
            .groupBy("arrival_month", "lag_bucket").agg(F.count(F.lit(1)).alias("reviews")))
