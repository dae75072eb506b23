"""Incremental processing of the review feed with Structured Streaming."""

from starboard.streaming.feed_stream import (
    FEED_LINE_SCHEMA, feed_line_stream, review_changes, start_feed_ingest,
    compact_feed_reviews, current_feed_reviews, read_quarantine_stream_output,
)
from starboard.streaming.feed_aggregates import (
    AGGREGATES, start_feed_aggregate, read_changelog, compact_changelog, feed_yearly_review_counts,
    feed_top_reviewers, feed_yearly_top_reviewers, feed_most_reviewed_books, feed_book_star_buckets,
    feed_controversial_books,
)

__all__ = [
    "FEED_LINE_SCHEMA", "feed_line_stream", "review_changes", "start_feed_ingest",
    "compact_feed_reviews", "current_feed_reviews", "read_quarantine_stream_output", "AGGREGATES", "start_feed_aggregate",
    "read_changelog", "compact_changelog", "feed_yearly_review_counts", "feed_top_reviewers", "feed_yearly_top_reviewers",
    "feed_most_reviewed_books", "feed_book_star_buckets", "feed_controversial_books",
]
