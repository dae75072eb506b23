"""Readers for the review tables and the raw JSON feed, and the writers of results."""

from starboard.sources.tables import (
    read_book_reviews, read_review_lines, read_review_takedowns, table_path,
)
from starboard.sources.feed_json import (
    REVIEW_FIELDS, parse_feed_lines, valid_feed_reviews, rejected_feed_lines,
    scan_review_json, read_reviews_json,
)
from starboard.sources.working_set import ANALYSIS_COLUMNS, cached_reviews
from starboard.sources.sinks import (
    write_json_lines, read_json_lines, overwrite_table, write_new_version,
    read_current_version,
)

__all__ = [
    "read_book_reviews", "read_review_lines", "read_review_takedowns", "table_path",
    "REVIEW_FIELDS", "parse_feed_lines", "valid_feed_reviews", "rejected_feed_lines",
    "scan_review_json", "read_reviews_json",
    "write_json_lines", "read_json_lines", "overwrite_table", "write_new_version",
    "read_current_version", "ANALYSIS_COLUMNS", "cached_reviews",
]
