"""Column expressions shared by the analyses (all built-in, JVM-side)."""

from starboard.functions.columns import (
    DEFAULT_BASE_URL, FIRST_YEAR, LAST_YEAR, WORKING_COLUMNS, DROPPED_COLUMNS,
    product_url, review_years, is_five_star, is_one_star, is_other_rating,
    star_bucket_aggs, normalised_reason,
)

__all__ = [
    "DEFAULT_BASE_URL", "FIRST_YEAR", "LAST_YEAR", "WORKING_COLUMNS", "DROPPED_COLUMNS",
    "product_url", "review_years", "is_five_star", "is_one_star", "is_other_rating",
    "star_bucket_aggs", "normalised_reason",
]
