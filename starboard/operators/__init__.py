"""Relational building blocks: filters, aggregates, ranking, latest-per-key, sketches."""

from starboard.operators.filters import (
    slim_reviews, with_rating, without_ratings, with_year, in_year, by_reviewer,
    without_pairs,
)
from starboard.operators.aggregates import (
    review_counts, rating_totals, star_buckets, book_summary,
)
from starboard.operators.ranking import top_k, ranking_order
from starboard.operators.latest import latest_per_key
from starboard.operators.heavy_hitters import approx_top_counts

__all__ = [
    "slim_reviews", "with_rating", "without_ratings", "with_year", "in_year", "by_reviewer",
    "without_pairs", "review_counts", "rating_totals", "star_buckets", "book_summary",
    "top_k", "ranking_order", "latest_per_key", "approx_top_counts",
]
