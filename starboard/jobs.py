"""Runnable jobs: each reads the review tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``book_reviews.parquet``, ``review_lines.parquet`` and
``review_takedowns.parquet``.  Analyses return lazy DataFrames; jobs whose
purpose is to write (exports, the ingest, the merge) return the written result
read back.  They write to ``path``, whose contents a re-run replaces, or to a new
folder below the session's work folder (see ``starboard.config``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starboard.config import fresh_output_dir
from starboard.functions.columns import DEFAULT_BASE_URL
from starboard.operators.filters import (
    by_reviewer, slim_reviews, with_rating, with_year, without_ratings,
)
from starboard.operators.heavy_hitters import approx_top_counts
from starboard.plans import analyses as A
from starboard.plans import (
    audits, breakdowns, communities, exports, fair_ratings, feed, history, moderation, recommendations, report, words,
)
from starboard.plans.analyses import ALL_YEARS, Years
from starboard.sources import feed_json
from starboard.sources.feed_json import scan_review_json, valid_feed_reviews
from starboard.sources.tables import read_book_reviews, read_review_lines, read_review_takedowns


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_book_reviews(spark, data_dir)


# ---------------------------------------------------------------- all-time analyses

def total_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of review rows, repeats included."""
    return A.total_reviews(_reviews(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten reviewers with the most reviews."""
    return A.top_reviewers(_reviews(spark, data_dir), k=k)


def top_reviewer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of the most active reviewer."""
    return A.top_reviewer_name(_reviews(spark, data_dir))


def top_reviewers_with_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most active reviewers with a display name each."""
    return A.top_reviewers_with_names(_reviews(spark, data_dir), k=k)


def most_reviewed_books(spark: SparkSession, data_dir: str, k: int = 10, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The ten most reviewed books with product links."""
    return A.most_reviewed_books(_reviews(spark, data_dir), k=k, base_url=base_url)


def most_five_star_books(spark: SparkSession, data_dir: str, k: int = 10, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The ten books with the most five-star ratings."""
    return A.most_five_star_books(_reviews(spark, data_dir), k=k, base_url=base_url)


def most_one_star_books(spark: SparkSession, data_dir: str, k: int = 10, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The ten books with the most one-star ratings."""
    return A.most_one_star_books(_reviews(spark, data_dir), k=k, base_url=base_url)


def top_rated_books(spark: SparkSession, data_dir: str, k: int = 10, pool: int = 100,
                    base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Best mean rating among the books popular by stars and by count."""
    return A.top_rated_books(_reviews(spark, data_dir), k=k, pool=pool, base_url=base_url)


def controversial_books(spark: SparkSession, data_dir: str, k: int = 10, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The ten most polarised books."""
    return A.controversial_books(_reviews(spark, data_dir), k=k, base_url=base_url)


def popular_books(spark: SparkSession, data_dir: str, pool: int = 100) -> DataFrame:
    """Books in both top-100 lists (stars and count)."""
    return A.popular_books(_reviews(spark, data_dir), pool=pool)


def popular_books_also_reviewed(spark: SparkSession, data_dir: str, k: int = 5, pool: int = 100) -> DataFrame:
    """For each popular book, the books that most of its reviewers also reviewed."""
    return A.popular_books_also_reviewed(_reviews(spark, data_dir), k=k, pool=pool)


def adjusted_book_ratings(spark: SparkSession, data_dir: str, penalty: float = 5.0) -> DataFrame:
    """Mean rating per book, corrected for how lenient or harsh its reviewers are."""
    return fair_ratings.adjusted_book_ratings(_reviews(spark, data_dir), penalty)


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leaderboards and yearly analyses as one table, over one load of the corpus."""
    return report.full_report(_reviews(spark, data_dir))


def controversial_book_words(spark: SparkSession, data_dir: str, k: int = 10, words_k: int = 10) -> DataFrame:
    """The words that set one-star and five-star reviews of the most polarised books apart."""
    return words.controversial_book_words(_reviews(spark, data_dir), k, words_k)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a feed delivery and its takedowns change in every ranking of the full report."""
    return report.report_changes(_reviews(spark, data_dir), reviews_merge_feed(spark, data_dir))


# ---------------------------------------------------------------- over time, and who acts together

def review_bursts(spark: SparkSession, data_dir: str, max_days: int = 30, min_reviews: int = 5) -> DataFrame:
    """Per book, the short period in which its reviews pile up most against the store's traffic."""
    return history.review_bursts(_reviews(spark, data_dir), max_days, min_reviews)


def reviews_with_shown_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with the mean rating its book showed when it was written."""
    return history.reviews_with_shown_rating(_reviews(spark, data_dir))


def book_rating_shifts(spark: SparkSession, data_dir: str, penalty: float = 15.0) -> DataFrame:
    """Every book's ratings split into periods with different means."""
    return history.book_rating_shifts(_reviews(spark, data_dir), penalty)


def reviews_k_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The reviews in which every reviewer and every book keeps at least five."""
    return communities.reviews_k_core(_reviews(spark, data_dir), k)


def coordinated_reviewers(spark: SparkSession, data_dir: str, days: int = 30, min_books: int = 3) -> DataFrame:
    """Groups of reviewers who keep giving the same books the same stars within weeks of each other."""
    return communities.coordinated_reviewers(_reviews(spark, data_dir), days, min_books)


def book_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every reviewer, the ten books they are most likely to review next."""
    return recommendations.book_recommendations(_reviews(spark, data_dir), k)


# ---------------------------------------------------------------- full aggregates

def reviewer_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per reviewer."""
    return A.reviewer_review_counts(_reviews(spark, data_dir))


def book_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per book."""
    return A.book_review_counts(_reviews(spark, data_dir))


def book_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of stars and number of reviews per book."""
    return A.book_rating_totals(_reviews(spark, data_dir))


def book_star_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-star, one-star and other counts per book."""
    return A.book_star_buckets(_reviews(spark, data_dir))


def book_urls(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Product link of every reviewed book."""
    return A.book_urls(_reviews(spark, data_dir), base_url)


# ---------------------------------------------------------------- yearly analyses

def yearly_review_counts(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Reviews per year 1996-2018, zero for empty years."""
    return A.yearly_review_counts(_reviews(spark, data_dir), years=years)


def yearly_top_reviewers(spark: SparkSession, data_dir: str, k: int = 5, years: Years = ALL_YEARS) -> DataFrame:
    """Top five reviewers of each year."""
    return A.yearly_top_reviewers(_reviews(spark, data_dir), k=k, years=years)


def yearly_most_reviewed_books(spark: SparkSession, data_dir: str, k: int = 5, years: Years = ALL_YEARS,
                               base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Top five books of each year by review count."""
    return A.yearly_most_reviewed_books(_reviews(spark, data_dir), k=k, years=years, base_url=base_url)


def yearly_most_five_star_books(spark: SparkSession, data_dir: str, k: int = 5, years: Years = ALL_YEARS,
                                base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Top five books of each year by five-star ratings."""
    return A.yearly_most_five_star_books(_reviews(spark, data_dir), k=k, years=years, base_url=base_url)


def yearly_most_one_star_books(spark: SparkSession, data_dir: str, k: int = 5, years: Years = ALL_YEARS,
                               base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Top five books of each year by one-star ratings."""
    return A.yearly_most_one_star_books(_reviews(spark, data_dir), k=k, years=years, base_url=base_url)


def yearly_top_rated_books(spark: SparkSession, data_dir: str, k: int = 5, pool: int = 100, years: Years = ALL_YEARS,
                           base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per year, best mean rating among that year's popular books."""
    return A.yearly_top_rated_books(_reviews(spark, data_dir), k=k, pool=pool, years=years,
                                    base_url=base_url)


def yearly_controversial_books(spark: SparkSession, data_dir: str, k: int = 5, years: Years = ALL_YEARS,
                               base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per year, the five most polarised books."""
    return A.yearly_controversial_books(_reviews(spark, data_dir), k=k, years=years, base_url=base_url)


def yearly_popular_books(spark: SparkSession, data_dir: str, pool: int = 100, years: Years = ALL_YEARS) -> DataFrame:
    """Per year, books in both of that year's top-100 lists."""
    return A.yearly_popular_books(_reviews(spark, data_dir), pool=pool, years=years)


def yearly_reviewer_counts(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Reviews per reviewer and year."""
    return A.yearly_reviewer_counts(_reviews(spark, data_dir), years=years)


def yearly_book_star_buckets(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Star buckets per book and year."""
    return A.yearly_book_star_buckets(_reviews(spark, data_dir), years=years)


def yearly_verified_share(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Share of verified-purchase reviews per year."""
    return A.yearly_verified_share(_reviews(spark, data_dir), years=years)


def yearly_rating_subtotals(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Reviews and mean rating by year, format and verified flag, with all subtotals."""
    return breakdowns.yearly_rating_subtotals(_reviews(spark, data_dir), years)


def yearly_rating_histogram(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Reviews per rating value and year."""
    return A.yearly_rating_histogram(_reviews(spark, data_dir), years=years)


# ---------------------------------------------------------------- row selections

def reviews_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working set: all columns but style, reviewText, summary and verified."""
    return slim_reviews(_reviews(spark, data_dir))


def reviews_with_rating(spark: SparkSession, data_dir: str, stars: float = 5.0) -> DataFrame:
    """Working-set rows rated exactly five stars."""
    return with_rating(slim_reviews(_reviews(spark, data_dir)), stars)


def reviews_other_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-set rows rated neither one nor five stars (NULL excluded)."""
    return without_ratings(slim_reviews(_reviews(spark, data_dir)), (1.0, 5.0))


def reviews_in_year(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Working-set rows tagged with every year 1996-2018 their date text contains."""
    return with_year(slim_reviews(_reviews(spark, data_dir)), years)


def reviews_by_reviewer(spark: SparkSession, data_dir: str, reviewer_id: str | None = None) -> DataFrame:
    """Working-set rows of one reviewer: the given one, or the most active non-NULL reviewer."""
    reviews = _reviews(spark, data_dir)
    if reviewer_id is not None:
        return by_reviewer(slim_reviews(reviews), reviewer_id)
    first = (A.top_reviewers(reviews.where(F.col("reviewerID").isNotNull()), k=1)
             .select(F.col("reviewerId").alias("reviewerID")))
    slim = slim_reviews(reviews)
    return slim.join(F.broadcast(first), "reviewerID", "left_semi").select(*slim.columns)  # one row is broadcast


# ---------------------------------------------------------------- audits

def review_year_audit(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Date texts in no year of 1996-2018 or in several."""
    return audits.review_year_audit(_reviews(spark, data_dir), years=years)


def duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that occur more than once."""
    return audits.duplicate_review_rows(_reviews(spark, data_dir))


def reviewer_book_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer-book pairs reviewed more than once, with their ratings in date order."""
    return audits.reviewer_book_repeats(_reviews(spark, data_dir))


def reviewer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers seen under several display names."""
    return audits.reviewer_name_variants(_reviews(spark, data_dir))


def rating_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that are missing or not a whole star from one to five."""
    return audits.rating_value_audit(_reviews(spark, data_dir))


# ---------------------------------------------------------------- moderation

def reviews_after_takedowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus without withdrawn reviews."""
    return moderation.reviews_after_takedowns(_reviews(spark, data_dir),
                                              read_review_takedowns(spark, data_dir))


def takedown_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takedowns and withdrawn reviews per moderation reason."""
    return moderation.takedown_counts_by_reason(_reviews(spark, data_dir),
                                                read_review_takedowns(spark, data_dir))


# ---------------------------------------------------------------- the feed

def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed lines per arrival month and lag between review date and arrival."""
    return feed.feed_arrival_lag(read_review_lines(spark, data_dir))


def reviews_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines read permissively, malformed lines kept as corrupt records."""
    return scan_review_json(read_review_lines(spark, data_dir))


def json_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the JSON feed with their types and how many lines have them."""
    return feed_json.json_field_audit(read_review_lines(spark, data_dir))


def json_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report over a corpus of JSON lines, malformed ones included."""
    return report.full_report(report.json_reviews(read_review_lines(spark, data_dir)))


def reviews_json_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ingest the feed: typed valid reviews and a quarantine, written in one pass."""
    out = path or fresh_output_dir(spark, "feed_ingest")
    exports.ingest_feed(read_review_lines(spark, data_dir), out)
    return exports.read_ingested_reviews(spark, out)


def feed_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest's quarantine: invalid feed lines with the reason."""
    return feed.feed_rejections(read_review_lines(spark, data_dir))


def reviews_merge_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Upsert the feed into the corpus, delete takedowns, publish a new table version.

    The feed is parsed once, into a table of its latest reviews.
    """
    work = fresh_output_dir(spark, "latest_feed_reviews")
    latest = feed.latest_feed_reviews(valid_feed_reviews(read_review_lines(spark, data_dir)))
    latest.write.parquet(work)
    merged = feed.merge_reviews(_reviews(spark, data_dir), spark.read.schema(latest.schema).parquet(work),
                                read_review_takedowns(spark, data_dir))
    return exports.publish_merged_reviews(spark, merged, path or fresh_output_dir(spark, "merged_reviews"))


# ---------------------------------------------------------------- exports

def top_reviewers_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the ten most active reviewers as JSON Lines and read them back."""
    out = path or fresh_output_dir(spark, "top_reviewers")
    return exports.export_top_reviewers(spark, A.top_reviewers(_reviews(spark, data_dir), k=10), out)


def book_summary_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write one summary row per book as a table, replacing the previous one."""
    out = path or fresh_output_dir(spark, "book_summary")
    return exports.export_book_summary(spark, A.book_summaries(_reviews(spark, data_dir)), out)


def yearly_book_summary(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write one summary row per year and book as a table partitioned by year."""
    out = path or fresh_output_dir(spark, "yearly_book_summary")
    return exports.export_yearly_book_summary(
        spark, A.yearly_book_summaries(_reviews(spark, data_dir)), out)


# ---------------------------------------------------------------- approximate

def approx_yearly_distinct_reviewers(spark: SparkSession, data_dir: str, years: Years = ALL_YEARS) -> DataFrame:
    """Estimated distinct reviewers per year (within 4%)."""
    return A.approx_yearly_distinct_reviewers(_reviews(spark, data_dir), years=years)


def approx_review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the reviews of each book are: median and 90 %, from sketches that can be merged."""
    return breakdowns.review_lengths(breakdowns.length_sketches(_reviews(spark, data_dir)))


def approx_top_reviewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate top ten reviewers, each estimate within 0.1% of the row count."""
    return approx_top_counts(_reviews(spark, data_dir), "reviewerID", k=k, out_key="reviewerId")


def approx_most_reviewed_books(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate top ten books, each estimate within 0.1% of the row count."""
    return approx_top_counts(_reviews(spark, data_dir), "asin", k=k)


JOBS = {
    name: obj for name, obj in sorted(globals().items())
    if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", None) == __name__
}

__all__ = sorted(JOBS)
