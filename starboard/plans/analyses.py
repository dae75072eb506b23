"""The review analyses, all-time and per year.

Each ranking is written once.  ``by=()`` gives the all-time form; the yearly
form first tags every review with each year its date text contains
(``with_year``) and ranks within ``by=("year",)``, answering every year in one
plan and one pass over the data instead of one job per year.

Per-year results carry ``year`` and ``rank`` columns; empty years give no rows
and sparse years fewer than k.  Ties break by key ascending, NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from starboard.functions.columns import (
    DEFAULT_BASE_URL, FIRST_YEAR, LAST_YEAR, product_url,
)
from starboard.operators.aggregates import (
    book_summary, n_reviews, rating_totals, review_counts, star_buckets, with_copies,
)
from starboard.operators.filters import with_rating, with_year
from starboard.operators.ranking import top_k

Years = tuple[int, int]
ALL_YEARS: Years = (FIRST_YEAR, LAST_YEAR)


def _scope(reviews: DataFrame, yearly: bool, years: Years, cols: Sequence[str]) -> tuple[DataFrame, tuple[str, ...]]:
    """Project the needed columns and, for the yearly form, tag rows with their years."""
    if not yearly:
        return with_copies(reviews, *cols), ()
    return with_year(with_copies(reviews, "reviewTime", *cols), years).drop("reviewTime"), ("year",)


def _with_url(df: DataFrame, base_url: str) -> DataFrame:
    return df.withColumn("url", product_url("asin", base_url))


# ---------------------------------------------------------------- volumes

def total_reviews(reviews: DataFrame) -> DataFrame:
    """One row: review_count, every row counted, repeats and NULLs included."""
    return reviews.agg(n_reviews(reviews).alias("review_count"))


def _counts_per_text(reviews: DataFrame, keys: Sequence[str], years: Years) -> DataFrame:
    """Rows per year and ``keys``, tagging each distinct date text once.

    Rows are first counted per (reviewTime, keys); Spark combines that
    map-side, so only one row per distinct date text and key value per
    partition is shuffled.  The years are then read from those few rows and
    their counts summed per year: the same result as tagging every row.
    """
    per_text = reviews.groupBy("reviewTime", *keys).agg(n_reviews(reviews).alias("_n"))
    return with_year(per_text, years).drop("reviewTime")


def yearly_review_counts(reviews: DataFrame, years: Years = ALL_YEARS) -> DataFrame:
    """Reviews per year: one row per year of the range, 0 for an empty year.

    The counts need not sum to the total: a date text may hold several years
    or none.  The counted years (at most one row per year) are left-joined
    from the year range, a join of two tiny inputs.
    """
    spark: SparkSession = reviews.sparkSession
    first, last = years
    counted = (_counts_per_text(with_copies(reviews, "reviewTime"), [], years)
               .groupBy("year").agg(F.sum("_n").alias("review_count")))
    all_years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return (all_years.join(F.broadcast(counted), "year", "left")
            .select("year", F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count")))


# ---------------------------------------------------------------- reviewers

def reviewer_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per reviewer, NULL one group: reviewerId, users_review_number."""
    return review_counts(reviews.select(F.col("reviewerID").alias("reviewerId")),
                         ["reviewerId"], "users_review_number")


def yearly_reviewer_counts(reviews: DataFrame, years: Years = ALL_YEARS) -> DataFrame:
    """Reviews per reviewer and year, in full: year, reviewerId, users_review_number."""
    tagged = with_year(reviews.select("reviewTime", F.col("reviewerID").alias("reviewerId")), years)
    return review_counts(tagged, ["year", "reviewerId"], "users_review_number")


def _reviewer_leaderboard(reviews: DataFrame, k: int | None, yearly: bool, years: Years) -> DataFrame:
    scoped, by = _scope(reviews, yearly, years, ["reviewerID"])
    counts = review_counts(with_copies(scoped, *by, F.col("reviewerID").alias("reviewerId")),
                           [*by, "reviewerId"], "users_review_number")
    return top_k(counts, "users_review_number", "reviewerId", k, by=by)


def _with_smallest_names(reviews: DataFrame, board: DataFrame, k: int) -> DataFrame:
    """Add each ranked reviewer's smallest non-NULL display name to ``board``.

    A minimum over strings would need a sort-based aggregate of every row.
    Instead only the rows of the at most ``k`` ranked reviewers are kept (a
    broadcast semi join, bounded by k), reduced to distinct (reviewer, name)
    pairs by a hash aggregate, and the minimum is taken over those few pairs.
    The NULL reviewer group gets no name.
    """
    ranked_ids = board.select(F.col("reviewerId").alias("reviewerID")).where(F.col("reviewerID").isNotNull())
    names = (reviews.select("reviewerID", "reviewerName")
             .where(F.col("reviewerName").isNotNull())
             .join(F.broadcast(ranked_ids), "reviewerID", "left_semi")
             .distinct()
             .groupBy(F.col("reviewerID").alias("reviewerId"))
             .agg(F.min("reviewerName").alias("reviewerName")))
    named = board.join(F.broadcast(names), "reviewerId", "left")
    return top_k(named, "users_review_number", "reviewerId", k).select(
        "reviewerId", "users_review_number", "reviewerName")


def top_reviewers(reviews: DataFrame, k: int | None = 10) -> DataFrame:
    """The k reviewers with the most reviews: reviewerId, users_review_number."""
    return _reviewer_leaderboard(reviews, k, False, ALL_YEARS)


def yearly_top_reviewers(reviews: DataFrame, k: int | None = 5, years: Years = ALL_YEARS) -> DataFrame:
    """Top k reviewers of each year: year, rank, reviewerId, users_review_number."""
    return _reviewer_leaderboard(reviews, k, True, years)


def top_reviewers_with_names(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Top reviewers with their smallest non-NULL display name (NULL for the NULL group)."""
    return _with_smallest_names(reviews, top_reviewers(reviews, k), k)


def top_reviewer_name(reviews: DataFrame, readers: DataFrame | None = None) -> DataFrame:
    """The most active reviewer and their smallest non-NULL display name.

    No row when the first-ranked reviewer is the NULL group or the table is
    empty.  ``readers`` may hold the same reviews condensed.
    """
    first = _with_smallest_names(reviews, top_reviewers(reviews if readers is None else readers, 1), 1)
    return first.where(F.col("reviewerId").isNotNull()).select("reviewerId", "reviewerName")


# ---------------------------------------------------------------- books

def book_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per book, NULL one group: asin, products_review_count."""
    return review_counts(reviews.select("asin"), ["asin"], "products_review_count")


def _book_count_leaderboard(reviews: DataFrame, k: int | None, yearly: bool, years: Years,
                            stars: float | None, metric: str, base_url: str) -> DataFrame:
    cols = ["asin"] if stars is None else ["asin", "overall"]
    scoped, by = _scope(reviews, yearly, years, cols)
    if stars is not None:
        scoped = with_rating(scoped, stars)
    counts = review_counts(with_copies(scoped, *by, "asin"), [*by, "asin"], metric)
    return _with_url(top_k(counts, metric, "asin", k, by=by), base_url)


def most_reviewed_books(reviews: DataFrame, k: int | None = 10, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The k books with the most reviews: asin, products_review_count, url."""
    return _book_count_leaderboard(reviews, k, False, ALL_YEARS, None, "products_review_count", base_url)


def most_five_star_books(reviews: DataFrame, k: int | None = 10, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The k books with the most ratings of exactly 5: asin, number_of_five_stars, url."""
    return _book_count_leaderboard(reviews, k, False, ALL_YEARS, 5.0, "number_of_five_stars", base_url)


def most_one_star_books(reviews: DataFrame, k: int | None = 10, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The k books with the most ratings of exactly 1: asin, number_of_one_stars, url."""
    return _book_count_leaderboard(reviews, k, False, ALL_YEARS, 1.0, "number_of_one_stars", base_url)


def yearly_most_reviewed_books(reviews: DataFrame, k: int | None = 5, years: Years = ALL_YEARS,
                               base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Top k books of each year by review count."""
    return _book_count_leaderboard(reviews, k, True, years, None, "products_review_count", base_url)


def yearly_most_five_star_books(reviews: DataFrame, k: int | None = 5, years: Years = ALL_YEARS,
                                base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Top k books of each year by count of exactly five-star ratings."""
    return _book_count_leaderboard(reviews, k, True, years, 5.0, "number_of_five_stars", base_url)


def yearly_most_one_star_books(reviews: DataFrame, k: int | None = 5, years: Years = ALL_YEARS,
                               base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Top k books of each year by count of exactly one-star ratings."""
    return _book_count_leaderboard(reviews, k, True, years, 1.0, "number_of_one_stars", base_url)


def book_rating_totals(reviews: DataFrame) -> DataFrame:
    """Per book (NULL one group): asin, total_points, review_numbers."""
    return rating_totals(reviews.select("asin", "overall"), ["asin"])


def book_star_buckets(reviews: DataFrame) -> DataFrame:
    """Per book (NULL one group): asin, five_stars, one_stars, other_points."""
    return star_buckets(reviews.select("asin", "overall"), ["asin"])


def yearly_book_star_buckets(reviews: DataFrame, years: Years = ALL_YEARS) -> DataFrame:
    """Per year and book (NULL one group), in full: the three star buckets."""
    scoped, by = _scope(reviews, True, years, ["asin", "overall"])
    return star_buckets(scoped, [*by, "asin"])


def book_urls(reviews: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Product-page link for every distinct non-NULL asin."""
    books = reviews.select("asin").where(F.col("asin").isNotNull()).distinct()
    return _with_url(books, base_url)


# ---------------------------------------------------------------- popular and top rated

def _popular(reviews: DataFrame, pool: int, yearly: bool, years: Years) -> DataFrame:
    """Books in both the top ``pool`` by total_points and by review_numbers.

    Each list is a top-k of at most ``pool`` rows per year (TakeOrderedAndProject,
    or a window group limit applied before the shuffle), and the two small
    lists are joined on the keys.  Both figures are taken from either side, so
    both lists need the whole aggregate and Spark computes it once, reusing its
    shuffle instead of scanning twice.
    The NULL asin can hold a place in either list but is never returned.
    """
    scoped, by = _scope(reviews, yearly, years, ["asin", "overall"])
    totals = rating_totals(scoped, [*by, "asin"])
    by_points = top_k(totals, "total_points", "asin", pool, by=by, rank_col=None).alias("p")
    by_count = top_k(totals, "review_numbers", "asin", pool, by=by, rank_col=None).alias("c")
    keys = [*by, "asin"]
    either = [F.coalesce(f"p.{c}", f"c.{c}").alias(c) for c in ("total_points", "review_numbers")]
    return by_points.where(F.col("asin").isNotNull()).join(by_count, keys).select(*keys, *either)


def popular_books(reviews: DataFrame, pool: int = 100) -> DataFrame:
    """Books in both the top ``pool`` by total stars and by review count."""
    return _popular(reviews, pool, False, ALL_YEARS)


def popular_books_also_reviewed(reviews: DataFrame, k: int = 5, pool: int = 100) -> DataFrame:
    """For each popular book, the k other books that most of its reviewers also reviewed.

    Columns: asin, rank, also_asin, shared_reviewers.  Each reviewer brings along
    their popular books (at most ``pool``), so a reviewer of very many books costs
    one row per book and popular book, never one per pair of books.
    """
    pairs = reviews.select("reviewerID", "asin").dropna().distinct()
    popular = popular_books(reviews, pool).select("asin")
    brought = (pairs.join(F.broadcast(popular), "asin").groupBy("reviewerID")  # at most pool rows
               .agg(F.collect_list("asin").alias("popular")))
    shared = (pairs.withColumnRenamed("asin", "also_asin").join(brought, "reviewerID")
              .select(F.explode("popular").alias("asin"), "also_asin").where("asin != also_asin")
              .groupBy("asin", "also_asin").agg(F.count(F.lit(1)).alias("shared_reviewers")))
    return top_k(shared, "shared_reviewers", "also_asin", k, by=["asin"])


def yearly_popular_books(reviews: DataFrame, pool: int = 100, years: Years = ALL_YEARS) -> DataFrame:
    """Per year, the books in both that year's top ``pool`` lists."""
    return _popular(reviews, pool, True, years)


def _top_rated(reviews: DataFrame, k: int | None, pool: int, yearly: bool, years: Years,
               base_url: str) -> DataFrame:
    popular = _popular(reviews, pool, yearly, years)
    rated = popular.withColumn("ratings", F.col("total_points") / F.col("review_numbers"))
    by = ("year",) if yearly else ()
    return _with_url(top_k(rated, "ratings", "asin", k, by=by), base_url)


def top_rated_books(reviews: DataFrame, k: int | None = 10, pool: int = 100,
                    base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Highest mean rating among popular books (not the plain highest mean).

    ratings = total_points / review_numbers with unrated rows in the count.
    """
    return _top_rated(reviews, k, pool, False, ALL_YEARS, base_url)


def yearly_top_rated_books(reviews: DataFrame, k: int | None = 5, pool: int = 100,
                           years: Years = ALL_YEARS, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per year, the highest mean rating among that year's popular books."""
    return _top_rated(reviews, k, pool, True, years, base_url)


# ---------------------------------------------------------------- controversial

def _controversial(reviews: DataFrame, k: int | None, yearly: bool, years: Years,
                   base_url: str) -> DataFrame:
    """Polarised books from one aggregate of three filtered counts.

    A book qualifies with at least one other rating and strictly more five-
    and one-star ratings than other ratings; ratio = (five + one) / other.
    """
    scoped, by = _scope(reviews.where(F.col("asin").isNotNull()), yearly, years, ["asin", "overall"])
    buckets = star_buckets(scoped, [*by, "asin"])
    polar = buckets.where((F.col("other_points") >= 1)
                          & (F.col("five_stars") > F.col("other_points"))
                          & (F.col("one_stars") > F.col("other_points")))
    rated = polar.withColumn(
        "ratio", (F.col("five_stars") + F.col("one_stars")).cast("double") / F.col("other_points"))
    return _with_url(top_k(rated, "ratio", "asin", k, by=by), base_url)


def controversial_books(reviews: DataFrame, k: int | None = 10, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The k most polarised books: asin, five_stars, one_stars, other_points, ratio, url."""
    return _controversial(reviews, k, False, ALL_YEARS, base_url)


def yearly_controversial_books(reviews: DataFrame, k: int | None = 5, years: Years = ALL_YEARS,
                               base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per year, the k most polarised books."""
    return _controversial(reviews, k, True, years, base_url)


# ---------------------------------------------------------------- summaries

def book_summaries(reviews: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per non-NULL asin: review_count, star buckets, total_points, ratings, url."""
    books = reviews.select("asin", "overall").where(F.col("asin").isNotNull())
    return _with_url(book_summary(books, ["asin"]), base_url)


def yearly_book_summaries(reviews: DataFrame, years: Years = ALL_YEARS,
                          base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per year and non-NULL asin with the summary columns."""
    scoped, by = _scope(reviews.where(F.col("asin").isNotNull()), True, years, ["asin", "overall"])
    return _with_url(book_summary(scoped, [*by, "asin"]), base_url)


def yearly_rating_histogram(reviews: DataFrame, years: Years = ALL_YEARS) -> DataFrame:
    """Reviews per year and exact rating value (NULL is one value)."""
    tagged = _counts_per_text(reviews.select("reviewTime", "overall"), ["overall"], years)
    return tagged.groupBy("year", "overall").agg(F.sum("_n").cast("bigint").alias("reviews"))


def yearly_verified_share(reviews: DataFrame, years: Years = ALL_YEARS) -> DataFrame:
    """Per year: reviews, verified_reviews, unknown_verified and verified_share.

    verified_share = verified_reviews / reviews whose flag is known; NULL when
    no review of the year has a known flag.
    """
    tagged = _counts_per_text(reviews.select("reviewTime", "verified"), ["verified"], years)
    counts = tagged.groupBy("year").agg(
        F.sum("_n").cast("bigint").alias("reviews"),
        F.sum(F.when(F.col("verified"), F.col("_n")).otherwise(0)).cast("bigint").alias("verified_reviews"),
        F.sum(F.when(F.col("verified").isNull(), F.col("_n")).otherwise(0)).cast("bigint")
        .alias("unknown_verified"))
    known = F.col("reviews") - F.col("unknown_verified")
    return counts.withColumn("verified_share",
                             F.when(known > 0, F.col("verified_reviews") / known))


def approx_yearly_distinct_reviewers(reviews: DataFrame, years: Years = ALL_YEARS,
                                     lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL reviewers per year, from HyperLogLog sketches.

    With ``lg_config_k=14`` (2^14 buckets) the relative standard error is
    about 0.8%, so a 4% error is five standard errors away.  Sketches are
    built map-side, merged per year and never grow with the data; repeats
    never change a sketch.  Sketches skip empty strings, hence the prefix.
    """
    scoped, by = _scope(reviews.where(F.col("reviewerID").isNotNull()), True, years, ["reviewerID"])
    return scoped.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("id:"), "reviewerID"), lg_config_k))
        .cast("double").alias("distinct_reviewers"))
