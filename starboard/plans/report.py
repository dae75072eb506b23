"""All leaderboards and yearly analyses of a review corpus in one run.

The corpus may be JSON Lines, as the store exports it, or a Parquet table.  It is
read once; the columns that the analyses use stay cached while they run.  All
leaderboards then start from two condensed tables, one per book and one per reviewer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starboard.config import fresh_output_dir
from starboard.functions.columns import DEFAULT_BASE_URL, DROPPED_COLUMNS, review_years
from starboard.operators.aggregates import condensed
from starboard.operators.filters import slim_reviews
from starboard.operators.ranking import ranking_order
from starboard.plans import analyses as A
from starboard.sources.feed_json import read_reviews_json, scan_review_json
from starboard.sources.working_set import cached_reviews, written


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from a Parquet table (``*.parquet``) or else from JSON Lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_reviews_json(spark, path).withColumnRenamed("reviewerId", "reviewerID")


def analyses(reviews: DataFrame, k: int = 10, yearly_k: int = 5, pool: int = 100, years: A.Years = A.ALL_YEARS,
             base_url: str = DEFAULT_BASE_URL) -> dict[str, DataFrame]:
    """The report's parts by name.

    The reviews are shuffled twice, into numbers per book, rating and year and per
    reviewer and year; all parts are computed from those.
    """
    yearly = {"k": yearly_k, "years": years}
    # a text of just its years says the same about a review as the whole date
    own_years = F.array_join(review_years("reviewTime", *years), " ").alias("reviewTime")
    books = written(condensed(reviews, "asin", "overall", own_years), "report-books")
    readers = written(condensed(reviews, "reviewerID", own_years), "report-readers")
    return {
        "total_reviews": A.total_reviews(books),
        "top_reviewers": A.top_reviewers(readers, k),
        "top_reviewer_name": A.top_reviewer_name(reviews, readers),
        "most_reviewed_books": A.most_reviewed_books(books, k, base_url),
        "most_five_star_books": A.most_five_star_books(books, k, base_url),
        "most_one_star_books": A.most_one_star_books(books, k, base_url),
        "top_rated_books": A.top_rated_books(books, k, pool, base_url),
        "controversial_books": A.controversial_books(books, k, base_url),
        "yearly_review_counts": A.yearly_review_counts(books, years),
        "yearly_top_reviewers": A.yearly_top_reviewers(readers, **yearly),
        "yearly_most_reviewed_books": A.yearly_most_reviewed_books(books, **yearly, base_url=base_url),
        "yearly_most_five_star_books": A.yearly_most_five_star_books(books, **yearly, base_url=base_url),
        "yearly_most_one_star_books": A.yearly_most_one_star_books(books, **yearly, base_url=base_url),
        "yearly_top_rated_books": A.yearly_top_rated_books(books, **yearly, pool=pool, base_url=base_url),
        "yearly_controversial_books": A.yearly_controversial_books(books, **yearly, base_url=base_url),
    }


# What each analysis ranks by or counts, and what it ranks.
_METRICS = {"total_reviews": ("review_count", None), "yearly_review_counts": ("review_count", None),
            "top_reviewers": ("users_review_number", "reviewerId"), "top_reviewer_name": (None, "reviewerId"),
            "most_reviewed_books": ("products_review_count", "asin"),
            "most_five_star_books": ("number_of_five_stars", "asin"),
            "most_one_star_books": ("number_of_one_stars", "asin"),
            "top_rated_books": ("ratings", "asin"), "controversial_books": ("ratio", "asin")}


def _long_form(name: str, part: DataFrame) -> DataFrame:
    metric, key = _METRICS.get(name) or _METRICS[name.removeprefix("yearly_")]
    # all-time parts are leaderboards of a few rows, so one window over all of them is small
    rank = (F.col("rank") if "rank" in part.columns else F.lit(1) if metric is None or key is None
            else F.row_number().over(Window.orderBy(*ranking_order(metric, key))))
    label = next((F.col(c) for c in ("url", "reviewerName") if c in part.columns), F.lit(None))
    year = F.col("year") if "year" in part.columns else F.lit(None)
    column = lambda c: F.lit(None) if c is None else F.col(c)
    return part.select(F.lit(name).alias("analysis"), year.cast("int").alias("year"), rank.cast("int").alias("rank"),
                       column(key).cast("string").alias("id"), label.cast("string").alias("label"),
                       column(metric).cast("double").alias("value"))


def full_report(reviews: DataFrame, **options) -> DataFrame:
    """Every row of every analysis: analysis, year, rank, id, label, value.

    The working set (all columns that no analysis drops) is loaded once and
    shared; the report is written to the work folder before it is released.
    """
    spark = reviews.sparkSession
    working = slim_reviews(reviews)
    path = fresh_output_dir(spark, "full_report")
    with cached_reviews(working, tuple(working.columns)) as shared:
        report = reduce(DataFrame.unionByName, (_long_form(n, p) for n, p in analyses(shared, **options).items()))
        report.write.parquet(path)
        schema = report.schema
    return spark.read.schema(schema).parquet(path)


def report_changes(before: DataFrame, after: DataFrame, **options) -> DataFrame:
    """What changes in the full report between two states of the corpus.

    One row per analysis, year and id in either report, with the old and the new
    rank, label and value; those of a report without the entry are NULL.
    """
    key, values = ["analysis", "year", "id"], ["rank", "label", "value"]
    both = (full_report(before, **options).withColumn("new", F.lit(False))
            .unionByName(full_report(after, **options).withColumn("new", F.lit(True))))
    state = lambda c, new: F.max(F.when(F.col("new") == new, F.col(c))).alias(f"{'new' if new else 'old'}_{c}")
    return both.groupBy(*key).agg(*[state(c, new) for c in values for new in (False, True)])


def json_reviews(lines: DataFrame) -> DataFrame:
    """Reviews of a JSON Lines corpus for the report: malformed lines are rows, other fields are kept."""
    reviews = scan_review_json(lines, keep_others=True).withColumnRenamed("reviewerId", "reviewerID")
    return reviews.withColumn("other_fields", F.map_filter("other_fields", lambda k, _v: ~k.isin(*DROPPED_COLUMNS)))


def write_report(spark: SparkSession, corpus: str, out: str, **options) -> list[str]:
    """Write every analysis as JSON Lines to ``out/<name>``, replacing earlier ones; returns the names."""
    with cached_reviews(read_corpus(spark, corpus)) as reviews:
        parts = analyses(reviews, **options)
        for name, part in parts.items():
            part.write.mode("overwrite").json(f"{out.rstrip('/')}/{name}")
    return list(parts)
