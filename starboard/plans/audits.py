"""Data-quality audits of the review table.

Each is one aggregate over the whole table, repeats included, reporting the
values that the analyses treat specially: date texts in no year or several,
exact duplicate rows, reviewers with several display names and ratings that
are not whole stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starboard.functions.columns import FIRST_YEAR, LAST_YEAR, year_match_count


def review_year_audit(reviews: DataFrame, years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR)) -> DataFrame:
    """Date texts that fall in no year of the range or in several.

    One row per distinct reviewTime (NULL is one value): years_matched and
    reviews, the number of rows carrying it.  The year test runs once per
    distinct text, after the aggregate.
    """
    first, last = years
    per_text = reviews.groupBy("reviewTime").agg(F.count(F.lit(1)).alias("reviews"))
    matched = per_text.withColumn("years_matched", year_match_count("reviewTime", first, last))
    return matched.where(F.col("years_matched") != 1).select("reviewTime", "years_matched", "reviews")


def duplicate_review_rows(reviews: DataFrame) -> DataFrame:
    """Rows occurring more than once, with copies, their number of occurrences.

    Rows are equal when every column is equal, NULL equal to NULL and nested
    fields compared one by one.  The rows are grouped once, by the returned
    columns and a 256-bit digest of all others, so review texts are never shuffled.
    """
    shown = ["reviewerID", "asin", "reviewTime", "overall", "summary"]
    others = F.struct(*[c for c in reviews.columns if c not in shown])
    digest = F.sha2(F.to_json(others, {"ignoreNullFields": "false"}), 256)
    return (reviews.select(*shown, digest.alias("_digest")).groupBy(*shown, "_digest")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select(*shown, "copies"))


def reviewer_book_repeats(reviews: DataFrame) -> DataFrame:
    """Reviewer-book pairs with two or more rows: their number and ratings in date order.

    Unrated reviews appear as NULL; undated ones come last, and within a date
    lower ratings come first.  Rows without a reviewer or book belong to no pair.
    """
    review = F.struct(F.col("unixReviewTime").isNull(), "unixReviewTime", F.col("overall").isNull(), "overall")
    pairs = (reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
             .groupBy(F.col("reviewerID").alias("reviewerId"), "asin")
             .agg(F.count(F.lit(1)).alias("review_count"), F.array_sort(F.collect_list(review)).alias("reviews")))
    return (pairs.where(F.col("review_count") > 1)
            .select("reviewerId", "asin", "review_count", F.col("reviews.overall").alias("ratings")))


def reviewer_name_variants(reviews: DataFrame) -> DataFrame:
    """Reviewers with two or more distinct non-NULL display names.

    Distinct (reviewer, name) pairs are formed first, so the per-reviewer set
    holds each name once however many reviews carry it.
    """
    pairs = (reviews.select("reviewerID", "reviewerName")
             .where(F.col("reviewerID").isNotNull() & F.col("reviewerName").isNotNull())
             .distinct())
    named = pairs.groupBy(F.col("reviewerID").alias("reviewerId")).agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("reviewerName")).alias("names"))
    return named.where(F.col("name_count") >= 2)


def rating_value_audit(reviews: DataFrame) -> DataFrame:
    """Rows per rating value that is NULL or not one of 1.0 to 5.0 in whole steps."""
    odd = reviews.select("overall").where(
        F.col("overall").isNull() | ~F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    return odd.groupBy("overall").agg(F.count(F.lit(1)).alias("reviews"))
