"""Break the reviews down: ratings with subtotals, and how long the reviews of a book are."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starboard.functions.columns import FIRST_YEAR, LAST_YEAR
from starboard.operators.aggregates import COPIES, condensed
from starboard.operators.filters import with_year


def yearly_rating_subtotals(reviews: DataFrame, years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR)) -> DataFrame:
    """Reviews and mean rating by year, format and verified flag, with all subtotals.

    ``by`` names the columns that a row is broken down by, such as ``year,format``;
    the others are NULL there.  So a subtotal differs from a row of reviews whose
    format or flag is unknown.  Reviews count under every year of their date text
    and not at all without one.  mean_rating is NULL if no review is rated.

    The reviews are condensed first, so the subtotals are taken over a few rows.
    """
    parts = ["year", "format", "verified"]
    few = condensed(reviews, "reviewTime", F.trim("style.format").alias("format"), "verified", "overall")
    counts = with_year(few, years).groupBy("year", "format", "verified", "overall").agg(F.sum(COPIES).alias("n"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in parts])
    rated = F.sum(F.when(F.col("overall").isNotNull(), F.col("n")))
    return counts.cube(*parts).agg(named.alias("by"), F.sum("n").alias("reviews"),
                                   F.try_divide(F.sum(F.col("overall") * F.col("n")), rated).alias("mean_rating"))


def length_sketches(reviews: DataFrame, accuracy: int = 200) -> DataFrame:
    """``asin, year, sketch``: the lengths of each book's reviews per year of writing, for ``review_lengths``.

    A sketch has a few kilobytes however many reviews it stands for.  Sketches of new
    reviews are simply appended to a table of older ones.
    """
    texts = reviews.where(F.col("asin").isNotNull() & F.col("reviewText").isNotNull())
    year = F.year(F.date_from_unix_date(F.floor(F.col("unixReviewTime") / F.lit(86_400)).cast("int")))
    return texts.groupBy("asin", year.alias("year")).agg(
        F.kll_sketch_agg_double(F.length("reviewText").cast("double"), F.lit(accuracy)).alias("sketch"))


def review_lengths(sketches: DataFrame) -> DataFrame:
    """``asin, reviews, median_length, long_length``: from all sketches of a book.

    Half of the book's review texts are up to ``median_length`` characters long and
    90 % up to ``long_length``; the shares are off by at most 3 percentage points
    (with the default accuracy, in 99 of 100 cases by half of that).
    """
    merged = sketches.groupBy("asin").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q)).cast("int")
    return merged.select("asin", F.kll_sketch_get_n_double("sketch").alias("reviews"),
                         quantile(0.5).alias("median_length"), quantile(0.9).alias("long_length"))
