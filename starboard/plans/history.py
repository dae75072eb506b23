"""How a book's reviews develop: bursts, the rating shown at the time, and changes of opinion.

A book's rows are first added up per date, so even a bestseller is a short
series.  Dates are UTC dates of ``unixReviewTime``; rows without a book or a
date take no part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from starboard.config import ship_package

_DAY = 86_400


def _day(time: str = "unixReviewTime") -> Column:
    """Days since 1970 in UTC."""
    return F.floor(F.col(time) / F.lit(_DAY)).cast("int")


def review_bursts(reviews: DataFrame, max_days: int = 30, min_reviews: int = 5) -> DataFrame:
    """Per book, the period of up to ``max_days`` dates in which its reviews pile up most.

    A period is scored by how unlikely its number of reviews is (a likelihood
    ratio), given the book's total and how many reviews the whole store got in
    that period.  It needs more reviews than expected and at least
    ``min_reviews``; ties go to the shorter, then the earlier period.  Columns: asin,
    first_date, last_date, reviews, expected, score, mean_rating (NULL if unrated).

    The best period starts and ends on dates with reviews of the book, so only
    those are tried: at most ``max_days`` for each date.
    """
    dated = reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
    count = F.count(F.lit(1))
    daily = dated.groupBy("asin", _day().alias("day")).agg(
        count.alias("n"), F.count("overall").alias("rated"), F.coalesce(F.sum("overall"), F.lit(0.0)).alias("stars"))
    # one row per date in one window
    all_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    store = dated.groupBy(_day().alias("day")).agg(count.alias("day_total"))
    store = store.withColumns({"store": F.sum("day_total").over(all_days), "all_reviews": F.sum("day_total").over(
        all_days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})

    book = Window.partitionBy("asin")
    so_far = book.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = book.orderBy("day").rangeBetween(Window.currentRow, max_days - 1)
    totals = daily.join(store, "day").select(
        "asin", "day", "n", "rated", "stars", "day_total", "all_reviews",
        F.struct(F.col("day").alias("last"), *[F.sum(c).over(so_far).alias(c) for c in ("n", "rated", "stars")],
                 "store").alias("upto"),
        F.sum("n").over(book).alias("book_total"))
    periods = totals.withColumn("ends", F.collect_list("upto").over(ahead)).withColumn("end", F.explode("ends"))

    c = F.col("end.n") - F.col("upto.n") + F.col("n")
    in_store = F.col("end.store") - F.col("upto.store") + F.col("day_total")
    rated = F.col("end.rated") - F.col("upto.rated") + F.col("rated")
    stars = F.col("end.stars") - F.col("upto.stars") + F.col("stars")
    found = (periods.where(c >= min_reviews)
             .select("asin", F.col("day").alias("first"), "end.last", c.alias("reviews"), F.col("book_total"),
                     (F.col("book_total") * in_store / F.col("all_reviews")).alias("expected"),
                     F.try_divide(stars, rated).alias("mean_rating"))
             .where(F.col("reviews") > F.col("expected")))
    others, others_expected = F.col("book_total") - F.col("reviews"), F.col("book_total") - F.col("expected")
    score = (F.col("reviews") * F.log(F.col("reviews") / F.col("expected"))
             + F.when(others > 0, others * F.log(others / others_expected)).otherwise(0.0))
    best = found.groupBy("asin").agg(F.max(F.struct(
        score.alias("score"), (F.col("first") - F.col("last")).alias("brevity"), (-F.col("first")).alias("earliness"),
        "first", "last", "reviews", "expected", "mean_rating")).alias("best"))
    return best.select("asin", F.date_from_unix_date("best.first").alias("first_date"),
                       F.date_from_unix_date("best.last").alias("last_date"),
                       "best.reviews", "best.expected", "best.score", "best.mean_rating")


def reviews_with_shown_rating(reviews: DataFrame, span_days: int = 30) -> DataFrame:
    """Every review with the number and mean of the ratings its book had when it was written.

    Adds earlier_ratings and shown_rating to reviewerID, asin, overall and
    unixReviewTime.  Earlier ratings are those of the same book with a smaller
    ``unixReviewTime``; without any the columns are 0 and NULL, without a book or
    a time both are NULL.

    Running totals are taken within spans of ``span_days`` and then over the
    spans, so a bestseller's ratings are added up by many tasks.
    """
    columns = ["reviewerID", "asin", "overall", "unixReviewTime"]
    rows = reviews.select(*columns)
    placed = F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull()
    span = F.floor(F.col("unixReviewTime") / F.lit(span_days * _DAY))
    times = (rows.where(placed).groupBy("asin", span.alias("span"), "unixReviewTime")
             .agg(F.count("overall").alias("n"), F.coalesce(F.sum("overall"), F.lit(0.0)).alias("stars")))
    totals = times.groupBy("asin", "span").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))

    def before(window: Window, column: str) -> Column:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0)).alias(f"{column}_before")

    in_book, in_span = Window.partitionBy("asin").orderBy("span"), Window.partitionBy("asin", "span").orderBy("unixReviewTime")
    spans = totals.select("asin", "span", before(in_book, "n").alias("n_spans"), before(in_book, "stars").alias("stars_spans"))
    shown = (times.select("asin", "span", "unixReviewTime", before(in_span, "n"), before(in_span, "stars"))
             .join(spans, ["asin", "span"])
             .select("asin", "unixReviewTime", (F.col("n_before") + F.col("n_spans")).alias("earlier_ratings"),
                     (F.col("stars_before") + F.col("stars_spans")).alias("earlier_stars")))
    seen = (rows.where(placed).join(shown, ["asin", "unixReviewTime"])
            .select(*columns, "earlier_ratings", F.try_divide("earlier_stars", "earlier_ratings").alias("shown_rating")))
    return seen.unionByName(rows.where(~placed), allowMissingColumns=True)


def cheapest_split(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float,
                   same: float = 1e-6) -> list[tuple[int, int]]:
    """Split a series of dates into periods ``(first, last)`` with the least squared error plus penalties.

    ``n``, ``total`` and ``squares`` are the number, sum and sum of squares of each
    date's values.  Of equally cheap splits (closer than ``same``), the one with
    fewer periods wins, then the one with the longer first period, and so on.
    """
    size = len(n)
    n, total, squares = (np.r_[0, np.cumsum(x)] for x in (n, total, squares))
    cost, periods, ends = np.zeros(size + 1), np.zeros(size + 1, np.int64), np.zeros(size, np.int64)
    for first in range(size - 1, -1, -1):
        end = np.arange(first + 1, size + 1)
        error = squares[end] - squares[first] - (total[end] - total[first]) ** 2 / (n[end] - n[first])
        whole = error + penalty + cost[end]
        cheap = np.flatnonzero(whole < whole.min() + same)
        fewest = periods[end[cheap]]
        best = end[cheap[np.flatnonzero(fewest == fewest.min())[-1]]]
        cost[first], periods[first], ends[first] = whole[best - first - 1], periods[best] + 1, best
    found, first = [], 0
    while first < size:
        found.append((first, int(ends[first]) - 1))
        first = int(ends[first])
    return found


def book_rating_shifts(reviews: DataFrame, penalty: float = 15.0) -> DataFrame:
    """Split each book's ratings into periods whose means differ: when readers changed their minds.

    The split minimises the squared differences from the period means plus
    ``penalty`` per period.  Columns: asin, period (from 1), first_date, last_date,
    reviews, mean_rating; a book without a shift has one row.

    A split cannot save more than a book's whole squared error.  Only books
    where that exceeds the penalty are searched, one series of dates at a time;
    the others are plain aggregates.
    """
    ship_package(reviews.sparkSession)
    rated = reviews.select("asin", "overall", "unixReviewTime").dropna()
    daily = rated.groupBy("asin", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("total"), F.sum(F.col("overall") ** 2).alias("squares"))
    book = Window.partitionBy("asin")
    error = F.sum("squares").over(book) - F.sum("total").over(book) ** 2 / F.sum("n").over(book)
    series = daily.withColumn("may_shift", error > penalty)

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        split = cheapest_split(*(days[c].to_numpy(float) for c in ("n", "total", "squares")), penalty)
        days["period"] = np.repeat(np.arange(1, len(split) + 1), [last - first + 1 for first, last in split])
        return days[["asin", "period", "day", "n", "total"]]

    split = series.where("may_shift").groupBy("asin").applyInPandas(
        periods, "asin string, period int, day int, n long, total double")
    steady = series.where("not may_shift").select("asin", F.lit(1).alias("period"), "day", "n", "total")
    return split.unionByName(steady).groupBy("asin", "period").agg(
        F.date_from_unix_date(F.min("day")).alias("first_date"), F.date_from_unix_date(F.max("day")).alias("last_date"),
        F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
