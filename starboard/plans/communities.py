"""Reviewers and books as a graph: its dense part, and reviewers who act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starboard.functions.columns import WORKING_COLUMNS
from starboard.operators.components import connected_components
from starboard.sources.working_set import written

PAIR = ["reviewerID", "asin"]


def reviews_k_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The largest set of reviews in which every reviewer and every book has at least ``k``.

    Working-set columns, repeated rows included; rows without a reviewer or a book
    never belong to it.  Reviewers and books with too few reviews are dropped in
    turn until all have enough.  The rounds work on counts per reviewer-book pair,
    and write what is left of them to the work folder.
    """
    slim = reviews.select(*WORKING_COLUMNS)
    pairs = written(slim.select(*PAIR).dropna().groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n")), "core-pairs")

    def enough(pairs: DataFrame, key: str) -> DataFrame:
        return pairs.join(pairs.groupBy(key).agg(F.sum("n").alias("total")).where(F.col("total") >= k).select(key),
                          key, "left_semi")

    left = pairs.count()
    while left:
        before, pairs = left, written(enough(enough(pairs, "reviewerID"), "asin"), "core-pairs")
        left = pairs.count()
        if left == before:
            break
    return slim.join(pairs, PAIR, "left_semi").select(*slim.columns)


def _numbered(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``reader, book, overall, time, top`` and ``reader, reviewerID``: numbers for the long keys, and each reader's most popular book.

    Books with a single reader are left out.
    """
    readers = written(ratings.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("n"))
                      .select("reviewerID", F.monotonically_increasing_id().alias("reader")), "readers")
    books = written(ratings.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.min("reviewerID").alias("first"),
                                                F.max("reviewerID").alias("last")).where("first != last")
                    .select("asin", "n", F.monotonically_increasing_id().alias("book")), "books")
    top = F.max(F.struct("n", "book")).over(Window.partitionBy("reader"))
    numbered = ratings.join(books, "asin").join(readers, "reviewerID").select(
        "reader", "book", "overall", F.col("unixReviewTime").alias("time"), top["book"].alias("top"))
    return written(numbered, "numbered-ratings"), readers


def _agreements(ratings: DataFrame, seconds: int) -> DataFrame:
    """``a, b, book``: two readers who gave a book the same stars at most ``seconds`` apart; a < b, rows may repeat."""
    # the later time falls into the same span as the earlier one or into the next
    span = F.floor(F.col("time") / F.lit(seconds))
    later = ratings.select(F.col("reader").alias("other"), "book", "overall", F.col("time").alias("later"), span.alias("span"))
    earlier = ratings.select("reader", "book", "overall", "time", F.explode(F.array(span, span + 1)).alias("span"))
    apart = F.col("later") - F.col("time")
    return (earlier.join(later, ["book", "overall", "span"])
            .where((F.col("reader") != F.col("other")) & (apart <= seconds)
                   & ((apart > 0) | (apart == 0) & (F.col("reader") < F.col("other"))))
            .select(F.least("reader", "other").alias("a"), F.greatest("reader", "other").alias("b"), "book"))


def _links(ratings: DataFrame, seconds: int, min_books: int) -> DataFrame:
    """``a, b``: the readers who agree on at least ``min_books`` books.

    Each reader's most popular book is left out at first, so bestsellers hardly ever
    have to be compared.  Of the books that two readers agree on, only the most popular
    one can be missing then.  It is looked up for those who lack just one book.
    """
    if min_books < 2:
        return _agreements(ratings, seconds).select("a", "b").distinct()
    # dealt out once, by pair, for both steps of the distinct count
    agreed = (_agreements(ratings.where("book != top"), seconds).repartition("a", "b").groupBy("a", "b")
              .agg(F.count_distinct("book").alias("books")))
    close = written(agreed.where(F.col("books") >= min_books - 1), "close-readers")
    lacking = close.where(F.col("books") < min_books)
    tops = ratings.where("book = top").drop("top")
    theirs = ratings.select(F.col("reader").alias("other"), "book", "overall", F.col("time").alias("other_time"))
    both_ways = lacking.select(F.col("a").alias("reader"), F.col("b").alias("other")).unionByName(
        lacking.select(F.col("b").alias("reader"), F.col("a").alias("other")))
    completed = (both_ways.join(tops, "reader").join(theirs, ["other", "book", "overall"])
                 .where(F.abs(F.col("time") - F.col("other_time")) <= seconds)
                 .select(F.least("reader", "other").alias("a"), F.greatest("reader", "other").alias("b")).distinct())
    return close.where(F.col("books") >= min_books).select("a", "b").unionByName(completed)


def coordinated_reviewers(reviews: DataFrame, days: int = 30, min_books: int = 3) -> DataFrame:
    """Groups of reviewers who keep giving the same books the same stars within ``days`` of each other.

    Two reviewers are linked if that holds for at least ``min_books`` books; links
    join into groups.  Per linked reviewer: reviewerId, group_id (the group's
    smallest id), group_size and links (reviewers linked directly).  Rows with a
    NULL in any of the four columns used are left out; repeated rows change nothing.
    """
    ratings = written(reviews.select(*PAIR, "overall", "unixReviewTime").dropna().distinct(), "ratings")
    numbered, readers = _numbered(ratings)
    links = written(_links(numbered, days * 86_400, min_books), "reviewer-links")
    direct = (links.select(F.explode(F.array("a", "b")).alias("reader")).groupBy("reader")
              .agg(F.count(F.lit(1)).alias("links")))
    members = written(connected_components(links).withColumnRenamed("node", "reader").join(direct, "reader")
                      .join(readers, "reader").select("component", F.col("reviewerID").alias("reviewerId"), "links"), "members")
    groups = members.groupBy("component").agg(F.min("reviewerId").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, "component").select("reviewerId", "group_id", "group_size", "links")
