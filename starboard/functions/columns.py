"""Column-level building blocks.

Every function returns a ``Column`` made of built-in expressions, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# The store's product-page prefix; a book's page is this prefix plus its asin.
DEFAULT_BASE_URL = "https://www.amazon.com/dp/"

# The corpus covers reviews written from 1996 to 2018 inclusive.
FIRST_YEAR = 1996
LAST_YEAR = 2018

# Columns the analyses never read; the working set leaves them out.
DROPPED_COLUMNS = ("style", "reviewText", "summary", "verified")

# The working set of the export: the review table without the dropped columns.
WORKING_COLUMNS = ("reviewerID", "reviewerName", "asin", "overall", "reviewTime",
                   "unixReviewTime", "vote")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_url(asin: str | Column = "asin", base_url: str = DEFAULT_BASE_URL) -> Column:
    """Product-page link: ``base_url`` followed by the asin; NULL for a NULL asin."""
    return F.concat(F.lit(base_url), _col(asin))


# The export's usual date format, 'MM d, yyyy'.  In such a text the only run of
# four digits is the year, so the substring rule reduces to reading it.
_USUAL_DATE = r"\A[0-9]{2} [0-9]{1,2}, [0-9]{4}\z"


def review_years(review_time: str | Column = "reviewTime",
                 first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """Years from ``first`` to ``last`` whose four digits occur in the date text.

    A substring test, not date parsing: ``"2010-2011"`` belongs to two years,
    ``"03 4, 2012 (edited 2013)"`` to two, NULL and ``""`` to none.  Each year
    appears at most once and in ascending order; absent years are NULL slots,
    dropped after the explode (see ``operators.filters.with_year``).

    Texts in the usual ``MM d, yyyy`` format take a one-slot array read from
    the last four characters; any other text is tested against every year of
    the range.  Both are plain expressions compiled into generated code.
    """
    text = _col(review_time)
    every_year = F.array(*[F.when(F.instr(text, str(y)) > 0, F.lit(y)) for y in range(first, last + 1)])
    tail = F.substring(text, -4, 4).try_cast("int")
    one_year = F.array(F.when(tail.between(first, last), tail))
    return F.when(text.rlike(_USUAL_DATE), one_year).otherwise(every_year)


def year_match_count(review_time: str | Column = "reviewTime",
                     first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """How many years of the range the date text contains (0 for NULL)."""
    text = _col(review_time)
    total = F.lit(0)
    for y in range(first, last + 1):
        total = total + F.when(F.instr(text, str(y)) > 0, 1).otherwise(0)
    return total.cast("int")


def is_five_star(overall: str | Column = "overall") -> Column:
    """Rating of exactly 5.0 (NULL counts as no match)."""
    return F.coalesce(_col(overall) == F.lit(5.0), F.lit(False))


def is_one_star(overall: str | Column = "overall") -> Column:
    """Rating of exactly 1.0 (NULL counts as no match)."""
    return F.coalesce(_col(overall) == F.lit(1.0), F.lit(False))


def is_other_rating(overall: str | Column = "overall") -> Column:
    """Any non-NULL rating other than 1.0 and 5.0, including 0.0 and 4.5."""
    o = _col(overall)
    return o.isNotNull() & ~o.isin(1.0, 5.0)


def star_bucket_aggs(overall: str | Column = "overall", count: Callable[[Column], Column] = F.count_if) -> list[Column]:
    """Three filtered counts in one aggregate: five_stars, one_stars, other_points.

    An empty bucket is 0 and a NULL rating falls in no bucket.  ``count`` counts the
    reviews that meet a condition.
    """
    return [count(is_five_star(overall)).alias("five_stars"),
            count(is_one_star(overall)).alias("one_stars"),
            count(is_other_rating(overall)).alias("other_points")]


def normalised_reason(reason: str | Column = "reason") -> Column:
    """Moderation reason trimmed of white space and lower-cased; blank is 'unknown'."""
    cleaned = F.lower(F.regexp_replace(_col(reason), r"^\s+|\s+$", ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)
