"""Subtotals add up, and length sketches stay within their error however they are merged."""

from __future__ import annotations

import numpy as np

from starboard.plans.breakdowns import length_sketches, review_lengths, yearly_rating_subtotals
from starboard.sources.tables import read_book_reviews


def test_unknown_values_are_no_subtotals(spark):
    """Made-up reviews, some of unknown format and flag."""
    rows = [("01 1, 2010", (" Paperback",), True, 5.0), ("01 1, 2010", None, None, 2.0), ("2010-2011", (None,), None, None), (None, None, True, 1.0)]
    reviews = spark.createDataFrame(rows, "reviewTime string, style struct<format: string>, verified boolean, overall double")
    found = {(r["by"], r["year"], r["format"], r["verified"]): (r["reviews"], r["mean_rating"])
             for r in yearly_rating_subtotals(reviews).collect()}
    assert found["", None, None, None] == (4, 3.5)
    assert found["format", None, None, None] == (3, 2.0)
    assert found["year,format,verified", 2011, None, None] == (1, None)
    for by in ("year", "format", "verified", "year,format", "year,verified", "format,verified", "year,format,verified"):
        assert sum(n for (b, *_), (n, _) in found.items() if b == by) == 4


def test_lengths_are_within_the_stated_error(spark, data_root):
    reviews = read_book_reviews(spark, f"{data_root}/sf0.1")
    texts = reviews.select("asin", "reviewText").dropna().toPandas()
    lengths = {asin: np.sort(group.str.len()) for asin, group in texts.groupby("asin").reviewText}
    at_once = length_sketches(reviews)
    in_parts = length_sketches(reviews.where("overall = 5")).unionByName(length_sketches(reviews.where("not overall <=> 5")))
    for sketches in (at_once, in_parts):
        found = review_lengths(sketches).collect()
        assert {r["asin"]: r["reviews"] for r in found} == {asin: len(n) for asin, n in lengths.items()}
        for r in found:
            all_lengths = lengths[r["asin"]]
            for share, length in ((0.5, r["median_length"]), (0.9, r["long_length"])):
                below, upto = np.searchsorted(all_lengths, length), np.searchsorted(all_lengths, length, "right")
                assert below / len(all_lengths) - 0.03 <= share <= upto / len(all_lengths) + 0.03
