"""The year rule: a year counts when its four digits occur anywhere in the date text."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from starboard.operators.filters import with_year

YEARS = range(1996, 2019)


def expected(text):
    return [] if text is None else [y for y in YEARS if str(y) in text]


usual = st.builds(lambda m, d, y: f"{m:02d} {d}, {y}", st.integers(0, 99), st.integers(0, 99),
                  st.integers(0, 9999))
noisy = st.text(alphabet="0123456789 ,-()edit", max_size=24)
# a text in the usual format with a line break after it is not in that format
broken = st.builds(str.__add__, usual, st.sampled_from(["\n", "\r", "\r\n", "\x85", "\u2028", "\u2029", "\x0b"]))
odd = st.sampled_from(["2010-2011", "2016-09-05", "03 4, 2012 (edited 2013)", "", "06 1, 1995",
                       "12 31, 2018", "01 1, 1996", "1999, 2016", "09 5, 20166", " 09 5, 2016",
                       "09 5, 2016 ", "12 2018, 2017", "99 99, 1999"])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(usual, noisy, odd, broken, st.none()), min_size=1, max_size=40))
def test_years_match_the_substring_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, reviewTime string")
    got = {}
    for row in with_year(df).collect():
        got.setdefault(row["id"], []).append(row["year"])
    for i, text in enumerate(texts):
        assert sorted(got.get(i, [])) == expected(text), text
