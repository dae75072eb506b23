"""Parsing and validating feed lines.

The lines are made up for the test, including deliberately broken JSON.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starboard.plans.feed import latest_feed_reviews, merge_feed
from starboard.sources.feed_json import (
    read_reviews_json, rejected_feed_lines, scan_review_json, valid_feed_reviews,
)

T0 = dt.datetime(2019, 1, 2, 3, 4, 5)
LINES = [
    (T0, "f1", 1, '{"reviewerID": "R1", "asin": "B1", "overall": 5.0, "reviewTime": "01 1, 2019", "verified": true}'),
    (T0, "f1", 2, '{"reviewerId": "R2", "asin": "B1", "overall": "4.0", "reviewerName": "Jos\\u00e9"}'),
    (T0, "f1", 3, '{"reviewerID": "R3", "asin": "B2", "overall'),
    (T0, "f1", 4, ""),
    (T0, "f1", 5, "   \r"),
    (T0, "f1", 6, '  {"reviewerID": "R4", "asin": "B2", "overall": true, "unixReviewTime": 1546300800, "image": ["x"]}\r'),
    (T0, "f1", 7, '{"reviewerID": "", "asin": "B3"}'),
    (T0, "f1", 8, '{"reviewerID": "R5", "asin": 12}'),
    (T0, "f1", 9, '[{"reviewerID": "R6", "asin": "B4"}]'),
    (T0, "f1", 10, '{"reviewerID": 7, "reviewerId": "R7", "asin": "B5", "summary": 3}'),
]
SCHEMA = "arrived_at timestamp, file_name string, line_number bigint, value string"


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_valid_lines_are_typed(lines):
    rows = {r["line_number"]: r for r in valid_feed_reviews(lines).collect()}
    assert sorted(rows) == [1, 2, 6, 10]
    assert rows[1]["overall"] == 5.0 and rows[1]["verified"] is True
    assert rows[2]["reviewerID"] == "R2" and rows[2]["overall"] == 4.0
    assert rows[2]["reviewerName"] == "José"
    assert rows[6]["overall"] is None and rows[6]["unixReviewTime"] == 1546300800
    assert rows[10]["reviewerID"] == "R7" and rows[10]["summary"] is None


def test_quarantine_reasons(lines):
    got = {r["line_number"]: r["reason"] for r in rejected_feed_lines(lines).collect()}
    assert got == {3: "malformed", 7: "missing_reviewer", 8: "missing_asin", 9: "malformed"}


def test_valid_and_rejected_partition_non_blank_lines(lines):
    valid = {r["line_number"] for r in valid_feed_reviews(lines).collect()}
    rejected = {r["line_number"] for r in rejected_feed_lines(lines).collect()}
    assert not valid & rejected
    assert valid | rejected == set(range(1, 11)) - {4, 5}


def test_scan_keeps_malformed_lines_as_corrupt_records(lines):
    rows = scan_review_json(lines).collect()
    assert len(rows) == 8
    corrupt = [r["_corrupt_record"] for r in rows if r["_corrupt_record"] is not None]
    assert len(corrupt) == 2 and corrupt[0].startswith('{"reviewerID": "R3"')
    by_id = {r["reviewerId"]: r for r in rows if r["reviewerId"]}
    assert by_id["R2"]["overall"] == 4.0
    assert by_id["R7"]["asin"] == "B5"


def test_read_reviews_json_from_files(spark, tmp_path):
    path = tmp_path / "reviews.jsonl"
    path.write_text('{"reviewerID":"u1","asin":"0000000017","overall":5.0,"reviewTime":"01 5, 2010"}\n'
                    '{"reviewerID":"u2","asin":\n'
                    "\n")
    rows = read_reviews_json(spark, str(path)).collect()
    assert len(rows) == 2
    assert rows[0]["reviewerId"] == "u1" and rows[0]["asin"] == "0000000017"
    assert rows[1]["_corrupt_record"] == '{"reviewerID":"u2","asin":'


def _line(t, f, n, reviewer, asin, overall):
    return (t, f, n, f'{{"reviewerID": "{reviewer}", "asin": "{asin}", "overall": {overall}}}')


def test_latest_feed_review_wins_by_arrival_order(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    feed = spark.createDataFrame([
        _line(t1, "a", 1, "R1", "B1", 5.0),
        _line(t2, "b", 1, "R1", "B1", 1.0),   # correction arrives later
        _line(t2, "b", 1, "R1", "B1", 1.0),   # redelivered copy
        _line(t1, "a", 2, "R2", "B1", 3.0),
    ], SCHEMA)
    got = {(r["reviewerID"], r["asin"]): r["overall"]
           for r in latest_feed_reviews(valid_feed_reviews(feed)).collect()}
    assert got == {("R1", "B1"): 1.0, ("R2", "B1"): 3.0}


def test_merge_upserts_deletes_and_is_idempotent(spark):
    corpus = spark.createDataFrame([
        ("R1", "n", "B1", 5.0, "01 1, 2018", 1, True, "s", "t"),
        ("R1", "n", "B1", 5.0, "01 1, 2018", 1, True, "s", "t"),
        ("R9", "n", "B9", 2.0, "01 1, 2018", 1, True, "s", "t"),
        (None, "n", "B1", 4.0, "01 1, 2018", 1, True, "s", "t"),
        ("R8", "n", "B8", 3.0, "01 1, 2018", 1, True, "s", "t"),
    ], "reviewerID string, reviewerName string, asin string, overall double, reviewTime string, "
       "unixReviewTime bigint, verified boolean, summary string, reviewText string")
    feed = spark.createDataFrame([_line(T0, "a", 1, "R1", "B1", 1.0),
                                  _line(T0, "a", 2, "R7", "B7", 4.0),
                                  _line(T0, "a", 3, "R6", "B6", 4.0)], SCHEMA)
    takedowns = spark.createDataFrame([("R8", "B8"), ("R8", "B8"), ("R6", "B6"), ("RX", "BX")],
                                      "reviewerID string, asin string")
    merged = merge_feed(corpus, feed, takedowns)
    got = sorted((r["reviewerID"] or "", r["asin"], r["overall"]) for r in merged.collect())
    assert got == [("", "B1", 4.0), ("R1", "B1", 1.0), ("R7", "B7", 4.0), ("R9", "B9", 2.0)]
    again = merge_feed(merged, feed, takedowns)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_read_reviews_json_with_explicit_schema(spark, tmp_path):
    path = tmp_path / "typed.jsonl"
    path.write_text('{"reviewerID":"u1","overall":"5.0"}\n{"reviewerID":"u2","overall":4.0}\n{"broken\n')
    rows = read_reviews_json(spark, str(path), "reviewerID string, overall double").collect()
    assert [(r["reviewerID"], r["overall"]) for r in rows[:2]] == [("u1", None), ("u2", 4.0)]
    assert rows[2]["_corrupt_record"] == '{"broken'


def test_cached_working_set_is_released(spark, data_root):
    from starboard.plans import analyses as A
    from starboard.sources import cached_reviews, read_book_reviews
    reviews = read_book_reviews(spark, f"{data_root}/sf0.01")
    with cached_reviews(reviews) as working:
        assert working.is_cached
        first = A.top_reviewers(working).collect()
        assert A.total_reviews(working).first()[0] == reviews.count()
    assert not working.is_cached
    assert first == A.top_reviewers(reviews).collect()


REST = {"reviewerID": '"R"', "asin": '"B"'}
VALUES = {  # a JSON value, and what a rating and a date in seconds make of it
    '"5.0"': (5.0, None), "4.5": (4.5, None), "3": (3.0, 3), "12.0": (12.0, 12), '"NaN"': (None, None),
    '"Infinity"': (None, None), '"5.0d"': (None, None), '" 5"': (None, None), '"2019-01-05"': (None, None),
    "1e40": (1e40, None), "true": (None, None), "null": (None, None), "[1]": (None, None), '{"a": 1}': (None, None),
}


def test_any_json_value_in_any_field_is_survived(spark):
    fields = ["reviewerName", "overall", "reviewTime", "unixReviewTime", "verified", "summary", "reviewText"]
    made = [(f, v) for f in fields for v in VALUES]
    texts = ["{" + ", ".join(f'"{k}": {v}' for k, v in {**REST, f: v}.items()) + "}" for f, v in made]
    lines = spark.createDataFrame([(T0, "f", i, t) for i, t in enumerate(texts)], SCHEMA)
    got = {r["line_number"]: r for r in valid_feed_reviews(lines).collect()}
    assert len(got) == len(made) == scan_review_json(lines).where("_corrupt_record is null").count()
    for i, (field, value) in enumerate(made):
        if field in ("overall", "unixReviewTime"):
            assert got[i][field] == VALUES[value][field == "unixReviewTime"], (field, value)
        elif field != "verified":
            assert got[i][field] == (value.strip('"') if value.startswith('"') else None)


@pytest.mark.parametrize("after", [" garbage", '{"a": 1}', ",", "] x", ",0] x", "}"])
def test_text_after_the_object_is_malformed(spark, after):
    line = '{"reviewerID": "R", "asin": "B"}'
    lines = spark.createDataFrame([(T0, "f", 1, line + after), (T0, "f", 2, line),
                                   (T0, "f", 3, '{"reviewerID": "R", "reviewerID": "S", "asin": "B"}')], SCHEMA)
    # a repeated key makes a line ambiguous, so it is malformed as well
    assert {r["line_number"]: r["reason"] for r in rejected_feed_lines(lines).collect()} == {1: "malformed", 3: "malformed"}


def test_other_fields_are_kept(spark, tmp_path):
    path = tmp_path / "extra.jsonl"
    path.write_text('{"reviewerID": "u", "vote": "1,024", "style": {"format": "Paperback"}}\n')
    assert read_reviews_json(spark, str(path)).first()["other_fields"] == {
        "vote": '"1,024"', "style": '{"format":"Paperback"}'}
