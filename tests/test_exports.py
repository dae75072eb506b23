"""Written results read back as written; re-runs replace them."""

from __future__ import annotations

import os

from starboard.plans import analyses as A
from starboard.plans import exports
from starboard.sources.sinks import read_current_version, write_new_version


def test_top_reviewers_json_round_trip_keeps_null_key(spark, tmp_path):
    board = spark.createDataFrame([(None, 5), ("u1", 3)], "reviewerId string, users_review_number bigint")
    path = str(tmp_path / "top")
    back = exports.export_top_reviewers(spark, board, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, board.collect()), key=repr)
    again = exports.export_top_reviewers(spark, board.where("reviewerId = 'u1'"), path)
    assert [tuple(r) for r in again.collect()] == [("u1", 3)]


def test_book_summary_replaces_previous(spark, tmp_path, data_root):
    from starboard.sources.tables import read_book_reviews
    reviews = read_book_reviews(spark, f"{data_root}/sf0.01")
    path = str(tmp_path / "summary")
    first = exports.export_book_summary(spark, A.book_summaries(reviews), path).count()
    second = exports.export_book_summary(spark, A.book_summaries(reviews), path).count()
    assert first == second == reviews.where("asin IS NOT NULL").select("asin").distinct().count()


def test_yearly_summary_is_partitioned_by_year(spark, tmp_path, data_root):
    from starboard.sources.tables import read_book_reviews
    reviews = read_book_reviews(spark, f"{data_root}/sf0.01")
    path = str(tmp_path / "yearly")
    back = exports.export_yearly_book_summary(spark, A.yearly_book_summaries(reviews), path)
    assert back.columns[0] == "year"
    years = sorted(d for d in os.listdir(path) if d.startswith("year="))
    assert years and all(1996 <= int(d[5:]) <= 2018 for d in years)
    assert back.count() == A.yearly_book_summaries(reviews).count()


def test_versioned_table_readers_see_latest_complete_version(spark, tmp_path):
    table = str(tmp_path / "merged")
    write_new_version(spark.range(3), table)
    write_new_version(spark.range(5), table)
    os.makedirs(os.path.join(table, "v=99999999999999999999-partial"))
    assert read_current_version(spark, table).count() == 5


def test_ingest_writes_both_outcomes_in_one_table(spark, tmp_path, data_root):
    from starboard.sources.feed_json import rejected_feed_lines, valid_feed_reviews
    from starboard.sources.tables import read_review_lines
    lines = read_review_lines(spark, f"{data_root}/odd")
    path = str(tmp_path / "ingest")
    exports.ingest_feed(lines, path)
    assert exports.read_ingested_reviews(spark, path).count() == valid_feed_reviews(lines).count()
    assert exports.read_quarantine(spark, path).count() == rejected_feed_lines(lines).count()
