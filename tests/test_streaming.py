"""The streaming feed jobs end with the batch answer, across stops and restarts.

The feed lines are made up for the test: corrections, redeliveries, late
reviews and broken lines, landing in several files and waves.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from starboard.plans import analyses as A
from starboard.plans.feed import latest_feed_reviews
from starboard.sources.feed_json import valid_feed_reviews
from starboard.streaming import feed_aggregates as G
from starboard.streaming import feed_stream as S

SCHEMA = "arrived_at timestamp, file_name string, line_number bigint, value string"
T0 = dt.datetime(2019, 2, 1)


def line(day, f, n, reviewer, asin, overall, when="01 5, 2019"):
    return (T0 + dt.timedelta(days=day), f, n,
            f'{{"reviewerID": "{reviewer}", "asin": "{asin}", "overall": {overall}, "reviewTime": "{when}"}}')


WAVES = [
    [line(0, "a", 1, "R1", "B1", 5.0, "12 1, 2018"), line(0, "a", 2, "R2", "B1", 1.0),
     line(0, "a", 3, "R3", "B1", 3.0), line(0, "a", 4, "R4", "B2", 5.0, "03 3, 2016"),
     (T0, "a", 5, '{"reviewerID": "R9", "asin": '), line(1, "b", 1, "R5", "B1", 5.0),
     line(1, "b", 2, "R6", "B1", 1.0)],
    [line(2, "c", 1, "R1", "B1", 1.0, "12 1, 2017"),          # correction moves bucket and year
     line(0, "a", 2, "R2", "B1", 1.0),                         # redelivery
     line(-30, "old", 1, "R3", "B1", 5.0),                     # older than the line it would replace
     line(3, "d", 1, "R7", "B2", 1.0, "05 5, 2010"),           # late review date
     line(3, "d", 2, "R8", "B2", 2.0)],
    [line(4, "e", 1, "R4", "B2", 1.0), line(4, "e", 2, "R10", "B3", 4.5)],
]


def run_pipeline(spark, root, stop_early: bool):
    landing, changes, quarantine, cps = (f"{root}/landing", f"{root}/changes",
                                         f"{root}/quarantine", f"{root}/cp")
    table = f"{root}/reviews"
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, SCHEMA).repartition(2).write.parquet(f"{landing}/wave-{i}")
        if stop_early and i == 1:
            query = S.start_feed_ingest(spark, landing, changes, quarantine, cps,
                                        available_now=False, files_per_trigger=1,
                                        processing_time="0 seconds", table_dir=table)
            deadline = time.time() + 60
            while time.time() < deadline and not query.recentProgress:
                time.sleep(0.2)
            query.stop()
            S.compact_feed_reviews(spark, changes, table)
        S.start_feed_ingest(spark, landing, changes, quarantine, cps, files_per_trigger=1,
                            table_dir=table).awaitTermination()
        for name in G.AGGREGATES:
            G.start_feed_aggregate(spark, name, changes, f"{root}/{name}", cps,
                                   available_now=True, state_partitions=4).awaitTermination()
            if stop_early and i == 1:
                G.compact_changelog(spark, name, f"{root}/{name}")
    return changes


def expected_latest(spark):
    rows = [r for wave in WAVES for r in wave]
    return latest_feed_reviews(valid_feed_reviews(spark.createDataFrame(rows, SCHEMA)))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_matches_batch_after_stop_and_restart(spark, tmp_path):
    for stop_early in (False, True):
        root = str(tmp_path / f"run-{stop_early}")
        changes = run_pipeline(spark, root, stop_early)
        latest = expected_latest(spark)
        got = S.current_feed_reviews(spark, changes, f"{root}/reviews")
        assert sorted_rows(got) == sorted_rows(latest.select(*got.columns))

        exp_buckets = A.book_star_buckets(latest)
        assert sorted_rows(G.feed_book_star_buckets(spark, f"{root}/book_star_buckets")) == \
            sorted_rows(exp_buckets)
        exp_years = A.yearly_review_counts(latest).where(F.col("review_count") > 0)
        assert sorted_rows(G.feed_yearly_review_counts(spark, f"{root}/yearly_review_counts")) == \
            sorted_rows(exp_years)
        exp_top = A.top_reviewers(latest)
        assert [tuple(r) for r in G.feed_top_reviewers(spark, f"{root}/reviewer_counts").collect()] == \
            [tuple(r) for r in exp_top.collect()]
        exp_yearly = A.yearly_top_reviewers(latest)
        assert sorted_rows(G.feed_yearly_top_reviewers(spark, f"{root}/yearly_reviewer_counts")) == \
            sorted_rows(exp_yearly)
        exp_books = A.most_reviewed_books(latest)
        assert [tuple(r) for r in G.feed_most_reviewed_books(spark, f"{root}/book_counts").collect()] == \
            [tuple(r) for r in exp_books.collect()]
        exp_polar = A.controversial_books(latest)
        assert [tuple(r) for r in G.feed_controversial_books(spark, f"{root}/book_star_buckets").collect()] == \
            [tuple(r) for r in exp_polar.collect()]
        quarantined = S.read_quarantine_stream_output(spark, f"{root}/quarantine").collect()
        assert [r["reason"] for r in quarantined] == ["malformed"]


def test_takedowns_withdraw_reviews_whichever_comes_first(spark, tmp_path):
    """Made-up takedowns before, with and after the lines of their pairs, one of them twice."""
    expected = {(r["reviewerID"], r["asin"]) for r in expected_latest(spark).collect()}
    takedowns = [[("R4", "B2"), ("R1", "B1")], [("R2", "B1"), ("R99", "B1"), (None, "B1")], [("R8", "B2"), ("R2", "B1")]]
    gone = {pair for wave in takedowns for pair in wave}
    for order in ("lines first", "takedowns first", "together"):
        landing, taken, changes, quarantine, log, cps, table = (
            str(tmp_path / order / n) for n in ("lines", "taken", "changes", "quarantine", "log", "cp", "table"))

        def ingest():
            S.start_feed_ingest(spark, landing, changes, quarantine, cps, table_dir=table, files_per_trigger=1,
                                takedown_landing_dir=taken, takedowns_dir=log).awaitTermination()

        spark.createDataFrame([], SCHEMA).write.parquet(f"{landing}/none")
        spark.createDataFrame([], S.TAKEDOWN_SCHEMA).write.parquet(f"{taken}/none")
        steps = [(landing, SCHEMA, wave) for wave in WAVES], [(taken, S.TAKEDOWN_SCHEMA, wave) for wave in takedowns]
        if order == "takedowns first":
            steps = steps[::-1]
        steps = [s for pair in zip(*steps) for s in pair] if order == "together" else [*steps[0], *steps[1]]
        for i, (folder, schema, wave) in enumerate(steps):
            spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{folder}/wave-{i}")
            ingest()
            if i == 2:
                S.compact_feed_reviews(spark, changes, table)
        live = S.current_feed_reviews(spark, changes, table, log)
        assert {(r["reviewerID"], r["asin"]) for r in live.collect()} == expected - gone
        # the change log adds up to the same reviews, so leaderboards over it lose withdrawn ones too
        sums = spark.read.option("recursiveFileLookup", "true").parquet(changes).groupBy("reviewerID", "asin").agg(F.sum("change").alias("n"))
        assert {(r["reviewerID"], r["asin"]): r["n"] for r in sums.where("n != 0").collect()} == dict.fromkeys(expected - gone, 1)


def test_readers_before_the_first_batch_are_empty(spark, tmp_path):
    missing = str(tmp_path / "not-yet")
    assert G.feed_top_reviewers(spark, missing).count() == 0
    assert G.feed_book_star_buckets(spark, missing).columns == ["asin", "five_stars", "one_stars", "other_points"]
    assert G.feed_yearly_top_reviewers(spark, missing).count() == 0


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    """A stop after the write and before the commit makes Spark run the batch again."""
    landing, changes, quarantine = (str(tmp_path / n) for n in ("landing", "changes", "quarantine"))
    for i, wave in enumerate(WAVES[:2]):
        spark.createDataFrame(wave, SCHEMA).write.parquet(f"{landing}/wave-{i}")
    counts = []
    for attempt in range(2):  # a new checkpoint starts again at batch 0
        S.start_feed_ingest(spark, landing, changes, quarantine, str(tmp_path / f"cp-{attempt}")).awaitTermination()
        counts.append(spark.read.option("recursiveFileLookup", "true").parquet(changes).count())
    assert counts[0] == counts[1] > 0
