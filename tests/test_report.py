"""The whole report in one run, from Parquet and from JSON Lines."""

from __future__ import annotations

import pytest

from starboard import jobs
from starboard.__main__ import _option
from starboard.plans.report import analyses, write_report
from starboard.sources.tables import read_book_reviews


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_report_equals_the_single_jobs(spark, data_root, tmp_path, kind):
    folder, out = f"{data_root}/sf0.01", str(tmp_path / "report")
    corpus = f"{folder}/book_reviews.parquet"
    if kind == "json":
        corpus = str(tmp_path / "corpus.jsonl")
        read_book_reviews(spark, folder).write.json(corpus)
    names = write_report(spark, corpus, out)
    assert len(names) == 15
    assert write_report(spark, corpus, out) == names  # replaces the first
    for name in names:
        expected = getattr(jobs, name)(spark, folder)
        assert rows(spark.read.schema(expected.schema).json(f"{out}/{name}")) == rows(expected), name


def test_parameters_reach_the_analyses(spark, data_root):
    reviews = read_book_reviews(spark, f"{data_root}/sf0.01")
    parts = analyses(reviews, k=3, yearly_k=1, years=(2015, 2016))
    assert parts["top_reviewers"].count() == 3
    assert parts["yearly_top_reviewers"].count() == 2
    assert _option("k=20") == ("k", 20)
    assert _option("years=2010,2018") == ("years", (2010, 2018))
    assert _option("path=/tables/a") == ("path", "/tables/a")


@pytest.mark.parametrize("name", ["top_reviewers_export", "book_summary_export", "yearly_book_summary",
                                  "reviews_json_ingest", "reviews_merge_feed"])
def test_a_re_run_replaces_the_first_result(spark, data_root, tmp_path, name):
    path = str(tmp_path / "table")
    first = rows(getattr(jobs, name)(spark, f"{data_root}/sf0.01", path=path))
    assert rows(getattr(jobs, name)(spark, f"{data_root}/sf0.01", path=path)) == first


def test_every_job_runs_on_empty_tables(spark, data_root, tmp_path):
    folder = str(tmp_path)
    for table in ("book_reviews", "review_lines", "review_takedowns"):
        spark.read.parquet(f"{data_root}/sf0.01/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    counts = {name: job(spark, folder).count() for name, job in jobs.JOBS.items()}
    assert {n: c for n, c in counts.items() if c} == {
        "total_reviews": 1, "yearly_review_counts": 23, "full_report": 24, "json_full_report": 24, "report_changes": 24}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_long_form_holds_every_row(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    report = jobs.full_report(spark, path).collect()
    board = [(r["rank"], r["id"], r["value"]) for r in report if r["analysis"] == "top_reviewers"]
    expected = jobs.top_reviewers(spark, path).collect()
    assert sorted(board) == [(i, r[0], float(r[1])) for i, r in enumerate(expected, 1)]
    yearly = {(r["year"], r["rank"], r["id"], r["label"], r["value"]) for r in report
              if r["analysis"] == "yearly_controversial_books"}
    assert yearly == {(r["year"], r["rank"], r["asin"], r["url"], r["ratio"])
                      for r in jobs.yearly_controversial_books(spark, path).collect()}
    assert len({r["analysis"] for r in report}) == 15


def test_json_report_counts_malformed_lines(spark, data_root):
    path = f"{data_root}/odd"
    total = [r["value"] for r in jobs.json_full_report(spark, path).collect() if r["analysis"] == "total_reviews"]
    assert total == [jobs.reviews_json_scan(spark, path).count()]


def test_fields_and_types_of_json_lines(spark):
    from starboard.sources.feed_json import json_field_audit
    texts = ['{"a": 1, "b": "x"}', ' {"a": "1", "b": null, "c": [1], "A": {"d": 1}} ', '{"a": 2.5, "c": true}',
             "[1]", "", "{", None]
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    assert rows(json_field_audit(lines)) == sorted(
        [("a", "number", 2), ("a", "string", 1), ("b", "string", 1), ("b", "null", 1), ("c", "array", 1),
         ("c", "boolean", 1), ("A", "object", 1)], key=repr)


def test_adjusted_ratings_solve_the_penalised_problem(spark, data_root):
    import numpy as np
    reviews = read_book_reviews(spark, f"{data_root}/sf0.001")
    rated = reviews.select("reviewerID", "asin", "overall").dropna().toPandas()
    books, b = np.unique(rated.asin, return_inverse=True)
    people, p = np.unique(rated.reviewerID, return_inverse=True)
    design = np.zeros((len(rated), len(books) + len(people)))
    design[np.arange(len(rated)), b] = design[np.arange(len(rated)), len(books) + p] = 1
    mean = rated.overall.mean()
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (rated.overall - mean))
    result = jobs.adjusted_book_ratings(spark, f"{data_root}/sf0.001").collect()
    got = {r["asin"]: (r["rated_reviews"], r["adjusted_rating"]) for r in result}
    assert set(got) == set(books)
    for i, book in enumerate(books):
        assert got[book][0] == (b == i).sum()
        assert abs(got[book][1] / (mean + effects[i]) - 1) < 1e-3


def test_the_report_shuffles_the_reviews_twice(spark, data_root):
    """Only the two condensed tables and the look-up of one name may read the reviews."""
    reviews = read_book_reviews(spark, f"{data_root}/sf0.01")
    for name, part in analyses(reviews).items():
        files = part.inputFiles()
        assert any("book_reviews" in f for f in files) == (name == "top_reviewer_name"), name
