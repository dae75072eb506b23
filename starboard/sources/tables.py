"""Readers for the review tables stored as Parquet.

Readers return lazy DataFrames; callers select the columns they need, so the
Parquet scan reads only those columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_book_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review corpus: one row per exported review record, repeats included."""
    return spark.read.parquet(table_path(data_dir, "book_reviews"))


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed: one row per physical JSON Lines line of the arrived files."""
    return spark.read.parquet(table_path(data_dir, "review_lines"))


def read_review_takedowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderation takedowns: every review of a listed (reviewerID, asin) pair is withdrawn."""
    return spark.read.parquet(table_path(data_dir, "review_takedowns"))
