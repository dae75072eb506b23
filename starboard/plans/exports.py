"""Jobs whose result is a written table or file set.

Each writes its output and returns it read back, so the returned DataFrame is
exactly what a downstream reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starboard.sources.feed_json import REVIEW_FIELDS, parse_feed_lines
from starboard.sources.sinks import (
    overwrite_table, read_current_version, read_json_lines, write_json_lines, write_new_version,
)

TOP_REVIEWERS_SCHEMA = "reviewerId string, users_review_number bigint"
BOOK_SUMMARY_COLUMNS = ("asin", "review_count", "five_stars", "one_stars", "other_points",
                        "total_points", "ratings", "url")
INGESTED_COLUMNS = ("file_name", "line_number", "arrived_at", *[n for n, _ in REVIEW_FIELDS])
QUARANTINE_COLUMNS = ("file_name", "line_number", "value", "reason")


def export_top_reviewers(spark: SparkSession, leaderboard: DataFrame, path: str) -> DataFrame:
    """Write the leaderboard as JSON Lines into ``path`` (replacing it) and read it back.

    The JSON writer leaves NULL fields out, so the read uses an explicit schema
    and a NULL reviewerId comes back as NULL.  One small file: the board has
    at most k rows.
    """
    write_json_lines(leaderboard.coalesce(1), path)
    return read_json_lines(spark, path, TOP_REVIEWERS_SCHEMA)


def export_book_summary(spark: SparkSession, summary: DataFrame, path: str) -> DataFrame:
    """Write the per-book summary as a Parquet table replacing the previous one."""
    overwrite_table(summary.select(*BOOK_SUMMARY_COLUMNS), path)
    return spark.read.schema(summary.select(*BOOK_SUMMARY_COLUMNS).schema).parquet(path)


def export_yearly_book_summary(spark: SparkSession, summary: DataFrame, path: str) -> DataFrame:
    """Write the per-year, per-book summary as a table partitioned by year.

    The rows of a year are brought together first (and a large year split), so
    the number of files follows the data and not the shuffle partitions.
    """
    overwrite_table(summary.hint("rebalance", "year"), path, partition_by=["year"])
    return spark.read.schema(summary.schema).parquet(path).select(*summary.columns)


def ingest_feed(lines: DataFrame, path: str) -> None:
    """Parse the feed once and write both outcomes in one pass.

    The table at ``path`` is partitioned by ``outcome``: ``valid`` holds the
    typed reviews, ``rejected`` the quarantine (file, line, text, reason).
    Blank lines are skipped.  Re-running replaces the table.
    """
    parsed = parse_feed_lines(lines).where(~F.col("is_blank"))
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    # Keep the raw text only for quarantined lines; valid lines keep typed fields.
    rows = parsed.select(
        *INGESTED_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason", outcome.alias("outcome"))
    overwrite_table(rows, path, partition_by=["outcome"])


def _ingested(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """Rows of one outcome; with a schema given, a feed without any lines reads as empty."""
    schema = ", ".join(["file_name string", "line_number bigint", "arrived_at timestamp",
                        *[f"{n} {t}" for n, t in REVIEW_FIELDS], "value string", "reason string", "outcome string"])
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome)


def read_ingested_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The typed valid reviews of an ingested feed."""
    return _ingested(spark, path, "valid").select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines of an ingested feed."""
    return _ingested(spark, path, "rejected").select(*QUARANTINE_COLUMNS)


def publish_merged_reviews(spark: SparkSession, merged: DataFrame, table_dir: str) -> DataFrame:
    """Publish ``merged`` as the next version of the table and return the current version."""
    write_new_version(merged, table_dir)
    return read_current_version(spark, table_dir)
