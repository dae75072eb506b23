"""Leaderboards over the feed, kept current as files arrive.

Each aggregate is a streaming query over the change stream of the ingest
(``feed_stream``): it sums ``change`` per key in Spark's state store, in
update mode, so each micro-batch emits only the keys it changed.  A
``foreachBatch`` sink writes those rows to ``<table>/batch_id=<n>``; writing a
batch's folder again after a restart replaces it with the same rows, so the
table is exactly-once.  Readers fold the changelog, taking each key's row from
its latest batch, and rank the current values.

The ranking happens at read time over the per-key table, so a correction
that lowers a book's count, or moves a review between years, is reflected
without recomputing anything from the raw feed.

``compact_changelog`` folds the log into a snapshot (a new version under
``<table>/_snapshots``, recording the last batch it covers); readers then
combine the newest snapshot with the later batches only, so reading does not
slow down as micro-batches accumulate.  Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from starboard.functions.columns import (
    DEFAULT_BASE_URL, FIRST_YEAR, LAST_YEAR, is_five_star, is_one_star, is_other_rating,
    product_url,
)
from starboard.operators.filters import with_year
from starboard.operators.latest import latest_per_key
from starboard.operators.ranking import top_k
from starboard.sources.sinks import committed_versions, read_current_version, write_new_version
from starboard.streaming.feed_stream import CHANGE_SCHEMA, start_with_state_partitions

_SNAPSHOTS = "_snapshots"


def _change() -> Column:
    return F.col("change")


def _signed(condition: Column) -> Column:
    return F.sum(F.when(condition, _change()).otherwise(F.lit(0))).cast("bigint")


def _yearly_counts(changes: DataFrame) -> DataFrame:
    tagged = with_year(changes.select("reviewTime", "change"), (FIRST_YEAR, LAST_YEAR))
    return tagged.groupBy("year").agg(F.sum(_change()).cast("bigint").alias("review_count"))


def _yearly_reviewer_counts(changes: DataFrame) -> DataFrame:
    tagged = with_year(changes.select("reviewTime", "reviewerID", "change"), (FIRST_YEAR, LAST_YEAR))
    return tagged.groupBy("year", F.col("reviewerID").alias("reviewerId")).agg(
        F.sum(_change()).cast("bigint").alias("users_review_number"))


def _reviewer_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy(F.col("reviewerID").alias("reviewerId")).agg(
        F.sum(_change()).cast("bigint").alias("users_review_number"))


def _book_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("asin").agg(F.sum(_change()).cast("bigint").alias("products_review_count"))


def _book_buckets(changes: DataFrame) -> DataFrame:
    return changes.groupBy("asin").agg(
        F.sum(_change()).cast("bigint").alias("reviews"),
        _signed(is_five_star("overall")).alias("five_stars"),
        _signed(is_one_star("overall")).alias("one_stars"),
        _signed(is_other_rating("overall")).alias("other_points"))


# Name -> (key columns, incremental aggregate of the change stream).
AGGREGATES: dict[str, tuple[tuple[str, ...], Callable[[DataFrame], DataFrame]]] = {
    "yearly_review_counts": (("year",), _yearly_counts),
    "reviewer_counts": (("reviewerId",), _reviewer_counts),
    "yearly_reviewer_counts": (("year", "reviewerId"), _yearly_reviewer_counts),
    "book_counts": (("asin",), _book_counts),
    "book_star_buckets": (("asin",), _book_buckets),
}


def start_feed_aggregate(spark: SparkSession, name: str, changes_dir: str, table_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         files_per_trigger: int | None = None,
                         processing_time: str = "1 minute",
                         state_partitions: int | None = None) -> StreamingQuery:
    """Start the streaming aggregate ``name`` over the change stream in ``changes_dir``.

    ``state_partitions`` sets the number of state partitions when the query
    first starts (default: the session's shuffle partitions).
    """
    _, build = AGGREGATES[name]
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    aggregated = build(reader.parquet(changes_dir))
    target = table_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return start_with_state_partitions(spark, state_partitions, writer.start)


def _read_log(spark: SparkSession, name: str, table_dir: str) -> DataFrame:
    """The changelog's rows with ``batch_id``; empty, with the right columns, before any batch."""
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        _, build = AGGREGATES[name]
        empty = build(spark.createDataFrame([], CHANGE_SCHEMA))
        return empty.withColumn("batch_id", F.lit(None).cast("bigint")).limit(0)


def _fold(spark: SparkSession, name: str, table_dir: str, through: int | None = None) -> DataFrame:
    """Each key's row from its latest batch, keeping ``batch_id``; optionally up to ``through``."""
    keys, _ = AGGREGATES[name]
    log = _read_log(spark, name, table_dir)
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    log = log.select(*keys, F.col("batch_id").cast("bigint").alias("batch_id"), *value_cols)
    snapshots = f"{table_dir.rstrip('/')}/{_SNAPSHOTS}"
    if committed_versions(spark, snapshots):
        snap = read_current_version(spark, snapshots)
        covered = snap.agg(F.max("through_batch")).first()[0]
        log = log.where(F.col("batch_id") > F.lit(covered)).unionByName(
            snap.select(*keys, F.col("through_batch").cast("bigint").alias("batch_id"), *value_cols))
    if through is not None:
        log = log.where(F.col("batch_id") <= F.lit(through))
    return latest_per_key(log, keys, ["batch_id"])


def read_changelog(spark: SparkSession, name: str, table_dir: str) -> DataFrame:
    """Current value per key of aggregate ``name``: the row from the key's latest batch."""
    return _fold(spark, name, table_dir).drop("batch_id")


def compact_changelog(spark: SparkSession, name: str, table_dir: str) -> int:
    """Fold the batches written so far into a new snapshot; returns the last batch covered.

    Safe while the stream runs: batches written after the fold started have a
    greater id and stay in the log for readers.
    """
    through = spark.read.parquet(table_dir).agg(F.max("batch_id")).first()[0]
    folded = _fold(spark, name, table_dir, through=int(through)).drop("batch_id")
    write_new_version(folded.withColumn("through_batch", F.lit(int(through)).cast("bigint")),
                      f"{table_dir.rstrip('/')}/{_SNAPSHOTS}")
    return int(through)


def feed_yearly_review_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed reviews per year 1996-2018, years holding at least one review."""
    counts = read_changelog(spark, "yearly_review_counts", table_dir)
    return counts.where(F.col("review_count") > 0).select(
        F.col("year").cast("int").alias("year"), "review_count")


def feed_top_reviewers(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The k reviewers with the most feed reviews."""
    counts = read_changelog(spark, "reviewer_counts", table_dir).where(F.col("users_review_number") > 0)
    return top_k(counts, "users_review_number", "reviewerId", k)


def feed_yearly_top_reviewers(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Per year 1996-2018, the k reviewers with the most feed reviews, with their rank."""
    counts = (read_changelog(spark, "yearly_reviewer_counts", table_dir)
              .where(F.col("users_review_number") > 0)
              .select(F.col("year").cast("int").alias("year"), "reviewerId", "users_review_number"))
    return top_k(counts, "users_review_number", "reviewerId", k, by=["year"])


def feed_most_reviewed_books(spark: SparkSession, table_dir: str, k: int = 10,
                             base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The k books with the most feed reviews, with product links."""
    counts = read_changelog(spark, "book_counts", table_dir).where(F.col("products_review_count") > 0)
    return top_k(counts, "products_review_count", "asin", k).withColumn("url", product_url("asin", base_url))


def feed_book_star_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Star buckets per book with at least one feed review."""
    buckets = read_changelog(spark, "book_star_buckets", table_dir)
    return buckets.where(F.col("reviews") > 0).select("asin", "five_stars", "one_stars", "other_points")


def feed_controversial_books(spark: SparkSession, table_dir: str, k: int = 10,
                             base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The k most polarised books of the feed, from the current star buckets."""
    buckets = feed_book_star_buckets(spark, table_dir).where(F.col("asin").isNotNull())
    polar = buckets.where((F.col("other_points") >= 1)
                          & (F.col("five_stars") > F.col("other_points"))
                          & (F.col("one_stars") > F.col("other_points")))
    rated = polar.withColumn(
        "ratio", (F.col("five_stars") + F.col("one_stars")).cast("double") / F.col("other_points"))
    return top_k(rated, "ratio", "asin", k).withColumn("url", product_url("asin", base_url))
