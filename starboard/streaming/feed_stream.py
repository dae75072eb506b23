"""Streaming ingest of the JSON Lines feed.

Files of feed lines land in a folder (any layout below it).  Each micro-batch is
validated and parsed exactly as in the batch ingest, reduced to its latest valid
line per (reviewerID, asin) by (arrived_at, file_name, line_number), and compared
with the latest line known before.  What changed is appended to a change log:

* ``change = +1`` rows carry a pair's new latest review in full;
* ``change = -1`` rows retract the version it replaces (pair, rating, date
  text and arrival order only).

Redelivered or older lines change nothing and emit nothing, so late data is
never dropped and never double counted: the result depends only on the set of
lines seen, not on their order.  Downstream aggregates sum ``change``, so a
correction moves a review from its old bucket to its new one.

Takedowns may arrive as a second stream.  Their pairs are kept in a log of their
own; a pair in it is never published again, and its published review is retracted.
So it makes no difference which of the two arrives first.

The logs are the only state.  A micro-batch is written to a folder of its
own, which appears whole or not at all; a batch that is repeated after a stop
finds its folder and writes nothing, so every change is there exactly once.
``compact_feed_reviews`` folds the log into a table of latest reviews, from which
later batches and readers start.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from starboard.operators.filters import without_pairs
from starboard.operators.latest import latest_per_key
from starboard.sources.feed_json import REVIEW_FIELDS, parse_feed_lines
from starboard.sources.sinks import (
    committed_versions, is_committed, list_folders, read_current_version, write_new_version,
)

FEED_LINE_SCHEMA = "arrived_at timestamp, file_name string, line_number bigint, value string"
TAKEDOWN_SCHEMA = "reviewerID string, asin string"
PAIR = ("reviewerID", "asin")
ARRIVAL_ORDER = ("arrived_at", "file_name", "line_number")
REVIEW_COLUMNS = ("file_name", "line_number", "arrived_at", *[n for n, _ in REVIEW_FIELDS])
CHANGE_SCHEMA = ", ".join(
    ["batch bigint", "change int", "file_name string", "line_number bigint", "arrived_at timestamp"]
    + [f"{n} {t}" for n, t in REVIEW_FIELDS])
QUARANTINE_SCHEMA = "file_name string, line_number bigint, value string, reason string"
# What a retraction says about the version it takes back.
_RETRACTED = (*PAIR, *ARRIVAL_ORDER, "overall", "reviewTime")


def feed_line_stream(spark: SparkSession, landing_dir: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines (arrived_at, file_name, line_number, value) from Parquet files as they land."""
    reader = (spark.readStream.schema(FEED_LINE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch-{batch_id:012d}"


def _read_log(spark: SparkSession, path: str, schema: str, after: int = -1, before: int | None = None) -> DataFrame:
    """The batches of a log with numbers above ``after`` and below ``before``; others are not even listed."""
    chosen = [name for name in list_folders(spark, path) if name.startswith("batch-")
              and after < int(name[6:]) and (before is None or int(name[6:]) < before)
              and is_committed(spark, f"{path.rstrip('/')}/{name}")]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/{name}" for name in chosen])


def _known_reviews(spark: SparkSession, changes_dir: str, table_dir: str | None) -> DataFrame:
    """Versions among which each pair's latest review is: the compacted table and later inserts."""
    inserts = lambda after: (_read_log(spark, changes_dir, CHANGE_SCHEMA, after).where(F.col("change") == 1)
                             .select(*REVIEW_COLUMNS))
    if table_dir is None or not committed_versions(spark, table_dir):
        return inserts(-1)
    table = read_current_version(spark, table_dir)
    covered = table.select("batch").first()  # the same in every row
    return table.select(*REVIEW_COLUMNS).unionByName(inserts(covered[0] if covered and covered[0] is not None else -1))


def review_changes(latest: DataFrame, known: DataFrame) -> DataFrame:
    """Insertions and retractions that bring ``known`` up to date with ``latest``.

    ``latest`` has one row per pair.  Only the versions of its pairs are looked
    up, and of those only the columns that a retraction needs.
    """
    pairs = latest.select(*PAIR)
    before = latest_per_key(known.select(*_RETRACTED).join(pairs, list(PAIR), "left_semi"), PAIR, ARRIVAL_ORDER)
    before = before.select(*PAIR, F.struct(*_RETRACTED).alias("_before"))
    joined = latest.join(before, list(PAIR), "left")
    order = F.struct(*ARRIVAL_ORDER)
    newer = F.col("_before").isNull() | (order > F.struct(*[F.col(f"_before.{c}") for c in ARRIVAL_ORDER]))
    changes = F.when(F.col("_before").isNull(), F.array(F.lit(1))).otherwise(F.array(F.lit(-1), F.lit(1)))
    signed = joined.where(newer).withColumn("change", F.explode(changes))
    old = {c: F.col(f"_before.{c}") for c in _RETRACTED}
    return signed.select("change", *[F.when(F.col("change") == 1, F.col(c)).otherwise(old.get(c, F.lit(None))).alias(c)
                                     for c in REVIEW_COLUMNS])


def start_with_state_partitions(spark: SparkSession, state_partitions: int | None, start):
    """Call ``start()`` with ``state_partitions`` shuffle partitions for that query only.

    A streaming query fixes its number of state partitions in its checkpoint
    when it first starts, taking it from the session setting at ``start()``;
    the session setting is restored right after.  Size it for the number of
    keys in state (one state store per partition and micro-batch).
    """
    if not state_partitions:
        return start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, before)


def _withdrawn(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """Retractions of the latest known reviews of ``pairs``."""
    last = latest_per_key(known.select(*_RETRACTED).join(pairs, list(PAIR), "left_semi"), PAIR, ARRIVAL_ORDER)
    return last.select(F.lit(-1).alias("change"),
                       *[F.col(c) if c in _RETRACTED else F.lit(None).alias(c) for c in REVIEW_COLUMNS])


def start_feed_ingest(spark: SparkSession, landing_dir: str, changes_dir: str,
                      quarantine_dir: str, checkpoint_dir: str, available_now: bool = True,
                      files_per_trigger: int | None = None, processing_time: str = "1 minute",
                      table_dir: str | None = None, takedown_landing_dir: str | None = None,
                      takedowns_dir: str | None = None) -> StreamingQuery:
    """Start the ingest into the change log and the quarantine.

    With ``available_now`` it processes what has landed and stops; otherwise it
    runs continuously on a ``processing_time`` trigger.  It resumes from
    ``checkpoint_dir`` after a stop.  ``table_dir`` is the table that
    ``compact_feed_reviews`` writes, if any.  Takedowns (reviewerID, asin) are read
    as they land in ``takedown_landing_dir`` and logged in ``takedowns_dir``.
    """
    def withdraw(rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """All pairs withdrawn so far, and those that this batch withdraws first."""
        session, folder = rows.sparkSession, _batch_folder(takedowns_dir, batch_id)
        if not is_committed(session, folder):
            rows.where("is_takedown").select(*PAIR).dropna().distinct().write.mode("overwrite").parquet(folder)
        earlier = _read_log(session, takedowns_dir, TAKEDOWN_SCHEMA, before=batch_id)
        own = session.read.schema(TAKEDOWN_SCHEMA).parquet(folder)
        return earlier.unionByName(own), own.join(earlier, list(PAIR), "left_anti")

    def ingest(rows: DataFrame, batch_id: int) -> None:
        changes, quarantine = (_batch_folder(d, batch_id) for d in (changes_dir, quarantine_dir))
        session = rows.sparkSession
        lines = rows.where("not is_takedown").select("arrived_at", "file_name", "line_number", "value")
        parsed = parse_feed_lines(lines).where(~F.col("is_blank")).persist()
        try:
            if not is_committed(session, quarantine):
                (parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "value", "reason")
                 .write.mode("overwrite").parquet(quarantine))
            if not is_committed(session, changes):
                latest = latest_per_key(parsed.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS), PAIR, ARRIVAL_ORDER)
                known = _known_reviews(session, changes_dir, table_dir)
                if takedowns_dir is None:
                    found = review_changes(latest, known)
                else:
                    withdrawn, fresh = withdraw(rows, batch_id)
                    found = review_changes(without_pairs(latest, withdrawn, PAIR), known).unionByName(_withdrawn(known, fresh))
                found.select(F.lit(batch_id).cast("bigint").alias("batch"), "*").write.mode("overwrite").parquet(changes)
        finally:
            parsed.unpersist()

    arriving = feed_line_stream(spark, landing_dir, files_per_trigger).withColumn("is_takedown", F.lit(False))
    if takedowns_dir is not None:
        takedowns = spark.readStream.schema(TAKEDOWN_SCHEMA).option("recursiveFileLookup", "true")
        if files_per_trigger:
            takedowns = takedowns.option("maxFilesPerTrigger", str(files_per_trigger))
        arriving = arriving.unionByName(takedowns.parquet(takedown_landing_dir).withColumn("is_takedown", F.lit(True)),
                                        allowMissingColumns=True)
    writer = (arriving.writeStream.foreachBatch(ingest)
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_feed_reviews(spark: SparkSession, changes_dir: str, table_dir: str | None = None,
                         takedowns_dir: str | None = None) -> DataFrame:
    """The ingest's result: one row per pair, its latest valid line, without withdrawn pairs."""
    latest = latest_per_key(_known_reviews(spark, changes_dir, table_dir), PAIR, ARRIVAL_ORDER)
    return latest if takedowns_dir is None else without_pairs(latest, _read_log(spark, takedowns_dir, TAKEDOWN_SCHEMA), PAIR)


def compact_feed_reviews(spark: SparkSession, changes_dir: str, table_dir: str) -> DataFrame:
    """Write the latest reviews as the next version of the table at ``table_dir`` and return it.

    The table says which batches it covers; safe while the ingest runs.
    """
    through = max((int(name[6:]) for name in list_folders(spark, changes_dir) if name.startswith("batch-")
                   and is_committed(spark, f"{changes_dir.rstrip('/')}/{name}")), default=None)
    latest = current_feed_reviews(spark, changes_dir, table_dir)
    # rows of a batch that ends meanwhile may be in the table already; reading them again changes nothing
    write_new_version(latest.withColumn("batch", F.lit(through).cast("bigint")), table_dir)
    return read_current_version(spark, table_dir).select(*REVIEW_COLUMNS)


def read_quarantine_stream_output(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined lines written by the streaming ingest."""
    return _read_log(spark, quarantine_dir, QUARANTINE_SCHEMA)
