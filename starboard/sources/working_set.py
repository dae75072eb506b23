"""A working set shared by several analyses.

Running many analyses over one input reads it once per analysis.  When the
input is expensive to produce (a JSON scan, a merge), materialise the columns
the analyses use once and release them afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from starboard.config import fresh_output_dir

# The columns every analysis reads.
ANALYSIS_COLUMNS = ("reviewerID", "reviewerName", "asin", "overall", "reviewTime")


@contextmanager
def cached_reviews(reviews: DataFrame, columns: tuple[str, ...] = ANALYSIS_COLUMNS,
                   level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist only ``columns`` of ``reviews`` while the block runs, then release them.

    Spilling to disk keeps a working set larger than memory usable; lost
    blocks are recomputed from the input, so losing an executor costs time,
    not results.
    """
    working = reviews.select(*[c for c in columns if c in reviews.columns]).persist(level)
    try:
        yield working
    finally:
        working.unpersist()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    This cuts the lineage: later steps survive a lost executor without
    repeating the earlier ones.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
