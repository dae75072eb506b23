"""Writers of results.

* ``write_json_lines`` / ``read_json_lines``: leaderboards as JSON Lines,
  read back with an explicit schema (the writer leaves NULL fields out).
* ``overwrite_table``: a Parquet table replaced on every run, optionally
  partitioned.
* ``write_new_version`` / ``read_current_version``: a table whose replacement
  is atomic for readers.  Each write goes to a new ``v=<stamp>`` folder; the
  committer writes ``_SUCCESS`` only after every file is in place, and readers
  take the newest version that has it.  A failed or running write is never
  seen, the table can be rebuilt from its own current version, and nothing is
  ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines into ``path``, replacing its contents."""
    df.write.mode("overwrite").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines written by ``write_json_lines`` with an explicit schema."""
    return spark.read.schema(schema).json(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing the previous one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been completed."""
    jvm, fs, folder = _hadoop_fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it does not exist."""
    _, fs, root = _hadoop_fs(spark, path)
    if not fs.exists(root):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the fully written versions under ``table_dir``, oldest first."""
    return [name for name in list_folders(spark, table_dir)
            if name.startswith(_VERSION_PREFIX) and is_committed(spark, f"{table_dir.rstrip('/')}/{name}")]


def write_new_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table at ``table_dir``.

    Returns the version's folder.  Version names sort by write time.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_dir.rstrip('/')}/{_VERSION_PREFIX}{stamp}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest fully written version of the table at ``table_dir``."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{versions[-1]}")
