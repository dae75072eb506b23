"""Session settings and the shared work folder.

Jobs that write (exports, merged tables, streaming state) need a folder every
executor can reach.  We take it from the session's ``spark.checkpoint.dir``
setting, which a cluster points at shared storage.  Only on a local master with
no such setting do we create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "starboard",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE re-plans joins, splits skewed join partitions and coalesces small
    shuffle partitions at run time; streaming state lives in RocksDB, which
    keeps the per-key state of aggregates off the JVM heap;
    the session time zone is UTC (review timestamps are UTC) and the web UI
    is off.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a fresh private folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    configured = sc.getCheckpointDir() if sc is not None else None
    if not configured:
        configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write outputs and state there")
    folder = tempfile.mkdtemp(prefix="starboard-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run of a job."""
    return f"{session_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Operators with Python functions in tasks need the package on the executors.  A cluster installs
    it or passes it with ``--py-files``; on a local master we zip the package
    once per application and add it with ``addPyFile``.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED_TO:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="starboard-py-"), "starboard.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)
