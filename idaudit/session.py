"""Spark session helpers.

Jobs never build their own session; they take the caller's.  These helpers
give command-line runs a sensible local session and make sure a reliable
checkpoint folder is known before a job cuts lineage with ``checkpoint()``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Checkpoint tables that this process has written and not yet deleted.
_written: list[str] = []


def build_session(app_name: str = "idaudit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return (or create) a session with the settings the jobs rely on.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time; timestamps are handled in
    UTC; the web UI is off because batch runs have no use for it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is set.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file
    system) and must be set: executors cannot read a folder on the driver's
    disk.  Only a local session that names none (tests, a laptop) gets a
    fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="idaudit-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame, files: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage: every later use (for example partition-wise numbering
    and the offsets computed from it) sees exactly the same rows, and a lost
    executor re-reads the written files instead of re-running a
    partition-order-dependent computation.  One write job; the read-back is
    columnar, so later steps read only the columns they use.

    The returned DataFrame reads the table lazily, so it stays until the
    application ends and is then deleted.  A job that has written its results
    deletes its tables at once through ``scratch_tables``.

    ``files`` limits the number of files, for tables known to be small next to
    the number of shuffle partitions.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "idaudit-tables", uuid.uuid4().hex)
    (df.coalesce(files) if files else df).write.option("compression", "zstd").parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name on the shared checkpoint storage, deleted when the application ends."""
    path = os.path.join(ensure_checkpoint_dir(spark), "idaudit-tables", uuid.uuid4().hex)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop_path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoint tables written inside the block when it ends.

    Results must be written out before the block ends.
    """
    before = len(_written)
    try:
        yield
    finally:
        for path in _written[before:]:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
        del _written[before:]
