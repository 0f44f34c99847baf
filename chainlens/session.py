"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew joins),
# UTC as session zone (only used for display; all day arithmetic is on epoch
# seconds), and checkpoints that go when nothing refers to them any more.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_RUN_FOLDER = "chainlens.run.folder"


def build_session(app_name: str = "chainlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, named by ``spark.checkpoint.dir`` or set on the context.

    Only a local session may leave it open: it then takes a folder under the SQL warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_chainlens_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Where the session's intermediate tables lie: the checkpoint folder, or that of its run."""
    return spark.conf.get(_RUN_FOLDER, None) or checkpoint_root(spark).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for the tables one run writes."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[SparkSession]:
    """A session with the same settings, whose intermediate tables are deleted at the end.

    Store what is needed of them before; tables that other sessions wrote stay.
    """
    own, folder = spark.newSession(), work_folder(spark, "run")
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set(_RUN_FOLDER, folder)
    try:
        yield own
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df``, written once to the shared work folder and read back, so that later steps neither
    repeat its work nor depend on the executors that did it. Hashes and addresses take much less
    space with ``compression`` 'zstd'."""
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
