"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC wall clock, adaptive execution with skew
# splitting and partition coalescing, and ANSI SQL semantics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Sizing for large clusters (hundreds of terabytes over about a thousand
# executors): scan splits and post-shuffle partitions of about 256 MB, and
# enough initial shuffle partitions that adaptive execution coalesces down
# from them instead of being capped by them. Broadcasts keep Spark's default
# size threshold.
MB = 1024 * 1024
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * MB),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MB),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * MB),
}


def build_session(app_name: str = "trendline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create or fetch a session configured with ``RECOMMENDED_CONF``, plus
    ``CLUSTER_CONF`` when ``cluster`` is set; explicit arguments win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder that ``spark.checkpoint.dir`` names.

    On a cluster this folder must be on shared storage; jobs never invent a
    machine-local one there. Only a local-mode session without the setting
    gets a fresh temporary folder, registered once for the whole session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for jobs that "
                "write tables or checkpoints")
        root = tempfile.mkdtemp(prefix="trendline-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique path under the checkpoint root for one job run; the
    writer that uses it creates the folder."""
    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/trendline-work/{job}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path as Hadoop sees it, and the file system it is on."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    folder, system = _hadoop_path(spark, path)
    return system.exists(folder)


@contextmanager
def temporary_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written under the checkpoint root and read back, for as long as the
    block runs; its folder is deleted afterwards.

    The result no longer depends on the tables that ``df`` came from, so those can
    be overwritten with it.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder, system = _hadoop_path(spark, path)
        system.delete(folder, True)
