"""Session helpers: a tuned SparkSession and a shared scratch location."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE coalesces small shuffle partitions,
# splits skewed ones and turns joins into broadcasts at run time when a side
# proves small; the UTC time zone keeps date arithmetic stable everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "starforge", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the recommended settings.

    On a cluster, leave ``master`` unset and let ``spark-submit`` choose.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory. Raises when
    neither is set: a machine-local temporary folder would not survive the
    loss of an executor, so the jobs never pick one themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate data")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for intermediate tables."""
    return f"{checkpoint_root(spark)}/starforge-{name}-{uuid.uuid4().hex}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let tables that are opened meanwhile be listed by a few tasks per core.

    By itself Spark starts a task for every folder. With thousands of folders,
    starting the tasks takes longer than the listing.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging data).

    Only ever called on paths returned by ``scratch_path``; never on a path
    that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
