"""Spark session settings and the shared storage locations jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins at runtime: it turns a
# sort-merge join into a broadcast join only when the measured side is small,
# splits skewed join partitions (one user may own a large share of the log)
# and coalesces tiny shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "clickweave",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the settings above.

    ``shuffle_partitions`` should be sized so one shuffle partition stays in
    the low hundreds of megabytes at the target data size; AQE coalesces the
    small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming queries keep their
    offsets and state there. The setting must name storage that every
    executor and the driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's table warehouse, ``spark.sql.warehouse.dir``.

    Left unset, Spark names a folder under the working directory, of which each
    machine has its own. Tables then go below ``spark.checkpoint.dir``, which
    all machines share; only a local session may do without both.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if root.removeprefix("file:").replace("//", "/") != os.path.join(os.getcwd(), "spark-warehouse"):
        return root
    if spark.sparkContext.master.startswith("local") and not spark.sparkContext.getConf().get("spark.checkpoint.dir", spark.conf.get("spark.checkpoint.dir", None)):
        return root
    return f"{checkpoint_root(spark)}/warehouse"


def dataset_tag(data_dir: str) -> str:
    """A short stable name for a source folder, used to keep the tables and
    checkpoints derived from different source folders apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
