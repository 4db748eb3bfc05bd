"""Session settings the link-graph jobs are tuned for.

The jobs only use DataFrame operations, so they run on any session.  These
settings are what a production submission should carry: adaptive execution
re-plans joins from real shuffle sizes (runtime broadcast only below a fixed
byte threshold), coalesces small shuffle partitions, and splits the partitions
of hot join keys (one link target can hold a tenth or more of all link rows).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`; callers may override any of them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A partition is skewed when it is 4x the median and above 64 MiB; it is then
    # split into advisory-sized pieces, replicating the other side's partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    # Runtime broadcast only for sides measured below this size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "linkgraph",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder iterative jobs cut lineage into.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a private folder of its own, since a
    machine-local folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared "
                "checkpoint folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="linkgraph-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    token = os.urandom(6).hex()
    return f"{base.rstrip('/')}/{name}-{token}"


def checkpointed(df):
    """Reliable checkpoint of ``df`` into the shared checkpoint folder (lineage cut)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str = "stage"):
    """``df`` written as Parquet to a new folder under the checkpoint folder, and read from there.

    The copy has a lineage and a size estimate of its own.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
