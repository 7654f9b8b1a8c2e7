"""Session helpers: a local session for tests and the shared checkpoint folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private folder, because on a single machine a local path is
the shared path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sparkfolio")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    A local-mode session with neither gets a fresh private folder; a cluster
    session without one is an error, since a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context appends a per-application subfolder; its parent is the base.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="sparkfolio-checkpoint-")
    spark.conf.set(_CHECKPOINT_KEY, base)
    sc.setCheckpointDir(base)
    return base


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint folder for one run's files."""
    return f"{checkpoint_dir(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
