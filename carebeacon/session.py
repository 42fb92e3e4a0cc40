"""Session helpers: a local session for development and the shared work folder.

Jobs that must cut lineage, keep streaming state or write intermediate tables
use the folder the cluster names in ``spark.checkpoint.dir``.  It is read from
the session; a private folder is only created when the setting is absent, which
happens in local runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "carebeacon") -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, creating a private one if unset.

    The private folder is only for sessions without ``spark.checkpoint.dir``
    (local runs and tests); it also becomes the context's checkpoint folder.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carebeacon-"))
        base = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/carebeacon/{purpose}-{uuid.uuid4().hex[:12]}"
