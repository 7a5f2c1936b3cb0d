"""Session settings and the shared working folder of a job.

Jobs that publish tables (histories, reports, staged sheets) write beneath the
folder that the cluster names in ``spark.checkpoint.dir``, a location every
executor can reach. Each run takes a fresh subfolder, so nothing is ever
overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings this library is designed for: UTC session, ANSI SQL, adaptive
# execution with partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake", **conf) -> SparkSession:
    """A session with the recommended settings plus any ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/ledgerlake/{purpose}-{uuid.uuid4().hex[:12]}"
