"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on. Adaptive execution re-plans joins and
# partition counts from runtime statistics and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "revlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's defaults applied.

    ``master`` is left to ``spark-submit`` when not given, so the same entry
    point runs locally and on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Every executor must reach it, so a
    machine-local temporary folder is never substituted for it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir returns a per-application sub-folder; use its parent
        # so that stream checkpoints and tables sit beside RDD checkpoints.
        return current.rsplit("/", 1)[0]
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative and streaming jobs need a "
        "folder that every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` has a checkpoint folder; return the shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/revlens/{kind}/{uuid.uuid4().hex}"
