"""Spark session settings the jobs are written for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dimension sides are broadcast when their measured size allows it.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Windows and aggregates must be partitioned on all their keys, so a
    # partitioning on a hot vehicle alone is never reused for (vehicle, day).
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "rigline", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on.

    On a cluster ``master`` stays None so spark-submit decides; tests pass
    ``local[*]``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster setting always wins.  ``fallback`` is used (and set on the
    context) only when the session names none, as in local tests.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session without that setting gets a temporary one.

    A cluster without it is refused, since its machines share no local disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    return checkpoint_dir(spark, None if configured else tempfile.mkdtemp(prefix="rigline-")).rstrip("/")


def materialize(df, always: bool = False):
    """Cut lineage of a result read several times: a reliable checkpoint in the shared folder.

    Without a configured checkpoint folder the DataFrame is returned as is
    (and recomputed by each reader), unless ``always`` is set: it then needs
    a shared folder.
    """
    spark = df.sparkSession
    if always:
        shared_folder(spark)
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    return df
