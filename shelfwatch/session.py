"""Spark session settings the jobs rely on, and where they cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects; a cluster's own settings take precedence.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "shelfwatch", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, write result tables or keep streaming state work
    below it. Only a local-mode session without that setting gets a fresh
    folder of its own; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(sc.applicationId)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        d = _LOCAL_DIRS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="shelfwatch-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the checkpoint folder, for one run."""
    return job_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
