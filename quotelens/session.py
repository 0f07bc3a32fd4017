"""Session construction and the shared working folder.

Jobs that must write tables (request logs, quarantines, snapshots) or cut
lineage write under the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "quotelens", **conf) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; an error if the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output and checkpoints"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{checkpoint_root(spark)}/quotelens/{job}/{uuid.uuid4().hex}"


def stage(df):
    """Materialise a frame that several branches of a plan read, once.

    A reliable checkpoint in the shared folder: every branch then reads the
    stored rows instead of recomputing the lineage (a parse or a shuffle), and
    a lost executor costs a re-read, not a recomputation.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
