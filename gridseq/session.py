"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC so that TIMESTAMP_NTZ columns convert
# without daylight-saving jumps, AQE for runtime coalescing and skew splits,
# Arrow for the few grouped pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints written by jobs are deleted once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gridseq", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    On a cluster, pass ``master=None`` and let spark-submit decide, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; jobs read it and never invent a
    machine-local one. Only when the setting is absent on a local session
    (as in tests) is a fresh scratch folder created and recorded.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="gridseq-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def materialize(df, keep_partitions: bool = False):
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it.

    Used where one intermediate feeds several branches of a plan: the
    branches read the written data instead of recomputing it, and the
    lineage is cut, so a lost executor does not replay the upstream stages.

    With ``keep_partitions`` the branches also know how the rows are partitioned
    and need not shuffle them again. Spark knows that only of a plan that cannot
    change while it runs, so adaptive execution is then off for this one job.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if not keep_partitions:
        return df.checkpoint(eager=True)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        written = df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # Columns of their own, so that the rows can be joined with the tables they come from.
    return written.select(*[F.col(c).alias(c) for c in written.columns])
