"""Session helpers: recommended settings and a shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects; callers building their own session
# can pass these to ``SparkSession.builder.config``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "sentiloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and model folders of the ready-made
    jobs live below it, so that they survive the loss of any executor.  When the
    setting is missing on a local session a fresh folder is taken; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="sentiloom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def table_dir(spark: SparkSession, name: str) -> str:
    """The application's place for a table that later runs replace."""
    return f"{checkpoint_root(spark)}/sentiloom/tables/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/sentiloom/{name}-{uuid.uuid4().hex[:12]}"
