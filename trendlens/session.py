"""Session settings the jobs rely on, and the shared folder for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job here: AQE re-plans shuffles and joins from
# runtime sizes (coalescing small partitions, splitting skewed ones, turning
# a join into a broadcast only once the small side is measured), and UTC
# keeps timestamp rendering independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trendlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep stream progress there, so it must be on
    storage every executor and the driver can reach. It is read from the
    session, never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
    )


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for results that read it more than once.

    Unlike a cached table it holds no executor memory and outlives lost executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def job_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's files under the shared checkpoint folder.

    ``trendlens.output.dir``, when set, is used as the parent instead.
    """
    import uuid

    parent = spark.conf.get("trendlens.output.dir", None) or checkpoint_dir(spark)
    return parent.rstrip("/") + f"/trendlens-{purpose}-{uuid.uuid4().hex}"
