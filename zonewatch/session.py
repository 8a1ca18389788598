"""Session helpers: UTC time handling and the shared working folder.

Jobs that write tables, checkpoints or reports put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  The library never invents a machine-local folder; callers that run
without that setting (tests, a laptop) set it on the session first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Epoch seconds, ISO-8601 text without an offset and the ``yyyy-MM-dd
    HH:mm:ss`` document ids are all defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing job state to a machine-local
    folder would not survive the loss of an executor on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call SparkContext.setCheckpointDir) before running jobs that write"
        )
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/zonewatch/{job}/{uuid.uuid4().hex}"


def build_session(app: str = "zonewatch", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    AQE stays on so shuffle partition counts, skewed joins and join strategies
    are re-planned from runtime statistics.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark
