"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC session time (dates and months are
# computed in UTC), adaptive execution for runtime re-planning of joins,
# partition counts and skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "barlake", **conf: str
) -> SparkSession:
    """Create (or reuse) a session with the library's default settings.

    ``conf`` maps Spark setting names to values and overrides the defaults,
    for example ``build_session("local[8]", **{"spark.driver.memory": "8g"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def object_store_settings(
    endpoint: str, access_key: str, secret_key: str, path_style: bool = True
) -> dict[str, str]:
    """Hadoop settings to read and write an S3-compatible store through ``s3a://``.

    Pass them to :func:`build_session`; the ``hadoop-aws`` jar must be on
    the classpath.  Credentials are arguments, never defaults.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def _checkpoint_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that stage data"
        )
    # A single-machine session has no shared storage to name, so a folder on
    # this machine serves as its checkpoint folder.
    local_dir = tempfile.mkdtemp(prefix="barlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(local_dir)
    spark.conf.set("spark.checkpoint.dir", local_dir)
    return local_dir


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the session's shared checkpoint folder.

    Jobs that stage intermediate tables, write outputs for read-back or keep
    streaming checkpoints take their location from here, so everything lands
    on storage every executor shares.  Each call returns a new, unused path.
    """
    root = _checkpoint_root(spark).rstrip("/")
    return f"{root}/barlake-work/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, eager: bool = True):
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
