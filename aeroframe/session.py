"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Read and label all times in UTC.

    The feed writes UTC times with a literal ``Z``; parsing, months and weekdays
    follow the session time zone, so every job pins it to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` is used when the session sets it; ``fallback`` is
    only for sessions without one, such as local tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's folder, else set ``fallback``."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        spark.sparkContext.setCheckpointDir(conf_root)
        return spark.sparkContext.getCheckpointDir() or conf_root
    return checkpoint_root(spark, fallback)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables of this session.

    ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a fresh temporary folder; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        ensure_checkpoint_dir(spark)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="aeroframe-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def checkpointed(df):
    """``df.checkpoint()`` into the session's shared checkpoint folder (set from the session first)."""
    work_root(df.sparkSession)
    return df.checkpoint()


def job_folder(root: str, name: str) -> str:
    """A fresh sub-folder name under ``root`` for one run of one job."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(app: str = "aeroframe", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the library out; clusters bring their own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark
