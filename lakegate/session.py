"""Session helpers: a configured SparkSession and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def get_session(master: str | None = None, app_name: str = "lakegate", **conf: str) -> SparkSession:
    """Return a SparkSession configured for the library's jobs.

    Timestamps are read and written in UTC, adaptive execution is on (it
    coalesces small shuffles and splits skewed join partitions at runtime),
    and the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` as the cluster names it.  Only a local
    session without one gets a fresh temporary folder, which is then set as
    its checkpoint folder too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="lakegate-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local folder."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan:
    it is computed once, and the lineage (and the plan the optimizer has to
    work through) starts again from the written rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
