"""Locations of job outputs and checkpoints.

Jobs write under the folder a cluster names in ``spark.checkpoint.dir``: a
shared, fault-tolerant file system, so a lost executor or a restarted
driver finds every committed output.  Each run gets a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or S3)"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/dnsflow/{job}/{uuid.uuid4().hex}"
