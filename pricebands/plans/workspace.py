"""Working folders of a run, placed under the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the session's checkpoint folder.

    The checkpoint folder is the shared, reliable location the cluster names in
    ``spark.checkpoint.dir``; nothing is placed on a machine-local path.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) to run jobs that keep state")
    return f"{base.rstrip('/')}/pricebands/{name}-{uuid.uuid4().hex[:12]}"
