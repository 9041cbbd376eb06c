"""Where jobs write: folders below the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor can
reach. Jobs never fall back to a machine-local temporary folder; a session
without a checkpoint folder is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a shared folder before running jobs that write"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{work_root(spark)}/content_lake/{job}/run-{uuid.uuid4().hex}"


def written(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` as a table in a folder of its own and return a scan of it.

    The scan has no upstream plan, so a lost executor costs a re-read rather than a
    recomputation, and Spark knows the table's size when it plans the next join.
    """
    path = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
