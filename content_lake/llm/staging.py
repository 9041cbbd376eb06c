"""Cutting lineage: intermediate tables written once to the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from content_lake.session import new_run_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a Parquet table of this run and return a scan of it.

    The scan has no upstream plan, so a lost executor costs a re-read rather than a
    recomputation, and Spark knows the table's size when it plans the next join.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
