"""API metadata snapshots: one opaque document per ingestion day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_per_day(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot of each day (ties to the greater snapshot_id); payload untouched."""
    w = Window.partitionBy("ingestion_date").orderBy(F.desc("fetched_at"), F.desc("snapshot_id"))
    return (
        snapshots.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("ingestion_date", "fetched_at", "payload")
    )


def info_write(snapshots: DataFrame, root: str) -> None:
    """Keep one document per day under that day's partition; a rerun replaces only its days."""
    (
        latest_per_day(snapshots)
        .repartition("ingestion_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(root)
    )


def info_read(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents; none if nothing was written."""
    return spark.read.schema("ingestion_date date, fetched_at timestamp, payload string").parquet(root).select(
        "ingestion_date", "fetched_at", "payload"
    )
