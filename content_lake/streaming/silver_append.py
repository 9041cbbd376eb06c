"""Landed lines appended to silver continuously, exactly once per line.

The file sink records every committed micro-batch in its metadata log next to
the query checkpoint, so a restarted query neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.layers import PARTITIONS


def start_silver_append(stream: DataFrame, silver_root: str, checkpoint: str, available_now: bool = True):
    """Start appending a stream of landed rows to silver partitioned by endpoint and day."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", silver_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITIONS)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def silver_row_counts(spark: SparkSession, silver_root: str) -> DataFrame:
    """Rows per (endpoint, ingestion_date) of what the sink committed."""
    return (
        spark.read.schema("endpoint string, ingestion_date date").parquet(silver_root)
        .groupBy(*PARTITIONS)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
