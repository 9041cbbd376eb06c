"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTENT_COLUMNS = (
    "id", "endpoint", "title", "summary", "news_site", "url", "image_url",
    "published_at", "updated_at", "featured", "authors", "launches", "events",
    "ingestion_date",
)
ENDPOINTS = ("articles", "blogs", "reports")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))
