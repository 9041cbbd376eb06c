"""Layer refreshes: one landing day to silver, all silver history to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, trends
from ..sources import layers


def gold_tables(content: DataFrame) -> dict[str, DataFrame]:
    """The four count tables computed from the (written) enriched content."""
    daily = trends.trends_daily(content)
    by_source = trends.sources_activity_daily(content)
    return {
        "trends_daily": daily,
        "trends_monthly": trends.trends_monthly(daily),
        "sources_activity_daily": by_source,
        "sources_activity_monthly": trends.sources_activity_monthly(by_source),
    }


def refresh_silver(spark: SparkSession, bronze_day: DataFrame, silver_root: str, run_date: str) -> DataFrame:
    """Write one landing day to silver (replacing that day) and return the day read back."""
    layers.silver_refresh(bronze_day, silver_root, run_date)
    back = layers.silver_read(spark, silver_root, bronze_day.schema)
    return back.where(F.col("ingestion_date") == F.lit(run_date).cast("date"))


def convert_days(spark: SparkSession, bronze_root: str, silver_root: str, run_dates: list[str]) -> DataFrame:
    """Convert landing days from bronze JSON lines to silver in one write, replacing those days; returns all silver."""
    if not run_dates or not all(run_dates):
        raise ValueError("run dates are required")
    days = [F.lit(day).cast("date") for day in run_dates]
    landed = layers.bronze_scan_all(spark, bronze_root)
    layers.silver_write(landed.where(F.col("ingestion_date").isin(*days)), silver_root)
    return layers.silver_read(spark, silver_root, landed.schema)


def refresh_gold(spark: SparkSession, silver_history: DataFrame, gold_root: str) -> dict[str, int]:
    """Rebuild the five gold tables from all silver history; returns their row counts.

    Without any silver it fails before a table is replaced, so earlier gold stays.
    """
    if silver_history.isEmpty():
        raise FileNotFoundError("no silver history to build gold from")
    content = enrich.content_enriched(silver_history)
    return layers.gold_write(spark, content, gold_root, gold_tables)
