"""Questions answered from the warehouse star schema.

Spark broadcasts a dimension where its size allows; facts are aggregated with
partial (map-side) aggregation, so a source holding a large share of facts is
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_join(fact: DataFrame, dim_date: DataFrame, dim_source: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Each content fact with its calendar day, source and topic; unmatched facts dropped."""
    return (
        fact.select("content_key", "date_key", "source_key", "topic_key")
        .join(dim_date.select("date_key", "year", "month", "day"), "date_key")
        .join(dim_source.select("source_key", "news_site", "content_type"), "source_key")
        .join(dim_topic.select("topic_key", "topic_name"), "topic_key")
        .select("content_key", "year", "month", "day", "news_site", "content_type", "topic_name")
    )


def topic_trends_by_month(trends: DataFrame, dim_date: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Total items per (year, month, topic) from the daily trend facts, busiest topic first."""
    return (
        trends.join(dim_date.select("date_key", "year", "month"), "date_key")
        .join(dim_topic.select("topic_key", "topic_name"), "topic_key")
        .groupBy("year", "month", "topic_name")
        .agg(F.sum("items_count").cast("bigint").alias("total_items"))
        .orderBy("year", "month", F.desc("total_items"), "topic_name")
    )


def active_sources_by_month(fact: DataFrame, dim_date: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Content facts per (year, month, news_site, content_type), most active first."""
    return (
        fact.select("date_key", "source_key")
        .join(dim_date.select("date_key", "year", "month"), "date_key")
        .join(dim_source.select("source_key", "news_site", "content_type"), "source_key")
        .groupBy("year", "month", "news_site", "content_type")
        .agg(F.count(F.lit(1)).alias("total_items"))
        .orderBy("year", "month", F.desc("total_items"), "news_site", "content_type")
    )


def top_sources(fact: DataFrame, dim_source: DataFrame, n: int = 10) -> DataFrame:
    """The n (news_site, content_type) pairs with most facts; ties by site, then type."""
    return (
        fact.select("source_key")
        .join(dim_source.select("source_key", "news_site", "content_type"), "source_key")
        .groupBy("news_site", "content_type")
        .agg(F.count(F.lit(1)).alias("total_items"))
        .orderBy(F.desc("total_items"), "news_site", "content_type")
        .limit(n)
    )


def warehouse_reconcile(by_topic: DataFrame, by_source: DataFrame) -> DataFrame:
    """Per month, items counted by trend facts against items counted by content facts."""
    t = by_topic.groupBy("year", "month").agg(F.sum("total_items").alias("trend_items"))
    s = by_source.groupBy("year", "month").agg(F.sum("total_items").alias("fact_items"))
    j = t.join(s, ["year", "month"], "full_outer").fillna(0, subset=["trend_items", "fact_items"])
    return j.select(
        "year", "month",
        F.col("trend_items").cast("bigint").alias("trend_items"),
        F.col("fact_items").cast("bigint").alias("fact_items"),
        (F.col("trend_items") - F.col("fact_items")).cast("bigint").alias("difference"),
    )
