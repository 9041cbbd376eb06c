"""Count tables over current items and the questions asked of them.

Monthly tables are rolled up from the daily ones, so the per-item rows are
scanned and shuffled once; the daily table is small (days x topics or days x
sources) and its partial aggregation happens map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import month_text
from .enrich import token_counts


def trends_daily(gold: DataFrame) -> DataFrame:
    """Items per (published_date, topic), NULL date as its own group."""
    return gold.groupBy("published_date", "topic").agg(F.count(F.lit(1)).alias("items"))


def trends_monthly(daily: DataFrame) -> DataFrame:
    """Items per (published_month_str, topic), rolled up from the daily counts."""
    return (
        daily.withColumn("published_month_str", month_text(F.col("published_date")))
        .groupBy("published_month_str", "topic")
        .agg(F.sum("items").cast("bigint").alias("items"))
    )


def sources_activity_daily(gold: DataFrame) -> DataFrame:
    """Items per (published_date, news_site, content_type); site text taken exactly."""
    return gold.groupBy("published_date", "news_site", "content_type").agg(
        F.count(F.lit(1)).alias("items")
    )


def sources_activity_monthly(daily: DataFrame) -> DataFrame:
    """Items per (published_month_str, news_site, content_type), rolled up from daily."""
    return (
        daily.withColumn("published_month_str", month_text(F.col("published_date")))
        .groupBy("published_month_str", "news_site", "content_type")
        .agg(F.sum("items").cast("bigint").alias("items"))
    )


def trends_reconcile(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly counts beside the sum of their days; the two must agree on every row."""
    rolled = (
        daily.withColumn("published_month_str", month_text(F.col("published_date")))
        .groupBy("published_month_str", "topic")
        .agg(F.sum("items").cast("bigint").alias("daily_items"))
    )
    keys = (F.col("m.published_month_str").eqNullSafe(F.col("d.published_month_str"))) & (
        F.col("m.topic").eqNullSafe(F.col("d.topic"))
    )
    return (
        monthly.alias("m")
        .join(rolled.alias("d"), keys, "left")
        .select(
            F.col("m.published_month_str").alias("published_month_str"),
            F.col("m.topic").alias("topic"),
            F.col("m.items").alias("monthly_items"),
            F.coalesce(F.col("d.daily_items"), F.lit(0)).cast("bigint").alias("daily_items"),
        )
    )


def rising_topics(monthly: DataFrame) -> DataFrame:
    """Each topic's monthly count against the previous calendar month (0 when absent)."""
    m = monthly.where(F.col("published_month_str").isNotNull())
    prev_month = F.date_format(
        F.add_months(F.to_date(F.concat(F.col("published_month_str"), F.lit("-01"))), 1), "yyyy-MM"
    )
    prev = m.select(
        prev_month.alias("published_month_str"), "topic", F.col("items").alias("prev_items")
    )
    out = m.join(prev, ["published_month_str", "topic"], "left").withColumn(
        "prev_items", F.coalesce("prev_items", F.lit(0)).cast("bigint")
    )
    change = F.col("items") - F.col("prev_items")
    return out.select(
        "published_month_str", "topic", "items", "prev_items",
        change.alias("change"), (change > 0).alias("rising"),
    )


def entity_trends_monthly(gold: DataFrame) -> DataFrame:
    """Items mentioning each entity per publication month (each item once; case-sensitive)."""
    g = gold.where(F.col("published_month_str").isNotNull())
    return (
        g.select("published_month_str", F.explode(F.array_distinct("entities")).alias("entity"))
        .groupBy("published_month_str", "entity")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def top_keywords_by_topic_month(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k tokens in most items per (month, topic), ties by token, with 1-based rank."""
    # a NULL keyword_list explodes to no rows, so it needs no filter of its own
    g = gold.where(F.col("published_month_str").isNotNull())
    counts = (
        g.select("published_month_str", "topic", F.explode_outer(F.array_distinct("keyword_list")).alias("token"))
        .where(F.col("token").isNotNull())
        .groupBy("published_month_str", "topic", "token")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    w = Window.partitionBy("published_month_str", "topic").orderBy(F.desc("items"), F.asc("token"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("published_month_str", "topic", F.col("rank").cast("int"), "token", "items")
    )


def source_topic_mix(gold: DataFrame) -> DataFrame:
    """Per source and content type, items per topic and their share of the source's items."""
    counts = (
        gold.where(F.col("news_site").isNotNull())
        .groupBy("news_site", "content_type", "topic")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    w = Window.partitionBy("news_site", "content_type")
    return counts.withColumn("share", F.col("items") / F.sum("items").over(w))


def source_latency_days(gold: DataFrame, landed: DataFrame) -> DataFrame:
    """Days from publication to first landing of current items, per (published month, news_site).

    Items without a site or publication day are left out; an item's first landing is the
    earliest of all its rows in ``landed``, whatever their version.
    """
    first = landed.groupBy(F.col("endpoint").alias("content_type"), "id").agg(F.min("ingestion_date").alias("_landed"))
    days = F.date_diff("_landed", F.col("published_date").cast("date"))
    return (
        gold.select("content_type", "id", "news_site", "published_date", "published_month_str")
        .dropna(subset=["news_site", "published_date"])
        .join(first, ["content_type", "id"])
        .groupBy("published_month_str", "news_site")
        .agg(
            F.count(F.lit(1)).alias("items"), F.avg(days).alias("avg_days"),
            F.median(days).alias("median_days"), F.max(days).alias("max_days"),
        )
    )


def stale_trend_facts(facts: DataFrame, dim_topic: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored daily trend facts whose day and topic no longer occur in gold.

    An upsert only replaces and adds pairs, so these keep their old counts. A fact whose
    topic is missing from the dimension is stale and has a NULL name.
    """
    current = daily.select(
        F.date_format(F.col("published_date").cast("date"), "yyyyMMdd").cast("bigint").alias("date_key"),
        F.col("topic").alias("topic_name"),
    ).dropna()
    named = facts.join(dim_topic.select("topic_key", "topic_name"), "topic_key", "left")
    return named.join(current, ["date_key", "topic_name"], "left_anti").select("date_key", "topic_key", "topic_name", "items_count")


def distinctive_keywords_monthly(current: DataFrame, least: float = 6.63) -> DataFrame:
    """Keywords used significantly more often in a month than in all others.

    ``current`` has title, summary and published_month_str. ``score`` is twice the log-likelihood
    ratio of a token's share in the month against the other months; ``least`` is its 1% level.
    """
    counts = token_counts(current.where("published_month_str is not null"), ("published_month_str",))
    a = counts.groupBy("published_month_str", "token").agg(F.sum("cnt").alias("a"))
    tokens = a.groupBy("token").agg(F.sum("a").alias("everywhere"))
    months = a.groupBy("published_month_str").agg(F.sum("a").alias("c"))
    months = months.withColumn("total", F.sum("c").over(Window.partitionBy(F.lit(0))))  # one row per month
    told = a.join(tokens, "token").join(months, "published_month_str").withColumn("b", F.col("everywhere") - F.col("a")).withColumn("d", F.col("total") - F.col("c"))
    x, y = (F.col(side).cast("double") * F.col("everywhere") / F.col("total") for side in ("c", "d"))
    elsewhere = F.when(F.col("b") > 0, F.col("b") * F.ln(F.col("b") / y)).otherwise(0.0)
    scored = told.where("d > 0").withColumn("score", 2 * (F.col("a") * F.ln(F.col("a") / x) + elsewhere))
    return scored.where((F.col("a") * F.col("d") > F.col("b") * F.col("c")) & (F.col("score") >= least)).select(
        "published_month_str", "token", F.col("a").alias("occurrences"), F.col("b").alias("elsewhere"), "score"
    )
