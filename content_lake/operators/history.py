"""What the landed versions of an item tell over time.

An item's version on a landing day is the one that counts as current among everything
landed up to that day. A day's rows are reduced to its best one before days are put in
order, so an item landed very often costs one row per day in the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions import text
from ..functions.timeparse import try_iso_instant
from ..sources import feed
from .conform import ITEM_KEY, content_type_tag
from .enrich import publish_time_columns

BUCKET_DAYS = 16


def _by_day() -> WindowSpec:
    return Window.partitionBy(*ITEM_KEY).orderBy("landed")


def versions_by_day(content: DataFrame) -> DataFrame:
    """Each item's version on each of its landing days, with topic and publication columns.

    The greatest version by (updated_at instant, landing day, texts) wins, missing values
    being least; late rows with an older updated_at therefore change nothing.
    """
    rank = F.struct(
        try_iso_instant(F.col("updated_at")).alias("instant"), "ingestion_date",
        "title", "summary", "news_site", "published_at", "updated_at",
    )
    days = content_type_tag(content).groupBy(*ITEM_KEY, F.col("ingestion_date").alias("landed")).agg(F.max(rank).alias("best"))
    current = days.withColumn("best", F.max("best").over(_by_day().rowsBetween(Window.unboundedPreceding, 0)))
    columns = current.select(*ITEM_KEY, "landed", "best.ingestion_date", "best.title", "best.summary", "best.news_site", "best.published_at")
    return publish_time_columns(columns).withColumn("topic", text.topic(F.col("title")))


def content_history(content: DataFrame) -> DataFrame:
    """Successive versions of each item with the days they were current (``valid_to`` exclusive, NULL if still)."""
    told = F.struct("title", "summary", "news_site", "published_date")
    next_from = F.lead("landed").over(_by_day())
    return (
        versions_by_day(content)
        .withColumn("told", told)
        .withColumn("before", F.lag("told").over(_by_day()))
        .where(~F.col("told").eqNullSafe(F.col("before")))
        .withColumn("valid_to", next_from)
        .select(
            *ITEM_KEY, F.col("landed").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
            "title", "summary", "news_site", "published_date", "topic",
        )
    )


def item_version_churn(content: DataFrame) -> DataFrame:
    """Per month of the current versions: items whose topic or publication day ever moved between landing days."""
    before = F.lag(F.struct("topic", "published_date")).over(_by_day())
    moved = lambda column: F.max(F.col("before").isNotNull() & ~F.col(column).eqNullSafe(F.col(f"before.{column}")))
    items = (
        versions_by_day(content)
        .withColumn("before", before)
        .groupBy(*ITEM_KEY)
        .agg(
            F.max(F.struct("landed", "published_month_str"))["published_month_str"].alias("published_month_str"),
            moved("topic").alias("topic"), moved("published_date").alias("day"),
        )
    )
    return (
        items.groupBy("published_month_str")
        .agg(
            F.count(F.lit(1)).alias("items"), F.count_if("topic").alias("topic_moved"), F.count_if("day").alias("day_moved"),
            F.count_if(F.col("topic") | F.col("day")).alias("moved_items"),
        )
        .withColumn("moved_share", F.col("moved_items") / F.col("items"))
    )


def monthly_trend_restatement(content: DataFrame) -> DataFrame:
    """Items per month and topic as known when the month closed, and as known now.

    A version counts at its month's close if it was the item's current one on the month's
    last day, so one pass over the versions serves all months.
    """
    close, following = F.last_day("published_date"), F.col("next_landed")
    return (
        versions_by_day(content)
        .withColumn("next_landed", F.lead("landed").over(_by_day()))
        .where("published_month_str is not null")
        .groupBy("published_month_str", "topic")
        .agg(
            F.count_if((F.col("landed") <= close) & (following.isNull() | (following > close))).alias("items_at_close"),
            F.count_if(following.isNull()).alias("items_now"),
        )
        .where("items_at_close > 0 or items_now > 0")
        .withColumn("change", F.col("items_now") - F.col("items_at_close"))
    )


def topic_when_fetched(items: DataFrame, content: DataFrame) -> DataFrame:
    """Topic that the lake held for each fetched item on its run day, beside that of its fetched title.

    A version is current from its landing day to the item's next one. That time is filed under
    every BUCKET_DAYS it touches, so a fetch meets only the versions around its own day.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    last = items.agg(F.max("run_date")).first()[0]
    until = F.coalesce(F.lead("landed").over(_by_day()), F.date_add(F.greatest(F.lit(last).cast("date"), "landed"), 1))
    versions = versions_by_day(content).withColumn("until", until).select(
        F.col("content_type").alias("endpoint"), F.col("id").alias("item_id"), "landed", "until", F.col("ingestion_date").alias("landed_date"), "topic",
        F.explode(F.sequence(bucket(F.col("landed")), bucket(F.date_sub("until", 1)))).alias("bucket"),
    )
    fetched = items.select(
        "fetch_id", "page", "pos", "endpoint", "item_id", "run_date", text.topic(feed.item_fields(F.col("item"))["title"]).alias("fetched_topic"),
        bucket(F.col("run_date")).alias("bucket"),
    ).alias("f")
    current = [F.col(f"f.{c}") == F.col(f"v.{c}") for c in ("endpoint", "item_id", "bucket")]
    current += [F.col("run_date") >= F.col("landed"), F.col("run_date") < F.col("until")]
    return fetched.join(versions.alias("v"), current, "left").select(
        "fetch_id", "page", "pos", "f.endpoint", "f.item_id", "run_date", "landed_date", "topic", "fetched_topic"
    )
