"""Replaying landing days through gold and the warehouse load.

Replaying day d rebuilds gold from the rows landed up to d and upserts its daily
trend counts, so a (date_key, topic) pair ends with its count on the last day it
appeared in gold. An item's current version changes only on a day that lands a row
which outranks it, so one pass over the history gives every day's moves: how many
items entered and left each pair. ``replay_days`` turns these moves, a table bounded by
the calendar, into one load per day and lists the loads in order.
``replay_trend_facts`` states only the outcome, without the days between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text
from ..functions.timeparse import date_key, try_iso_instant
from ..operators.conform import ITEM_KEY, content_type_tag
from ..operators.enrich import publish_time_columns
from ..sources import versioned

TREND_FACTS = "trend_facts"
BEFORE = 0  # load that holds the facts from before the first day


def _rank(df: DataFrame) -> DataFrame:
    """Version rank of each row as one orderable struct (greater is more current)."""
    return df.withColumn(
        "_rank",
        F.struct(
            try_iso_instant(F.col("updated_at")).alias("u"),
            F.col("ingestion_date").alias("d"),
            *[F.col(c).alias(c) for c in ("title", "summary", "news_site", "published_at", "updated_at")],
        ),
    )


def tenure_intervals(history: DataFrame) -> DataFrame:
    """Per item and landing day of the item: the current version's (published_date, topic).

    ``last_day`` is the last global landing day on which that version is still
    current (the day before the item's next landing day, ``next_day``, or the final day).
    Rows without a landing day belong to no day's load.
    """
    history = history.where(F.col("ingestion_date").isNotNull())
    rows = _rank(content_type_tag(history))
    per_day = rows.groupBy(*ITEM_KEY, "ingestion_date").agg(F.max("_rank").alias("_best"))
    upto = Window.partitionBy(*ITEM_KEY).orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy(*ITEM_KEY).orderBy("ingestion_date")
    cur = per_day.withColumn("_cur", F.max("_best").over(upto)).withColumn(
        "_next_day", F.lead("ingestion_date").over(nxt)
    )
    days = history.select("ingestion_date").distinct()
    prev_of = days.withColumn("_prev", F.lag("ingestion_date").over(Window.orderBy("ingestion_date")))
    final_day = days.agg(F.max("ingestion_date")).first()[0]
    # one row per landing day: bounded by the calendar, so broadcasting it is safe
    cur = cur.join(
        prev_of.select(F.col("ingestion_date").alias("_next_day"), "_prev"), "_next_day", "left"
    )
    cur = cur.withColumn(
        "last_day", F.when(F.col("_next_day").isNull(), F.lit(final_day)).otherwise(F.col("_prev"))
    )
    version = cur.select(
        *ITEM_KEY,
        F.col("ingestion_date").alias("first_day"),
        "last_day",
        F.col("_next_day").alias("next_day"),
        F.col("_cur.title").alias("title"),
        F.col("_cur.published_at").alias("published_at"),
    )
    version = publish_time_columns(version).withColumn("topic", text.topic(F.col("title")))
    return version.select(*ITEM_KEY, "first_day", "last_day", "next_day", "published_date", "topic")


def replayed_trend_counts(history: DataFrame) -> DataFrame:
    """Final gold count of every (published_date, topic) pair after replaying all days."""
    iv = tenure_intervals(history).where(F.col("published_date").isNotNull())
    # counted per last day before the shuffle, so a busy pair is never gathered item by item
    per_end = iv.groupBy("published_date", "topic", "last_day").agg(F.count(F.lit(1)).alias("items"))
    return per_end.groupBy("published_date", "topic").agg(F.max_by("items", "last_day").alias("items"))


def daily_moves(history: DataFrame) -> DataFrame:
    """Per landing day, how the number of current items of each (date_key, topic_name) changes."""
    iv = tenure_intervals(history).where(F.col("published_date").isNotNull())
    entered = iv.select(F.col("first_day").alias("day"), "published_date", "topic", F.lit(1).alias("change"))
    left = iv.where(F.col("next_day").isNotNull()).select(
        F.col("next_day").alias("day"), "published_date", "topic", F.lit(-1).alias("change")
    )
    moves = entered.unionByName(left).groupBy("day", "published_date", "topic").agg(F.sum("change").alias("change"))
    return moves.where(F.col("change") != 0).select(
        "day", date_key(F.col("published_date")).alias("date_key"), F.col("topic").alias("topic_name"), "change"
    )


def _stored_facts(trends: DataFrame, dim_topic: DataFrame) -> DataFrame:
    names = dim_topic.select("topic_key", "topic_name")
    return trends.join(names, "topic_key", "left").select("date_key", "topic_name", "items_count")


def replay_days(spark: SparkSession, history: DataFrame, trends: DataFrame, dim_topic: DataFrame, root: str) -> DataFrame:
    """Load the landing days in order below ``root``; returns the trend facts after the last one.

    A load's id is its day (yyyyMMdd), and its folder holds the pairs that the day gave
    another count. All missing days are worked out in one pass and listed once they are all
    written, in order, so a stopped replay goes on with the first day that is not listed.
    """
    done = versioned.current_load(spark, root)
    path = f"{root}/{TREND_FACTS}"
    upto = Window.partitionBy("date_key", "topic_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = daily_moves(history).withColumn("items_count", F.sum("change").over(upto)).where("items_count > 0")
    loads = counts.select(date_key(F.col("day")).alias("load"), "date_key", "topic_name", "items_count")
    days = history.where("ingestion_date is not null").select(date_key(F.col("ingestion_date")).alias("load_id")).distinct()
    if done is None:
        loads = loads.unionByName(_stored_facts(trends, dim_topic).withColumn("load", F.lit(BEFORE).cast("bigint")))
    else:
        loads, days = loads.where(F.col("load") > done), days.where(F.col("load_id") > done)
    # one row per calendar day, topic and landing day at most: small enough for one task
    loads.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)
    versioned.commit_all(spark, root, sorted(r[0] for r in days.collect()), note="day replay")
    newest = versioned.current_load(spark, root) or BEFORE
    schema = "date_key bigint, topic_name string, items_count bigint, load bigint"
    listed = spark.read.schema(schema).parquet(path).where(F.col("load") <= newest)
    return listed.groupBy("date_key", "topic_name").agg(F.max_by("items_count", "load").alias("items_count"))


def replay_trend_facts(history: DataFrame, trends: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Trend facts after replaying every landing day: (date_key, topic_name, items_count)."""
    gold = replayed_trend_counts(history).select(
        date_key(F.col("published_date")).alias("date_key"),
        F.col("topic").alias("topic_name"),
        F.col("items").cast("bigint").alias("items_count"),
    )
    kept = _stored_facts(trends, dim_topic).join(gold.select("date_key", "topic_name"), ["date_key", "topic_name"], "left_anti")
    return kept.unionByName(gold)
