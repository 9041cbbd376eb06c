"""Gold kept current by differences: a landing day adds what it changes and rewrites nothing.

Each of the five gold tables is a log below the root, one folder per landing day
(``load=yyyymmdd``) with the rows that the day gave a new value. A table's state after a
day is the newest row of each key up to then. Several days are worked out in one pass, as
an item's versions and a count's moves are both running values over the days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.jsontext import nested_to_json
from ..functions.timeparse import date_key, try_iso_instant
from ..operators.conform import ITEM_KEY, content_type_tag
from ..operators.enrich import enrich
from ..sources import versioned

CONTENT = "content_enriched"
COUNT_KEYS = {
    "trends_daily": ("published_date", "topic"),
    "trends_monthly": ("published_month_str", "topic"),
    "sources_activity_daily": ("published_date", "news_site", "content_type"),
    "sources_activity_monthly": ("published_month_str", "news_site", "content_type"),
}
# What makes one version of an item more current than another, in order, and what comes with it
RANKED = ("ingestion_date", "title", "summary", "news_site", "published_at", "updated_at")
CARRIED = ("url", "image_url", "featured", "authors", "launches", "events")
COUNTED = ("published_date", "published_month_str", "topic", "news_site", "content_type")


def _log(spark: SparkSession, root: str, table: str, upto: int) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}").where(F.col("load") <= upto)


def _append(rows: DataFrame, root: str, table: str) -> None:
    """Write the folders of the days in ``rows``; those left by a stopped run are replaced."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(f"{root}/{table}")


def _versions(rows: DataFrame) -> DataFrame:
    version = F.struct(try_iso_instant(F.col("updated_at")).alias("instant"), *RANKED, *CARRIED)
    return rows.select(*ITEM_KEY, "load", version.alias("version"))


def gold_state(spark: SparkSession, root: str, table: str, day: dt.date | None = None) -> DataFrame:
    """A gold table as it was after ``day`` (after the newest landing day if None)."""
    newest = versioned.current_load(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no gold under {root}")
    upto = newest if day is None else min(newest, int(f"{day:%Y%m%d}"))
    keys = COUNT_KEYS.get(table, ITEM_KEY)
    rows = _log(spark, root, table, upto)
    last = Window.partitionBy(*keys).orderBy(F.desc("load"))
    state = rows.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n", "load", "was", "edited", "change")
    return state if table == CONTENT else state.where("items > 0")


def _content_changes(spark: SparkSession, landed: DataFrame, root: str, done: int | None) -> DataFrame:
    """Enriched items that got another version on a day, with what they were counted under before (``was``)."""
    per_day = _versions(nested_to_json(content_type_tag(landed))).groupBy(*ITEM_KEY, "load").agg(F.max("version").alias("version"))
    if done is not None:
        before = gold_state(spark, root, CONTENT).withColumn("load", F.lit(done))
        per_day = per_day.unionByName(_versions(before).join(per_day.select(*ITEM_KEY).distinct(), list(ITEM_KEY), "left_semi"))
    days = Window.partitionBy(*ITEM_KEY).orderBy("load")
    told = lambda version: F.struct(*[F.col(f"{version}.{c}") for c in RANKED])
    changed = (
        per_day.withColumn("current", F.max("version").over(days.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("previous", F.lag("current").over(days))
        .where(~F.col("current").eqNullSafe(F.col("previous")))
        .withColumn("edited", F.col("previous").isNotNull() & ~told("current").eqNullSafe(told("previous")))
        .select(*ITEM_KEY, "load", "edited", *[f"current.{c}" for c in (*RANKED, *CARRIED)])
    )
    enriched = enrich(changed, "load", "edited").withColumn("was", F.lag(F.struct(*COUNTED)).over(days))
    return enriched if done is None else enriched.where(F.col("load") > done)


def _count_changes(spark: SparkSession, content: DataFrame, root: str, table: str, done: int | None) -> DataFrame:
    """Counts that items entered or left on a day: ``items`` after it and the ``change``."""
    keys = COUNT_KEYS[table]
    entered = content.select("load", *keys, F.lit(1).alias("change"))
    left = content.where("was is not null").select("load", *[f"was.{k}" for k in keys], F.lit(-1).alias("change"))
    moves = entered.union(left).groupBy("load", *keys).agg(F.sum("change").alias("change")).where("change <> 0")
    if done is not None:
        moves = moves.unionByName(gold_state(spark, root, table).select(F.lit(done).alias("load"), *keys, F.col("items").alias("change")))
    upto = Window.partitionBy(*keys).orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    counted = moves.withColumn("items", F.sum("change").over(upto))
    return counted if done is None else counted.where(F.col("load") > done)


def apply_days(spark: SparkSession, history: DataFrame, root: str) -> None:
    """Bring the gold tables below ``root`` up to every landing day of ``history`` that they lack.

    Days must be applied in order, so rows of days up to the newest one applied are left
    alone, and applying a day again changes nothing. The days are listed once all tables
    hold them; before that, readers see the tables as they were.
    """
    done = versioned.current_load(spark, root)
    landed = history.where("ingestion_date is not null").withColumn("load", date_key(F.col("ingestion_date")).cast("int"))
    if done is not None:
        landed = landed.where(F.col("load") > done)
    newest = landed.agg(F.max("load")).first()[0]
    if newest is None:
        return
    _append(_content_changes(spark, landed, root, done), root, CONTENT)
    content = _log(spark, root, CONTENT, newest)
    content = content if done is None else content.where(F.col("load") > done)
    for table in COUNT_KEYS:
        _append(_count_changes(spark, content, root, table, done).coalesce(1), root, table)  # bounded by days and sites
    versioned.commit(spark, root, newest, note="gold days")


def day_report(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Rows inserted, updated and deleted per landing day of ``history`` and gold table, zeros included."""
    days = history.where("ingestion_date is not null").select("ingestion_date").distinct()
    newest = versioned.current_load(spark, root)
    if newest is None:
        return days.selectExpr("ingestion_date", "'' as table_name", "0L as inserted", "0L as updated", "0L as deleted").limit(0)
    new, gone = F.col("items") == F.col("change"), F.col("items") == 0
    logs = [_log(spark, root, CONTENT, newest).select("load", F.lit(CONTENT).alias("table_name"), F.col("was").isNull().alias("new"), "edited", F.lit(False).alias("gone"))]
    logs += [_log(spark, root, t, newest).select("load", F.lit(t).alias("table_name"), new.alias("new"), (~new & ~gone).alias("edited"), gone.alias("gone")) for t in COUNT_KEYS]
    counts = reduce(DataFrame.union, logs).groupBy("load", "table_name").agg(
        F.count_if("new").alias("inserted"), F.count_if("edited").alias("updated"), F.count_if("gone").alias("deleted")
    )
    every = days.select("ingestion_date", date_key(F.col("ingestion_date")).cast("int").alias("load"), F.explode(F.array(*map(F.lit, (CONTENT, *COUNT_KEYS)))).alias("table_name"))
    return every.join(counts, ["load", "table_name"], "left").fillna(0, ["inserted", "updated", "deleted"]).select(
        "ingestion_date", "table_name", "inserted", "updated", "deleted"
    )
