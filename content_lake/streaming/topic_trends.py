"""Daily topic counts of current items, maintained while landed versions stream in.

A table below the counts holds each item's current version: its rank and the
(published_date, topic) it is counted under. A micro-batch compares the versions it
brings with that table. A newer version moves the item's count (one -1 and one +1);
a late row that does not outrank the current version moves nothing, and no row is ever
dropped for lateness. Each micro-batch files only the items whose version changed, and
every WHOLE_VERSIONS_EVERY loads all of them, so that later ones read nothing older.
Everything is filed under the batch id: a batch replayed after a restart reads the same
prior tables and rewrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..functions.timeparse import try_iso_instant
from ..operators.conform import ITEM_KEY, content_type_tag
from ..operators.enrich import publish_time_columns
from ..sources import versioned

COUNTS = "trend_counts"
VERSIONS = "current_versions"
WHOLE_VERSIONS_EVERY = 50
_COUNTED = ("published_date", "topic")


def ranked_versions(landed: DataFrame) -> DataFrame:
    """Item key and ``version`` of each landed row: a struct that sorts as ``latest_version`` ranks, NULLs lowest."""
    df = publish_time_columns(content_type_tag(landed)).withColumn("topic", text.topic(F.col("title")))
    return df.select(*ITEM_KEY, F.struct(
        try_iso_instant(F.col("updated_at")).alias("updated"), "ingestion_date", "title", "summary", "news_site",
        "published_at", "updated_at", *_COUNTED,
    ).alias("version"))


def _versions_after(spark: SparkSession, root: str, load_id: int) -> DataFrame:
    """Versions filed up to a load; an item's current one is the greatest. The first load files all items."""
    whole = load_id - load_id % WHOLE_VERSIONS_EVERY
    return spark.read.parquet(f"{root}/{VERSIONS}").where(F.col("load").between(whole, load_id)).select(*ITEM_KEY, "version")


def _moves(changed: DataFrame) -> DataFrame:
    """One -1 and one +1 per item whose new version is counted elsewhere than its old one; +1 for a new item."""
    to = F.struct(*[F.col(f"version.{c}") for c in _COUNTED], F.lit(1).alias("delta"))
    back = F.struct(*[F.col(f"old.{c}") for c in _COUNTED], F.lit(-1).alias("delta"))
    return changed.select(F.explode(F.when(F.col("old").isNull(), F.array(to)).otherwise(F.array(to, back))).alias("move")).select("move.*")


def _process(root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark, load_id = batch.sparkSession, batch_id + 1
        prior = versioned.latest_load_at_most(spark, root, batch_id)
        versions = ranked_versions(batch).withColumn("filed", F.lit(False))
        if prior is not None:
            versions = versions.unionByName(_versions_after(spark, root, prior).withColumn("filed", F.lit(True)))
        items = versions.groupBy(*ITEM_KEY).agg(
            F.max("version").alias("version"), F.max(F.when(F.col("filed"), F.col("version"))).alias("old")
        )
        if load_id % WHOLE_VERSIONS_EVERY:
            items = items.where(F.col("old").isNull() | (F.col("version") > F.col("old")))
        counted = F.when(F.col("old").isNotNull(), F.struct(*[F.col(f"old.{c}") for c in _COUNTED]))
        items = versioned.write_table(spark, root, VERSIONS, load_id, items.withColumn("old", counted))
        deltas = _moves(items)
        if prior is not None:
            counts = spark.read.parquet(versioned.table_path(root, COUNTS, prior))
            deltas = deltas.unionByName(counts.select(*_COUNTED, F.col("items").alias("delta")))
        merged = deltas.groupBy(*_COUNTED).agg(F.sum("delta").cast("bigint").alias("items")).where(F.col("items") != 0)
        versioned.write_table(spark, root, COUNTS, load_id, merged)
        versioned.commit(spark, root, load_id, note=f"batch {batch_id}")

    return process


def start_topic_trends(stream: DataFrame, counts_root: str, checkpoint: str, available_now: bool = True):
    """Start maintaining the counts table under ``counts_root``."""
    writer = stream.writeStream.foreachBatch(_process(counts_root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The maintained table: items per (published_date, topic)."""
    return versioned.read_current(spark, counts_root, COUNTS)
