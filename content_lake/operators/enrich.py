"""Gold enrichment of current items: keywords, topic, publication dates and entities.

Keyword extraction runs per item with array expressions (extract, sort, count
runs, top-k), so it needs no shuffle of tokens: the only shuffle of the gold
build is the one that picks each item's current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..functions.jsontext import nested_to_json
from ..functions.timeparse import month_text, try_iso_instant, utc_date
from .conform import ITEM_KEY, latest_version

GOLD_COLUMNS = (
    "content_type", "id", "title", "summary", "news_site", "url", "image_url",
    "published_at", "updated_at", "featured", "authors", "launches", "events",
    "ingestion_date", "keyword_list", "topic", "published_at_ts", "published_date",
    "published_month_str", "entities",
)


def publish_time_columns(df: DataFrame) -> DataFrame:
    """published_at_ts (instant), published_date (UTC day) and published_month_str (yyyy-MM)."""
    if "published_at_ts" in df.columns:
        ts = F.col("published_at_ts").cast("timestamp")
    else:
        ts = try_iso_instant(F.col("published_at"))
    day = utc_date(F.col("published_at_ts"))
    return (
        df.withColumn("published_at_ts", ts)
        .withColumn("published_date", day)
        .withColumn("published_month_str", month_text(F.col("published_date")))
    )


def enrich(current: DataFrame, *others: str) -> DataFrame:
    """Enrich current items (one row per item) with the gold columns; columns named in ``others`` stay."""
    df = text.with_keyword_list(nested_to_json(current))
    df = df.withColumns(
        {
            "topic": text.topic(F.col("title")),
            "entities": text.entities(F.col("title")),
        }
    )
    df = publish_time_columns(df)
    return df.select(*[c for c in GOLD_COLUMNS if c in df.columns], *others)


def content_enriched(history: DataFrame) -> DataFrame:
    """The gold content table from all landed history: one enriched row per item."""
    return enrich(latest_version(history))


def token_counts(current: DataFrame, key=ITEM_KEY) -> DataFrame:
    """Per current item and distinct keyword candidate: occurrences ``cnt``."""
    counted = text.with_token_counts(current.select(*key, "title", "summary"), out="_counts")
    exploded = counted.select(*key, F.explode_outer("_counts").alias("c")).where(F.col("c").isNotNull())
    return exploded.select(
        *key, F.col("c.token").alias("token"), F.col("c.cnt").alias("cnt")
    )


def keyword_top_k(current: DataFrame, k: int = text.KEYWORD_LIMIT, key=ITEM_KEY) -> DataFrame:
    """Per current item, its top-k tokens by cnt descending then token, with 1-based rank."""
    counted = text.with_token_counts(current.select(*key, "title", "summary"), out="_counts")
    top = text.ranked_tokens(F.col("_counts"), k)
    exploded = counted.select(*key, F.posexplode_outer(top).alias("pos", "c")).where(F.col("c").isNotNull())
    return exploded.select(
        *key,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.token").alias("token"),
        F.col("c.cnt").alias("cnt"),
    )
