"""Approximate answers: distinct items per site and month, most frequent keywords.

Distinct counts use HyperLogLog sketches, which hold few items exactly and merge
before the shuffle; a site holding a large share of rows costs
one sketch, not a shuffle of its rows. Keyword totals are summed with partial
aggregation and the top of the list is taken with a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import month_text, try_iso_instant, utc_date
from ..functions import text
from .enrich import publish_time_columns

# Binary logarithm of a full sketch's registers: a standard error of about 0.7%.
# A sketch of few items is a short list of their hashes, so small groups stay small.
SKETCH_SIZE = 14


def approx_distinct_items_monthly(content: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct items (endpoint, id) per (published month, news_site) over all landed rows."""
    month = month_text(utc_date(try_iso_instant(F.col("published_at"))))
    rows = content.select(month.alias("published_month_str"), "news_site", "endpoint", "id").where(
        F.col("news_site").isNotNull() & F.col("published_month_str").isNotNull()
    )
    return rows.groupBy("published_month_str", "news_site").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("endpoint", "id"), size)).cast("double").alias("distinct_items")
    )


def approx_top_keywords(current: DataFrame, n: int = 100) -> DataFrame:
    """The n keyword tokens with the largest total counts over current items, with their counts."""
    counted = text.with_token_counts(current.select("title", "summary"), out="_c")
    totals = (
        # explode_outer: a plain explode makes Spark infer a size filter and push it
        # below the staged token arrays, recomputing them
        counted.select(F.explode_outer("_c").alias("c"))
        .where(F.col("c").isNotNull())
        .groupBy(F.col("c.token").alias("token"))
        .agg(F.sum("c.cnt").cast("double").alias("est_count"))
    )
    return totals.orderBy(F.desc("est_count"), "token").limit(n)


def source_activity_cube(content: DataFrame) -> DataFrame:
    """Approximate distinct items for every mix of month, site, content type and topic, with all subtotals.

    Each mix of all four is sketched once; subtotals merge these sketches instead of reading
    the rows again. ``grouped_by`` names the columns of a row's mix, which tells a subtotal from
    a missing value. """
    mixed = ("published_month_str", "news_site", "content_type", "topic")
    rows = publish_time_columns(content).withColumns({"content_type": F.col("endpoint"), "topic": text.topic(F.col("title"))})
    cells = rows.groupBy(*mixed).agg(F.hll_sketch_agg(F.concat_ws(" ", "endpoint", "id"), SKETCH_SIZE).alias("sketch"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in mixed])
    return cells.cube(*mixed).agg(
        named.alias("grouped_by"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_items")
    ).select("grouped_by", *mixed, "distinct_items")
