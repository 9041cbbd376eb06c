"""Conforming landed items: content type, one current version per item, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsontext import NESTED_COLUMNS, nested_to_json
from ..functions.timeparse import try_iso_instant
from ..sources import feed

ITEM_KEY = ("content_type", "id")
# Text columns that break ties between versions with equal updated_at and landing day.
_TIE_BREAKERS = ("title", "summary", "news_site", "published_at", "updated_at")


def content_type_tag(df: DataFrame) -> DataFrame:
    """Add ``content_type``: the payload value where it has one, else the endpoint name."""
    if "content_type" in df.columns:
        return df.withColumn("content_type", F.coalesce("content_type", "endpoint"))
    return df.withColumn("content_type", F.col("endpoint"))


def latest_version(df: DataFrame, key=ITEM_KEY) -> DataFrame:
    """One row per item: the version with the greatest (updated_at instant, landing day, texts).

    Unparseable or missing updated_at ranks lowest; NULL texts rank lowest. The
    per-key top-1 is planned as a WindowGroupLimit, so each map task keeps only
    its own best row per key before the shuffle.
    """
    df = content_type_tag(df) if "content_type" in key else df
    order = [try_iso_instant(F.col("updated_at")).desc_nulls_last(), F.col("ingestion_date").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in _TIE_BREAKERS]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing on one side is NULL; nested columns as JSON."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [nested_to_json(d, NESTED_COLUMNS) for d in dfs],
    )


def union_endpoints_from_pages(items: DataFrame) -> DataFrame:
    """Items of landed pages as one table of typed fields, nested members as JSON text."""
    f = feed.item_fields(F.col("item"))
    return items.withColumn("_f", f).select(
        "page_id",
        "pos",
        "endpoint",
        feed.item_id(F.col("_f.id")).alias("id"),
        *[F.col(f"_f.{c}").alias(c) for c in ("title", "summary", "news_site", "published_at", "updated_at", "featured")],
        *[F.col(f"_f.{c}").alias(c) for c in NESTED_COLUMNS],
    )


# DuckDB SQL stating the content type of each landed row is its endpoint.
CONTENT_TYPE_TAG_SQL = """
SELECT id, endpoint, ingestion_date, endpoint AS content_type FROM content_items
"""
