"""Merging sources that spell one site differently, published all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sites import kept_sources
from ..session import written
from ..sources import versioned
from .load import WAREHOUSE_TABLES, check_constraints


def merge_sources(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish ``tables`` under ``root`` with one source per site, and report what became of each source.

    Content facts change in their source key only. The load is checked before it is listed,
    so readers see the merged sources together with their facts or neither. Merging the
    published tables again changes nothing.
    """
    moves = written(kept_sources(tables["dim_source"], tables["fact_content"]), "source_moves")
    facts, sources = tables["fact_content"], tables["dim_source"]
    keys = moves.select("source_key", "kept_key")
    moved = facts.join(keys, "source_key").withColumn("source_key", F.col("kept_key")).select(*facts.columns)
    kept = sources.join(moves.where("source_key = kept_key"), "source_key", "left_semi")
    merged = tables | {"dim_source": kept, "fact_content": moved}
    versioned.publish(spark, root, {name: merged[name] for name in WAREHOUSE_TABLES}, check_constraints, "sources merged")
    after = versioned.read_current(spark, root, "fact_content").groupBy("source_key").agg(F.count(F.lit(1)).alias("facts_after"))
    return moves.join(after, "source_key", "left").fillna(0, ["facts_after"]).select(
        "news_site", "content_type", "kept_site", "facts_before", "facts_after"
    )
