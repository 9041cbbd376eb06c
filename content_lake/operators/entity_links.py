"""What shared entities tell: the central entities of a month, and items on the same story."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .conform import ITEM_KEY
from .graphs import connected_components
from .trends import entity_trends_monthly

DAMPING = 0.85
PRECISION = 5e-4
STEPS_A_WRITE = 4
STORY_DAYS = 3


def _entity_links(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Per month, what part of ``other``'s rank goes to ``entity``, and the rank that any entity has at least.

    Every entity also has a row for itself with no share, which carries its state from step to
    step. ``width`` bounds how unevenly a month's links are spread.
    """
    pairs = items.select("published_month_str", "entities", F.explode("entities").alias("entity"))
    shared = (
        pairs.select("published_month_str", "entity", F.explode("entities").alias("other")).where("entity <> other")
        .groupBy("published_month_str", "entity", "other").agg(F.count(F.lit(1)).alias("weight"))
    )
    strength = shared.groupBy("published_month_str", "other").agg(F.sum("weight").alias("strength"))
    linked = strength.groupBy("published_month_str").agg(F.count(F.lit(1)).alias("linked"), F.max("strength").alias("strongest"))
    month = counts.groupBy("published_month_str").agg(F.count(F.lit(1)).alias("n")).join(linked, "published_month_str", "left").fillna(0)
    # entities without links all have the same rank, so what they pass on is known beforehand
    base = (1 - DAMPING) / (F.col("n") - DAMPING * (F.col("n") - F.col("linked")))
    bases = month.select("published_month_str", base.alias("base"), (F.col("n") * F.greatest("strongest", F.lit(1))).alias("width"))
    shares = shared.join(strength, ["published_month_str", "other"]).select(
        "published_month_str", "entity", "other", (F.col("weight") / F.col("strength")).alias("share")
    )
    own = counts.select("published_month_str", "entity", F.col("entity").alias("other"), F.lit(0.0).alias("share"))
    return shares.unionByName(own).join(bases, "published_month_str")


def entity_rank_monthly(gold: DataFrame) -> DataFrame:
    """Rank of each month's entities by their links through shared titles; a month's ranks sum to 1.

    ``gold`` is a written table with ``published_month_str`` and ``entities``. An entity passes
    85% of its rank on to those it shares titles with, in proportion to the shared items.
    The links are symmetric, so each step can also use the one before it (Chebyshev's method),
    which gains a factor of 1.8 a step. The number of steps follows from that factor, the
    entities and the strongest links; it brings every rank within 0.05% of the solution.
    """
    counts = written(entity_trends_monthly(gold), "entity_counts")
    items = gold.where("published_month_str is not null").select("published_month_str", F.array_distinct("entities").alias("entities"))
    links = written(_entity_links(items, counts), "entity_links")
    width = links.agg(F.max("width")).first()[0] or 1
    gain = DAMPING / (1 + math.sqrt(1 - DAMPING**2))
    steps = math.ceil(math.log(2 * math.sqrt(width) / (1 - DAMPING) / PRECISION) / -math.log(gain))
    own = F.col("entity") == F.col("other")
    ranks = links.where(own).select("published_month_str", "entity", F.col("base").alias("rank"), F.col("base").alias("before"))
    weight = 1.0
    for step in range(1, steps + 1):
        passed = links.join(ranks.withColumnRenamed("entity", "other"), ["published_month_str", "other"])
        ranks = passed.groupBy("published_month_str", "entity").agg(
            (F.max("base") + DAMPING * F.sum(F.col("share") * F.col("rank"))).alias("next"),
            F.max(F.when(own, F.col("rank"))).alias("last"), F.max(F.when(own, F.col("before"))).alias("older"),
        ).select(
            "published_month_str", "entity", (weight * (F.col("next") - F.col("older")) + F.col("older")).alias("rank"), F.col("last").alias("before")
        )
        weight = 1 / (1 - DAMPING**2 * (weight / 4 if step > 1 else 1 / 2))
        if step % STEPS_A_WRITE == 0 or step == steps:
            ranks = written(ranks, "entity_ranks")
    return counts.join(ranks, ["published_month_str", "entity"]).select("published_month_str", "entity", "items", "rank")


def _triples(entities: Column) -> Column:
    """All sets of three of an array's distinct entities, each joined in ascending order."""
    names = F.array_sort(F.array_distinct(entities))
    after = lambda place: F.slice(names, place + 2, F.size(names))
    return F.flatten(F.transform(names, lambda a, i: F.flatten(F.transform(
        after(i), lambda b, j: F.transform(after(i + j + 1), lambda c: F.concat_ws(" ", a, b, c))
    ))))


def story_links(items: DataFrame) -> DataFrame:
    """Links (a, b) that join all items sharing three entities within three days of each other.

    Each set of three entities is first reduced to one item a day, the day's others being
    linked to it; days in order then need a link only to the day before. So a set that very
    many items share costs one row a day, and one link for each item.
    """
    told = items.select(F.struct(*ITEM_KEY).alias("item"), "published_date", F.explode(_triples(F.col("entities"))).alias("names"))
    days = told.groupBy("names", "published_date").agg(F.min("item").alias("first"), F.count(F.lit(1)).alias("items"))
    same_day = told.join(days.where("items > 1"), ["names", "published_date"]).where("item <> first").select(F.col("first").alias("a"), F.col("item").alias("b"))
    order = Window.partitionBy("names").orderBy("published_date")
    near = F.date_diff("published_date", F.lag("published_date").over(order)) <= STORY_DAYS
    next_days = days.withColumn("a", F.when(near, F.lag("first").over(order))).where("a is not null").select("a", F.col("first").alias("b"))
    return same_day.union(next_days).distinct()


def story_coverage(gold: DataFrame) -> DataFrame:
    """Stories: items connected by shared entities, with their first item, sites and days.

    ``gold`` is a written table of items with ``entities`` and publication columns. Items
    without a publication day or without links belong to no story.
    """
    items = gold.where("published_date is not null")
    stories = connected_components(written(story_links(items), "story_links"))
    told = items.withColumn("node", F.struct(*ITEM_KEY)).join(stories, "node")
    return told.groupBy("component").agg(
        F.min(F.struct("published_at_ts", *ITEM_KEY)).alias("first"), F.count(F.lit(1)).alias("items"),
        F.countDistinct("news_site").alias("sites"), F.min("published_date").alias("first_date"), F.max("published_date").alias("last_date"),
    ).select(F.col("first.content_type").alias("first_type"), F.col("first.id").alias("first_id"), "items", "sites", "first_date", "last_date")
