"""Site names that mean the same site: probable misspellings, and spellings to be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .audit import BLANKS

MOST_EDITS = 2
LONG_NAME = 50  # longer names are compared by shared thirds


def site_names(current: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct site names of current items and of the source dimension, with the items of each."""
    used = current.select("news_site", F.lit(1).alias("items"))
    stored = sources.select("news_site", F.lit(0).alias("items"))
    return used.unionByName(stored).where("news_site is not null").groupBy("news_site").agg(F.sum("items").alias("items"))


def _shortened(name: Column) -> Column:
    """The name itself and every name that leaves out one of its characters."""
    places = F.sequence(F.lit(0), F.length(name))
    return F.array_distinct(F.transform(
        places, lambda i: F.concat(F.substr(name, F.lit(1), i), F.substr(name, i + 2, F.length(name)))
    ))


def _by_deletions(names: DataFrame) -> DataFrame:
    """Pairs that become equal when each name loses up to two characters."""
    once = names.where(F.length("name") <= LONG_NAME).select("name", F.explode(_shortened(F.col("name"))).alias("rest"))
    filed = once.select("name", F.explode(_shortened(F.col("rest"))).alias("rest")).select("name", F.xxhash64("rest").alias("key")).distinct()
    other = filed.select(F.col("name").alias("other"), "key")
    return filed.join(other, "key").where("name < other").select("name", "other")


def _by_thirds(names: DataFrame) -> DataFrame:
    """Pairs of long names in which a third of the shorter one stands in the other, moved by two places at most.

    Two edits leave at least one of three parts untouched.
    """
    size = F.length("name")
    part = lambda length, k: (F.floor(length * k / 3), F.floor(length * (k + 1) / 3) - F.floor(length * k / 3))
    key = lambda length, k, shift: F.xxhash64(
        length, F.lit(k), F.substr(F.col("name"), (part(length, k)[0] + 1 + shift).cast("int"), part(length, k)[1].cast("int"))
    )
    long = names.where(size >= LONG_NAME - MOST_EDITS)
    shifts = range(-MOST_EDITS, MOST_EDITS + 1)
    # a part that would begin before the name can't be a match
    asked = F.array(*[
        F.when(part(size - less, k)[0] + shift >= 0, key(size - less, k, shift))
        for less in range(MOST_EDITS + 1) for k in range(3) for shift in shifts
    ])
    filed = long.select("name", F.explode(F.array(*[key(size, k, 0) for k in range(3)])).alias("key"))
    probes = long.select(F.col("name").alias("other"), F.explode(F.array_distinct(asked)).alias("key"))
    return filed.join(probes, "key").where("name <> other").select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other"))


def site_name_matches(names: DataFrame) -> DataFrame:
    """Pairs of site names that one or two edits turn into each other, without comparing all names.

    ``names`` is a written table of ``news_site`` and ``items``. Names that share a shortened
    form, or a third if they are long, are compared; every pair within two edits does.
    """
    exact = names.select(F.col("news_site").alias("name"))
    pairs = _by_deletions(exact).union(_by_thirds(exact)).distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "other", MOST_EDITS)).where("edits > 0")
    first = names.select(F.col("news_site").alias("name"), F.col("items").alias("items_a"))
    second = names.select(F.col("news_site").alias("other"), F.col("items").alias("items_b"))
    return near.join(first, "name").join(second, "other").select(
        F.col("name").alias("site_a"), F.col("other").alias("site_b"), "edits", "items_a", "items_b"
    )


def kept_sources(sources: DataFrame, facts: DataFrame) -> DataFrame:
    """Each source with the one that stands for all its spellings: ``kept_key`` and ``kept_site``.

    Spellings of one content type are the same site if they differ in case and outer white
    space only. The one with the most content facts (``facts_before``) is kept, the least
    name among equals.
    """
    used = facts.groupBy("source_key").agg(F.count(F.lit(1)).alias("facts_before"))
    counted = (
        sources.join(used, "source_key", "left").fillna(0, ["facts_before"])
        .withColumn("form", F.lower(F.trim("news_site", F.lit(BLANKS))))
    )
    best = counted.groupBy("content_type", "form").agg(
        F.min(F.struct((-F.col("facts_before")).alias("facts"), "news_site", "source_key")).alias("best")
    )
    return counted.join(best, ["content_type", "form"]).select(
        "source_key", "news_site", "content_type", "facts_before",
        F.col("best.source_key").alias("kept_key"), F.col("best.news_site").alias("kept_site"),
    )
