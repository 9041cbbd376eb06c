"""Judging URLs by prefix rules and by a block list held in a cascade of Bloom filters."""

from __future__ import annotations

import math
import string
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from content_lake.llm.staging import written
from content_lake.sources.tables import read_table

MOST_FILTER_BYTES = 1 << 27  # of all levels together; beyond it the list is joined instead
LATER_RATE = 0.1  # false positives of all levels but the first


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)
# Words in host names: one of the first kind betrays gambling, pornography, drugs, malware or
# spam; words of the second kind are harmless alone and only tell in company
STRONG_WORDS = (
    "casino poker roulette jackpot sportsbook porn porno xxx sex hentai escort escorts viagra cialis "
    "warez keygen malware phishing spam doorway adserver doubleclick popunder clickbait"
).split()
WEAK_WORDS = (
    "ad ads adult adults affiliate bet bets betting bonus buy cam cams cash cheap click clicks coupon crack date dating deal deals "
    "diet discount download drugs earn farm free hot hookup loan loans lucky meds money nude odds offer offers online payday pharmacy "
    "pill pills pixel popup prize promo replica slim slots stats stream survey torrent torrents track tracker tracking traffic win winner x"
).split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a text without "://"."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def suspect(host: Column) -> Column:
    """Whether a host's name has a strong word or two different weak ones."""
    words = F.array_distinct(F.split(host, "[^a-z]+"))
    held = lambda known: F.size(F.array_intersect(words, F.array(*map(F.lit, known))))
    return (held(STRONG_WORDS) > 0) | (held(WEAK_WORDS) > 1)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of rule and verdict of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


class Level(NamedTuple):
    words: np.ndarray  # the filter's bits in 64-bit words
    bits: int
    hashes: int


def level_size(keys: int, rate: float) -> tuple[int, int]:
    """Bits and hash functions for ``keys`` keys at a false-positive ``rate``."""
    bits = max(64, math.ceil(-keys * math.log(rate) / math.log(2) ** 2))
    return bits, max(1, round(bits / keys * math.log(2)))


def key_hash(key: Column, level: int) -> Column:
    return F.xxhash64(key, F.lit(level))


def fill(keys: DataFrame, level: int, bits: int, hashes: int) -> Level:
    """Encode all ``keys``: their bits are combined word by word before the filter is collected."""
    low = F.col("h").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("h", 32).bitwiseOR(1)
    places = F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: (low + i * high) % bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    words = np.zeros(-(-bits // 64), np.uint64)
    set_words = (
        keys.select(key_hash(F.col("key"), level).alias("h")).select(F.explode(places).alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("set")).toPandas()
    )
    words[set_words["word"].to_numpy(np.int64)] = set_words["set"].to_numpy(np.int64).view(np.uint64)
    return Level(words, bits, hashes)


def holds(level: Level, h: np.ndarray) -> np.ndarray:
    """Whether each key's hash has all its bits in the filter."""
    h = h.astype(np.int64).view(np.uint64)
    low, high = h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)
    found = np.ones(len(h), bool)
    for i in range(level.hashes):
        place = (low + np.uint64(i) * high) % np.uint64(level.bits)
        found &= (level.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found


def member(spark: SparkSession, levels: list[Level], key: Column) -> Column:
    """Whether ``key`` is listed, exact for every key of the universe the levels were built on.

    Even levels hold listed keys and odd ones those that the level before took in wrongly,
    so a key is listed if it gets through an odd number of levels.
    """
    if not levels:
        return F.lit(False)
    shared = spark.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def through(*hashes: pd.Series) -> pd.Series:
        going, passed = np.ones(len(hashes[0]), bool), np.zeros(len(hashes[0]), np.int64)
        for level, h in zip(shared.value, hashes):
            going &= holds(level, h.to_numpy())
            passed += going
        return pd.Series(passed % 2 == 1)

    return through(*[key_hash(key, i) for i in range(len(levels))])


def cascade(universe: DataFrame, most_bytes: int = MOST_FILTER_BYTES) -> list[Level] | None:
    """Filter levels for ``universe`` (distinct key, listed), or None if they would exceed ``most_bytes``.

    Each level encodes one side and is tried on the whole other side; what it takes in
    wrongly is the next level's content. The loop ends when a level makes no mistake.
    """
    spark = universe.sparkSession
    inside, outside = universe.where("listed"), universe.where("not listed")
    levels: list[Level] = []
    held = inside.count()
    rate = min(0.5, max(1e-6, held / max(1, outside.count()) / math.sqrt(2)))
    while held:
        bits, hashes = level_size(held, rate)
        if bits // 8 + sum(x.words.nbytes for x in levels) > most_bytes:
            return None
        level = fill(inside, len(levels), bits, hashes)
        shared = spark.sparkContext.broadcast(level)
        wrong = F.pandas_udf(lambda h, shared=shared: pd.Series(holds(shared.value, h.to_numpy())), "boolean")
        inside, outside = written(outside.where(wrong(key_hash(F.col("key"), len(levels)))), "url_filter_level"), inside
        levels.append(level)
        held, rate = inside.count(), LATER_RATE
    return levels


def judged(pages: DataFrame, block_list: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, most_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """page_id, host, path, the rule that decides (or null) and the verdict, per row of ``pages``.

    URLs without a rule are blocked if their host is listed: in column ``host`` of
    ``block_list``, or without one by the words of its name. That is settled once per
    distinct host, and a cascade over all hosts of ``pages`` carries the answer to every page
    without a join. A list too large for that is joined by host.
    """
    host, path = host_and_path(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = parted.select(F.col("host").alias("key")).distinct()
    if block_list is None:
        hosts = hosts.withColumn("listed", suspect(F.col("key")))
    else:
        listed = block_list.select(F.lower("host").alias("key"), F.lit(True).alias("listed")).distinct()
        hosts = hosts.join(listed, "key", "left").fillna(False, ["listed"])
    universe = written(hosts, "url_hosts")
    levels = cascade(universe, most_bytes)
    if levels is None:
        known = parted.join(universe.withColumnRenamed("key", "host"), "host")
    else:
        known = parted.withColumn("listed", member(pages.sparkSession, levels, F.col("host")))
    found = longest_rule(F.col("host"), F.col("path"), rules)
    return known.withColumn("_found", found).select(
        "page_id", "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judged(read_table(spark, data_dir, "pages").select("page_id", "url"))
