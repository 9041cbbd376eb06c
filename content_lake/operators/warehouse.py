"""Star-schema loading: dimension and fact upserts, surrogate keys and constraints.

Upserts are joins: anti joins find unseen members, left joins carry stored
keys, and a presence flag (not ``coalesce``) decides which side's values win,
so NULL values overwrite as in a type-1 dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsontext import array_json, row_digest
from ..functions.timeparse import date_key
from ..session import written

FACT_KEY = ("content_type", "id_content")
FACT_VALUES = ("date_key", "source_key", "topic_key", "title", "summary", "keyword_list", "entities")
FACT_COLUMNS = ("content_key", "id_content", "content_type", *FACT_VALUES)
FACT_REQUIRED_GOLD = ("id", "published_date", "topic", "news_site", "content_type")
REQUIRED_COLUMNS = {
    "content_enriched": (
        "id", "published_date", "topic", "news_site", "content_type",
        "title", "summary", "keyword_list", "entities",
    ),
    "trends_daily": ("published_date", "topic", "items"),
}
# Hash buckets in which new surrogate keys are ranked in parallel. The number is part of the
# key assignment rule, so it must not depend on the cluster; a bucket holds 150,000 rows of
# a first load of 10 billion.
KEY_BUCKETS = 1 << 16


def require_columns(tables: dict[str, DataFrame], required=REQUIRED_COLUMNS) -> list[tuple[str, str, bool]]:
    """Presence of each required (table, column); the caller stops the load on any False."""
    out = []
    for table, cols in required.items():
        present = set(tables[table].columns) if table in tables else set()
        out.extend((table, c, c in present) for c in cols)
    return out


def check_required_columns(tables: dict[str, DataFrame], required=REQUIRED_COLUMNS) -> None:
    missing = [f"{t}.{c}" for t, c, ok in require_columns(tables, required) if not ok]
    if missing:
        raise ValueError(f"gold lacks required columns: {', '.join(missing)}")


def fact_row_filter(gold: DataFrame, cols=FACT_REQUIRED_GOLD) -> DataFrame:
    """Gold rows complete enough to become facts (NULL in any of ``cols`` drops the row)."""
    return gold.dropna(subset=list(cols))


def max_key(df: DataFrame, key: str) -> int:
    """Greatest existing surrogate key (0 for an empty table): one scalar to the driver."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def assign_keys(new_rows: DataFrame, natural_key: list[str], key_name: str, base: int,
                buckets: int = KEY_BUCKETS) -> DataFrame:
    """Give each row of ``new_rows`` (unique on ``natural_key``) a key above ``base``.

    Rows are hashed into a fixed number of buckets; each bucket is ranked in
    parallel and offset by the sizes of the buckets before it. Keys are dense,
    distinct and the same on every run over the same rows, whatever the
    partitioning.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets))
    b = new_rows.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = b.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key))
    )
    # offsets has at most ``buckets`` rows, so broadcasting it is bounded.
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_name, (F.lit(base) + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_offset", "_rn")
    )


def dim_value_union(gold: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct non-NULL publication dates and topic names of both gold tables."""
    dates = gold.select("published_date").unionByName(daily.select("published_date"))
    topics = gold.select("topic").unionByName(daily.select("topic"))
    return (
        dates.where(F.col("published_date").isNotNull())
        .select(F.lit("date").alias("kind"), F.date_format("published_date", "yyyy-MM-dd").alias("value"))
        .unionByName(
            topics.where(F.col("topic").isNotNull()).select(F.lit("topic").alias("kind"), F.col("topic").alias("value"))
        )
        .distinct()
    )


def dim_date_upsert(dim_date: DataFrame, values: DataFrame) -> DataFrame:
    """Existing date rows plus one per newly observed day (observed days only)."""
    days = values.where(F.col("kind") == "date").select(F.to_date("value").alias("date"))
    new = (
        days.withColumn("date_key", date_key(F.col("date")))
        .join(dim_date.select("date_key"), "date_key", "left_anti")
        .select(
            "date_key", "date",
            F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        )
    )
    return dim_date.select("date_key", "date", "year", "month", "day").unionByName(new)


def dim_topic_upsert(dim_topic: DataFrame, values: DataFrame) -> DataFrame:
    """Existing topics (is_new false) plus unseen non-blank names with new keys (is_new true)."""
    names = values.where((F.col("kind") == "topic") & F.col("value").rlike(r"\S")).select(
        F.col("value").alias("topic_name")
    )
    new = names.join(dim_topic.select("topic_name"), "topic_name", "left_anti")
    keyed = assign_keys(new, ["topic_name"], "topic_key", max_key(dim_topic, "topic_key"))
    return dim_topic.select("topic_name", "topic_key", F.lit(False).alias("is_new")).unionByName(
        keyed.select("topic_name", "topic_key", F.lit(True).alias("is_new"))
    )


def dim_source_upsert(dim_source: DataFrame, gold: DataFrame) -> DataFrame:
    """Existing sources plus unseen (news_site, content_type) pairs; blank sites are kept."""
    pairs = gold.where(F.col("news_site").isNotNull()).select("news_site", "content_type").distinct()
    new = pairs.join(dim_source.select("news_site", "content_type"), ["news_site", "content_type"], "left_anti")
    keyed = assign_keys(new, ["news_site", "content_type"], "source_key", max_key(dim_source, "source_key"))
    return dim_source.select("news_site", "content_type", "source_key", F.lit(False).alias("is_new")).unionByName(
        keyed.select("news_site", "content_type", "source_key", F.lit(True).alias("is_new"))
    )


def dim_key_lookup(gold_facts: DataFrame, dim_topic: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Replace topic and (site, type) with surrogate keys; rows without a match are dropped."""
    topics = dim_topic.select(F.col("topic_name").alias("topic"), "topic_key")
    sources = dim_source.select("news_site", "content_type", "source_key")
    return (
        gold_facts.join(topics, "topic", "inner")
        .join(sources, ["news_site", "content_type"], "inner")
        .withColumn("date_key", date_key(F.col("published_date")))
    )


def fact_values(gold: DataFrame, dim_topic: DataFrame, dim_source: DataFrame) -> DataFrame:
    """New fact values of each gold item kept by fact_row_filter."""
    keyed = dim_key_lookup(fact_row_filter(gold), dim_topic, dim_source)
    return keyed.select(
        "content_type",
        F.col("id").alias("id_content"),
        "date_key", "source_key", "topic_key", "title", "summary",
        array_json(F.col("keyword_list")).alias("keyword_list"),
        array_json(F.col("entities")).alias("entities"),
    )


def new_fact_keys(fact: DataFrame, values: DataFrame) -> DataFrame:
    """A content_key above the stored maximum for each gold item without a fact; reads key columns only."""
    new = values.select(*FACT_KEY).distinct().join(fact.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return assign_keys(new, list(FACT_KEY), "content_key", max_key(fact, "content_key"))


def surrogate_keys(fact: DataFrame, values: DataFrame) -> DataFrame:
    """content_key of every fact or gold item: stored keys kept, new items keyed above the maximum."""
    stored = fact.select(*FACT_KEY, "content_key", F.lit(False).alias("is_new"))
    return stored.unionByName(new_fact_keys(fact, values).withColumn("is_new", F.lit(True)))


def fact_content_actions(fact: DataFrame, values: DataFrame) -> DataFrame:
    """inserted / updated / unchanged per gold item against the stored fact."""
    old = fact.select(*FACT_KEY, F.struct(*FACT_VALUES).alias("_old"))
    action = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_old") == F.col("_new"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    new = values.select(*FACT_KEY, F.struct(*FACT_VALUES).alias("_new"))
    return new.join(old, list(FACT_KEY), "left").select(*FACT_KEY, action.alias("action"))


def _changed_facts(fact: DataFrame, values: DataFrame) -> DataFrame:
    """Written table of the gold items that are new (``is_new``) or differ from their fact, found by digests of the values."""
    sides = [rows.select(*FACT_KEY, row_digest(*FACT_VALUES).alias("_digest"), F.lit(gold).alias("_gold")) for rows, gold in ((fact, 0), (values, 1))]
    items = reduce(DataFrame.unionAll, sides).groupBy(*FACT_KEY).agg(
        F.sum("_gold").alias("_gold"), (F.sum("_gold") == F.count(F.lit(1))).alias("is_new"), (F.min("_digest") != F.max("_digest")).alias("_differs")
    )
    changed = items.where((F.col("_gold") > 0) & (F.col("is_new") | F.col("_differs") | (F.col("_gold") > 1)))
    return written(changed.select(*FACT_KEY, "is_new"), "changed_facts")


def fact_content_upsert(fact: DataFrame, values: DataFrame) -> DataFrame:
    """Facts after a type-1 upsert: stored keys kept, gold values (NULLs too) win, nothing deleted.

    Only changed items are looked up in gold; the other facts stay as they are stored. With
    few changes, as on most days, no text is shuffled.
    """
    changed = _changed_facts(fact, values)
    stored = fact.select(*FACT_KEY, "content_key").join(changed.where(~F.col("is_new")), list(FACT_KEY), "left_semi")
    fresh = assign_keys(changed.where("is_new").select(*FACT_KEY), list(FACT_KEY), "content_key", max_key(fact, "content_key"))
    keys = written(stored.unionByName(fresh), "changed_fact_keys")
    kept = fact.join(keys, list(FACT_KEY), "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(values.join(keys, list(FACT_KEY)).select(*FACT_COLUMNS))


def gold_trend_rows(daily: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Gold daily counts that can become trend facts, keyed by date_key and topic."""
    topics = dim_topic.select(F.col("topic_name").alias("topic"), "topic_key")
    return (
        daily.where(F.col("published_date").isNotNull() & F.col("items").isNotNull())
        .join(topics, "topic", "inner")
        .select(
            date_key(F.col("published_date")).alias("date_key"),
            F.col("topic").alias("topic_name"),
            "topic_key",
            F.col("items").cast("bigint").alias("items_count"),
        )
    )


def fact_trends_upsert(trends: DataFrame, old_dim_topic: DataFrame, gold_rows: DataFrame) -> DataFrame:
    """Trend facts by (date_key, topic_name): gold counts replace stored ones; nothing is deleted."""
    names = old_dim_topic.select("topic_key", "topic_name")
    stored = trends.join(names, "topic_key", "left").select("date_key", "topic_name", "topic_key", "items_count")
    kept = stored.join(gold_rows.select("date_key", "topic_name"), ["date_key", "topic_name"], "left_anti")
    return kept.unionByName(gold_rows.select(*kept.columns))


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _violations(df: DataFrame, **rules: Column) -> DataFrame:
    """(rule, violations) for each rule, summed in one aggregation over ``df``."""
    sums = [F.coalesce(F.sum(broken.cast("bigint")), F.lit(0).cast("bigint")).alias(rule) for rule, broken in rules.items()]
    return df.agg(*sums).unpivot([], list(rules), "rule", "violations")


def _key_violations(df: DataFrame, rule: str, key: list[str], required: list[str]) -> DataFrame:
    """Rows beyond one per complete primary key, and rows with a NULL in ``required``."""
    keys = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(_any_null(required)).alias("_nulls"))
    return _violations(keys, **{
        rule: F.col("_rows") - F.when(_any_null(key), F.lit(0)).otherwise(F.lit(1)), "not_null": F.col("_nulls"),
    })


def _repeat_violations(df: DataFrame, rule: str, key: list[str]) -> DataFrame:
    """Rows that repeat a complete key; a key with a NULL breaks no uniqueness rule."""
    keys = df.where(~_any_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    return _violations(keys, **{rule: F.col("_rows") - 1})


def _reference_violations(df: DataFrame, **rules: tuple[str, DataFrame]) -> DataFrame:
    """Rows whose column names no row of its dimension, for all dimensions in one pass over ``df``."""
    for column, dim in rules.values():
        df = df.join(dim.select(column).distinct().withColumn(f"_has_{column}", F.lit(True)), column, "left")
    return _violations(df, **{rule: F.col(f"_has_{column}").isNull() for rule, (column, _) in rules.items()})


def warehouse_constraints(dim_date: DataFrame, dim_source: DataFrame, dim_topic: DataFrame,
                          fact: DataFrame, trends: DataFrame) -> DataFrame:
    """Violation counts of the 14 key, uniqueness, reference and not-null rules."""
    source_pair, fact_refs = ["news_site", "content_type"], ["date_key", "source_key", "topic_key"]
    trend_key = ["date_key", "topic_key"]
    parts = [
        _key_violations(dim_date, "pk_dim_date", ["date_key"], ["date_key", "date", "year", "month", "day"]),
        _key_violations(dim_source, "pk_dim_source", ["source_key"], ["source_key", *source_pair]),
        _key_violations(dim_topic, "pk_dim_topic", ["topic_key"], ["topic_key", "topic_name"]),
        _key_violations(fact, "pk_fact_content", ["content_key"], ["content_key", *FACT_KEY, *fact_refs]),
        _key_violations(trends, "pk_fact_trends", trend_key, [*trend_key, "items_count"]),
        _repeat_violations(dim_source, "uq_dim_source", source_pair),
        _repeat_violations(dim_topic, "uq_dim_topic", ["topic_name"]),
        _repeat_violations(fact, "uq_fact_content", list(FACT_KEY)),
        _reference_violations(
            fact.select(*fact_refs), fk_content_date=("date_key", dim_date),
            fk_content_source=("source_key", dim_source), fk_content_topic=("topic_key", dim_topic),
        ),
        _reference_violations(
            trends.select(*trend_key), fk_trends_date=("date_key", dim_date), fk_trends_topic=("topic_key", dim_topic),
        ),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("rule").agg(F.sum("violations").alias("violations"))


# DuckDB SQL stating the constraint counts over the stored warehouse tables.
WAREHOUSE_CONSTRAINTS_SQL = """
SELECT 'pk_dim_date' AS rule, COUNT(*) - COUNT(DISTINCT date_key) AS violations FROM wh_dim_date
UNION ALL SELECT 'pk_dim_source', COUNT(*) - COUNT(DISTINCT source_key) FROM wh_dim_source
UNION ALL SELECT 'pk_dim_topic', COUNT(*) - COUNT(DISTINCT topic_key) FROM wh_dim_topic
UNION ALL SELECT 'pk_fact_content', COUNT(*) - COUNT(DISTINCT content_key) FROM wh_fact_content
UNION ALL SELECT 'pk_fact_trends', COUNT(*) - COUNT(DISTINCT (date_key, topic_key))
  FILTER (WHERE date_key IS NOT NULL AND topic_key IS NOT NULL) FROM wh_fact_trends_daily
UNION ALL SELECT 'uq_dim_source', COUNT(*) FILTER (WHERE news_site IS NOT NULL AND content_type IS NOT NULL)
  - COUNT(DISTINCT (news_site, content_type)) FILTER (WHERE news_site IS NOT NULL AND content_type IS NOT NULL)
  FROM wh_dim_source
UNION ALL SELECT 'uq_dim_topic', COUNT(topic_name) - COUNT(DISTINCT topic_name) FROM wh_dim_topic
UNION ALL SELECT 'uq_fact_content', COUNT(*) FILTER (WHERE content_type IS NOT NULL AND id_content IS NOT NULL)
  - COUNT(DISTINCT (content_type, id_content)) FILTER (WHERE content_type IS NOT NULL AND id_content IS NOT NULL)
  FROM wh_fact_content
UNION ALL SELECT 'fk_content_date', COUNT(*) FROM wh_fact_content f
  WHERE NOT EXISTS (SELECT 1 FROM wh_dim_date d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'fk_content_source', COUNT(*) FROM wh_fact_content f
  WHERE NOT EXISTS (SELECT 1 FROM wh_dim_source d WHERE d.source_key = f.source_key)
UNION ALL SELECT 'fk_content_topic', COUNT(*) FROM wh_fact_content f
  WHERE NOT EXISTS (SELECT 1 FROM wh_dim_topic d WHERE d.topic_key = f.topic_key)
UNION ALL SELECT 'fk_trends_date', COUNT(*) FROM wh_fact_trends_daily f
  WHERE NOT EXISTS (SELECT 1 FROM wh_dim_date d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'fk_trends_topic', COUNT(*) FROM wh_fact_trends_daily f
  WHERE NOT EXISTS (SELECT 1 FROM wh_dim_topic d WHERE d.topic_key = f.topic_key)
UNION ALL SELECT 'not_null',
  (SELECT COUNT(*) FROM wh_dim_date WHERE date_key IS NULL OR date IS NULL OR year IS NULL OR month IS NULL OR day IS NULL)
  + (SELECT COUNT(*) FROM wh_dim_source WHERE source_key IS NULL OR news_site IS NULL OR content_type IS NULL)
  + (SELECT COUNT(*) FROM wh_dim_topic WHERE topic_key IS NULL OR topic_name IS NULL)
  + (SELECT COUNT(*) FROM wh_fact_content WHERE content_key IS NULL OR id_content IS NULL OR content_type IS NULL
       OR date_key IS NULL OR source_key IS NULL OR topic_key IS NULL)
  + (SELECT COUNT(*) FROM wh_fact_trends_daily WHERE date_key IS NULL OR topic_key IS NULL OR items_count IS NULL)
"""
