"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (``<name>.parquet``):
``feed_pages``, ``full_crawls``, ``content_items``, ``ingest_state``, ``info_snapshots`` and the
previous warehouse load (``wh_dim_date``, ``wh_dim_source``, ``wh_dim_topic``,
``wh_fact_content``, ``wh_fact_trends_daily``). Jobs that write (bronze,
silver, gold, warehouse, streams) write below the session's checkpoint folder
(``spark.checkpoint.dir``), in a folder of their own for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import text
from .functions.jsontext import array_json
from .functions.jsontext import nested_to_json as serialise_nested
from .functions.timeparse import date_key as date_key_of
from .operators import (
    analytics, audit, classifier, conform, crawls, enrich, entity_links, history, ingest, keyword_sets as frequent_sets, rhythm, sites,
    sketches, stability, trends, warehouse,
)
from .plans import end_to_end, extract, incremental, load, merge_sources, refresh, replay
from .session import new_run_dir, written
from .sources import feed, info, layers
from .sources.tables import CONTENT_COLUMNS as LANDED_COLUMNS
from .sources.tables import read_table, table_path
from .streaming import feed_changes, silver_append, topic_trends


# ---------------------------------------------------------------- inputs

def _content(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "content_items")


def _pages(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "feed_pages")


def _state(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "ingest_state")


def _gold(spark: SparkSession, d: str) -> DataFrame:
    return enrich.content_enriched(_content(spark, d))


def _current(spark: SparkSession, d: str) -> DataFrame:
    return conform.latest_version(_content(spark, d))


def _wh(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, f"wh_{name}")


WAREHOUSE_TABLES = ("dim_date", "dim_source", "dim_topic", "fact_content", "fact_trends_daily")


def _warehouse(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {name: _wh(spark, d, name) for name in WAREHOUSE_TABLES}


# ---------------------------------------------------------------- conform and gold

def content_type_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = conform.content_type_tag(_content(spark, data_dir))
    return df.select("id", "endpoint", "ingestion_date", "content_type")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir).select(
        "content_type", "id", "title", "summary", "news_site", "published_at", "updated_at",
        "ingestion_date", "url", "image_url", "featured",
    )


def publish_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = enrich.publish_time_columns(_content(spark, data_dir))
    return df.select(
        "id", "endpoint", "ingestion_date", "published_at", "published_at_ts", "published_date",
        "published_month_str",
    )


def content_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir)


def trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trends_daily(_gold(spark, data_dir))


def trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trends_monthly(trends.trends_daily(_gold(spark, data_dir)))


def sources_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sources_activity_daily(_gold(spark, data_dir))


def sources_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sources_activity_monthly(trends.sources_activity_daily(_gold(spark, data_dir)))


def trends_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = _gold(spark, data_dir)
    # the monthly side is counted from the items themselves, so the two can disagree
    monthly = gold.groupBy("published_month_str", "topic").agg(F.count(F.lit(1)).alias("items"))
    return trends.trends_reconcile(trends.trends_daily(gold), monthly)


def source_latency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.source_latency_days(_gold(spark, data_dir), _content(spark, data_dir))


def stale_trend_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.stale_trend_facts(
        read_table(spark, data_dir, "wh_fact_trends_daily"), read_table(spark, data_dir, "wh_dim_topic"),
        trends.trends_daily(_gold(spark, data_dir)),
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    days = _gold(spark, data_dir).where(F.col("published_date").isNotNull()).select("published_date").distinct()
    return days.withColumn("date_key", date_key_of(F.col("published_date")))


def rising_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rising_topics(trends.trends_monthly(trends.trends_daily(_gold(spark, data_dir))))


def entity_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.entity_trends_monthly(_gold(spark, data_dir))


def top_keywords_by_topic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_keywords_by_topic_month(_gold(spark, data_dir))


def source_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.source_topic_mix(_gold(spark, data_dir))


def distinctive_keywords_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.distinctive_keywords_monthly(enrich.publish_time_columns(_current(spark, data_dir)))


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rhythm.topic_bursts(trends_daily(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rhythm.unusual_days(trends_daily(spark, data_dir))


def publishing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rhythm.publishing_gaps(enrich.publish_time_columns(_current(spark, data_dir)))


def keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = _gold(spark, data_dir).where("keyword_list is not null").select("keyword_list")
    return frequent_sets.keyword_sets(written(lists, "keyword_lists"))


def entity_rank_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = _gold(spark, data_dir).select("published_month_str", "entities")
    return entity_links.entity_rank_monthly(written(gold, "month_entities"))


def story_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = _gold(spark, data_dir).select("content_type", "id", "news_site", "published_at_ts", "published_date", "entities")
    return entity_links.story_coverage(written(gold, "story_items"))


# ---------------------------------------------------------------- text steps

def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content(spark, data_dir).select(
        "id", "endpoint", "ingestion_date",
        text.normalize_text(F.col("title")).alias("title_clean"),
        text.normalize_text(F.col("summary")).alias("summary_clean"),
    )


def text_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_normalize(spark, data_dir).select(
        "id", "endpoint", "ingestion_date",
        text.concat_text(F.col("title_clean"), F.col("summary_clean")).alias("full_text"),
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_concat(spark, data_dir).select(
        "id", "endpoint", "ingestion_date",
        F.posexplode(text.split_tokens(F.col("full_text"))).alias("pos", "token"),
    ).withColumn("pos", F.col("pos").cast("int"))


def token_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = [w for w in text.STOPWORDS]
    t = F.col("token")
    return tokenize(spark, data_dir).where(
        (F.length(t) >= text.MIN_TOKEN_LENGTH) & ~t.isin(stop)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.token_counts(_current(spark, data_dir))


def keyword_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.keyword_top_k(_current(spark, data_dir))


def keyword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir).select("content_type", "id", "title", "summary")
    # items without any candidate have no keyword list; the test is cheaper than the list itself
    with_tokens = cur.where(F.size(text.keyword_candidates(F.col("title"), F.col("summary"))) > 0)
    return text.with_keyword_list(with_tokens).select("content_type", "id", "keyword_list")


def keyword_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir).select("content_type", "id", "title", "keyword_list")


def topic_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content(spark, data_dir).select(
        "id", "endpoint", "ingestion_date", "title", text.topic(F.col("title")).alias("topic")
    )


def entity_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content(spark, data_dir).select(
        "id", "endpoint", "ingestion_date", "title", text.entities(F.col("title")).alias("entities")
    )


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return serialise_nested(_content(spark, data_dir).select(
        "id", "endpoint", "ingestion_date", "authors", "launches", "events"
    ))


def list_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir).select(
        "content_type", "id",
        array_json(F.col("keyword_list")).alias("keyword_json"),
        array_json(F.col("entities")).alias("entities_json"),
    )


# ---------------------------------------------------------------- ingestion

def page_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.page_unpack(_pages(spark, data_dir)).withColumn("pos", F.col("pos").cast("int"))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "page_quarantine")
    feed.quarantine_write(feed.page_quarantine(_pages(spark, data_dir)), root)
    return spark.read.parquet(root)


def _items(spark: SparkSession, d: str) -> DataFrame:
    return ingest.landed_items(_pages(spark, d)).withColumn("pos", F.col("pos").cast("int"))


def _classified(spark: SparkSession, d: str) -> DataFrame:
    return ingest.classify(ingest.tracking_columns(_items(spark, d)), _state(spark, d))


def _changed(spark: SparkSession, d: str) -> DataFrame:
    return ingest.changed_payloads(_items(spark, d), _classified(spark, d))


def ingest_key_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _items(spark, data_dir).select("page_id", "pos", "endpoint", "item_id", "updated_at")


def ingest_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.cap_items(_pages(spark, data_dir), ingest.CAP_PER_FETCH).select(
        "fetch_id", "endpoint", "page", F.col("pos").cast("int"), "item_id"
    )


def ingest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified(spark, data_dir).select(
        "fetch_id", "page", "pos", "endpoint", "item_id", "updated_at", "decision"
    )


def ingest_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.merge_state(_state(spark, data_dir), _items(spark, data_dir))


def ingest_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _changed(spark, data_dir).select(
        "fetch_id", "page", "pos", "endpoint", "run_date", "item_id", "decision", "item"
    )


def ingest_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.run_stats_per_fetch(_pages(spark, data_dir), _classified(spark, data_dir))


def ingest_state_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rebuild_state(_content(spark, data_dir))


def item_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.item_change_log(_content(spark, data_dir))


def union_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = feed.kept_pages(_pages(spark, data_dir).select(*feed.PAGE_COLUMNS, "fetched_at", "body"))
    items = feed.unpack(kept.drop("fetched_at"))
    return conform.union_endpoints_from_pages(items).withColumn("pos", F.col("pos").cast("int"))


# ---------------------------------------------------------------- warehouse

def _load_inputs(spark: SparkSession, d: str):
    gold = _gold(spark, d)  # lazy: each job computes only the columns it reads
    daily = trends.trends_daily(gold)
    return gold, daily


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, daily = _load_inputs(spark, data_dir)
    rows = warehouse.require_columns({"content_enriched": gold, "trends_daily": daily})
    warehouse.check_required_columns({"content_enriched": gold, "trends_daily": daily})
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def fact_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.fact_row_filter(_gold(spark, data_dir)).select(
        "content_type", "id", "published_date", "topic", "news_site"
    )


def dim_value_union(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, daily = _load_inputs(spark, data_dir)
    return warehouse.dim_value_union(gold, daily)


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, daily = _load_inputs(spark, data_dir)
    return warehouse.dim_date_upsert(_wh(spark, data_dir, "dim_date"), warehouse.dim_value_union(gold, daily))


def dim_topic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, daily = _load_inputs(spark, data_dir)
    return warehouse.dim_topic_upsert(_wh(spark, data_dir, "dim_topic"), warehouse.dim_value_union(gold, daily))


def dim_source_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_source_upsert(_wh(spark, data_dir, "dim_source"), _gold(spark, data_dir))


def dim_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = warehouse.fact_row_filter(_gold(spark, data_dir))
    keyed = warehouse.dim_key_lookup(gold, _wh(spark, data_dir, "dim_topic"), _wh(spark, data_dir, "dim_source"))
    return keyed.select("content_type", "id", "date_key", "topic_key", "source_key")


def _fact_values(spark: SparkSession, d: str, job: str) -> DataFrame:
    # the dimensions and the facts all read gold, so it is written once; so are the dimensions, as Spark
    # then knows them to be small and doesn't deal gold out by topic, which would put most of it in few tasks
    root = new_run_dir(spark, job)
    _gold(spark, d).write.parquet(f"{root}/content_enriched")
    gold = layers.gold_read(spark, root)
    topics = warehouse.dim_topic_upsert(
        _wh(spark, d, "dim_topic"), warehouse.dim_value_union(gold, trends.trends_daily(gold))
    )
    sources = warehouse.dim_source_upsert(_wh(spark, d, "dim_source"), gold)
    return warehouse.fact_values(gold, written(topics, "dim_topic"), written(sources, "dim_source"))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    items = warehouse.fact_row_filter(_gold(spark, data_dir)).withColumnRenamed("id", "id_content")
    return warehouse.surrogate_keys(_wh(spark, data_dir, "fact_content"), items)


def fact_content_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    values = _fact_values(spark, data_dir, "fact_content_upsert")
    return warehouse.fact_content_actions(_wh(spark, data_dir, "fact_content"), values)


def fact_trends_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, daily = _load_inputs(spark, data_dir)
    old_topics = _wh(spark, data_dir, "dim_topic")
    topics = warehouse.dim_topic_upsert(old_topics, warehouse.dim_value_union(gold, daily))
    rows = warehouse.gold_trend_rows(daily, topics)
    return warehouse.fact_trends_upsert(_wh(spark, data_dir, "fact_trends_daily"), old_topics, rows).select(
        "date_key", "topic_name", "items_count"
    )


def warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return warehouse.warehouse_constraints(
        w["dim_date"], w["dim_source"], w["dim_topic"], w["fact_content"], w["fact_trends_daily"]
    )


# ---------------------------------------------------------------- analytics

def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return analytics.star_join(w["fact_content"], w["dim_date"], w["dim_source"], w["dim_topic"])


def topic_trends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return analytics.topic_trends_by_month(w["fact_trends_daily"], w["dim_date"], w["dim_topic"])


def active_sources_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return analytics.active_sources_by_month(w["fact_content"], w["dim_date"], w["dim_source"])


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_sources(_wh(spark, data_dir, "fact_content"), _wh(spark, data_dir, "dim_source"))


def warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.warehouse_reconcile(
        topic_trends_by_month(spark, data_dir), active_sources_by_month(spark, data_dir)
    )


# ---------------------------------------------------------------- layers and runs
#
# Jobs below write below the session's checkpoint folder, in a new folder per
# run, and return what they wrote as read back.

def info_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "info_snapshot")
    info.info_write(read_table(spark, data_dir, "info_snapshots"), root)
    return info.info_read(spark, root)


def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "bronze_write")
    changed = _changed(spark, data_dir)
    layers.bronze_write(changed.select("endpoint", F.col("run_date").alias("ingestion_date"), "item"), root)
    return layers.bronze_read_items(spark, root)


def bronze_scan(spark: SparkSession, data_dir: str, run_date: str) -> DataFrame:
    return layers.day_of(_content(spark, data_dir), run_date).select(*LANDED_COLUMNS)


def silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "silver_write")
    content = _content(spark, data_dir)
    layers.silver_write(content, root)
    return layers.silver_read(spark, root, content.schema).select(*LANDED_COLUMNS)


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.combined(_content(spark, data_dir)).select(*LANDED_COLUMNS)


def silver_refresh(spark: SparkSession, data_dir: str, run_date: str) -> DataFrame:
    root = new_run_dir(spark, "silver_refresh")
    day = _content(spark, data_dir).where(F.col("ingestion_date") == F.lit(run_date).cast("date"))
    return refresh.refresh_silver(spark, day, root, run_date).select(*LANDED_COLUMNS)


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    content = _content(spark, data_dir)
    root = new_run_dir(spark, "bronze_silver_reconcile")
    layers.silver_write(content, root)
    silver = layers.silver_read(spark, root, content.schema)
    b = content.groupBy("endpoint", "ingestion_date").agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy("endpoint", "ingestion_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    return b.join(s, ["endpoint", "ingestion_date"], "left").fillna(0, subset=["silver_rows"])


def _gold_root(spark: SparkSession, data_dir: str, job: str) -> str:
    root = new_run_dir(spark, job)
    refresh.refresh_gold(spark, _content(spark, data_dir), root)
    return root


def gold_write(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "gold_write")
    counts = refresh.refresh_gold(spark, _content(spark, data_dir), root)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_read(spark, _gold_root(spark, data_dir, "gold_refresh"))


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing day applied to gold that starts empty; reports what each day changed."""
    root = new_run_dir(spark, "incremental_gold")
    incremental.apply_days(spark, _content(spark, data_dir), root)
    return incremental.day_report(spark, _content(spark, data_dir), root)


def gold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_scan(spark, _gold_root(spark, data_dir, "gold_scan"))


def _load(spark: SparkSession, data_dir: str, job: str) -> dict[str, DataFrame]:
    gold_root = _gold_root(spark, data_dir, job)
    gold = layers.gold_read(spark, gold_root)
    daily = layers.gold_read(spark, gold_root, "trends_daily")
    wh_root = f"{gold_root}/warehouse"
    return load.load_warehouse(spark, gold, daily, _warehouse(spark, data_dir), wh_root)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "warehouse_load")["fact_content"]


def warehouse_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.row_counts(spark, _load(spark, data_dir, "warehouse_write"))


def reload_key_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    gold_root = _gold_root(spark, data_dir, "reload_key_stability")
    gold = layers.gold_read(spark, gold_root)
    daily = layers.gold_read(spark, gold_root, "trends_daily")
    first = load.load_warehouse(spark, gold, daily, _warehouse(spark, data_dir), f"{gold_root}/wh_first")
    second = load.load_warehouse(spark, gold, daily, first, f"{gold_root}/wh_second")
    return stability.compare_fact_loads(first["fact_content"], second["fact_content"])


def merge_source_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded warehouse with one source per site, published anew; reports what became of each source."""
    loaded = _load(spark, data_dir, "merge_source_variants")
    return merge_sources.merge_sources(spark, loaded, new_run_dir(spark, "merged_warehouse"))


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "extract_incremental")
    return extract.run_extraction(
        spark, _pages(spark, data_dir), _state(spark, data_dir), f"{root}/bronze", f"{root}/state"
    )


def extract_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "extract_restart_after_stop")
    pages = _pages(spark, data_dir)
    half = max(1, pages.count() // 2)
    return extract.run_with_restart(
        spark, pages, _state(spark, data_dir), f"{root}/bronze", f"{root}/state", stop_after_pages=half
    )


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "end_to_end_run")
    return end_to_end.run(
        spark, _pages(spark, data_dir), _state(spark, data_dir), _warehouse(spark, data_dir), root
    )


def nothing_new_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return end_to_end.run_with_nothing_new(
        spark, _pages(spark, data_dir), _state(spark, data_dir), _content(spark, data_dir), _warehouse(spark, data_dir),
        new_run_dir(spark, "nothing_new_run"),
    )


def daily_replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.replay_days(
        spark, _content(spark, data_dir), _wh(spark, data_dir, "fact_trends_daily"), _wh(spark, data_dir, "dim_topic"),
        new_run_dir(spark, "daily_replay_backfill"),
    )


# ---------------------------------------------------------------- history and audits

def content_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.content_history(_content(spark, data_dir))


def item_version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.item_version_churn(_content(spark, data_dir))


def monthly_trend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_trend_restatement(_content(spark, data_dir))


def topic_when_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.topic_when_fetched(_items(spark, data_dir), _content(spark, data_dir))


def lost_update_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost keys of the ingest state; the corrected state is stored in the run's folder."""
    root = new_run_dir(spark, "lost_update_recovery")
    audit.compared_state(_state(spark, data_dir), _content(spark, data_dir)).write.parquet(f"{root}/compared")
    compared = spark.read.parquet(f"{root}/compared")
    audit.corrected_state(compared).write.parquet(f"{root}/state")
    return audit.lost_updates(compared)


def site_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    current = enrich.publish_time_columns(_current(spark, data_dir).select("news_site", "published_at"))
    return audit.site_registry_check(read_table(spark, data_dir, "info_snapshots"), current)


def site_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    names = sites.site_names(_current(spark, data_dir), _wh(spark, data_dir, "dim_source"))
    return sites.site_name_matches(written(names, "site_names"))


def topic_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.topic_rule_audit(_current(spark, data_dir))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.pages_to_refetch(written(crawls.stored_pages(_pages(spark, data_dir)), "stored_pages"))


def full_crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "full_crawls")
    items = written(crawls.crawled_items(pages), "crawled_items")
    return crawls.full_crawl_changes(written(crawls.complete_crawls(pages, items), "complete_crawls"), items)


def provider_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    current = enrich.publish_time_columns(_current(spark, data_dir).select("content_type", "id", "published_at"))
    return audit.provider_coverage_monthly(_content(spark, data_dir), current)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "feed_schema_drift")
    pages = _pages(spark, data_dir).select(*feed.PAGE_COLUMNS, "fetched_at", "body")
    audit.member_types(feed.unpack(feed.kept_pages(pages))).write.parquet(root)
    return audit.feed_schema_drift(spark.read.parquet(root))


def json_lines_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed items landed as JSON lines, then every landed day converted to silver."""
    root = new_run_dir(spark, "json_lines_to_silver")
    changed = _changed(spark, data_dir)
    layers.bronze_write(changed.select("endpoint", F.col("run_date").alias("ingestion_date"), "item"), f"{root}/bronze")
    landed = layers.bronze_read_items(spark, f"{root}/bronze")
    days = [str(r[0]) for r in landed.select("ingestion_date").distinct().collect()]
    silver = refresh.convert_days(spark, f"{root}/bronze", f"{root}/silver", days) if days else layers.bronze_scan_all(spark, f"{root}/bronze")
    return silver.select(
        "endpoint", "ingestion_date", "id", "title", "summary", "news_site", "url", "image_url", "published_at",
        "updated_at", "featured", "authors", "launches", "events",
    )


# ---------------------------------------------------------------- streams

# Each micro-batch reads what the ones before it left, so a backlog is taken in large steps,
# however many files it lies in.
BYTES_PER_BATCH = 1 << 29


def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    # a glob matches the table whether it is stored as one file or as a folder of files
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path + "*")


def feed_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "feed_change_stream")
    q = feed_changes.start_feed_changes(
        _stream_of(spark, data_dir, "feed_pages"), _state(spark, data_dir), f"{root}/out", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return feed_changes.all_decisions(spark, f"{root}/out")


def silver_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "silver_append_stream")
    q = silver_append.start_silver_append(
        _stream_of(spark, data_dir, "content_items"), f"{root}/silver", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return silver_append.silver_row_counts(spark, f"{root}/silver")


def topic_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "topic_trends_stream")
    q = topic_trends.start_topic_trends(
        _stream_of(spark, data_dir, "content_items"), f"{root}/counts", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return topic_trends.current_counts(spark, f"{root}/counts")


# ---------------------------------------------------------------- approximate and learned

def approx_distinct_items_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_items_monthly(_content(spark, data_dir))


def source_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.source_activity_cube(_content(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_keywords(_current(spark, data_dir))


def learned_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.train_and_predict(_gold(spark, data_dir))
