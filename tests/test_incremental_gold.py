"""Gold kept by differences equals gold rebuilt from everything landed so far."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from content_lake.operators import enrich
from content_lake.plans import incremental, refresh
from content_lake.session import new_run_dir

VALUES = ["content_type", "id", "title", "summary", "news_site", "published_at", "updated_at", "ingestion_date", "topic", "keyword_list", "published_date"]


def rows_of(table, df):
    return Counter(repr(tuple(r)) for r in (df.select(*VALUES) if table == incremental.CONTENT else df.select(*incremental.COUNT_KEYS[table], "items")).collect())


def rebuilt(content, day):
    gold = enrich.content_enriched(content.where(F.col("ingestion_date") <= F.lit(day))).cache()
    return {name: rows_of(name, df) for name, df in {incremental.CONTENT: gold, **refresh.gold_tables(gold)}.items()}


def test_every_day_equals_a_rebuild_and_is_never_rewritten(spark, small_dir):
    content = spark.read.parquet(f"{small_dir}/content_items.parquet").cache()
    days = sorted(r[0] for r in content.select("ingestion_date").distinct().collect())
    at_once, stepwise = new_run_dir(spark, "test-gold"), new_run_dir(spark, "test-gold")
    incremental.apply_days(spark, content, at_once)
    split = days[len(days) // 2]
    incremental.apply_days(spark, content.where(F.col("ingestion_date") <= F.lit(split)), stepwise)
    files = {*spark.read.parquet(f"{stepwise}/trends_daily").inputFiles(), *spark.read.parquet(f"{stepwise}/content_enriched").inputFiles()}
    incremental.apply_days(spark, content, stepwise)
    incremental.apply_days(spark, content, stepwise)  # nothing is left to do
    assert files <= {*spark.read.parquet(f"{stepwise}/trends_daily").inputFiles(), *spark.read.parquet(f"{stepwise}/content_enriched").inputFiles()}
    expected = {}
    for day in [days[0], days[1], split, days[-1]]:
        for table, rows in rebuilt(content, day).items():
            for root in (at_once, stepwise):
                assert rows_of(table, incremental.gold_state(spark, root, table, day)) == rows
            expected[day, table] = sum(rows.values())
    reports = [{(r["ingestion_date"], r["table_name"]): tuple(r)[2:] for r in incremental.day_report(spark, content, root).collect()} for root in (at_once, stepwise)]
    assert reports[0] == reports[1] and len(reports[0]) == 5 * len(days)
    for table in (incremental.CONTENT, *incremental.COUNT_KEYS):
        assert sum(new - gone for (_, t), (new, _, gone) in reports[0].items() if t == table) == expected[days[-1], table]
