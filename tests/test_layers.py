"""Page reading, storage layers and runs with nothing new, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from content_lake import jobs
from content_lake.operators import sketches
from content_lake.plans import refresh
from content_lake.session import new_run_dir
from content_lake.sources import feed, layers

# Made-up and partly corrupted response bodies with the reason that each is set aside for
BODIES = {
    '{"results":[{"id":1}]}': None,
    ' {"results":[]}\n': None,
    '{"results":[]}{"a":1}': "malformed",
    '{"results":[]} junk}': "malformed",
    '{"results":[{"id":1}]}] junk': "malformed",
    '{"results":[]}] [': "malformed",
    '{"results":["a\\"b", "{}"]}': None,
    '{"results":[]},{"results":[]}': "malformed",
    "{'results':[]}": "malformed",
    '{"results":[NaN]}': "malformed",
    '{"results":[{"id":1}': "malformed",
    "[1]": "malformed",
    None: "malformed",
    '{"results":"[1]"}': "no_results",
    '{"results":null}': "no_results",
    '{"detail":"throttled"}': "no_results",
}


def pages_of(spark, bodies):
    at = dt.datetime(2026, 1, 1)
    rows = [(i, i, "articles", at.date(), 1, at, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, fetch_id long, endpoint string, run_date date, page int, fetched_at timestamp, body string")


def test_page_reading_is_strict(spark):
    pages = pages_of(spark, BODIES)
    got = {r["page_id"]: r["reason"] for r in feed.page_quarantine(pages).collect()}
    assert got == {i: reason for i, reason in enumerate(BODIES.values()) if reason}
    assert [r["item"] for r in feed.page_unpack(pages).collect()] == ['{"id":1}', '"a\\"b"', '"{}"']


def test_bodies_are_not_shuffled_to_find_retries(spark):
    pages = pages_of(spark, [*BODIES] * 3)
    plan = feed.kept_pages(pages)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and ("body" in line or "results" in line)]


def test_empty_tables_give_no_rows(spark, small_dir):
    folder = new_run_dir(spark, "test-empty")
    for name in ("content_items", "info_snapshots"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.info_snapshot, jobs.silver_write, jobs.bronze_silver_reconcile, jobs.silver_append_stream, jobs.learned_topic_classifier):
        assert job(spark, folder).count() == 0
    assert jobs.silver_refresh(spark, small_dir, "1999-01-01").count() == 0


def test_quarantine_job_writes_a_side_table(spark):
    folder = new_run_dir(spark, "test-pages")
    pages_of(spark, BODIES).write.parquet(f"{folder}/feed_pages.parquet")
    table = jobs.page_quarantine(spark, folder)
    assert table.inputFiles() and table.count() == sum(r is not None for r in BODIES.values())


def test_silver_keeps_every_endpoint_and_needs_data(spark, small_dir):
    content = spark.read.parquet(os.path.join(small_dir, "content_items.parquet"))
    folder = new_run_dir(spark, "test-silver")
    content.unionByName(content.limit(3).withColumn("endpoint", F.lit("podcasts"))).write.parquet(f"{folder}/content_items.parquet")
    assert jobs.silver_scan(spark, folder).where("endpoint = 'podcasts'").count() == 3
    empty = new_run_dir(spark, "test-silver")
    content.limit(0).write.parquet(f"{empty}/content_items.parquet")
    with pytest.raises(FileNotFoundError):
        jobs.silver_scan(spark, empty)


def test_gold_survives_a_refresh_without_silver(spark, small_dir):
    root = new_run_dir(spark, "test-gold")
    content = spark.read.parquet(os.path.join(small_dir, "content_items.parquet")).limit(50)
    before = refresh.refresh_gold(spark, content, root)
    with pytest.raises(FileNotFoundError):
        refresh.refresh_gold(spark, content.limit(0), root)
    assert layers.gold_read(spark, root).count() == before["content_enriched"]


def test_run_date_is_required(spark, small_dir):
    with pytest.raises(TypeError):
        jobs.silver_refresh(spark, small_dir)
    with pytest.raises(ValueError):
        jobs.silver_refresh(spark, small_dir, "")


def test_distinct_estimates_stay_within_five_percent(spark):
    sizes = {f"site{i}": 1 + i % 40 for i in range(3000)} | {"large": 100_000}
    rows = spark.createDataFrame(list(sizes.items()), "news_site string, n int").select(
        "news_site", F.explode(F.sequence(F.lit(1), "n")).alias("id"), F.lit("blogs").alias("endpoint"), F.lit("2026-01-05T00:00:00Z").alias("published_at")
    )
    for r in sketches.approx_distinct_items_monthly(rows).collect():
        assert abs(r["distinct_items"] - sizes[r["news_site"]]) <= 0.05 * sizes[r["news_site"]]
