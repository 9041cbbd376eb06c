"""Landing latency and stale trend facts on small made-up tables."""

from __future__ import annotations

import datetime as dt

from content_lake.operators import trends

DAY = dt.date(2026, 1, 10)
GOLD = "content_type string, id long, news_site string, published_date date, published_month_str string, topic string"


def test_latency_counts_from_the_first_landing(spark):
    gold = spark.createDataFrame([
        ("blogs", 1, "A", DAY, "2026-01", "launch"), ("articles", 1, "A", DAY, "2026-01", "other"),
        ("blogs", 2, None, DAY, "2026-01", "other"), ("blogs", 3, "a", None, None, "other"),
    ], GOLD)
    landed = spark.createDataFrame(
        [("blogs", 1, DAY + dt.timedelta(n)) for n in (9, 2, 2)] + [("articles", 1, DAY - dt.timedelta(1)), ("blogs", 2, DAY), ("blogs", 3, DAY)],
        "endpoint string, id long, ingestion_date date",
    )
    assert [tuple(r) for r in trends.source_latency_days(gold, landed).collect()] == [("2026-01", "A", 2, 0.5, 0.5, 2)]


def test_stale_facts_are_those_without_current_items(spark):
    facts = spark.createDataFrame([(20260110, 1, 5), (20260110, 2, 6), (20260111, 1, 7), (20260110, 9, 8)], "date_key long, topic_key long, items_count long")
    topics = spark.createDataFrame([(1, "launch"), (2, "Launch")], "topic_key long, topic_name string")
    gold = spark.createDataFrame([("blogs", 1, "A", DAY, "2026-01", "launch"), ("blogs", 2, "A", None, None, "launch")], GOLD)
    stale = trends.stale_trend_facts(facts, topics, trends.trends_daily(gold)).collect()
    assert sorted(tuple(r) for r in stale if r["topic_key"] != 9) == [(20260110, 2, "Launch", 6), (20260111, 1, "launch", 7)]
    assert [tuple(r) for r in stale if r["topic_key"] == 9] == [(20260110, 9, None, 8)]
