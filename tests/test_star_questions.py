"""Questions to the warehouse, with expected rows written by hand, on made-up facts."""

from __future__ import annotations

import datetime as dt

import pytest

from content_lake.operators import analytics, trends


@pytest.fixture(scope="module")
def star(spark):
    days = [(20251231, dt.date(2025, 12, 31), 2025, 12, 31), (20260101, dt.date(2026, 1, 1), 2026, 1, 1), (20260120, dt.date(2026, 1, 20), 2026, 1, 20)]
    facts = [
        (1, 20251231, 1, 1), (2, 20260101, 1, 2), (3, 20260120, 1, 1), (4, 20260120, 2, 1), (5, 20260120, 3, 1), (6, 20260120, 3, 1),
        (7, 20260299, 1, 1), (8, 20260101, 9, 1), (9, 20260101, 2, 9),  # no such day, source or topic
    ]
    return {
        "dates": spark.createDataFrame(days, "date_key bigint, date date, year int, month int, day int"),
        "sources": spark.createDataFrame([(1, "Beta", "blogs"), (2, "Alpha", "blogs"), (3, "Beta", "articles"), (4, "Unused", "blogs")], "source_key bigint, news_site string, content_type string"),
        "topics": spark.createDataFrame([(1, "launch"), (2, "science")], "topic_key bigint, topic_name string"),
        "facts": spark.createDataFrame(facts, "content_key bigint, date_key bigint, source_key bigint, topic_key bigint"),
        "trends": spark.createDataFrame(
            [(20251231, 2, 4), (20260101, 1, 2), (20260120, 1, 3), (20260120, 2, 5), (20260120, 9, 50), (20260299, 1, 70)],
            "date_key bigint, topic_key bigint, items_count bigint"),
    }


def _listed(df):
    return [tuple(r) for r in df.collect()]


def test_facts_meet_their_day_source_and_topic(star):
    assert sorted(_listed(analytics.star_join(star["facts"], star["dates"], star["sources"], star["topics"]))) == [
        (1, 2025, 12, 31, "Beta", "blogs", "launch"), (2, 2026, 1, 1, "Beta", "blogs", "science"), (3, 2026, 1, 20, "Beta", "blogs", "launch"),
        (4, 2026, 1, 20, "Alpha", "blogs", "launch"), (5, 2026, 1, 20, "Beta", "articles", "launch"), (6, 2026, 1, 20, "Beta", "articles", "launch"),
    ]


def test_topics_and_sources_by_month_come_busiest_first(star):
    by_topic = analytics.topic_trends_by_month(star["trends"], star["dates"], star["topics"])
    by_source = analytics.active_sources_by_month(star["facts"], star["dates"], star["sources"])
    assert _listed(by_topic) == [(2025, 12, "science", 4), (2026, 1, "launch", 5), (2026, 1, "science", 5)]
    assert _listed(by_source) == [
        (2025, 12, "Beta", "blogs", 1), (2026, 1, "Alpha", "blogs", 2), (2026, 1, "Beta", "articles", 2), (2026, 1, "Beta", "blogs", 2),
    ]
    assert sorted(_listed(analytics.warehouse_reconcile(by_topic, by_source))) == [(2025, 12, 4, 1, 3), (2026, 1, 10, 6, 4)]
    only_facts = analytics.warehouse_reconcile(by_topic.limit(0), by_source)
    assert sorted(_listed(only_facts)) == [(2025, 12, 0, 1, -1), (2026, 1, 0, 6, -6)]


def test_top_sources_break_ties_by_name(star):
    top = [("Beta", "blogs", 4), ("Alpha", "blogs", 2), ("Beta", "articles", 2)]
    assert _listed(analytics.top_sources(star["facts"], star["sources"])) == top
    assert _listed(analytics.top_sources(star["facts"], star["sources"], n=2)) == top[:2]


def test_a_topic_rises_against_the_month_before(spark):
    monthly = spark.createDataFrame([
        ("2025-12", "launch", 3), ("2026-01", "launch", 5), ("2026-03", "launch", 1), ("2026-01", "policy", 4), ("2026-02", "policy", 4),
        ("2026-03", "policy", 2), (None, "launch", 9),
    ], "published_month_str string, topic string, items bigint")
    assert sorted(_listed(trends.rising_topics(monthly))) == [
        ("2025-12", "launch", 3, 0, 3, True), ("2026-01", "launch", 5, 3, 2, True), ("2026-01", "policy", 4, 0, 4, True),
        ("2026-02", "policy", 4, 4, 0, False), ("2026-03", "launch", 1, 0, 1, True), ("2026-03", "policy", 2, 4, -2, False),
    ]
