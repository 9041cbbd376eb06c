"""Jobs over a small lake written by hand, so that every expected row can be checked by eye."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from content_lake import jobs
from content_lake.operators import classifier
from content_lake.sources import layers

CONTENT = (
    "id bigint, endpoint string, title string, summary string, news_site string, url string, image_url string, "
    "published_at string, updated_at string, featured boolean, authors array<struct<name string, socials string>>, "
    "launches array<struct<launch_id string, provider string>>, events array<struct<event_id bigint, provider string>>, "
    "ingestion_date date"
)
PAGES = "page_id bigint, fetch_id bigint, endpoint string, run_date date, page int, fetched_at timestamp, body string"
JAN5, JAN6, JAN8 = dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 8)


def _item(id, endpoint, title, summary, site, published, updated, day, authors=None):
    return (id, endpoint, title, summary, site, None, None, published, updated, False, authors, [], None, day)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    store("content_items", [
        _item(1, "articles", "NASA Rocket lands", "rocket Rocket moon", "Alpha", "2026-01-05T10:00:00Z", "2026-01-05T11:00:00Z", JAN6),
        _item(1, "articles", "Moon base on the Moon", None, "Alpha", "2026-01-05T10:00:00Z", "2026-01-07T00:00:00Z", JAN8, [("Zoë", None)]),
        _item(1, "blogs", "Rocket test", "", "  ", "2026-02-01T23:30:00-01:00", None, JAN6),
        _item(2, "reports", "Quiet day", "of the", None, "junk", "", JAN8),
    ], CONTENT)
    page = json.dumps({"results": [{"id": 1, "updated_at": "2026-01-01T00:00:00Z"}, {"id": "2"}, {"id": 3}]})
    at = dt.datetime(2026, 1, 6, 1)
    store("feed_pages", [
        (1, 10, "articles", JAN6, 1, at, page), (2, 10, "articles", JAN6, 1, at + dt.timedelta(hours=1), page),
        (3, 10, "articles", JAN6, 2, at, page), (4, 11, "blogs", JAN6, 1, at, '{"results": null}'),
    ], PAGES)
    store("ingest_state", [("articles", 3, None)], "endpoint string, item_id bigint, updated_at timestamp")
    store("info_snapshots", [(1, JAN6, at, '{"version": "1"}')], "snapshot_id bigint, ingestion_date date, fetched_at timestamp, payload string")
    store("wh_dim_date", [(20260105, JAN5, 2026, 1, 5)], "date_key bigint, date date, year int, month int, day int")
    store("wh_dim_source", [(4, "Alpha", "articles")], "source_key bigint, news_site string, content_type string")
    store("wh_dim_topic", [(2, "science")], "topic_key bigint, topic_name string")
    store("wh_fact_content", [(7, 1, "articles", 20260105, 4, 2, "Old", None, None, None)], (
        "content_key bigint, id_content bigint, content_type string, date_key bigint, source_key bigint, topic_key bigint, "
        "title string, summary string, keyword_list string, entities string"))
    store("wh_fact_trends_daily", [(20260105, 2, 5)], "date_key bigint, topic_key bigint, items_count bigint")
    return root


FEB2 = dt.date(2026, 2, 2)
EXPECTED = {
    # page 2 of the table is a retried copy of page 1 and counts for reading, not for ingestion
    "ingest_cap": [(10, "articles", page, pos, pos + 1) for page in (1, 2) for pos in range(3)],
    "ingest_run_stats": [(10, "articles", JAN6, 6, 2, 0, 4, 2), (11, "blogs", JAN6, 0, 0, 0, 0, 0)],
    "ingest_changed_rows": [
        (10, 1, 0, "articles", JAN6, 1, "new", '{"id":1,"updated_at":"2026-01-01T00:00:00Z"}'),
        (10, 1, 1, "articles", JAN6, 2, "new", '{"id":"2"}'),
    ],
    "union_endpoints": [
        (page, pos, "articles", pos + 1, *[None] * 4, "2026-01-01T00:00:00Z" if pos == 0 else None, *[None] * 4) for page in (1, 3) for pos in range(3)
    ],
    "item_change_log": [
        ("articles", 1, 2, 2, 2, JAN6, JAN8, dt.datetime(2026, 1, 7)),
        ("blogs", 1, 1, 1, 1, JAN6, JAN6, None), ("reports", 2, 1, 1, 1, JAN8, JAN8, None),
    ],
    "ingest_state_rebuild": [("articles", 1, dt.datetime(2026, 1, 7)), ("blogs", 1, None), ("reports", 2, None)],
    "nested_to_json": [
        (1, "articles", JAN6, None, "[]", None), (1, "articles", JAN8, '[{"name":"Zoë"}]', "[]", None),
        (1, "blogs", JAN6, None, "[]", None), (2, "reports", JAN8, None, "[]", None),
    ],
    "list_to_json": [
        ("articles", 1, '["moon","base"]', '["Moon"]'), ("blogs", 1, '["rocket","test"]', '["Rocket"]'),
        ("reports", 2, '["day","quiet"]', '["Quiet"]'),
    ],
    "token_counts": [
        ("articles", 1, "base", 1), ("articles", 1, "moon", 2), ("blogs", 1, "rocket", 1), ("blogs", 1, "test", 1),
        ("reports", 2, "day", 1), ("reports", 2, "quiet", 1),
    ],
    "keyword_top_k": [
        ("articles", 1, 1, "moon", 2), ("articles", 1, 2, "base", 1), ("blogs", 1, 1, "rocket", 1),
        ("blogs", 1, 2, "test", 1), ("reports", 2, 1, "day", 1), ("reports", 2, 2, "quiet", 1),
    ],
    "fact_row_filter": [("articles", 1, JAN5, "science", "Alpha"), ("blogs", 1, FEB2, "launch", "  ")],
    "date_key": [(JAN5, 20260105), (FEB2, 20260202)],
    "dim_value_union": [
        ("date", "2026-01-05"), ("date", "2026-02-02"), ("topic", "launch"), ("topic", "other"), ("topic", "science"),
    ],
    "dim_date_upsert": [(20260105, JAN5, 2026, 1, 5), (20260202, FEB2, 2026, 2, 2)],
    "dim_key_lookup": [("articles", 1, 20260105, 2, 4)],
    "surrogate_keys": [("articles", 1, 7, False), ("blogs", 1, 8, True)],
    "fact_content_upsert": [("articles", 1, "updated"), ("blogs", 1, "inserted")],
    "daily_replay_backfill": [(20260105, "launch", 1), (20260105, "science", 1), (20260202, "launch", 1)],
    "trends_monthly": [("2026-01", "science", 1), ("2026-02", "launch", 1), (None, "other", 1)],
    "trends_reconcile": [("2026-01", "science", 1, 1), ("2026-02", "launch", 1, 1), (None, "other", 1, 1)],
    "sources_activity_daily": [
        (JAN5, "Alpha", "articles", 1), (FEB2, "  ", "blogs", 1), (None, None, "reports", 1),
    ],
    "sources_activity_monthly": [
        ("2026-01", "Alpha", "articles", 1), ("2026-02", "  ", "blogs", 1), (None, None, "reports", 1),
    ],
    "info_snapshot": [(JAN6, dt.datetime(2026, 1, 6, 1), '{"version": "1"}')],
    "gold_write": [
        ("content_enriched", 3), ("sources_activity_daily", 3), ("sources_activity_monthly", 3), ("trends_daily", 3),
        ("trends_monthly", 3),
    ],
    "bronze_silver_reconcile": [
        ("articles", JAN6, 1, 1), ("articles", JAN8, 1, 1), ("blogs", JAN6, 1, 1), ("reports", JAN8, 1, 1),
    ],
    "entity_trends_monthly": [("2026-01", "Moon", 1), ("2026-02", "Rocket", 1)],
    "top_keywords_by_topic_month": [
        ("2026-01", "science", 1, "base", 1), ("2026-01", "science", 2, "moon", 1),
        ("2026-02", "launch", 1, "rocket", 1), ("2026-02", "launch", 2, "test", 1),
    ],
    "content_history": [
        ("articles", 1, JAN6, JAN8, False, "NASA Rocket lands", "rocket Rocket moon", "Alpha", JAN5, "launch"),
        ("articles", 1, JAN8, None, True, "Moon base on the Moon", None, "Alpha", JAN5, "science"),
        ("blogs", 1, JAN6, None, True, "Rocket test", "", "  ", FEB2, "launch"),
        ("reports", 2, JAN8, None, True, "Quiet day", "of the", None, None, "other"),
    ],
    "item_version_churn": [("2026-01", 1, 1, 0, 1, 1.0), ("2026-02", 1, 0, 0, 0, 0.0), (None, 1, 0, 0, 0, 0.0)],
    "monthly_trend_restatement": [("2026-01", "science", 1, 1, 0), ("2026-02", "launch", 1, 1, 0)],
    "lost_update_recovery": [("articles", 3, "never_landed", None, None)],
    "site_registry_check": [("", None, 1, 1, FEB2), ("alpha", None, 1, 1, JAN5)],
    "feed_schema_drift": [
        ("articles", JAN6, "id", "number", 4), ("articles", JAN6, "id", "string", 2),
        ("articles", JAN6, "updated_at", "missing", 4), ("articles", JAN6, "updated_at", "string", 2),
    ],
    "json_lines_to_silver": [
        ("articles", JAN6, 1, *[None] * 6, "2026-01-01T00:00:00Z", *[None] * 4), ("articles", JAN6, 2, *[None] * 11),
    ],
    "approx_top_keywords": [("base", 1.0), ("day", 1.0), ("moon", 2.0), ("quiet", 1.0), ("rocket", 1.0), ("test", 1.0)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_rows_of_job(spark, lake, job):
    got = [tuple(r) for r in getattr(jobs, job)(spark, lake).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[job], key=repr)


def test_gold_is_read_back_with_calendar_days(spark, lake):
    read = jobs.gold_scan(spark, lake).select("content_type", "id", "published_date", "topic", "news_site", "keyword_list")
    assert dict(read.dtypes)["published_date"] == "date"
    assert sorted(tuple(r) for r in read.collect()) == [
        ("articles", 1, JAN5, "science", "Alpha", ["moon", "base"]), ("blogs", 1, FEB2, "launch", "  ", ["rocket", "test"]),
        ("reports", 2, None, "other", None, ["day", "quiet"]),
    ]


def test_only_complete_tokens_outside_the_stopwords_stay(spark, lake):
    kept = jobs.token_filter(spark, lake).where("id = 1 and endpoint = 'articles' and ingestion_date = '2026-01-08'")
    assert sorted((r["pos"], r["token"]) for r in kept.collect()) == [(0, "moon"), (1, "base"), (4, "moon")]


def test_required_columns_of_gold_are_present(spark, lake):
    assert all(r["present"] for r in jobs.require_columns(spark, lake).collect())


def test_one_bronze_day_is_read_from_its_json_lines(spark, tmp_path):
    root = str(tmp_path / "bronze")
    lines = [("articles", JAN6, '{"id":"5","title":"Café","authors":["Ann"]}'), ("blogs", JAN8, '{"id":6}')]
    layers.bronze_write(spark.createDataFrame(lines, "endpoint string, ingestion_date date, item string"), root)
    rows = layers.bronze_scan(spark, root, "2026-01-06").select("id", "endpoint", "title", "authors", "ingestion_date").collect()
    assert [tuple(r) for r in rows] == [(5, "articles", "Café", '["Ann"]', JAN6)]


def test_inferred_bronze_day_keeps_members_outside_the_fixed_schema(spark, tmp_path):
    root = str(tmp_path / "bronze")
    lines = [
        ("articles", JAN6, '{"id":5,"authors":[{"name":"Ann"}],"rating":{"stars":4}}'),
        ("blogs", JAN6, '{"id":7,"authors":[],"language":"fr"}'),
        ("blogs", JAN8, '{"id":"x","later":true}'),
    ]
    layers.bronze_write(spark.createDataFrame(lines, "endpoint string, ingestion_date date, item string"), root)
    day = layers.bronze_scan_inferred(spark, root, "2026-01-06")
    assert set(day.columns) == {"id", "authors", "rating", "language", "endpoint", "ingestion_date"}
    got = day.select("id", "endpoint", "authors", "rating.stars", "language", "ingestion_date").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(5, "articles", '[{"name":"Ann"}]', 4, None, JAN6), (7, "blogs", "[]", None, "fr", JAN6)]
    assert layers.bronze_scan_inferred(spark, root, "2026-01-07").count() == 0
    with pytest.raises(ValueError):
        layers.bronze_scan_inferred(spark, root, "")


def test_classifier_never_sees_the_words_that_set_the_topic(spark):
    df = spark.createDataFrame([("NASA Rockets reach the Red planet",)], "doc string")
    assert df.select(classifier.without_rule_words(df["doc"])).first()[0].split() == ["reach", "the", "red", "planet"]


def test_rule_words_are_sought_once_a_word(spark):
    long_word = "x" * 200_000
    df = spark.createDataFrame([(f"{long_word} relaunched",)], "doc string")
    start = time.monotonic()
    assert df.select(classifier.without_rule_words(df["doc"])).first()[0].split() == [long_word]
    assert time.monotonic() - start < 20


def test_run_with_nothing_new_changes_nothing(spark, lake):
    got = {r["table_name"]: tuple(r)[1:] for r in jobs.nothing_new_run(spark, lake).collect()}
    assert len(got) == 13 and got["bronze"] == (0, 0, 0) and got["silver"] == (4, 4, 0) and got["ingest_state"] == (3, 3, 0)
    assert all(before == after and not changed for before, after, changed in got.values())
