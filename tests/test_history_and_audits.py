"""Item history against the versions current on a day, and audits on small hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import functions as F

from content_lake import jobs
from content_lake.operators import audit, conform, trends, enrich
from content_lake.plans import refresh
from content_lake.sources.tables import read_table

JAN5, JAN6 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
ITEM = (
    "endpoint string, id bigint, updated_at string, launches array<struct<launch_id string, provider string>>, "
    "events array<struct<event_id bigint, provider string>>"
)


def test_history_holds_the_current_items_of_any_day(spark, small_dir):
    history = jobs.content_history(spark, small_dir).cache()
    for day in ("2025-12-20", "2026-01-31", "2026-02-28"):
        landed = read_table(spark, small_dir, "content_items").where(F.col("ingestion_date") <= day)
        valid = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        columns = ("content_type", "id", "title", "summary", "news_site")
        assert rows(valid, *columns) == rows(conform.latest_version(landed), *columns)


def test_counts_at_close_are_those_of_the_rows_landed_by_then(spark, small_dir):
    landed = read_table(spark, small_dir, "content_items").where("ingestion_date <= '2026-01-31'")
    monthly = trends.trends_monthly(trends.trends_daily(enrich.content_enriched(landed))).where("published_month_str = '2026-01'")
    told = jobs.monthly_trend_restatement(spark, small_dir).where("published_month_str = '2026-01' and items_at_close > 0")
    assert rows(told, "topic", "items_at_close") == rows(monthly, "topic", "items")


def test_corrected_state_has_no_lost_items(spark):
    at = lambda hour, micro=0: dt.datetime(2026, 1, 5, hour, 0, 0, micro)
    state = spark.createDataFrame(
        [("a", 1, at(9, 500)), ("a", 2, at(9)), ("a", 3, None), ("a", 4, at(9)), ("a", 5, at(9)), ("a", 5, at(9))],
        "endpoint string, item_id bigint, updated_at timestamp",
    )
    stamp = state.select(F.date_format(F.lit(at(9)), "yyyy-MM-dd'T'HH:mm:ssXXX")).first()[0]
    earlier = stamp.replace("T09", "T08")
    content = spark.createDataFrame([("a", 1, stamp), ("a", 2, earlier), ("a", 3, None), ("a", 4, None)], "endpoint string, id bigint, updated_at string")
    compared = audit.compared_state(state, content)
    assert rows(audit.lost_updates(compared)) == [
        ("a", 2, "behind", at(9), at(8)), ("a", 4, "behind", at(9), None), ("a", 5, "never_landed", at(9), None),
    ]
    corrected = audit.corrected_state(compared)
    assert rows(corrected) == sorted([("a", 1, at(9, 500)), ("a", 2, at(8)), ("a", 3, None), ("a", 4, None)], key=repr)
    assert audit.lost_updates(audit.compared_state(corrected, content)).isEmpty()


def test_sites_match_without_case_and_outer_white_space(spark):
    at = lambda hour: dt.datetime(2026, 1, 5, hour)
    info = spark.createDataFrame(
        [(1, at(1), '{"news_sites": ["Old"]}'), (2, at(2), '{"news_sites": ["Alpha ", "alpha", 7, null, "Silent"]}'), (3, at(3), '{"news_sites": "x"}'), (4, at(4), "[")],
        "snapshot_id bigint, fetched_at timestamp, payload string",
    )
    current = spark.createDataFrame([("ALPHA", JAN5), ("ALPHA", JAN6), ("\talpha\n", None), (None, JAN5), ("Él", None)], "news_site string, published_date date")
    assert rows(audit.site_registry_check(info, current)) == [
        ("alpha", "Alpha ", 3, 2, JAN6), ("silent", "Silent", 0, 0, None), ("él", None, 1, 1, None),
    ]


def test_providers_count_items_once_over_all_versions(spark):
    content = spark.createDataFrame([
        ("a", 1, None, [("L1", "Acme"), ("L2", "Acme"), (None, "Acme"), ("L3", None)], None),
        ("a", 1, None, None, [(5, "Acme"), (6, "Orbit")]), ("a", 2, None, [("L1", "Acme")], []), ("a", 3, None, [("L9", "Acme")], None),
    ], ITEM)
    current = spark.createDataFrame([("a", 1, "2026-01"), ("a", 2, "2026-01"), ("a", 3, None)], "content_type string, id bigint, published_month_str string")
    assert rows(audit.provider_coverage_monthly(content, current)) == [("2026-01", "Acme", 2, 2, 1), ("2026-01", "Orbit", 1, 0, 1)]


def test_json_types_of_members(spark):
    item = '{"a": "1", "b": 1.5, "c": null, "d": {}, "e": [], "f": [null, "x", "y"], "g": [[1], {"k": 1}], "h": true, "i": 12345678901234567890123}'
    items = spark.createDataFrame([("a", JAN5, item), ("a", JAN5, "{}"), ("a", JAN5, "7")], "endpoint string, run_date date, item string")
    told = {(r["member"], r["json_type"]): r["items"] for r in audit.feed_schema_drift(audit.member_types(items)).collect()}
    types = dict(a="string", b="number", c="null", d="object", e="array<>", f="array<null,string>", g="array<array,object>", h="boolean", i="number")
    assert told == {**{(m, t): 1 for m, t in types.items()}, **{(m, "missing"): 1 for m in types}}


def test_converting_days_needs_run_dates(spark, tmp_path):
    for days in ([], [None], [""]):
        with pytest.raises(ValueError):
            refresh.convert_days(spark, str(tmp_path), str(tmp_path), days)
