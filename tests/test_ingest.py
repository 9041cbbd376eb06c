"""Change detection, ingest state, page quarantine and the extraction run."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from content_lake.operators import ingest
from content_lake.sources import feed

T1 = dt.datetime(2026, 1, 1, 0, 0)
T2 = dt.datetime(2026, 1, 2, 0, 0)


def _items(spark, updates, endpoint="articles", item_id=7):
    rows = [(endpoint, item_id, u, dt.date(2026, 1, 5), 1, 1, i) for i, u in enumerate(updates)]
    return spark.createDataFrame(
        rows, "endpoint string, item_id bigint, updated_at timestamp, run_date date, fetch_id bigint, page int, pos int"
    )


def _empty_state(spark):
    return spark.createDataFrame([], "endpoint string, item_id bigint, updated_at timestamp")


def test_decision_sequence_and_replay(spark):
    items = _items(spark, [None, None, T1, T1, None, T2, T1])
    got = [r["decision"] for r in ingest.classify(items, _empty_state(spark)).orderBy("pos").collect()]
    assert got == ["new", "skipped", "updated", "skipped", "skipped", "updated", "skipped"]
    state = ingest.merge_state(_empty_state(spark), items)
    assert [tuple(r) for r in state.collect()] == [("articles", 7, T2)]
    replay = ingest.classify(items, state).collect()
    assert {r["decision"] for r in replay} == {"skipped"}


def test_state_row_with_null_timestamp_still_exists(spark):
    state = spark.createDataFrame([("articles", 7, None)], "endpoint string, item_id bigint, updated_at timestamp")
    got = [r["decision"] for r in ingest.classify(_items(spark, [None, T1]), state).orderBy("pos").collect()]
    assert got == ["skipped", "updated"]


def _brute_force(items, state):
    """Items one at a time in arrival order, as a single process would."""
    stored = {(r["endpoint"], r["item_id"]): r["updated_at"] for r in state}
    seen = set(stored)
    out = {}
    for r in sorted(items, key=lambda r: (r["run_date"], r["fetch_id"], r["page"], r["pos"])):
        k = (r["endpoint"], r["item_id"])
        u = r["updated_at"]
        if k not in seen:
            d = "new"
            seen.add(k)
            stored[k] = u
        else:
            prev = stored.get(k)
            if u is not None and (prev is None or u > prev):
                d = "updated"
                stored[k] = u
            else:
                d = "skipped"
        out[(r["fetch_id"], r["page"], r["pos"])] = d
    return out, stored


def test_classify_matches_one_at_a_time(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/feed_pages.parquet")
    state = spark.read.parquet(f"{mid_dir}/ingest_state.parquet")
    items = ingest.landed_items(pages)
    got = {(r["fetch_id"], r["page"], r["pos"]): r["decision"] for r in ingest.classify(items, state).collect()}
    expected, final = _brute_force(items.collect(), state.collect())
    assert got == expected
    merged = {(r["endpoint"], r["item_id"]): r["updated_at"] for r in ingest.merge_state(state, items).collect()}
    assert merged == final


def test_merge_in_two_batches_equals_one(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/feed_pages.parquet")
    state = spark.read.parquet(f"{mid_dir}/ingest_state.parquet")
    items = ingest.landed_items(pages)
    one = ingest.merge_state(state, items)
    first = items.where(F.col("page") <= 3)
    rest = items.where(F.col("page") > 3)
    two = ingest.merge_state(ingest.merge_state(state, first), rest)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, two.collect()), key=repr)


def test_quarantine_reasons(spark):
    ok = json.dumps({"count": 2, "next": None, "results": [{"id": 1}, {"id": "2", "title": "café"}]})
    rows = [
        (1, 10, "articles", dt.date(2026, 1, 1), 1, dt.datetime(2026, 1, 1, 1), ok),
        (2, 10, "articles", dt.date(2026, 1, 1), 1, dt.datetime(2026, 1, 1, 2), ok),  # retried download
        (3, 10, "articles", dt.date(2026, 1, 1), 2, dt.datetime(2026, 1, 1, 1), '{"results": [{"id": 3},'),
        (4, 10, "articles", dt.date(2026, 1, 1), 3, dt.datetime(2026, 1, 1, 1), '{"detail": "throttled"}'),
        (5, 10, "articles", dt.date(2026, 1, 1), 4, dt.datetime(2026, 1, 1, 1), '{"results": null}'),
        (6, 10, "articles", dt.date(2026, 1, 1), 5, dt.datetime(2026, 1, 1, 1), '{"results": []}'),
    ]
    pages = spark.createDataFrame(
        rows, "page_id bigint, fetch_id bigint, endpoint string, run_date date, page int, fetched_at timestamp, body string"
    )
    q = {r["page_id"]: r["reason"] for r in feed.page_quarantine(pages).collect()}
    assert q == {2: "retry_copy", 3: "malformed", 4: "no_results", 5: "no_results"}
    items = ingest.landed_items(pages).collect()
    assert sorted((r["page_id"], r["pos"], r["item_id"]) for r in items) == [(1, 0, 1), (1, 1, 2)]
    assert json.loads(items[0]["item"] if items[0]["pos"] == 1 else items[1]["item"])["title"] == "café"
