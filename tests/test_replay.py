"""The one-pass day replay against replaying the days one at a time in plain Python."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from content_lake.functions.text import DEFAULT_TOPIC, TOPIC_RULES
from content_lake.plans import replay

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _parse(s):
    if s is None or not ISO.match(s):
        return None
    t = s if re.search(r"(Z|[+-]\d{2}:\d{2})$", s) else s + "Z"
    try:
        return dt.datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def _topic(title):
    low = (title or "").lower()
    for name, words in TOPIC_RULES:
        if any(w in low for w in words):
            return name
    return DEFAULT_TOPIC


def _rank(r):
    key = [_parse(r["updated_at"]), r["ingestion_date"]] + [
        r[c] for c in ("title", "summary", "news_site", "published_at", "updated_at")
    ]
    return tuple((v is not None, v if v is not None else 0) for v in key)


def test_replay_matches_day_by_day(spark, small_dir):
    content = spark.read.parquet(f"{small_dir}/content_items.parquet")
    rows = content.collect()
    days = sorted({r["ingestion_date"] for r in rows})
    facts = {}
    for d in days:
        best = {}
        for r in rows:
            if r["ingestion_date"] <= d:
                k = (r["endpoint"], r["id"])
                if k not in best or _rank(r) > _rank(best[k]):
                    best[k] = r
        counts = {}
        for r in best.values():
            ts = _parse(r["published_at"])
            if ts is None:
                continue
            pair = (int(ts.strftime("%Y%m%d")), _topic(r["title"]))
            counts[pair] = counts.get(pair, 0) + 1
        facts.update(counts)
    got = replay.replayed_trend_counts(content).collect()
    got = {(int(r["published_date"].strftime("%Y%m%d")), r["topic"]): r["items"] for r in got}
    assert got == facts


def _version(day, item_id, title, published, updated):
    return (item_id, "articles", title, None, "Site", published, updated, day)


def test_days_load_in_order_and_resume_after_a_stop(spark, tmp_path, monkeypatch):
    d = [dt.date(2026, 1, n) for n in range(1, 5)]
    jan1, jan2 = "2026-01-01T00:00:00Z", "2026-01-02T00:00:00Z"
    content = spark.createDataFrame([
        _version(d[0], 1, "Rocket", jan1, jan1), _version(d[0], 2, "Rocket", jan1, jan1),
        _version(d[1], 1, "Moon", jan1, jan2),  # moves from launch to science
        _version(d[2], 2, "Moon", jan2, jan2),  # launch on 1 January vanishes with a count of 1
        _version(d[3], 1, "Rocket", jan2, jan1),  # older than the current version: moves nothing
    ], "id bigint, endpoint string, title string, summary string, news_site string, published_at string, "
       "updated_at string, ingestion_date date")
    topics = spark.createDataFrame([(1, "launch"), (2, "science")], "topic_key bigint, topic_name string")
    stored = spark.createDataFrame([(20260101, 1, 40), (20251231, 2, 7)],
                                   "date_key bigint, topic_key bigint, items_count bigint")
    root, list_loads = str(tmp_path / "replay"), replay.versioned.commit_all
    two_days = replay.replay_days(spark, content.where("ingestion_date <= '2026-01-02'"), stored, topics, root)
    assert sorted(map(tuple, two_days.collect())) == [(20251231, "science", 7), (20260101, "launch", 1), (20260101, "science", 1)]
    files = set(spark.read.parquet(f"{root}/trend_facts").inputFiles())

    def stopped(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(replay.versioned, "commit_all", stopped)  # stopped before the other days are listed
    with pytest.raises(InterruptedError):
        replay.replay_days(spark, content, stored, topics, root)
    assert replay.versioned.current_load(spark, root) == 20260102
    monkeypatch.setattr(replay.versioned, "commit_all", list_loads)
    got = replay.replay_days(spark, content, stored, topics, root)
    assert replay.versioned.current_load(spark, root) == 20260104
    assert files < set(spark.read.parquet(f"{root}/trend_facts").inputFiles())  # finished days stay as they were written
    rows = sorted(map(tuple, got.collect()))
    assert rows == [(20251231, "science", 7), (20260101, "launch", 1), (20260101, "science", 1), (20260102, "science", 1)]
    assert rows == sorted(map(tuple, replay.replay_trend_facts(content, stored, topics).collect()))
