"""Questions about the feed against plain Python versions over the same small tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from content_lake import jobs


@pytest.fixture(scope="module")
def gold(spark, small_dir):
    return [r.asDict() for r in jobs.content_enriched(spark, small_dir).collect()]


def test_publishing_gaps(spark, small_dir, gold):
    times = defaultdict(Counter)
    for r in gold:
        if r["news_site"] is not None and r["published_at_ts"]:
            times[r["news_site"]][r["published_at_ts"]] += 1
    expected = set()
    for site, moments in times.items():
        order = sorted(moments)
        gaps = [(b - a).total_seconds() for a, b in zip(order, order[1:])]
        usual = median(gaps) if gaps else None
        start = 0
        for i in range(len(order)):
            silent = i < len(gaps) and gaps[i] > 10 * usual
            if silent or i == len(order) - 1:
                items = sum(moments[t] for t in order[start : i + 1])
                expected.add((site, order[start], order[i], items, usual and round(usual, 3), round(gaps[i], 3) if silent else None))
                start = i + 1
    rounded = lambda r: (*r[:4], *(x and round(x, 3) for x in r[4:]))
    assert set(map(rounded, jobs.publishing_gaps(spark, small_dir).collect())) == expected


def test_distinctive_keywords(spark, small_dir, gold):
    month = {(r["content_type"], r["id"]): r["published_month_str"] for r in gold}
    used = Counter()
    for r in jobs.token_counts(spark, small_dir).collect():
        if month[r["content_type"], r["id"]]:
            used[month[r["content_type"], r["id"]], r["token"]] += r["cnt"]
    months, tokens = Counter(), Counter()
    for (m, t), n in used.items():
        months[m] += n
        tokens[t] += n
    total, expected = sum(months.values()), {}
    for (m, t), a in used.items():
        b, c, d = tokens[t] - a, months[m], total - months[m]
        score = 2 * (a * math.log(a * total / (c * (a + b))) + (b * math.log(b * total / (d * (a + b))) if b else 0))
        if a * d > b * c and score >= 6.63:
            expected[m, t] = (a, b, pytest.approx(score))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.distinctive_keywords_monthly(spark, small_dir).collect()} == expected


def test_activity_cube(spark, small_dir):
    columns = ("published_month_str", "news_site", "content_type", "topic")
    months = {(r["endpoint"], r["id"], r["published_at"]): r["published_month_str"] for r in jobs.publish_time_columns(spark, small_dir).collect()}
    topics = {r["title"]: r["topic"] for r in jobs.topic_classify(spark, small_dir).collect()}
    exact = defaultdict(set)
    for r in spark.read.parquet(f"{small_dir}/content_items.parquet").collect():
        values = dict(zip(columns, (months[r["endpoint"], r["id"], r["published_at"]], r["news_site"], r["endpoint"], topics[r["title"]])))
        for k in range(5):
            for named in combinations(columns, k):
                exact[",".join(named), *(values[c] if c in named else None for c in columns)].add((r["endpoint"], r["id"]))
    got = {tuple(r)[:5]: r["distinct_items"] for r in jobs.source_activity_cube(spark, small_dir).collect()}
    assert got == {k: pytest.approx(len(v), rel=0.05) for k, v in exact.items()}


def test_topic_when_fetched(spark, small_dir):
    held = defaultdict(list)
    content = spark.read.parquet(f"{small_dir}/content_items.parquet").withColumn("topic", jobs.text.topic(F.col("title")))
    ranked = content.withColumn("rank", F.struct(jobs.conform.try_iso_instant(F.col("updated_at")), "ingestion_date", "title", "summary", "news_site", "published_at", "updated_at"))
    least = lambda value: [(x is not None, x) if x is not None else (False,) for x in value]
    for r in ranked.collect():
        held[r["endpoint"], r["id"]].append((r["ingestion_date"], least(r["rank"]), r["topic"]))
    rows = jobs.topic_when_fetched(spark, small_dir).collect()
    for r in rows:
        known = [v for v in held[r["endpoint"], r["item_id"]] if v[0] <= r["run_date"]]
        best = max(known, key=lambda v: v[1]) if known else (None, None, None)
        assert (r["landed_date"], r["topic"]) == (best[0], best[2])
    assert len({tuple(r)[:3] for r in rows}) == len(rows) == jobs.ingest_classify(spark, small_dir).count()
    assert any(r["topic"] for r in rows) and any(r["topic"] is None for r in rows)
