"""Current versions, publication dates, gold tables and their count laws."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from content_lake import jobs
from content_lake.functions.timeparse import month_text, strict_iso_instant, try_iso_instant, utc_date
from content_lake.operators import conform

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _parse(s):
    if s is None or not ISO.match(s):
        return None
    t = s if ISO.match(s).group(8) else s + "Z"
    try:
        return dt.datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_time_cases(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [("2026-01-31T23:30:00-05:00",), ("2026-02-19T07:27:32.446408Z",), ("junk",), (None,)], "p string"
        )
        ts = try_iso_instant(F.col("p"))
        out = df.select(
            F.unix_micros(ts).alias("us"), utc_date(ts).alias("d"), month_text(utc_date(ts)).alias("m")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["d"] for r in out] == [dt.date(2026, 2, 1), dt.date(2026, 2, 19), None, None]
    assert [r["m"] for r in out] == ["2026-02", "2026-02", None, None]
    assert out[0]["us"] == int(dt.datetime(2026, 2, 1, 4, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_strict_parse_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2026-01-01T00:00:00Z",), ("",), ("nope",)], "u string")
    try:
        df.select(strict_iso_instant(F.col("u"))).collect()
    except Exception as exc:
        assert "unparseable" in str(exc)
    else:
        raise AssertionError("bad updated_at text must fail the job")


def _rank(r):
    key = [_parse(r["updated_at"]), r["ingestion_date"]] + [
        r[c] for c in ("title", "summary", "news_site", "published_at", "updated_at")
    ]
    return tuple((v is not None, v if v is not None else 0) for v in key)


def test_latest_version_matches_brute_force(spark, small_dir):
    content = spark.read.parquet(f"{small_dir}/content_items.parquet")
    best = {}
    for r in content.collect():
        k = (r["endpoint"], r["id"])
        if k not in best or _rank(r) > _rank(best[k]):
            best[k] = r
    got = conform.latest_version(content).collect()
    assert len(got) == len(best)
    for r in got:
        b = best[(r["content_type"], r["id"])]
        assert _rank(r) == _rank(b)


def test_count_laws(spark, mid_dir):
    gold = jobs.content_enriched(spark, mid_dir)
    n_items = gold.count()
    assert gold.select("content_type", "id").distinct().count() == n_items
    daily = jobs.trends_daily(spark, mid_dir)
    assert daily.agg(F.sum("items")).first()[0] == n_items
    rec = jobs.trends_reconcile(spark, mid_dir)
    assert rec.where(F.col("monthly_items") != F.col("daily_items")).count() == 0
    mix = jobs.source_topic_mix(spark, mid_dir)
    sums = mix.groupBy("news_site", "content_type").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_odd_tables_run(spark, data_root):
    """The small copy with nulls, repeated rows and repeated keys goes through gold and the load."""
    import os

    odd = os.path.join(data_root, "odd")
    gold = jobs.content_enriched(spark, odd)
    assert gold.count() == gold.select("content_type", "id").distinct().count()
    fact = jobs.warehouse_load(spark, odd)
    assert fact.count() == fact.select("content_type", "id_content").distinct().count()
