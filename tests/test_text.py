"""Text features: topic rules, entities, keywords, normalisation."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from content_lake.functions import text

# Made-up headlines and summaries covering the tricky cases of the rules.
CASES = [
    ("NASA rocket: NASA wins", "The rocket flew.", "launch", ["NASA"], ["nasa", "rocket", "flew", "wins"]),
    ("Flawless Landing", None, "policy", ["Flawless", "Landing"], ["flawless", "landing"]),
    ("Café US Go Artemis2", "moon 2026", "other", ["US"], ["2026", "artemis2", "caf", "moon"]),
    ("James-Webb view", None, "other", ["James", "Webb"], ["james", "view", "webb"]),
    ("The IPO", "of an era", "business", ["The", "IPO"], ["era", "ipo"]),
    (None, "to be or", "other", [], None),
    ("", "", "other", [], None),
]


def _frame(spark, cases):
    return spark.createDataFrame([(c[0], c[1]) for c in cases], "title string, summary string")


def test_hand_written_cases(spark):
    df = text.with_keyword_list(_frame(spark, CASES)).select(
        "title", text.topic(F.col("title")).alias("topic"), text.entities(F.col("title")).alias("ent"),
        "keyword_list",
    )
    got = {r["title"]: r for r in df.collect()}
    for title, _, topic, ents, kws in CASES:
        r = got[title]
        assert r["topic"] == topic, title
        assert list(r["ent"]) == ents, title
        assert (None if r["keyword_list"] is None else list(r["keyword_list"])) == kws, title


def test_more_than_ten_entities_and_rank_ten_tie(spark):
    title = "Able Baker Charlie Delta Echo Foxtrot Golf Hotel India Juliet Kilo Lima Able"
    # twelve tokens seen once each: ties at rank ten break by token order
    summary = "zeta yankee xray whiskey victor uniform tango sierra romeo quebec papa oscar"
    df = text.with_keyword_list(spark.createDataFrame([(title, summary)], "title string, summary string"))
    r = df.select(text.entities(F.col("title")).alias("e"), "keyword_list").first()
    assert list(r["e"]) == "Able Baker Charlie Delta Echo Foxtrot Golf Hotel India Juliet".split()
    words = [w.lower() for w in title.split()] + summary.split()
    counts = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    expected = [w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))][:10]
    assert list(r["keyword_list"]) == expected


def _python_keywords(title, summary):
    t = " ".join(x.lower() for x in (title, summary) if x is not None)
    toks = [m for m in re.findall(r"[a-z0-9]{3,}", t) if m not in set(text.STOPWORDS)]
    counts = {}
    for w in toks:
        counts[w] = counts.get(w, 0) + 1
    top = [w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))][:10]
    return top or None


def _python_entities(title):
    if not title:
        return []
    out = []
    for w in re.findall(r"[^\W]+", title):
        if re.fullmatch(r"[A-Z][A-Za-z]{2,}|[A-Z]{2}", w) and w not in out:
            out.append(w)
    return out[:10]


def test_keywords_and_entities_match_brute_force(spark, small_dir):
    content = spark.read.parquet(f"{small_dir}/content_items.parquet").select("title", "summary")
    df = text.with_keyword_list(content).withColumn("ent", text.entities(F.col("title")))
    for r in df.collect():
        kw = None if r["keyword_list"] is None else list(r["keyword_list"])
        assert kw == _python_keywords(r["title"], r["summary"]), r["title"]
        assert list(r["ent"]) == _python_entities(r["title"]), r["title"]


def test_normalize_concat_split(spark):
    df = spark.createDataFrame([("  Hello, Wörld!\t", None), (None, None), ("   ", "x")], "t string, s string")
    out = df.select(
        text.normalize_text(F.col("t")).alias("tc"), text.normalize_text(F.col("s")).alias("sc"),
    ).withColumn("full", text.concat_text(F.col("tc"), F.col("sc"))).withColumn(
        "toks", text.split_tokens(F.col("full"))
    ).collect()
    assert out[0]["tc"] == "hello  w rld" and out[0]["full"] == "hello  w rld"
    assert list(out[0]["toks"]) == ["hello", "w", "rld"]
    assert out[1]["tc"] is None and out[1]["full"] == "" and list(out[1]["toks"]) == []
    assert out[2]["tc"] == "" and out[2]["full"] == "x"
