"""Keyword sets, entity ranks, stories and topic words against plain versions, on made-up items."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
from conftest import rows

from content_lake.operators import audit, entity_links
from content_lake.session import written

START = dt.date(2026, 1, 1)
STORY = "content_type string, id bigint, news_site string, published_at_ts timestamp, published_date date, entities array<string>"


def _solved(titles):
    """Ranks by solving the equations of one month directly."""
    names = sorted({e for t in titles for e in t})
    w = np.zeros((len(names), len(names)))
    for t in titles:
        for a, b in itertools.permutations(set(t), 2):
            w[names.index(a), names.index(b)] += 1
    strength, n = w.sum(axis=0), len(names)
    passed = np.where(strength > 0, w / np.where(strength > 0, strength, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


def test_entity_ranks_solve_their_equations(spark):
    rng = random.Random(8)
    names = [f"E{i}" for i in range(40)]
    months = {
        "2026-01": [["Hub", *rng.sample(names, rng.randint(0, 4))] for _ in range(300)] + [["Alone"], ["Pair", "Other"], []],
        "2026-02": [["NASA"], ["Nasa"]], "2026-03": [[a, b] for a, b in itertools.pairwise(names)],
    }
    items = [(m, t) for m, titles in months.items() for t in titles] + [(None, ["Undated", "Hub"])]
    got = entity_links.entity_rank_monthly(written(spark.createDataFrame(items, "published_month_str string, entities array<string>"), "months")).collect()
    expected = {(m, e): rank for m, titles in months.items() for e, rank in _solved(titles).items()}
    assert {(r["published_month_str"], r["entity"]) for r in got} == set(expected)
    for r in got:
        assert math.isclose(r["rank"], expected[r["published_month_str"], r["entity"]], rel_tol=1e-3)
        assert r["items"] == sum(r["entity"] in t for t in months[r["published_month_str"]])


def test_no_entities_have_no_rank(spark):
    empty = spark.createDataFrame([], "published_month_str string, entities array<string>")
    assert entity_links.entity_rank_monthly(written(empty, "months")).collect() == []


def _stories(items):
    """Stories by comparing all items."""
    group = {i[:2]: {i[:2]} for i in items if i[4]}
    for a, b in itertools.combinations([i for i in items if i[4]], 2):
        if len(set(a[5]) & set(b[5])) >= 3 and abs((a[4] - b[4]).days) <= 3 and group[a[:2]] is not group[b[:2]]:
            group[a[:2]] |= group[b[:2]]
            for member in group[b[:2]]:
                group[member] = group[a[:2]]
    for members in {id(g): g for g in group.values() if len(g) > 1}.values():
        told = sorted((i for i in items if i[:2] in members), key=lambda i: (i[3], i[:2]))
        yield (*told[0][:2], len(told), len({i[2] for i in told} - {None}), min(i[4] for i in told), max(i[4] for i in told))


def test_stories_match_comparing_all_items(spark):
    rng = random.Random(4)
    items = []
    for n in range(150):
        day = START + dt.timedelta(rng.randint(0, 50)) if n % 20 else None
        at = day and dt.datetime.combine(day, dt.time(rng.randint(8, 10)))
        items.append((rng.choice(["blogs", "articles"]), n, rng.choice(["A", "a", None]), at, day, rng.sample("ABCDEFGHIJKL", rng.randint(0, 6))))
    items += [("blogs", 1000 + n, "A", dt.datetime(2026, 3, 1 + n // 9), dt.date(2026, 3, 1 + n // 9), ["Xa", "Xb", "Xc"]) for n in range(90)]
    got = rows(entity_links.story_coverage(written(spark.createDataFrame(items, STORY), "items")))
    assert got == sorted(_stories(items), key=repr) and len(got) > 2
    assert rows(entity_links.story_coverage(written(spark.createDataFrame([], STORY), "items"))) == []


def test_topic_words_inside_longer_ones(spark):
    titles = ["Thesaurus for ESA", "A thesaurus", "THESAURUS of rockets", "James Webb law", "outlaws and lawns", "mars_2 moon", None, ""]
    got = {r[0]: r[1:] for r in audit.topic_rule_audit(spark.createDataFrame([(t,) for t in titles], "title string")).collect()}
    assert len(got) == 25 and sum(r[1] for r in got.values()) == 9
    assert got["esa"] == ("science", 3, 2, 2) and got["rocket"] == ("launch", 1, 1, 1) and got["james webb"] == ("science", 1, 0, 0)
    assert got["law"] == ("policy", 2, 1, 1) and got["mars"] == ("science", 1, 1, 0) and got["ipo"] == ("business", 0, 0, 0)
    assert all(r[1:] == (0, 0, 0) for r in [tuple(r)[1:] for r in audit.topic_rule_audit(spark.createDataFrame([], "title string")).collect()])
