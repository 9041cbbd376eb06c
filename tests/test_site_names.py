"""Similar site names against a comparison of all names, and merged sources, on made-up names."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from conftest import rows

from content_lake.operators import sites
from content_lake.plans.merge_sources import merge_sources
from content_lake.session import written


def _edits(a: str, b: str) -> int:
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            corner, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, corner + (x != y))
    return line[-1]


def _changed(name: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        at = rng.randint(0, len(name))
        name = name[:at] + rng.choice(["", "e", "é", "🚀"]) + name[at + rng.randint(0, 1):]
    return name


def test_similar_names_are_those_that_comparing_all_gives(spark):
    rng = random.Random(5)
    bases = ["", " ", "a", "Orbit", "Orbital Ledger", "宇宙ニュース", "x" * 49, "Launch site of the week " * 2 + "ab", "far " * 40]
    names = sorted(set(bases) | {_changed(rng.choice(bases), rng) for _ in range(150)})
    current = spark.createDataFrame([(n,) for n in names[::2] for _ in range(2)] + [(None,)], "news_site string")
    stored = spark.createDataFrame([(n,) for n in names], "news_site string")
    items = {n: 2 * (i % 2 == 0) for i, n in enumerate(names)}
    got = rows(sites.site_name_matches(written(sites.site_names(current, stored), "names")))
    expected = [
        (a, b, _edits(a, b), items[a], items[b]) for i, a in enumerate(names) for b in names[i + 1:]
        if abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2
    ]
    assert got == sorted(expected, key=repr) and any(len(r[0]) > sites.LONG_NAME for r in got)


def test_no_names_match_nothing(spark):
    empty = spark.createDataFrame([], "news_site string")
    assert rows(sites.site_name_matches(written(sites.site_names(empty, empty), "names"))) == []


def _warehouse(spark):
    fact = lambda key, source: (key, key, "blogs" if source > 5 else "articles", 20260105, source, 2, f"t{key}")
    return {
        "dim_date": spark.createDataFrame([(20260105, dt.date(2026, 1, 5), 2026, 1, 5)], "date_key bigint, date date, year int, month int, day int"),
        "dim_source": spark.createDataFrame([
            (1, "Alpha", "articles"), (2, "alpha ", "articles"), (3, "Álpha", "articles"), (4, "", "articles"), (5, "  ", "articles"), (6, "ALPHA", "blogs"),
        ], "source_key bigint, news_site string, content_type string"),
        "dim_topic": spark.createDataFrame([(2, "science")], "topic_key bigint, topic_name string"),
        "fact_content": spark.createDataFrame(
            [fact(1, 1), fact(2, 2), fact(3, 2), fact(4, 3), fact(5, 4), fact(6, 5), fact(7, 6)],
            "content_key bigint, id_content bigint, content_type string, date_key bigint, source_key bigint, topic_key bigint, title string"),
        "fact_trends_daily": spark.createDataFrame([(20260105, 2, 5)], "date_key bigint, topic_key bigint, items_count bigint"),
    }
