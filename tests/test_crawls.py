"""Pages to fetch again and changes between crawls, on made-up responses."""

from __future__ import annotations

import datetime as dt
import json

from conftest import rows

from content_lake.operators import crawls
from content_lake.session import written

PAGES = "page_id bigint, fetch_id bigint, endpoint string, run_date date, page int, fetched_at timestamp, body string"
DAYS = [dt.date(2026, 1, n) for n in range(1, 8)]
AT = dt.datetime(2026, 1, 1, 6)


def _item(id, title="t", updated=None, **more):
    return {"id": id, "title": title, "updated_at": updated, **more}


def test_pages_to_refetch(spark):
    good = lambda count: json.dumps({"count": count, "results": []})
    later = AT + dt.timedelta(hours=1)
    pages = spark.createDataFrame([
        (1, 10, "blogs", DAYS[0], 1, AT, good(301)), (2, 10, "blogs", DAYS[0], 3, AT, '{"results": nul'),
        (3, 10, "blogs", DAYS[0], 3, later, good(301)), (4, 10, "blogs", DAYS[0], 2, later, '{"results": null}'), (5, 10, "blogs", DAYS[0], 1, later, "junk"),
        (6, 11, "articles", DAYS[1], 2, AT, good("900")), (7, 12, "articles", DAYS[1], 1, AT, good(100)), (8, 13, "reports", DAYS[1], 1, AT, good(2.5)),
        (9, 14, "reports", DAYS[1], 1, AT, '{"detail": "throttled", "count": 150}'), (10, 15, "reports", DAYS[1], 1, AT, good(250_000)),
    ], PAGES)
    got = rows(crawls.pages_to_refetch(written(crawls.stored_pages(pages), "stored")))
    assert [r for r in got if r[0] != 15] == sorted([
        (10, 2, "blogs", DAYS[0], "no_results"), (10, 3, "blogs", DAYS[0], "malformed"), (10, 4, "blogs", DAYS[0], "never_stored"),
        (11, 1, "articles", DAYS[1], "never_stored"), (14, 1, "reports", DAYS[1], "no_results"), (14, 2, "reports", DAYS[1], "never_stored"),
    ], key=repr)
    assert sorted(r[1] for r in got if r[0] == 15) == list(range(2, 2501))
    assert rows(crawls.pages_to_refetch(written(crawls.stored_pages(pages.limit(0)), "stored"))) == []


def _changes(spark, pages):
    items = written(crawls.crawled_items(pages), "items")
    return rows(crawls.full_crawl_changes(written(crawls.complete_crawls(pages, items), "crawls"), items))


def test_changes_between_complete_crawls(spark):
    old, new = "2026-01-01T00:00:00Z", "2026-01-02T00:00:00Z"
    listed = [
        [_item(1), _item(2, updated=new), _item(3), _item(4, updated=old), _item(5, summary=None), _item(6)],
        [_item("1"), _item(2, "edited", old), _item(4, "both", new), _item(5), _item(6, updated=old), _item(7, "first"), _item(7, "last")],
        [_item(1)],  # states more items than it lists
        [_item(1), _item(2, "edited", None), _item(3), _item(4, "both", new), _item(5, news_site=""), _item(7, "last")],
        [],
    ]
    counts = [6, 6, 5, 6, 0]
    pages = [(n, n, "blogs", DAYS[n], 1, AT, json.dumps({"count": c, "results": x})) for n, (c, x) in enumerate(zip(counts, listed, strict=True))]
    pages += [
        (20, 20, "blogs", DAYS[5], 1, AT, json.dumps({"results": []})),  # no count, so it can't be called complete
        (21, 21, "blogs", DAYS[6], 1, AT, json.dumps({"count": 1, "results": [_item(1)]})), (22, 22, "blogs", DAYS[6], 1, AT, "cut off"),
        (23, 23, "reports", DAYS[3], 1, AT, json.dumps({"count": 1, "results": [_item(1)]})),
    ]
    frame = spark.createDataFrame(pages, PAGES)
    expected = [
        (1, 2, "edited"), (1, 3, "withdrawn"), (1, 4, "updated"), (1, 6, "updated"), (1, 7, "added"),
        (3, 3, "returned"), (3, 5, "edited"), (3, 6, "withdrawn"), *[(4, n, "withdrawn") for n in (1, 2, 3, 4, 5, 7)],
    ]
    assert _changes(spark, frame) == sorted([("blogs", DAYS[d], n, change) for d, n, change in expected], key=repr)
    assert _changes(spark, frame.limit(0)) == []
