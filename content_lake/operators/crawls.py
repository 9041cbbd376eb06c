"""Whether crawls landed completely, and what complete crawls show that timestamps don't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources import feed
from .ingest import parse_keys

PAGE_ITEMS = 100
PAGE_BLOCK = 1000
CRAWL = ("endpoint", "run_date")


def stored_pages(pages: DataFrame) -> DataFrame:
    """One row per stored page of a fetch: its first copy's ``fault`` (NULL if it was kept) and what all copies state."""
    return feed.page_faults(pages).groupBy("fetch_id", "page").agg(
        F.min(F.struct("fetched_at", "page_id", "fault")).alias("first"),
        F.min(F.struct("page_id", *CRAWL)).alias("row"), F.max("stated_count").alias("stated_count"),
    ).select("fetch_id", "page", "first.fault", "row", "stated_count")


def pages_to_refetch(stored: DataFrame) -> DataFrame:
    """Pages that a fetch should have landed but didn't, with the ``reason``.

    ``stored`` is what ``stored_pages`` gives, as a written table. A fetch is due up to its
    greatest page number or as many pages as its greatest stated count takes, whichever is more.
    """
    stated = F.coalesce(F.ceil(F.max("stated_count") / PAGE_ITEMS), F.lit(0))
    fetches = stored.groupBy("fetch_id").agg(F.greatest(F.max("page"), stated).alias("last"), F.min("row").alias("row")).where("last > 0")
    # in blocks, as a wrong count may ask for more pages than an array should hold
    blocks = fetches.select("fetch_id", "row", "last", F.explode(F.expr(f"sequence(1, int(last), {PAGE_BLOCK})")).alias("block"))
    due = blocks.select("fetch_id", "row", F.explode(F.expr(f"sequence(block, int(least(last, block + {PAGE_BLOCK - 1})))")).alias("page"))
    found = stored.select("fetch_id", "page", "fault", F.lit(True).alias("is_stored"))
    reason = F.when(F.col("is_stored").isNull(), "never_stored").otherwise(F.col("fault"))
    return due.join(found, ["fetch_id", "page"], "left").withColumn("reason", reason).where("reason is not null").select(
        "fetch_id", "page", "row.endpoint", "row.run_date", "reason"
    )


def crawled_items(pages: DataFrame) -> DataFrame:
    """Items of kept pages with the page's stated count and a digest of their texts; a page without items keeps one row."""
    columns = [*feed.PAGE_COLUMNS, "fetched_at", "body"]
    kept = feed.kept_pages(pages.select(*columns, feed.stated_count(F.col("body")).alias("stated_count")))
    items = kept.select(*CRAWL, "fetch_id", "page", "stated_count", F.posexplode_outer("results").alias("pos", "item"))
    texts = feed.item_fields(F.col("item"))
    # members without a value are left out of the JSON text, so a missing one equals null
    digest = F.sha2(F.to_json(F.struct(*[texts[name].alias(name) for name in ("title", "summary", "news_site")])), 256)
    return parse_keys(items.withColumn("texts", digest)).drop("item")


def complete_crawls(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Crawls of which every fetch holds as many distinct items as it states, numbered per endpoint in order of time."""
    fetches = items.groupBy(*CRAWL, "fetch_id").agg(
        (F.countDistinct("item_id") >= F.max("stated_count")).alias("is_whole")
    )
    whole = F.bool_and(F.coalesce("is_whole", F.lit(False)))
    crawls = pages.select(*CRAWL, "fetch_id").distinct().join(fetches, [*CRAWL, "fetch_id"], "left").groupBy(*CRAWL).agg(whole.alias("is_whole"))
    return crawls.where("is_whole").select(*CRAWL, F.row_number().over(Window.partitionBy("endpoint").orderBy("run_date")).alias("crawl"))


def full_crawl_changes(crawls: DataFrame, items: DataFrame) -> DataFrame:
    """Items added, withdrawn, returned, updated or edited between an endpoint's complete crawls.

    Both are written tables, as ``complete_crawls`` and ``crawled_items`` give them. Of an item
    listed twice in a crawl the last one counts. An item's history has one row per crawl, so
    its window stays as short as the list of crawls.
    """
    last = F.max_by(F.struct("updated_at", "texts"), F.struct("fetch_id", "page", "pos")).alias("last")
    listed = items.where("item_id is not null").join(crawls, list(CRAWL)).groupBy("endpoint", "item_id", "crawl").agg(last)
    history = Window.partitionBy("endpoint", "item_id").orderBy("crawl")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    before = listed.select(
        "endpoint", "item_id", "crawl", "last.*", F.lag("crawl").over(history).alias("seen"), F.lead("crawl").over(history).alias("again"),
        F.lag("last.texts").over(history).alias("old_texts"), F.max("last.updated_at").over(earlier).alias("newest"),
    )
    is_newer: Column = F.col("updated_at").isNotNull() & (F.col("newest").isNull() | (F.col("updated_at") > F.col("newest")))
    present = (
        F.when(F.col("crawl") == 1, None).when(F.col("seen").isNull(), "added").when(F.col("seen") < F.col("crawl") - 1, "returned")
        .when(is_newer, "updated").when(F.col("texts") != F.col("old_texts"), "edited")
    )
    absent = F.when(F.col("again").isNull() | (F.col("again") > F.col("crawl") + 1), "withdrawn")
    changes = before.select("endpoint", "item_id", F.explode(F.array(
        F.struct("crawl", present.alias("change")), F.struct((F.col("crawl") + 1).alias("crawl"), absent.alias("change"))
    )).alias("c")).select("endpoint", "item_id", "c.*").where("change is not null")
    # an item of the last crawl can't be withdrawn yet: there is no later crawl to join
    return changes.join(crawls, ["endpoint", "crawl"]).select(*CRAWL, "item_id", "change")
