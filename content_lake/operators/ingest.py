"""Incremental ingestion: tracking keys, change detection and ingest state.

Change detection is set-based. Items are compared, per key (endpoint,
item_id), with the greatest updated_at among the stored state and the key's
earlier items in arrival order (run_date, fetch_id, page, pos). That running
maximum is split in two levels so that a key landed very often never lands in
a single task: a per-day window over the key's rows, plus a carry from the
key's earlier days computed on one row per (key, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import strict_iso_instant, try_iso_instant
from ..sources import feed
from ..sources.tables import ENDPOINTS

KEY = ("endpoint", "item_id")
DECISIONS = ("new", "updated", "skipped")
CAP_PER_FETCH = 300


def parse_keys(items: DataFrame) -> DataFrame:
    """Add ``item_id`` and ``updated_at`` parsed from the item JSON; a bad timestamp fails the job."""
    fields = feed.item_fields(F.col("item"))
    return items.withColumn("_f", fields).withColumns(
        {
            "item_id": feed.item_id(F.col("_f.id")),
            "updated_at": strict_iso_instant(F.col("_f.updated_at")),
        }
    ).drop("_f")


def landed_items(pages: DataFrame) -> DataFrame:
    """Items of the kept pages with their page columns, ``pos``, JSON ``item`` and tracking key."""
    kept = feed.kept_pages(pages.select(*feed.PAGE_COLUMNS, "fetched_at", "body"))
    return parse_keys(feed.unpack(kept.drop("fetched_at")))


def cap_items(pages: DataFrame, n: int = CAP_PER_FETCH) -> DataFrame:
    """First ``n`` items of each fetch in (page, pos) order.

    Offsets are computed on one row per page, so only the needed items are
    unpacked and no item-level shuffle happens.
    """
    kept = feed.kept_pages(pages.select(*feed.PAGE_COLUMNS, "fetched_at", "body")).drop("fetched_at")
    before = Window.partitionBy("fetch_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = kept.withColumn(
        "_offset", F.coalesce(F.sum(F.size("results")).over(before), F.lit(0))
    ).where(F.col("_offset") < n)
    trimmed = with_offset.withColumn(
        "results", F.slice("results", 1, (F.lit(n) - F.col("_offset")).cast("int"))
    ).drop("_offset")
    return parse_keys(feed.unpack(trimmed))


def tracking_columns(items: DataFrame) -> DataFrame:
    """The columns that change detection reads; the payload stays behind."""
    return items.select(*KEY, "updated_at", *feed.ARRIVAL_ORDER)


def _dedup_state(state: DataFrame) -> DataFrame:
    return state.groupBy(*KEY).agg(F.max("updated_at").alias("_stored")).withColumn(
        "_has_state", F.lit(True)
    )


def classify(items: DataFrame, state: DataFrame) -> DataFrame:
    """Label items new, updated or skipped as if processed one at a time in arrival order."""
    day_key = [*KEY, "run_date"]
    earlier_days = Window.partitionBy(*KEY).orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = (
        items.groupBy(*day_key)
        .agg(F.max("updated_at").alias("_day_max"))
        .withColumn("_carry", F.max("_day_max").over(earlier_days))
        .withColumn("_prior_days", F.count(F.lit(1)).over(earlier_days))
        .join(_dedup_state(state), list(KEY), "left")
        .select(
            *day_key,
            F.greatest("_carry", "_stored").alias("_carry"),
            "_prior_days",
            F.coalesce("_has_state", F.lit(False)).alias("_has_state"),
        )
    )
    in_day = Window.partitionBy(*day_key).orderBy("fetch_id", "page", "pos")
    rows = items.withColumn(
        "_run_max",
        F.max("updated_at").over(in_day.rowsBetween(Window.unboundedPreceding, -1)),
    ).withColumn("_rn", F.row_number().over(in_day))
    joined = rows.join(days, day_key, "inner")
    prev = F.greatest("_carry", "_run_max")
    first = (F.col("_prior_days") == 0) & (F.col("_rn") == 1)
    ts = F.col("updated_at")
    decision = (
        F.when(first & ~F.col("_has_state"), F.lit("new"))
        .when(ts.isNotNull() & (prev.isNull() | (ts > prev)), F.lit("updated"))
        .otherwise(F.lit("skipped"))
    )
    return joined.withColumn("decision", decision).drop(
        "_carry", "_prior_days", "_has_state", "_run_max", "_rn"
    )


def merge_state(state: DataFrame, items: DataFrame) -> DataFrame:
    """State after a batch: unseen keys inserted, updated_at moved forward only, never to NULL."""
    both = state.select(*KEY, "updated_at").unionByName(items.select(*KEY, "updated_at"))
    return both.groupBy(*KEY).agg(F.max("updated_at").alias("updated_at"))


def changed_rows(classified: DataFrame) -> DataFrame:
    """Items classified new or updated."""
    return classified.where(F.col("decision").isin("new", "updated"))


def changed_payloads(items: DataFrame, classified: DataFrame) -> DataFrame:
    """``items`` classified new or updated, with their decision: what goes to bronze.

    ``classified`` may lack the payload, so that classifying never sorts it.
    """
    position = ("fetch_id", "page", "pos")
    changed = changed_rows(classified).select(*[F.col(c).alias(f"_{c}") for c in position], "decision")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in position]
    return items.join(changed, same).drop(*[f"_{c}" for c in position])


def _decision_counts(classified: DataFrame, by: list[str]) -> DataFrame:
    d = F.col("decision")
    return classified.groupBy(*by).agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(d == "new").alias("new"),
        F.count_if(d == "updated").alias("updated"),
        F.count_if(d == "skipped").alias("skipped"),
    )


def _with_written(df: DataFrame) -> DataFrame:
    counts = ("fetched", "new", "updated", "skipped")
    df = df.fillna(0, subset=list(counts))
    return df.withColumn("bronze_written", F.col("new") + F.col("updated"))


def run_stats_per_fetch(pages: DataFrame, classified: DataFrame) -> DataFrame:
    """Per fetch of the landed pages: fetched, new, updated, skipped, bronze_written (zeros if none)."""
    fetches = pages.groupBy("fetch_id").agg(
        F.min("endpoint").alias("endpoint"), F.min("run_date").alias("run_date")
    )
    counts = _decision_counts(classified, ["fetch_id"])
    return _with_written(fetches.join(counts, "fetch_id", "left")).select(
        "fetch_id", "endpoint", "run_date", "fetched", "new", "updated", "skipped", "bronze_written"
    )


def run_stats_per_endpoint(classified: DataFrame, endpoints=ENDPOINTS) -> DataFrame:
    """One row per endpoint, with zeros for an endpoint that yielded nothing."""
    spark = classified.sparkSession
    names = spark.createDataFrame([(e,) for e in endpoints], "endpoint string")
    counts = _decision_counts(classified, ["endpoint"])
    return _with_written(names.join(counts, "endpoint", "left")).select(
        "endpoint", "fetched", "new", "updated", "skipped", "bronze_written"
    )


def rebuild_state(content: DataFrame) -> DataFrame:
    """Ingest state recovered from landed items: newest parsed updated_at per key."""
    return content.groupBy("endpoint", F.col("id").alias("item_id")).agg(
        F.max(try_iso_instant(F.col("updated_at"))).alias("updated_at")
    )


def item_change_log(content: DataFrame) -> DataFrame:
    """Per item: landings, distinct versions and titles, first and last landing day."""
    everything = F.struct(*[F.col(c) for c in content.columns])
    return content.groupBy("endpoint", "id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.countDistinct(everything).alias("versions"),
        F.countDistinct("title").alias("titles"),
        F.min("ingestion_date").alias("first_landed"),
        F.max("ingestion_date").alias("last_landed"),
        F.max(try_iso_instant(F.col("updated_at"))).alias("last_updated_at"),
    )
