"""Change detection over landed pages read as a stream.

Each micro-batch is classified with the same set-based rules as the batch job,
against the ingest state that the micro-batches before it left. A micro-batch
writes only what it adds: the page copies it saw, its items, their decisions and
the state of the keys it touched. Every WHOLE_STATE_EVERY loads the state of all keys is
written instead, and later micro-batches read no state older than that, however long
the stream has run. All of it is filed under the batch id, so a
batch replayed after a restart reads the same prior tables and rewrites its own
outputs: a restart neither repeats nor loses a decision.

A page downloaded twice counts by its earliest copy. Where that copy arrives in a
later micro-batch than the other, it takes the other's place: the decisions of the
keys on both copies are voided, and these keys are classified again from all their
items that still stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..sources import feed, layers, versioned

STATE = "ingest_state"
SEEN = "seen_pages"
ITEMS = "landed_items"
VOIDED = "voided_keys"
DECISIONS = "decisions"
PAGE = ["fetch_id", "page"]
KEY = list(ingest.KEY)
WHOLE_STATE_EVERY = 50


def _up_to(spark: SparkSession, root: str, name: str, load_id: int) -> DataFrame:
    """Rows that the loads up to ``load_id`` wrote to a table, with the ``load`` of each."""
    return spark.read.parquet(f"{root}/{name}").where(F.col("load") <= load_id)


def _standing(rows: DataFrame, voided: DataFrame) -> DataFrame:
    """Rows whose key no later load voided."""
    last = voided.groupBy(*KEY).agg(F.max("load").alias("_voided"))
    return rows.join(last, KEY, "left").where(F.col("_voided").isNull() | (F.col("load") >= F.col("_voided"))).drop("_voided")


def _state_after(spark: SparkSession, root: str, load_id: int) -> DataFrame:
    """Each key's state in the newest load that touched it; keys whose items were all replaced are gone.

    Loads are numbered without gaps, so the last whole state lies at a multiple of
    WHOLE_STATE_EVERY, or in the first load.
    """
    whole = load_id - load_id % WHOLE_STATE_EVERY
    last = F.max_by(F.struct("updated_at", "known"), "load").alias("_last")
    states = _up_to(spark, root, STATE, load_id).where(F.col("load") >= whole)
    return states.groupBy(*KEY).agg(last).where("_last.known").select(*KEY, "_last.updated_at")


def _process(initial_state: DataFrame, root: str):
    initial = initial_state.select(*KEY, "updated_at")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, load_id = batch.sparkSession, batch_id + 1
        prior = versioned.latest_load_at_most(spark, root, batch_id)
        pages = batch.select(*feed.PAGE_COLUMNS, "fetched_at", "body")
        copy = F.struct("fetched_at", "page_id")
        replaces = F.lit(False)
        if prior is not None:
            originals = _up_to(spark, root, SEEN, prior).groupBy(*PAGE).agg(F.min(copy).alias("_original"))
            pages = pages.join(originals, PAGE, "left").where(F.col("_original").isNull() | (copy < F.col("_original")))
            replaces = F.col("_original").isNotNull()
        seen = versioned.write_table(
            spark, root, SEEN, load_id, pages.select(*PAGE, "fetched_at", "page_id", replaces.alias("replaces"))
        )
        replaced = seen.where("replaces").select(*PAGE).distinct()
        items = ingest.landed_items(pages)
        state = initial if prior is None else _state_after(spark, root, prior)

        voided = items.select(*KEY).limit(0)
        if not replaced.isEmpty():
            standing = _standing(_up_to(spark, root, ITEMS, prior), _up_to(spark, root, VOIDED, prior))
            voided = standing.select(*PAGE, *KEY).unionByName(items.select(*PAGE, *KEY)).join(
                replaced, PAGE, "left_semi").select(*KEY).distinct()
        voided = versioned.write_table(spark, root, VOIDED, load_id, voided)
        if not voided.isEmpty():
            again = standing.join(voided, KEY, "left_semi").join(replaced, PAGE, "left_anti")
            items = items.unionByName(again.select(*items.columns))
            state = state.join(voided, KEY, "left_anti").unionByName(initial.join(voided, KEY, "left_semi"))

        items = versioned.write_table(spark, root, ITEMS, load_id, items)
        decisions = versioned.write_table(
            spark, root, DECISIONS, load_id, ingest.classify(ingest.tracking_columns(items), state)
        )
        changed = ingest.changed_payloads(items, decisions)
        layers.bronze_write(
            changed.select("endpoint", F.col("run_date").alias("ingestion_date"), "item"), f"{root}/bronze"
        )

        merged = ingest.merge_state(state, items).withColumn("known", F.lit(True))
        if prior is not None and load_id % WHOLE_STATE_EVERY:
            touched = items.select(*KEY).unionByName(voided).distinct()
            merged = touched.join(merged, KEY, "left").withColumn("known", F.coalesce("known", F.lit(False)))
        versioned.write_table(spark, root, STATE, load_id, merged)
        versioned.commit(spark, root, load_id, note=f"batch {batch_id}")

    return process


def start_feed_changes(stream: DataFrame, initial_state: DataFrame, root: str, checkpoint: str,
                       available_now: bool = True):
    """Start classifying a stream of landed pages; outputs are filed under ``root``."""
    writer = stream.writeStream.foreachBatch(_process(initial_state, root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def all_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The decisions that stand, one row per item, over all committed batches; none before the first."""
    newest = versioned.current_load(spark, root)
    if newest is None:
        return spark.createDataFrame([], (
            "fetch_id bigint, page int, pos int, endpoint string, item_id bigint, updated_at timestamp, decision string"
        ))
    standing = _standing(_up_to(spark, root, DECISIONS, newest), _up_to(spark, root, VOIDED, newest))
    return standing.select(*PAGE, F.col("pos").cast("int").alias("pos"), *KEY, "updated_at", "decision")


def final_state(spark: SparkSession, root: str) -> DataFrame:
    """Ingest state after the newest committed batch."""
    newest = versioned.current_load(spark, root)
    if newest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return _state_after(spark, root, newest)
