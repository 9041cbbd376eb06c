"""Splitting records into shards of near-equal size by sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from content_lake.llm.positions import running_positions
from content_lake.llm.staging import written
from content_lake.sources.tables import read_table

RANGES = 1024  # key ranges sorted in parallel; a power of two
DRAWS_PER_RANGE = 32  # expected size-weighted key draws behind each range boundary
KEY_BITS = 52  # keys stay exact when the quantiles are computed as doubles


def text_key(text: Column, record_id: Column) -> Column:
    """52-bit key that keeps equal texts next to each other and still spreads a huge group of copies."""
    by_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 32), KEY_BITS - 32)
    return by_text.bitwiseOR(F.shiftrightunsigned(F.xxhash64(record_id), 64 - (KEY_BITS - 32)))


def splitters(records: DataFrame, total_size: int, ranges: int = RANGES) -> list[float]:
    """Key boundaries between ``ranges`` ranges of near-equal size, from size-weighted key draws.

    A record is drawn in proportion to its size (more than once where it is large), which
    keeps the sample near ``ranges * DRAWS_PER_RANGE`` draws whatever the table's size.
    """
    rate = ranges * DRAWS_PER_RANGE / max(total_size, 1)
    chance = F.pmod(F.xxhash64("key", "size"), F.lit(1 << 20)) / float(1 << 20)
    drawn = records.select("key", F.floor(F.col("size") * rate + chance).alias("draws")).where("draws > 0")
    quantiles = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    return drawn.agg(F.percentile("key", quantiles, F.col("draws")).alias("bounds")).first()["bounds"] or []


def range_of(key: Column, bounds: list[float]) -> Column:
    """Number of boundaries at or below ``key``, by binary search over a constant array."""
    if not bounds:
        return F.lit(0)
    constant = F.array(*[F.lit(float(b)) for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0),
        lambda low, step: F.when(
            F.coalesce(F.get(constant, low + step - 1) <= key, F.lit(False)), low + step
        ).otherwise(low),
    )


def shard_by_size(records: DataFrame, shards: int) -> DataFrame:
    """Put ``records`` (key, size and any other columns) into ``shards`` of near-equal total size.

    Boundaries from size-weighted samples cut the key order into ranges. The ranges' exact
    sizes are then laid end to end, and a range that reaches over a shard's limit is
    subdivided there, record by record; a shard is off the mean by one record at most.
    Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard, in key
    order). Records with equal keys and sizes may swap slots between runs. No records give
    no rows. ``records`` is read several times, so it should be a written table.
    """
    total = records.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total")).first()["total"]
    ranged = records.withColumn("range", range_of(F.col("key"), splitters(records, total)))
    middle = F.col("start") + F.col("size") / 2
    placed = written(
        running_positions(ranged, [], "range", ["key", "size"], "size").withColumn(
            "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int")
        ),
        "shards",
    )
    # one row per shard, so the broadcast is bounded by the number of shards
    firsts = F.broadcast(placed.groupBy("shard").agg(F.min("ordinal").alias("_first")))
    return (
        placed.join(firsts, "shard")
        .withColumn("slot", F.col("ordinal") - F.col("_first"))
        .drop("_first", "range", "start", "ordinal")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, balanced by bytes (UTF-8 text plus 16 for the record's frame)."""
    text = F.coalesce("text", F.lit(""))
    records = written(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            text_key(text, F.col("doc_id")).alias("key"),
        ),
        "shard_keys",
    )
    return shard_by_size(records, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
